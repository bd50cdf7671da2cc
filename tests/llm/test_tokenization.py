"""Tests for BPE and unigram encoding and decoding against the sentencepiece library."""

import random
import struct
from itertools import product

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from epipanel.llm.piece_model import Algorithm, PieceModel, PieceType
from epipanel.llm.tokenization import make_decoder, encode_texts, read_model
from tests.llm.support import documents, generate_edge_case_rows
from tests.support import rows_of, table

EDGE_CASE_TEXTS = [
    *(" " * n for n in (1, 2, 17)),
    *(f"a{' ' * n}b " for n in (2, 3, 15, 33)),
    "<s> </s> <unk> <0x41>",
    "▁a ▁ b▁▁ c Á b",
    "  ab\tba\r\n\nｆｕｌｌ ﬁ ½ 日本語 🦀  ",
    "ab<sep>ba <sep>",
]


def build_unigram_model(byte_fallback: bool, rule: str) -> bytes:
    """Build a serialized model with a synthetic vocabulary and a built-in normalization rule."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = random.Random(4)
    texts = [
        "".join(letters) for n in (1, 2, 3) for letters in product("abc", repeat=n)
    ]
    pieces = [("<unk>", 0, PieceType.UNKNOWN), ("<s>", 0, PieceType.CONTROL)]
    pieces += [("<sep>", 0, PieceType.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256) if byte_fallback
    ]
    texts += ["▁", *(f"▁{text}" for text in texts)]
    pieces += [(text, rng.uniform(-9, -3), PieceType.NORMAL) for text in texts]
    proto = b"".join(
        encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for text, score, piece_type in pieces
    )
    proto += encode_field(2, b"\x98\x02" + bytes([byte_fallback]))
    whitespace_options = dict(
        add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True
    )
    return (
        proto
        + SentencePieceNormalizer(
            rule_name=rule, **whitespace_options
        ).serialized_model_proto()
    )


def encode_and_decode(spark, rows, model):
    encoded_df = encode_texts(documents(spark, rows), model, verify=True, output="data")
    return encoded_df.select(
        "text", "data.*", make_decoder(model)("data.ids")
    ).collect()


def test_bpe_model_matches_sentencepiece_and_round_trips(spark):
    model = read_model()
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *generate_edge_case_rows(random.Random(4), 100),
    ]
    reference = SentencePieceProcessor(model_proto=model)
    results = encode_and_decode(spark, rows, model)
    assert len(results) == len(rows)
    for text, ids, parity, round_trip, decoded in results:
        assert (ids, parity) == (reference.encode(text or ""), True)
        assert decoded == (text or "").replace("▁", " ")
        assert round_trip == (decoded == (text or ""))


@pytest.mark.parametrize(
    ("byte_fallback", "rule"), [(True, "nmt_nfkc"), (False, "identity")]
)
def test_unigram_model_matches_sentencepiece(spark, byte_fallback, rule):
    model = build_unigram_model(byte_fallback, rule)
    rng = random.Random(4)
    texts = EDGE_CASE_TEXTS + [
        " ".join("".join(rng.sample("abcé", 4)) for _ in range(30)),
        "",
    ]
    reference = SentencePieceProcessor(model_proto=model)
    for text, ids, parity, _, decoded in encode_and_decode(
        spark, list(enumerate(texts)), model
    ):
        assert (ids, parity, decoded) == (
            reference.encode(text),
            True,
            reference.decode(ids),
        )


def test_decodes_edge_case_token_ids(spark):
    reference = SentencePieceProcessor(model_proto=read_model())
    word_id, byte_id = reference.piece_to_id(["▁word", "<0xC3>"])
    rows = enumerate(
        [
            None,
            [],
            [1, word_id, 2],
            [word_id, byte_id],
            [word_id, None],
            [word_id, 10**6],
        ]
    )
    decoded_df = table(spark, "n int, ids array<int>", rows).select(
        "n", make_decoder(read_model())("ids")
    )
    texts = [text for _, text in rows_of(decoded_df)]
    assert texts == [None, "", "word", "word\ufffd", "word ⁇ ", "word ⁇ "]


def test_empty_table(spark):
    assert encode_texts(documents(spark, []), read_model()).collect() == []


def test_parses_complete_model_and_rejects_truncated_model():
    model = PieceModel.parse(read_model())
    assert (len(model.pieces), model.algorithm) == (32_000, Algorithm.BPE)
    assert model.byte_fallback
    with pytest.raises(ValueError, match="cut short"):
        PieceModel.parse(read_model()[:-3])
