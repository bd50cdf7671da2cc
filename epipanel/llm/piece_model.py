"""Parse a SentencePiece model file and rebuild it with components from the `tokenizers` library."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from itertools import count
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"


class Algorithm(IntEnum):
    """Tokenization algorithm. Values match those in the model file."""

    UNIGRAM = 1
    BPE = 2


class PieceType(IntEnum):
    """Vocabulary piece type. Values match those in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    type: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings from a model file that are needed for encoding and decoding."""

    pieces: list[Piece]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, proto: bytes) -> "PieceModel":
        """Parse a serialized `ModelProto`. Field numbers and defaults follow its public schema."""
        model = _Message(proto)
        trainer = model.message(2)
        normalizer = model.message(3)
        if (
            trainer.last(24, 0)
            or not normalizer.last(5, 1)
            or model.message(5).last(2, b"")
        ):
            raise ValueError(
                "Unsupported: trailing or unescaped spaces, or a denormalizer"
            )
        pieces = [
            Piece(
                piece.last(1, b"").decode(),
                struct.unpack("<f", piece.last(2, bytes(4)))[0],
                PieceType(piece.last(3, PieceType.NORMAL)),
            )
            for piece in map(_Message, model.fields[1])
        ]
        return cls(
            pieces,
            algorithm=Algorithm(trainer.last(3, Algorithm.UNIGRAM)),
            byte_fallback=bool(trainer.last(35, 0)),
            unknown_surface=trainer.last(44, " ⁇ ".encode()).decode(),
            character_map=normalizer.last(2, b""),
            adds_prefix=bool(normalizer.last(3, 1)),
            squeezes_spaces=bool(normalizer.last(4, 1)),
        )

    def normalizer(self) -> normalizers.Normalizer:
        """Build the normalizer: character mapping, extra space removal and the prefix space."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(
                normalizers.Replace(
                    Regex(rf"\A |(?<![ {SPACE_MARKER}])[ {SPACE_MARKER}]+\z"), ""
                )
            )
        if self.adds_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def tokenizer(self) -> Tokenizer:
        """Build a metaspace tokenizer for text already processed by `normalizer`."""
        # Metaspace replaces every space, so a piece prefixed with one can never match input text.
        masked_types = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
        tokens = [
            " " * (piece.type in masked_types) + piece.text for piece in self.pieces
        ]
        unk_id = [piece.type for piece in self.pieces].index(PieceType.UNKNOWN)
        steps = [
            pre_tokenizers.Metaspace(SPACE_MARKER, prepend_scheme="never", split=False)
        ]
        if self.algorithm == Algorithm.BPE:
            tokenizer = Tokenizer(self._byte_pairs(tokens, unk_id))
        else:
            tokenizer = Tokenizer(self._unigram(tokens, unk_id))
            if self.byte_fallback:
                # Prevent literal text such as "<0x41>" from being encoded as that byte token.
                steps.append(
                    pre_tokenizers.Split(Regex("<(?=0x..>)"), "merged_with_previous")
                )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        user_tokens = (
            piece.text for piece in self.pieces if piece.type == PieceType.USER_DEFINED
        )
        tokenizer.add_tokens(
            [AddedToken(text, normalized=False) for text in user_tokens]
        )
        return tokenizer

    def keeps_words_apart(self) -> bool:
        """Return whether every word starts a new piece, so words can be encoded independently."""
        texts = [piece.text for piece in self.pieces]
        return SPACE_MARKER in texts and not any(
            SPACE_MARKER in text.lstrip(SPACE_MARKER) for text in texts
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        overrides = {PieceType.CONTROL: "", PieceType.UNKNOWN: self.unknown_surface}
        return [
            (
                bytes.fromhex(piece.text[3:5])
                if piece.type == PieceType.BYTE
                else overrides.get(
                    piece.type, piece.text.replace(SPACE_MARKER, " ")
                ).encode()
            )
            for piece in self.pieces
        ]

    def _unigram(self, tokens: list[str], unk_id: int) -> models.Model:
        vocab = [(token, piece.score) for token, piece in zip(tokens, self.pieces)]
        return models.Unigram(vocab, unk_id, self.byte_fallback)

    def _byte_pairs(self, tokens: list[str], unk_id: int) -> models.Model:
        """Build a BPE model, inferring the merges because the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ordered by descending score.
        """
        vocab = {token: token_id for token_id, token in enumerate(tokens)}
        merges = [
            (piece.text[:split_idx], piece.text[split_idx:])
            for piece in sorted(self.pieces, key=lambda piece: -piece.score)
            if piece.type == PieceType.NORMAL
            for split_idx in range(1, len(piece.text))
            if piece.text[:split_idx] in vocab and piece.text[split_idx:] in vocab
        ]
        options = {"unk_token": tokens[unk_id], "fuse_unk": True}
        return models.BPE(vocab, merges, byte_fallback=self.byte_fallback, **options)


class _Message:
    """A parsed protobuf message, keyed by field number. Varints are ints; all else is raw bytes."""

    _FIXED_SIZES = {1: 8, 5: 4}

    def __init__(self, data: bytes) -> None:
        self.fields: dict[int, list] = defaultdict(list)
        stream = BytesIO(data)
        while stream.tell() < len(data):
            field_number, wire_type = divmod(_read_varint(stream), 8)
            if wire_type == 0:
                value = _read_varint(stream)
            else:
                value = _read_exact(
                    stream, self._FIXED_SIZES.get(wire_type) or _read_varint(stream)
                )
            self.fields[field_number].append(value)

    def last(self, field_number: int, default: int | bytes) -> int | bytes:
        return self.fields[field_number][-1] if self.fields[field_number] else default

    def message(self, field_number: int) -> "_Message":
        """Parse an embedded message, merging multiple occurrences of the field."""
        return _Message(b"".join(self.fields[field_number]))


def _read_varint(stream: BytesIO) -> int:
    value = 0
    for shift in count(step=7):
        (byte,) = _read_exact(stream, 1)
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return value


def _read_exact(stream: BytesIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise ValueError("The model file is cut short, or is no SentencePiece model")
    return data
