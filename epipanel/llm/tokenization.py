"""SentencePiece encoding and decoding of documents using the `tokenizers` library.

Encoding requires no shuffle. For each slice of texts, a task encodes every distinct word once, in
multithreaded batches, and maps the token ids back to each occurrence of the word.
"""

import os
from collections.abc import Callable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from sentencepiece import SentencePieceProcessor

from epipanel.llm.arrays import to_list_array, lengths_to_offsets, iter_slices
from epipanel.llm.piece_model import SPACE_MARKER, PieceModel, PieceType
from epipanel.llm.words import SPACE

DEFAULT_MODEL = "piece_bpe_32k.model"

# The model is serialized with the tasks, so cap its size. A 256,000-piece model is under 5 MB.
MAX_MODEL_BYTES = 32 << 20

_SLICE_BYTES = 3 << 20
_WORDS_PER_STRING = 256
_STRINGS_PER_BATCH = 64
_RESULT_FIELDS = ["ids", "parity", "round_trip"]


def read_model(path: str | None = None) -> bytes:
    """Read a model file as bytes, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    if model_path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{model_path} is too large for a SentencePiece model")
    return model_path.read_bytes()


def encode_texts(
    docs: DataFrame,
    model: bytes,
    *,
    verify: bool = False,
    threads: int = 2,
    output: str = "tokens",
) -> DataFrame:
    """Tokenize each full text into a struct column `output` with `ids`, `parity` and `round_trip`.

    If `verify` is true, `parity` indicates whether the ids match the `sentencepiece` library's, and
    `round_trip` whether they decode to the original text; otherwise both are null. Verification
    more than doubles the cost. No BOS or EOS token is added, and their literal forms are encoded
    as plain text. Null or empty texts yield no ids. All rows are preserved, including duplicates.
    """

    @arrow_udf("struct<ids: array<int>, parity: boolean, round_trip: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # By default, the library starts one thread per machine core in every task.
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        parsed_model = PieceModel.parse(model)
        encoder = _Encoder(parsed_model)
        decoder = _Decoder(parsed_model)
        reference = SentencePieceProcessor(model_proto=model) if verify else None
        for texts in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch, _SLICE_BYTES)
        ):
            ids = encoder(texts.to_pylist())
            parity = round_trip = pa.nulls(len(texts), "bool")
            if verify:
                expected = map(reference.encode, texts.to_pylist())
                parity = pa.array(
                    a.values.to_numpy().tolist() == b for a, b in zip(ids, expected)
                )
                round_trip = pc.equal(decoder(ids), texts)
            yield pc.make_struct(ids, parity, round_trip, field_names=_RESULT_FIELDS)

    return docs.withColumn(output, encode(expr("nvl(string(text), '')")))


def make_decoder(model: bytes) -> Callable[[Column | str], Column]:
    """Return a UDF that decodes arrays of token ids to text.

    Control tokens are omitted, and invalid UTF-8 is replaced with U+FFFD. A null array decodes to
    null. Null and out-of-vocabulary ids decode as the unknown token.
    """

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(PieceModel.parse(model))
        for ids in batches:
            yield from (
                decoder(ids[start : start + 256]) for start in range(0, len(ids), 256)
            )

    return decode


class _Encoder:
    """Encode texts as arrays of token ids."""

    def __init__(self, model: PieceModel) -> None:
        self._normalizer = model.normalizer()
        self._tokenizer = model.tokenizer()
        self._splits_words = model.keeps_words_apart()
        self._n_spaces = np.array(
            [piece.text.count(SPACE_MARKER) for piece in model.pieces]
        )

    def __call__(self, texts: list[str]) -> pa.ListArray:
        normalized = [
            self._normalizer.normalize_str(text).replace(SPACE_MARKER, " ")
            for text in texts
        ]
        data, text_starts = _get_bytes_and_offsets(
            pa.array(normalized, pa.large_string())
        )
        is_boundary = self._is_word_start(data)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _strings(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, text_starts)]
        )

    def _is_word_start(self, data: np.ndarray) -> np.ndarray:
        """Flag starts of space runs that no token can cross. The mask includes the end offset."""
        is_start = np.zeros(len(data) + 1, bool)
        if self._splits_words:
            is_start[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        return is_start

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids per word, concatenating words since per-call overhead would dominate.

        Spaces map one-to-one to space markers, so counting them locates each word's first token.
        """
        data, starts = _get_bytes_and_offsets(words)
        is_string_start = ~self._is_word_start(data)[starts]
        is_string_start[::_WORDS_PER_STRING] = True
        strings = _strings(data, starts[is_string_start]).to_pylist()
        encoded = []
        for batch in batched(strings, _STRINGS_PER_BATCH):
            encoded += [
                np.array(e.ids, np.int32)
                for e in self._tokenizer.encode_batch_fast(batch)
            ]
        ids = pa.array(encoded, pa.list_(pa.int32()))
        spaces_before = np.searchsorted(np.flatnonzero(data == SPACE), starts)
        token_offsets = np.searchsorted(
            self._n_spaces[ids.values].cumsum(), spaces_before, "right"
        )
        token_offsets[is_string_start] = ids.offsets
        return to_list_array(ids.values, token_offsets)


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets, including the end offset, of an unsliced string array."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    return np.frombuffer(strings.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )


class _Decoder:
    """Decode arrays of token ids to texts."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._surfaces = pa.array(model.surfaces(), pa.binary())
        self._unknown = [piece.type for piece in model.pieces].index(PieceType.UNKNOWN)

    def __call__(self, rows: pa.ListArray) -> pa.Array:
        ids = rows.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(ids), offsets), b""
        ).to_pylist()
        texts = [
            data[self._added_spaces(ids[start:end]) :].decode(errors="replace")
            for data, start, end in zip(joined, offsets, offsets[1:])
        ]
        return pc.if_else(rows.is_valid(), pa.array(texts, pa.string()), None)

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count leading spaces to strip: the dummy prefix, or all if the model collapses spaces."""
        n_spaces = 0
        for piece in (self._model.pieces[token_id] for token_id in ids):
            if piece.type != PieceType.CONTROL:
                n_spaces += piece.text.startswith(SPACE_MARKER)
                if piece.text != SPACE_MARKER or not self._model.squeezes_spaces:
                    break
        return n_spaces if self._model.adds_prefix or self._model.squeezes_spaces else 0
