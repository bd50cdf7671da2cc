"""Vectorized word splitting, word hashing and n-gram hashing for batches of texts."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import xxhash

from epipanel.llm.arrays import lengths_to_offsets

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MAX_SHORT_WORD_BYTES = 32


def make_translation_table(separators: Iterable[int], *, lower_case: bool) -> bytes:
    """Build a `split_words` table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytearray(range(256))
    for code in separators:
        table[code] = SPACE
    return bytes(table.lower() if lower_case else table)


class Words(NamedTuple):
    """The words of a batch of texts, stored in `data` with a space before and after each."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    # Index of each text's first word, followed by the total word count.
    first_words: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        lengths = self.ends - self.starts
        uint64_view = sliding_uint64_view(self.data)
        hashes = mix64(lengths.astype(np.uint64) + np.uint64(seed << 32))
        pending = np.flatnonzero(lengths <= _MAX_SHORT_WORD_BYTES)
        for offset in range(0, _MAX_SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for word_idx in np.flatnonzero(lengths > _MAX_SHORT_WORD_BYTES):
            word_bytes = self.data[self.starts[word_idx] : self.ends[word_idx]]
            hashes[word_idx] = xxhash.xxh3_64_intdigest(word_bytes, seed)
        return hashes


def split_words(texts: list[bytes], table: bytes) -> Words:
    """Split UTF-8 texts with a `make_translation_table` table, preserving per-text byte offsets."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]).translate(table), np.uint8)
    in_word = data != SPACE
    starts, ends = (
        np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy() + 1
    )
    text_starts = (
        lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)) + 1
    )
    return Words(data, starts, ends, text_starts, np.searchsorted(starts, text_starts))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of every complete 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers bijectively using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, length: int, covered: int = 1) -> np.ndarray:
    """Hash every window of `length` items, given a hash of every window of `covered` items.

    Each step combines two possibly overlapping windows, so there are about log2(length) steps.
    """
    while covered < length:
        step = min(covered, length - covered)
        combined = hashes[:-step] * _GOLDEN_RATIO
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    return hashes
