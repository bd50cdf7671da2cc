"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Documents and benchmark items are normalised to alphanumeric words separated by single spaces, so
matching ignores case, punctuation and line breaks. The automaton contains every word n-gram of
every question and answer. Each text is scanned once, without a shuffle, and matches are mapped
back to offsets in the original text.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import Any, NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, arrow_udf, col, explode, lit

from epipanel.llm.arrays import (
    is_run_start,
    merge_intervals,
    lengths_to_offsets,
    iter_slices,
    encode_utf8,
)
from epipanel.llm.corpus import store, temp_column_name
from epipanel.llm.words import (
    NOT_ALPHANUMERIC,
    SPACE,
    Words,
    make_translation_table,
    split_words,
)

# Bytes of benchmark text per automaton. N-grams overlap, so the automaton uses about 40 times this
# much memory per word of the window. Only the text is broadcast; each task builds the automaton.
AUTOMATON_TEXT_BYTES = 1 << 19

_NORMALIZATION_TABLE = make_translation_table(NOT_ALPHANUMERIC, lower_case=True)
_CONTAMINATION_SCHEMA = """struct<
    n_words: long, n_hit: long, item_ids: array<string>,
    spans: array<struct<start: int, end: int, first_word: int, end_word: int>>>"""


class _Matcher(NamedTuple):
    """An automaton mapping n-grams to indices, plus each n-gram's word count and item IDs."""

    automaton: ahocorasick.Automaton
    n_words: np.ndarray
    item_ids: list[set[str]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    fields: Sequence[str] = ("text",),
    output: str = "contamination",
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add a struct column `output` that locates benchmark n-grams of `window` words in each text.

    `benchmark` must have an `item_id` and the text columns in `fields`, such as a question and an
    answer. A field shorter than `window` is treated as a single n-gram. Words are runs of ASCII
    letters, digits and characters from any other script, with A-Z lowercased. The struct contains
    the word count `n_words`, the matched word count `n_hit`, the sorted `item_ids` as strings, and
    the merged match `spans` as half-open ranges of both words and code points in the original text.

    At most `automaton_text_bytes` of benchmark text plus one field is held in memory or broadcast
    at a time. Larger benchmarks take one pass over the documents per chunk, with the same result.

    Null and empty texts have zero words. Fields without words never match. Items with a null ID
    still match but are omitted from `item_ids`, and duplicate IDs are listed once. All rows of
    `docs` are preserved, including duplicates. An empty benchmark produces no matches.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = explode(array(*(col(field).cast("string") for field in fields))).alias(
        "text"
    )
    items = benchmark.select(col("item_id").cast("string"), texts).filter(
        "text IS NOT NULL"
    )
    docs = docs.withColumn(output, lit(None).cast(_CONTAMINATION_SCHEMA))
    for index, chunk in enumerate(
        _chunk_items(items.toLocalIterator(), automaton_text_bytes)
    ):
        if index:
            docs = store(docs, "contamination")
        chunk_bc = docs.sparkSession.sparkContext.broadcast(chunk)
        docs = docs.withColumn(
            output, _contamination_column(chunk_bc, window, col(output))
        )
    return docs


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    fields: Sequence[str] = ("text",),
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a match, preserving the input schema."""
    output = temp_column_name(docs)
    scanned = find_contamination(docs, benchmark, window, fields=fields, output=output)
    return scanned.filter(col(output)["n_hit"] == 0).drop(output)


def _chunk_items(
    items: Iterable[Row], size: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield `(item_id, text)` pairs in chunks of about `size` bytes, always at least one chunk."""
    chunk, chunk_bytes = [], 0
    for item_id, text in items:
        if chunk_bytes >= size:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, text.encode()))
        chunk_bytes += len(chunk[-1][1]) + 1
    yield chunk


def _build_matcher(items: list[tuple[str | None, bytes]], window: int) -> _Matcher:
    items_by_ngram: dict[tuple[bytes, ...], set[str | None]] = defaultdict(set)
    for item_id, text in items:
        if words := text.translate(_NORMALIZATION_TABLE).split():
            for start in range(max(len(words) - window + 1, 1)):
                items_by_ngram[tuple(words[start : start + window])].add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for ngram_id, words in enumerate(items_by_ngram):
        # Pad with spaces to match whole words only. Latin-1 maps each byte to one character.
        automaton.add_word(b" ".join([b"", *words, b""]).decode("latin-1"), ngram_id)
    automaton.make_automaton()
    lengths = np.array([len(words) for words in items_by_ngram], np.int64)
    return _Matcher(
        automaton, lengths, [item_ids - {None} for item_ids in items_by_ngram.values()]
    )


def _contamination_column(
    items_bc: Broadcast, window: int, previous_col: Column
) -> Column:
    """Build a column that scans `text` for the items and merges the matches with `previous_col`."""

    @arrow_udf(_CONTAMINATION_SCHEMA)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        matcher = _build_matcher(items_bc.value, window)
        for texts, previous in batches:
            for rows in iter_slices(texts):
                results = _scan_texts(
                    encode_utf8(texts[rows]), previous[rows].to_pylist(), matcher
                )
                yield pa.array(results, previous.type)

    return scan(col("text").cast("string"), previous_col)


def _scan_texts(
    texts: list[bytes], previous_results: list[dict[str, Any] | None], matcher: _Matcher
) -> list[dict[str, Any]]:
    words = split_words(texts, _NORMALIZATION_TABLE)
    results = [
        previous or {"n_words": n_words, "n_hit": 0, "item_ids": [], "spans": []}
        for previous, n_words in zip(
            previous_results, np.diff(words.first_words).tolist()
        )
    ]
    text_ids, ngram_ids, end_words = _find_matches(words, matcher)
    for lo, hi in pairwise([*np.flatnonzero(is_run_start(text_ids)), len(text_ids)]):
        text_id, result = text_ids[lo], results[text_ids[lo]]
        ends = end_words[lo:hi] - words.first_words[text_id]
        starts = ends - matcher.n_words[ngram_ids[lo:hi]]
        starts, ends = merge_intervals(
            np.append(starts, [span["first_word"] for span in result["spans"]]).astype(
                np.int64
            ),
            np.append(ends, [span["end_word"] for span in result["spans"]]).astype(
                np.int64
            ),
        )
        item_id_sets = (
            matcher.item_ids[ngram_id] for ngram_id in set(ngram_ids[lo:hi].tolist())
        )
        result["item_ids"] = sorted(set(result["item_ids"]).union(*item_id_sets))
        result["n_hit"] = int((ends - starts).sum())
        result["spans"] = _to_character_spans(words, text_id, starts, ends)
    return results


def _find_matches(
    words: Words, matcher: _Matcher
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, n-gram ID and exclusive end word of matches within texts, in order."""
    in_word = words.data != SPACE
    normalized = (
        words.data[in_word | np.append(True, in_word[:-1])].tobytes().decode("latin-1")
    )
    matches = matcher.automaton.iter(normalized) if matcher.item_ids else ()
    match_ends, ngram_ids = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    end_words = np.searchsorted(
        lengths_to_offsets(words.ends - words.starts + 1), match_ends
    )
    text_ids = np.searchsorted(words.first_words, end_words) - 1
    is_within_text = (
        end_words - matcher.n_words[ngram_ids] >= words.first_words[text_ids]
    )
    return (
        text_ids[is_within_text],
        ngram_ids[is_within_text],
        end_words[is_within_text],
    )


def _to_character_spans(
    words: Words, text_id: int, first_words: np.ndarray, end_words: np.ndarray
) -> list[dict[str, int]]:
    """Convert one text's word ranges to spans with both code point and word offsets."""
    byte_offset = words.text_starts[text_id]
    word_offset = words.first_words[text_id]
    is_char_start = (
        words.data[byte_offset : words.text_starts[text_id + 1]] & 0xC0
    ) != 0x80
    byte_to_char = lengths_to_offsets(is_char_start)
    starts = byte_to_char[words.starts[word_offset + first_words] - byte_offset]
    ends = byte_to_char[words.ends[word_offset + end_words - 1] - byte_offset]
    spans = np.column_stack([starts, ends, first_words, end_words]).tolist()
    return [
        dict(zip(("start", "end", "first_word", "end_word"), span)) for span in spans
    ]
