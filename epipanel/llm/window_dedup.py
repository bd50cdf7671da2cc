"""Deduplicate repeated word sequences, using a count-min sketch to prefilter the exact comparison.

Most windows in a corpus are unique, and the sketch rules out nearly all of them at a cost of a few
bytes each. It never underestimates, so the remaining *candidates* (the `suspects` column) include
every repeated window. Only candidates are grouped, by 128-bit fingerprint. The aggregation returns
the candidates to keep rather than those to remove, so a window with a billion duplicates reduces
to one row per task and nothing has to be joined back to its duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, struct

from epipanel.llm.arrays import (
    to_list_array,
    merge_intervals,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
    encode_utf8,
)
from epipanel.llm.corpus import store, select_texts_by_id
from epipanel.llm.count_min import Keys, Sketch
from epipanel.llm.words import (
    WHITE_SPACE,
    make_translation_table,
    split_words,
    window_hashes,
)

_CASE_SENSITIVE_TABLE = make_translation_table(WHITE_SPACE, lower_case=False)


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    *,
    keep_first: bool = False,
    sketch: Sketch = Sketch()
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once.

    Returns `doc_id`, the remaining `text`, the input word count `n_words` and `n_removed`. Words
    are split on ASCII whitespace and compared verbatim. A passage is removed with its trailing
    whitespace; all other bytes are preserved. Duplicates within a document count. If `keep_first`
    is true, a window's first occurrence, by `doc_id` and then position, is not marked for removal.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Rows with a
    null id are dropped. Rows sharing an id are first reduced to the one with the maximum text, so
    they do not match each other. Other columns are ignored. Empty input yields empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    candidates = sketch.map_blocks(
        select_texts_by_id(docs),
        partial(_hash_word_windows, window=window),
        _with_candidate_windows,
        "doc_id long, text string, suspects array<int>",
    )
    candidates = store(candidates, "suspect-windows")
    to_keep = store(
        _find_candidates_to_keep(candidates, window, keep_first), "cleared-windows"
    )
    annotated_docs = candidates.join(
        to_keep.hint("shuffle_hash"), "doc_id", "left"
    ).selectExpr(
        "doc_id", "text", "nvl(array_except(suspects, cleared), suspects) AS repeated"
    )
    schema = "doc_id long, text string, n_words long, n_removed long"
    return annotated_docs.mapInArrow(
        partial(_remove_repeated_words, window=window), schema
    )


def _find_candidates_to_keep(
    candidates: DataFrame, window: int, keep_first: bool
) -> DataFrame:
    """Return each document's unique candidates, plus first occurrences if `keep_first` is true."""
    groups = (
        candidates.filter("size(suspects) > 0")
        .mapInArrow(
            partial(_fingerprint_candidates, window=window),
            "high long, low long, doc_id long, word int",
        )
        .groupBy("high", "low")
    )
    if keep_first:
        to_keep = groups.agg(F.min(struct("doc_id", "word")).alias("first")).select(
            "first.*"
        )
    else:
        position_aggs = F.min("doc_id").alias("doc_id"), F.min("word").alias("word")
        to_keep = groups.agg(*position_aggs, count("*").alias("n")).filter("n = 1")
    return to_keep.groupBy("doc_id").agg(collect_list("word").alias("cleared"))


def _hash_word_windows(texts: list[bytes], window: int) -> Keys:
    words = split_words(texts, _CASE_SENSITIVE_TABLE)
    n_windows = np.maximum(np.diff(words.first_words) - window + 1, 0)
    valid_starts = concat_ranges(words.first_words[:-1], n_windows)
    return Keys(
        window_hashes(words.hashes(), window)[valid_starts],
        lengths_to_offsets(n_windows),
    )


def _with_candidate_windows(
    block: pa.Table, keys: Keys, estimates: np.ndarray
) -> pa.Table:
    """Return each document with the starting word indices of its candidate duplicate windows."""
    candidates = np.flatnonzero(estimates > 1)
    offsets = np.searchsorted(candidates, keys.offsets)
    window_starts = candidates - np.repeat(keys.offsets[:-1], np.diff(offsets))
    column = to_list_array(window_starts.astype(np.int32), offsets)
    return block.select(["doc_id", "text"]).append_column("suspects", column)


def _fingerprint_candidates(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            words = split_words(encode_utf8(batch["text"][rows]), _CASE_SENSITIVE_TABLE)
            candidates = batch["suspects"][rows]
            text_idx = np.repeat(
                np.arange(len(candidates)), candidates.value_lengths().to_numpy()
            )
            positions = words.first_words[text_idx] + candidates.flatten().to_numpy()
            high, low = (
                window_hashes(words.hashes(seed), window)[positions] for seed in (0, 1)
            )
            yield pa.record_batch(
                {
                    "high": high.view(np.int64),
                    "low": low.view(np.int64),
                    "doc_id": batch["doc_id"][rows].take(text_idx),
                    "word": candidates.flatten(),
                }
            )


def _remove_repeated_words(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            texts, repeated = encode_utf8(batch["text"][rows]), batch["repeated"][rows]
            words = split_words(texts, _CASE_SENSITIVE_TABLE)
            n_removed = np.zeros(len(texts), np.int64)
            for i in np.flatnonzero(repeated.value_lengths().to_numpy()):
                window_starts = repeated[i].values.to_numpy()
                starts, ends = merge_intervals(window_starts, window_starts + window)
                word_starts = words.starts[
                    words.first_words[i] : words.first_words[i + 1]
                ]
                byte_offsets = np.append(
                    word_starts - words.text_starts[i], len(texts[i])
                )
                kept_ranges = zip(
                    [0, *byte_offsets[ends]], [*byte_offsets[starts], len(texts[i])]
                )
                texts[i] = b"".join([texts[i][start:end] for start, end in kept_ranges])
                n_removed[i] = (ends - starts).sum()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "text": pa.array(texts, pa.string()),
                    "n_words": np.diff(words.first_words),
                    "n_removed": n_removed,
                }
            )
