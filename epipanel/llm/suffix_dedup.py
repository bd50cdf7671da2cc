"""Deduplicate repeated byte substrings using longest-previous-factor (LPF) arrays.

A *window* is the first `min_length` bytes of a suffix. A corpus-wide suffix array is too large for
one machine, so suffixes are bucketed by their *anchor*, the minimum hash of the shorter substrings
in the window (a minimizer), which co-locates identical windows. Adjacent windows usually share an
anchor, so each *run* of them is shuffled as a single substring, and runs with a unique anchor are
pruned before their bytes are shuffled. A suffix array is built per bucket, and a suffix whose LPF
covers its whole window is a duplicate of an earlier one.

An anchor with too much text for one bucket is salted across several. Duplicates within each bucket
are resolved immediately. The remaining windows, now distinct within their bucket, go through
another pass with longer anchors. Eventually the anchor is the whole window, and each pass shrinks
a duplicate group by a factor of the bucket size, so any corpus needs only a few passes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_list, expr, sort_array

from epipanel.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
    encode_utf8,
)
from epipanel.llm.corpus import store, select_texts_by_id
from epipanel.llm.suffix_array import (
    longest_next_factors,
    longest_previous_factors,
    build_suffix_array,
)
from epipanel.llm.words import sliding_uint64_view, mix64, window_hashes
from epipanel.operators.skew import allocate_salt_buckets, salted_join

# Long texts are split into overlapping chunks of this many windows.
WINDOWS_PER_CHUNK = 1 << 15

# A suffix array needs about three times the window size in memory per suffix.
BUCKET_BYTES = 1 << 17

_BUCKET_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("data", pa.binary()),
    ]
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 200,
    *,
    keep_first: bool = True,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `min_length`-byte window that also occurs earlier.

    Occurrences are ordered by document id, then offset. Matches may overlap but never cross
    document boundaries. If `keep_first` is false, the first occurrence is removed too.

    Returns `doc_id`, the input size `n_bytes`, the maximal removed `spans` as half-open byte
    ranges, the `kept` bytes, and their decoded `text`, with truncated characters replaced by
    U+FFFD. Hashes are used only for bucketing and the bytes are compared, so the result is exact.

    Null texts are treated as empty, and texts shorter than `min_length` are unchanged. Rows with a
    null id are dropped. Rows sharing an id are first reduced to the one with the maximum text, so
    they do not match each other. Other columns are ignored. Empty input yields empty output.
    """
    if not 1 <= min_length <= bucket_bytes // 4:
        raise ValueError(
            "min_length must be positive, and at most a quarter of bucket_bytes"
        )
    texts = select_texts_by_id(docs).selectExpr("doc_id", "binary(text) AS data")
    spans = store(
        _merge_spans(_find_repeated_spans(texts, min_length, keep_first, bucket_bytes)),
        "repeated-spans",
    )
    kept_segments_expr = """zip_with(
        array_prepend(spans.end, 0), array_append(spans.start, length(data)),
        (since, until) -> string(substring(data, since + 1, until - since)))"""
    return (
        texts.join(spans.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("spans", expr("nvl(spans, array())"))
        .selectExpr(
            "doc_id",
            "bigint(length(data)) AS n_bytes",
            "spans",
            f"binary(array_join({kept_segments_expr}, '')) AS kept",
        )
        .withColumn("text", expr("make_valid_utf8(string(kept))"))
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, keep_first: bool, bucket_bytes: int
) -> DataFrame:
    """Return the `start` and `end` offsets of each run of duplicate windows to remove."""
    chunks = texts.filter(f"length(data) >= {length}").selectExpr(
        "doc_id",
        f"""inline(transform(
            sequence(0, length(data) - {length}, {WINDOWS_PER_CHUNK}),
            at -> (at, substring(data, at + 1, {WINDOWS_PER_CHUNK + length - 1}))
        )) AS (start, data)""",
    )
    classify_spans = partial(
        _judge, length=length, keep_first=keep_first, bucket_bytes=bucket_bytes
    )
    resolved_spans = []
    for anchor_length in chain(
        [max(length // 4, 1), length - length // 12], repeat(length)
    ):
        bucket_results = (
            _find_shared_anchor_runs(chunks, length, anchor_length, bucket_bytes)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(classify_spans, "doc_id long, start int, end int, data binary")
        )
        bucket_results = store(bucket_results, "suffix-verdicts")
        resolved_spans.append(bucket_results.filter("data IS NULL").drop("data"))
        chunks = bucket_results.filter("data IS NOT NULL").drop("end")
        if chunks.isEmpty():
            break
    return reduce(DataFrame.unionByName, resolved_spans)


def _find_shared_anchor_runs(
    chunks: DataFrame, length: int, anchor_length: int, bucket_bytes: int
) -> DataFrame:
    """Return the runs whose anchor occurs more than once, with their `bucket` and bytes."""
    runs = chunks.mapInArrow(
        partial(_split_anchor_runs, length=length, anchor_length=anchor_length),
        "doc_id long, start int, anchor long, skip int, n_bytes int, n_anchors int",
    )
    runs = store(runs, "anchor-runs")
    anchors = runs.groupBy("anchor").agg(
        F.sum("n_anchors").alias("n"),
        ceil(F.sum("n_bytes") / bucket_bytes).alias("n_parts"),
    )
    anchors = store(anchors.filter("n > 1"), "shared-anchors")
    hot_keys = allocate_salt_buckets(anchors, ["anchor"], "n")
    bucket_expr = (
        "xxhash64(anchor, pmod(xxhash64(anchor, doc_id, start + skip), n_parts))"
    )
    run_expr = (
        f"struct({bucket_expr} AS bucket, n_parts > 1 AS is_split, skip, n_bytes)"
    )
    shared_runs = (
        salted_join(
            runs, anchors, ["anchor"], salt_by="doc_id, start, skip", hot=hot_keys
        )
        .groupBy("doc_id", "start")
        .agg(expr(f"collect_list({run_expr}) AS runs"))
    )
    shared_runs = store(shared_runs, "shared-runs")
    return chunks.join(
        shared_runs.hint("shuffle_hash"), ["doc_id", "start"]
    ).selectExpr(
        "doc_id",
        """inline(transform(runs, run -> (
            run.bucket, run.is_split, start + run.skip, substring(data, run.skip + 1, run.n_bytes)
        ))) AS (bucket, is_split, start, data)""",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans, sorting starts and ends independently to find gaps pairwise."""
    bounds = spans.groupBy("doc_id").agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    return bounds.selectExpr(
        "doc_id",
        """zip_with(
            filter(starts, (at, i) -> i = 0 OR at > ends[i - 1]),
            filter(ends, (at, i) -> i = size(ends) - 1 OR at < starts[i + 1]),
            (since, until) -> named_struct('start', since, 'end', until)) AS spans""",
    )


def _split_anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split each chunk's windows into runs sharing an anchor, and count its occurrences per run."""
    for batch in batches:
        for rows in iter_slices(batch["data"], 2 * WINDOWS_PER_CHUNK):
            chunks = encode_utf8(batch["data"][rows])
            offsets = lengths_to_offsets(np.array([len(chunk) for chunk in chunks]))
            hashes = _hash_substrings(
                np.frombuffer(b"".join(chunks), np.uint8), anchor_length
            )
            anchor_positions = _sliding_argmin(hashes, length - anchor_length + 1)

            is_new_anchor = is_run_start(anchor_positions)
            is_new_anchor[offsets[:-1]] = True
            starts = np.flatnonzero(is_new_anchor)
            chunk_idx = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + length <= offsets[chunk_idx + 1]
            starts = starts[in_bounds]
            chunk_idx = chunk_idx[in_bounds]
            anchors = hashes[anchor_positions[starts]]

            first_idx = np.flatnonzero(is_run_start(chunk_idx, anchors))
            n_anchors = np.diff(first_idx, append=len(starts))
            starts = starts[first_idx]
            chunk_idx = chunk_idx[first_idx]
            ends = np.minimum(
                np.append(starts[1:], len(anchor_positions)) + length - 1,
                offsets[chunk_idx + 1],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].to_numpy()[chunk_idx],
                    "start": batch["start"][rows].to_numpy()[chunk_idx],
                    "anchor": anchors[first_idx].view(np.int64),
                    "skip": (starts - offsets[chunk_idx]).astype(np.int32),
                    "n_bytes": (ends - starts).astype(np.int32),
                    "n_anchors": n_anchors.astype(np.int32),
                }
            )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length`-byte substring at every offset."""
    if length < 8:
        return mix64(window_hashes(data.astype(np.uint64), length))
    return mix64(window_hashes(sliding_uint64_view(data).copy(), length, covered=8))


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing the high 32 bits."""
    packed = hashes.astype("<u8")
    packed.view("<u4")[::2] = np.arange(len(hashes), dtype=np.uint32)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        packed = np.minimum(packed[:-step], packed[step:])
        covered = covered + step
    return packed.astype(np.uint32)


def _judge(
    batches: Iterator[pa.RecordBatch], length: int, keep_first: bool, bucket_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans to remove (null `data`) and unresolved spans (with bytes) for the next pass."""
    for runs in _rebatch_by_bucket(batches, 2 * bucket_bytes):
        runs = runs.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        doc_ids = runs["doc_id"].to_numpy()
        starts = runs["start"].to_numpy()
        sizes = pc.binary_length(runs["data"]).to_numpy()

        # Deduplicate identical runs so that only the first occurrence enters the suffix array.
        encoded = runs["data"].dictionary_encode()
        _, first_idx, counts = np.unique(
            encoded.indices, return_index=True, return_counts=True
        )
        duplicate_idx = np.delete(np.arange(len(runs)), first_idx)
        ends = starts[duplicate_idx] + sizes[duplicate_idx]
        columns = [
            doc_ids[duplicate_idx],
            starts[duplicate_idx],
            ends,
            [None] * len(ends),
        ]
        yield pa.record_batch(columns, _BUCKET_RESULT_SCHEMA)

        data, offsets = b"".join(encoded.dictionary.to_pylist()), lengths_to_offsets(
            sizes[first_idx]
        )
        n_windows = sizes[first_idx] - length + 1
        suffixes = concat_ranges(offsets[:-1], n_windows)
        order, lcp = build_suffix_array(np.frombuffer(data, np.uint8), suffixes, length)
        lcp[lcp < length] = 0
        has_earlier_match = should_remove = longest_previous_factors(order, lcp) > 0
        if not keep_first:
            has_later_match = longest_next_factors(order, lcp) > 0
            should_remove = (
                has_earlier_match | has_later_match | np.repeat(counts > 1, n_windows)
            )
        is_split = runs["is_split"].to_numpy(zero_copy_only=False)[first_idx]

        for mask, is_unresolved in (should_remove, False), (
            np.repeat(is_split, n_windows) & ~has_earlier_match,
            True,
        ):
            run_idx, span_starts, span_ends = _merge_consecutive_windows(
                suffixes[mask], offsets, length
            )
            shift = starts[first_idx[run_idx]] - offsets[run_idx]
            span_data = (
                [data[a:b] for a, b in zip(span_starts, span_ends)]
                if is_unresolved
                else [None] * len(run_idx)
            )
            columns = [
                doc_ids[first_idx[run_idx]],
                span_starts + shift,
                span_ends + shift,
                span_data,
            ]
            yield pa.record_batch(columns, _BUCKET_RESULT_SCHEMA)


def _merge_consecutive_windows(
    windows: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge consecutive windows within each run, returning run indices and byte starts and ends."""
    run_idx = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(windows, offsets))
    )
    first_idx = np.flatnonzero(is_run_start(run_idx, windows - np.arange(len(windows))))
    n_windows = np.diff(first_idx, append=len(windows))
    return (
        run_idx[first_idx],
        windows[first_idx],
        windows[first_idx] + n_windows + length - 1,
    )


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch bucket-sorted runs to about `target_bytes` per batch without splitting a bucket."""
    pending = []
    for batch in batches:
        runs = pa.concat_batches([*pending, batch])
        buckets, start = runs["bucket"].to_numpy(), 0
        for rows in iter_slices(runs["data"], target_bytes):
            if (end := np.searchsorted(buckets, buckets[rows.stop - 1])) > start:
                yield runs[start:end]
                start = end
        pending = [runs[start:]]
    yield from pending
