"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

A sketch small enough to broadcast saturates after a few gigabytes of text and reports every key as
frequent. This sketch's width is proportional to corpus size, and it is never collected on one node:

1. Documents are hash-partitioned into *blocks*. Each block builds a partial sketch and splits it
   into *shards* (counter ranges). Only nonzero counters are shuffled, at about two bytes each.
2. One task per shard sums the partial sketches and returns the totals for each block's counters.
3. Each block recomputes its keys. A key's estimated count is the minimum of its counters.

A key that occurs in every document costs one counter per block, so hot keys cause no skew. There
is one partial per block and shard, so block and shard sizes grow with the square root of corpus
size. This keeps each partial at 15 or more counters and their number linear in corpus size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from epipanel.llm.arrays import is_run_start, lengths_to_offsets, encode_utf8
from epipanel.llm.words import mix64

_COUNTERS_PER_BLOCK_BYTE = 4


class Keys(NamedTuple):
    """64-bit keys for a batch of texts. The keys of text `i` span `offsets[i]:offsets[i + 1]`."""

    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Sketch:
    """Sketch dimensions. They affect accuracy but never cause underestimates.

    With one key per word, the defaults misreport about 3% of single-occurrence keys as repeated.
    Counts saturate at 2**24. Each task needs about 50 times the block size in memory. Block size
    exceeds `min_block_bytes` from 250 GB of text and reaches 40 MB at 100 TB.
    """

    depth: int = 2
    width_per_byte: float = 0.7
    min_block_bytes: int = 2 << 20

    def map_blocks(
        self,
        texts: DataFrame,
        extract_keys: Callable[[list[bytes]], Keys],
        process_block: Callable[[pa.Table, Keys, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `process_block` with each block, its keys, and their estimated corpus-wide counts.

        Both passes reuse the same shuffle of `texts`.
        """
        n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
        width = ceil(n_bytes * self.width_per_byte)
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        block_bytes = max(self.min_block_bytes, 4 * isqrt(n_bytes))
        shard_size = _COUNTERS_PER_BLOCK_BYTE * block_bytes
        n_blocks = max(ceil(n_bytes / block_bytes), parallelism)
        blocks = texts.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)))

        def build_partials(block: pa.Table) -> pa.Table:
            counter_indices = self._counters(
                extract_keys(encode_utf8(block["text"])), width
            )
            return _split_sketch_by_shard(
                block["block"][0].as_py(), counter_indices, shard_size
            )

        def merge_partials(partials: pa.Table) -> pa.Table:
            return _sum_shard_counters(partials, shard_size)

        def estimate_counts(block: pa.Table, shard_totals: pa.Table) -> pa.Table:
            keys = extract_keys(encode_utf8(block["text"]))
            _, inverse_indices = np.unique(
                self._counters(keys, width), return_inverse=True
            )
            totals, _ = _decode_varints(shard_totals.sort_by("shard")["totals"])
            estimates = (
                totals[inverse_indices]
                .reshape(self.depth, len(keys.values))
                .min(axis=0)
            )
            return process_block(block, keys, estimates)

        shard_totals = (
            blocks.groupBy("block")
            .applyInArrow(
                build_partials, "sender long, shard long, gaps binary, counts binary"
            )
            .groupBy("shard")
            .applyInArrow(merge_partials, "sender long, shard long, totals binary")
        )
        cogrouped = blocks.groupBy("block").cogroup(shard_totals.groupBy("sender"))
        return cogrouped.applyInArrow(estimate_counts, schema)

    def _counters(self, keys: Keys, width: int) -> np.ndarray:
        """Return each key's counter index in every sketch row, flattened in row-major order."""
        rows = (
            mix64(keys.values + row) % width + row * width for row in range(self.depth)
        )
        return np.concatenate(list(rows))


def _split_sketch_by_shard(
    block_id: int, counter_indices: np.ndarray, shard_size: int
) -> pa.Table:
    """Split a block's sketch by shard, storing nonzero counts and their delta-encoded indices."""
    indices, counts = np.unique(counter_indices.view(np.int64), return_counts=True)
    shard_ids = indices // shard_size
    starts = np.flatnonzero(is_run_start(shard_ids))
    deltas = np.diff(indices, prepend=0)
    offsets = np.append(starts, len(indices))
    deltas[starts] = indices[starts] % shard_size
    return pa.table(
        {
            "sender": np.full(len(starts), block_id),
            "shard": shard_ids[starts],
            "gaps": _encode_varints(deltas, offsets),
            "counts": _encode_varints(counts, offsets),
        }
    )


def _sum_shard_counters(partials: pa.Table, shard_size: int) -> pa.Table:
    """Sum one shard's partial sketches and return the totals for each block's counters."""
    deltas, offsets = _decode_varints(partials["gaps"])
    prefix_sums = lengths_to_offsets(deltas)
    indices = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    # float32 counters are exact up to 2**24 and never wrap around to zero beyond that.
    counters = np.zeros(shard_size, np.float32)
    np.add.at(
        counters, indices, _decode_varints(partials["counts"])[0].astype(np.float32)
    )
    totals = _encode_varints(counters[indices].clip(max=2**24), offsets)
    return partials.select(["sender", "shard"]).append_column("totals", totals)


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode integer lists as varints, with seven data bits and one continuation bit per byte."""
    rest = values.astype(np.uint32)
    starts = lengths_to_offsets(
        sum((rest >> bits > 0 for bits in (7, 14, 21, 28)), np.uint8(1))
    )
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(rest):
        has_more = rest > 127
        data[positions] = rest.astype(np.uint8) | has_more.view(np.uint8) << 7
        rest, positions = rest[has_more] >> 7, positions[has_more] + 1
    buffers = [None, pa.py_buffer(starts[offsets].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _decode_varints(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `_encode_varints` back into values and offsets."""
    data = np.frombuffer(b"".join(column.to_numpy()), np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.uint32)
    pending = np.flatnonzero(data[ends - 1] > 127)
    lookback = 1
    while len(pending):
        positions = ends[pending] - lookback
        values[pending] = values[pending] << 7 | data[positions] & 127
        pending = pending[data[positions - 1] > 127]
        lookback = lookback + 1
    return values, np.searchsorted(
        ends, lengths_to_offsets(pc.binary_length(column).to_numpy())
    )
