"""Approximate nearest neighbor search by cosine similarity, using an LSH forest.

Each tree hashes a vector to a bit signature, with one bit per random hyperplane. A tree is stored
as a sorted array of signatures, and a node is the range sharing a prefix (Bawa, Condie and Ganesan,
"LSH Forest", 2005). A query descends every tree to its longest matching prefix, then ascends all
trees in lockstep, one bit at a time. The ascent has no fixed limit. It stops once a vector as close
as the current k-th result would have been found with the target probability (Aumüller et al.,
"PUFFINN", 2019), so the search stops early on clustered data and maintains recall on hard data.

Vectors are hash-partitioned into shards by id, which avoids skew even with many identical vectors.
A task holds one shard's forest in memory, streams queries in batches, and emits k rows per query.

Most shards contain no true neighbor of a query and would otherwise ascend almost to the roots, so
the search runs in two passes. The first scores only each shard's longest prefix matches. The k-th
best score overall is the query's lower bound (`floor`), which prunes every shard's second pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, desc, lit, row_number

from epipanel.llm.arrays import is_run_start, concat_ranges
from epipanel.llm.corpus import deduplicate_by_id, store

HASH_BITS = 48
FLOOR_TREES = 16

# Node size roughly doubles at each level, so it costs little to skip ahead to this many levels
# below the expected stopping level.
CAREFUL_LEVELS = 2

_GROUP_KEY = ["n_dims", "shard", "is_query"]
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Forest:
    """LSH forest configuration. `recall` is the minimum probability of finding each true neighbor.

    A `recall` of 1 ascends to the roots, giving an exact search. Every query is sent to every
    shard, so make shards as large as memory allows: a vector takes 12 bytes per dimension plus
    12 bytes per tree.
    """

    n_trees: int = 96
    recall: float = 0.95
    shard_vectors: int = 32_768
    seed: int = 0


def find_nearest_neighbors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, forest: Forest = Forest()
) -> DataFrame:
    """Return each query's approximate top `k` neighbors: `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the cosine
    similarity of the original vectors in double precision, with ties broken by the smaller id.
    Vectors with the query's own id or a different dimension are excluded. If there are fewer than
    `k` candidates, all are returned.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite
    component. Rows with the same id are deduplicated, keeping the vector that sorts last. If either
    input is empty, the result is empty.
    """
    if (
        k < 1
        or not 0 < forest.recall <= 1
        or not 0 < forest.n_trees < 2 ** (63 - HASH_BITS)
    ):
        raise ValueError(
            "k and n_trees must be positive, and recall above 0 and at most 1"
        )
    vectors = _clean_vectors(vectors)
    queries = _clean_vectors(queries)
    n_shards = max(ceil(vectors.count() / forest.shard_vectors), 1)
    search = partial(_search_shards, vectors, n_shards=n_shards, k=k)
    # Any k vectors give a valid lower bound, so a few trees are enough. Cosine similarity cannot
    # exceed 1, so a floor of 1 stops this pass as soon as it has k candidates.
    small_forest = replace(forest, n_trees=min(forest.n_trees, FLOOR_TREES), recall=0.5)
    first_pass = search(queries.withColumn("floor", lit(1.0)), forest=small_forest)
    min_scores = first_pass.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    queries = queries.join(store(min_scores, "neighbor-floors"), "vec_id", "left")
    return search(queries.fillna(-1.0, ["floor"]), forest=forest)


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of `exact` neighbors in `approximate`, or None if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        approximate.select(*join_keys, "rank"), join_keys, "left"
    )
    return joined.agg(avg(col("rank").isNotNull().cast("double"))).first()[0]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS n_dims"
    )
    df = df.filter(f"{is_finite} AND exists(embedding, x -> x != 0)")
    return deduplicate_by_id(df, "vec_id", "embedding")


def _search_shards(
    vectors: DataFrame, queries: DataFrame, n_shards: int, k: int, forest: Forest
) -> DataFrame:
    """Return each query's top `k` matches across all shards, pruning the search by its `floor`."""
    shard_id = f"pmod(hash(vec_id), {n_shards})"
    all_shard_ids = f"sequence(0, {n_shards - 1})"
    replicated_queries = queries.selectExpr(
        "*", f"explode({all_shard_ids}) AS shard", "1 AS is_query"
    )
    candidates = (
        vectors.selectExpr("*", f"{shard_id} AS shard", "0 AS is_query")
        .unionByName(replicated_queries, allowMissingColumns=True)
        .repartition("n_dims", "shard")
        .sortWithinPartitions(*_GROUP_KEY)
        .mapInArrow(partial(_search_partition, k=k, forest=forest), _MATCH_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_partition(
    batches: Iterator[pa.RecordBatch], k: int, forest: Forest
) -> Iterator[pa.RecordBatch]:
    """Index and search each shard. Rows must be sorted so a shard's vectors precede its queries."""
    index, indexed_shard = None, None
    for (*shard, is_query), blocks in groupby(
        _split_batches_by_group(batches), key=_get_group_key
    ):
        if not is_query:
            ids, vectors = map(
                np.concatenate, zip(*map(_extract_ids_and_vectors, blocks))
            )
            index = _ShardIndex(ids, vectors, forest)
            indexed_shard = shard
        elif shard == indexed_shard:
            for block in blocks:
                yield index.search(
                    *_extract_ids_and_vectors(block), block["floor"].to_numpy(), k
                )


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at group boundaries so that each contains a single group key."""
    for batch in batches:
        starts = np.flatnonzero(
            is_run_start(*(batch[name].to_numpy() for name in _GROUP_KEY))
        )
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _get_group_key(block: pa.RecordBatch) -> list[int]:
    return [block[name][0].as_py() for name in _GROUP_KEY]


def _extract_ids_and_vectors(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    matrix = (
        block["embedding"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(block), -1)
    )
    # Scaling by a power of two preserves cosines exactly and prevents overflow when squaring.
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return block["vec_id"].to_numpy(), scaled


class _ShardIndex:
    """LSH forest for one shard, stored as a single array of signatures prefixed by tree index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, forest: Forest) -> None:
        self._ids = ids
        self._vectors = vectors
        self._forest = forest
        self._norms = np.linalg.norm(vectors, axis=1)
        self._units = (vectors / self._norms[:, None]).astype(np.float32)
        shape = forest.n_trees, vectors.shape[1], HASH_BITS
        self._planes = np.random.default_rng(forest.seed).standard_normal(shape)
        signatures = self._hash(vectors)
        self._rows = np.argsort(signatures, axis=1).astype(np.int32).ravel()
        signatures.sort(axis=1)
        self._strings = signatures.ravel()

    def search(
        self, ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return each query's top `k` in this shard. Matches below `min_scores` may be missed."""
        signatures = self._hash(queries).T
        rows, scores = zip(
            *map(partial(self._nearest, k), ids, queries, min_scores, signatures)
        )
        return pa.record_batch(
            {
                "query_id": np.repeat(ids, [len(top_rows) for top_rows in rows]),
                "vec_id": self._ids[np.concatenate(rows)],
                "score": np.concatenate(scores),
            }
        )

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the vectors' LSH signatures, with one row per tree."""
        signatures = np.empty((len(self._planes), len(vectors)), np.int64)
        packed = np.zeros((len(vectors), 8), np.uint8)
        for tree, planes in enumerate(self._planes):
            packed[:, -HASH_BITS // 8 :] = np.packbits(vectors @ planes > 0, axis=1)
            signatures[tree] = packed.view(">i8").ravel() | tree << HASH_BITS
        return signatures

    def _descend(
        self, signatures: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> int:
        """Return the length of the longest prefix match outside the `[low, high)` ranges.

        The index is sorted, so only signatures adjacent to a range need checking.
        """
        adjacent = self._strings.take([low - 1, high], mode="clip")
        return max(HASH_BITS - int((adjacent ^ signatures).min()).bit_length(), 0)

    def _nodes(self, signatures: np.ndarray, depth: int) -> np.ndarray:
        """Return the start and end of each tree's range that matches the first `depth` bits."""
        shift = HASH_BITS - depth
        prefixes = signatures >> shift
        return np.searchsorted(
            self._strings, [prefixes << shift, prefixes + 1 << shift]
        )

    def _nearest(
        self,
        k: int,
        query_id: int,
        query: np.ndarray,
        min_score: float,
        signatures: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find one query's top `k` by ascending all trees in lockstep and scoring new rows."""
        is_seen = np.zeros(len(self._ids), bool)
        top_rows, depth = np.zeros(0, np.int32), HASH_BITS
        low = high = np.searchsorted(self._strings, signatures)
        while True:
            depth = min(depth, self._descend(signatures, low, high))
            new_low, new_high = self._nodes(signatures, depth)
            rows = self._rows[
                concat_ranges(
                    np.append(new_low, high), np.append(low - new_low, new_high - high)
                )
            ]
            rows = np.sort(rows[~is_seen.take(rows)])
            rows = rows[is_run_start(rows) & (self._ids.take(rows) != query_id)]
            is_seen[rows] = True
            top_rows, scores = self._best_of(np.append(top_rows, rows), query, k)
            if depth == 0:
                return top_rows, scores
            if len(top_rows) == k:
                stop_depth = self._depth_to_meet(max(scores[-1], min_score))
                if depth <= stop_depth:
                    return top_rows, scores
                depth = min(depth, stop_depth + CAREFUL_LEVELS + 1)
            low, high, depth = new_low, new_high, depth - 1

    def _best_of(
        self, rows: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `k` nearest of `rows` and their cosine similarities in double precision.

        A single-precision pass first prunes rows that miss the top `k` by more than rounding error.
        """
        norm = np.linalg.norm(query)
        if len(rows) > k:
            approx_scores = self._units.take(rows, axis=0) @ (query / norm).astype(
                np.float32
            )
            error_bound = (len(query) + 2) * np.finfo(np.float32).eps
            rows = rows[
                approx_scores >= np.partition(approx_scores, -k)[-k] - 2 * error_bound
            ]
        cosines = np.einsum("ij,j->i", self._vectors[rows], query) / (
            self._norms[rows] * norm
        )
        top_k = np.lexsort((self._ids[rows], -cosines))[:k]
        return rows[top_k], cosines[top_k]

    def _depth_to_meet(self, cosine: float) -> int:
        """Return the maximum depth that achieves the target recall at this cosine similarity."""
        collision_prob = 1 - np.arccos(min(max(cosine, -1), 1)) / np.pi
        miss_probs = (
            1 - collision_prob ** np.arange(1, HASH_BITS + 1)
        ) ** self._forest.n_trees
        return int(np.count_nonzero(miss_probs < 1 - self._forest.recall))
