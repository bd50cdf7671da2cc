"""Tests for LSH Forest nearest-neighbor search against a brute-force baseline."""

import numpy as np
import pytest

from epipanel.llm.arrays import concat_ranges
from epipanel.llm.lsh_forest import (
    Forest,
    _ShardIndex,
    measure_recall,
    find_nearest_neighbors,
)
from epipanel.sources.catalog import load
from tests.support import assert_rows_equal, data_dir, rows_of, table

SCHEMA = "vec_id long, embedding array<double>, shard string, rank string"


def test_recall_and_scores_against_brute_force(spark):
    vectors_df = load(spark, data_dir("sf0.1"), "embeddings")
    ids, matrix = map(np.array, zip(*rows_of(vectors_df, "vec_id", "embedding")))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = []
    for query in np.flatnonzero(ids % 10 == 0):
        cosines = unit_vectors @ unit_vectors[query]
        nearest = enumerate(np.argsort(-cosines)[1:6], 1)
        expected += [
            (ids[query], rank, ids[row], cosines[row]) for rank, row in nearest
        ]
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    exact_df = find_nearest_neighbors(
        vectors_df, queries_df, forest=Forest(2, recall=1, shard_vectors=300)
    )
    assert_rows_equal(exact_df, expected)
    assert (
        measure_recall(find_nearest_neighbors(vectors_df, queries_df), exact_df) >= 0.95
    )


def make_clustered_vectors():
    rng = np.random.default_rng(8)
    return np.repeat(rng.normal(size=(300, 32)), 10, axis=0) + rng.normal(
        0, 0.1, (3000, 32)
    )


def search_first_vector_neighbors(vectors, indexed_ids, floor=-1.0):
    """Query a shard of `indexed_ids` with the first vector; return neighbor IDs and candidate count."""
    index = _ShardIndex(indexed_ids, vectors[indexed_ids], Forest())
    candidates = set()
    original_nodes = index._nodes

    def nodes_spy(hashes, depth):
        starts, ends = original_nodes(hashes, depth)
        candidates.update(index._rows[concat_ranges(starts, ends - starts)])
        return starts, ends

    index._nodes = nodes_spy
    neighbors = index.search(np.arange(1), vectors[:1], np.array([floor]), 5)
    return set(neighbors["vec_id"].to_pylist()), len(candidates)


def test_search_stops_early_on_clustered_data():
    neighbor_ids, n_candidates = search_first_vector_neighbors(
        make_clustered_vectors(), np.arange(3000)
    )
    assert neighbor_ids < set(range(1, 10))
    assert n_candidates < 30


def test_similarity_floor_stops_search_early_in_shard_without_neighbors():
    vectors = make_clustered_vectors()
    non_neighbor_ids = np.arange(10, 3000)
    assert search_first_vector_neighbors(vectors, non_neighbor_ids)[1] > 500
    assert search_first_vector_neighbors(vectors, non_neighbor_ids, floor=0.98)[1] < 30


def test_ranking_is_exact_beyond_single_precision():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=64) + rng.normal(0, 1e-5, (500, 64))
    cosines = vectors @ vectors[0] / np.linalg.norm(vectors, axis=1)
    assert search_first_vector_neighbors(vectors, np.arange(500))[0] == set(
        np.argsort(-cosines)[1:6]
    )


def test_clusters_are_found_across_many_shards(spark):
    vectors_df = table(
        spark, SCHEMA, list(enumerate(make_clustered_vectors().tolist()))
    )
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    approx_df = find_nearest_neighbors(
        vectors_df, queries_df, forest=Forest(shard_vectors=200)
    )
    exact_df = find_nearest_neighbors(
        vectors_df, queries_df, forest=Forest(2, recall=1)
    )
    assert measure_recall(approx_df, exact_df) >= 0.95


def test_handles_edge_case_vectors_and_ties(spark):
    rows = [
        (1, [1, 0]),
        (4, [2, 0]),
        (3, [1e300, 0]),
        (3, [0, 1]),
        (2, [-3, 4]),
        (2, [-3, 4]),
    ]
    rows += [
        (5, None),
        (6, [0, 0]),
        (7, [1, None]),
        (8, [1, np.nan]),
        (9, [np.inf, 1]),
        (10, []),
    ]
    rows += [(None, [1, 0]), (11, [1, 0, 0])]
    vectors_df = table(spark, SCHEMA, rows)
    neighbors_df = find_nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert_rows_equal(neighbors_df, [(1, 1, 3, 1.0), (1, 2, 4, 1.0), (1, 3, 2, -0.6)])


def test_ties_among_identical_vectors_are_broken_by_smallest_id(spark):
    vectors_df = table(
        spark, SCHEMA, [(vec_id, [0.3, 0.7, 0.1]) for vec_id in range(2000)]
    )
    neighbors_df = find_nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id = 1"), 3, Forest(shard_vectors=500)
    )
    assert_rows_equal(neighbors_df, [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 1.0)])


@pytest.mark.parametrize("n_vectors", [0, 1])
def test_empty_vectors_or_queries_return_no_neighbors(spark, n_vectors):
    df = table(spark, SCHEMA, [(1, [1.0])])
    assert (
        find_nearest_neighbors(df.limit(n_vectors), df.limit(1 - n_vectors)).collect()
        == []
    )
