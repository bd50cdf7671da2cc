"""Find each location's nearest-neighbour curves without an all-pairs comparison.

The n curves are partitioned into about sqrt(n) cells. Centroids are fitted on the full dataset and
are the only data collected to the driver. Each query searches its own cell first, which gives an
upper bound on its neighbour distance, then probes other cells whose boundary is close by that bound.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, desc, row_number, sqrt, xxhash64

from epipanel.functions import vectors
from epipanel.models.centres import compute_cluster_stats, nearest_centre_column
from epipanel.models.curves import limit_duplicate_curves
from epipanel.sources.tables import materialize

# Approximate number of query curves, and of candidate curves, compared in one task.
BLOCK_SIZE = 4_096

_FITTING_PASSES = 2
_MATCH_SCHEMA = "location string, neighbor string, similarity double"


def similar_curves(
    curves: DataFrame,
    n_neighbors: int = 5,
    *,
    radius_factor: float = 0.4,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the nearest neighbours of each curve in materialized `weekly_curves`, ranked from 1.

    Scores are exact cosine similarities. A cell is probed if its boundary is within `radius_factor`
    times the distance to the farthest neighbour found in the query's own cell. A factor of 1 is
    exact; much lower values still give high recall, since a neighbour rarely lies directly across
    a boundary.
    """
    if curves.count() < 2:
        return _rank_top_matches(
            curves.sparkSession.createDataFrame([], _MATCH_SCHEMA), n_neighbors
        )
    # Among identical curves, only the first few by location name can rank as neighbours.
    candidates = limit_duplicate_curves(curves, n_neighbors + 1)
    centroids = _fit_cells(candidates, n_neighbors)
    queries, candidates = (
        materialize(
            df.select(
                "location", "curve", nearest_centre_column(centroids).alias("cell")
            ),
            "cells",
        )
        for df in (curves, candidates)
    )
    same_cell_matches = _rank_top_matches(
        _search_cells(queries, candidates, n_neighbors, block_size), n_neighbors
    )
    same_cell_matches = materialize(same_cell_matches, "matches").drop("rank_no")
    radius = sqrt(2 - 2 * F.min("similarity")) * radius_factor
    queries = queries.join(
        same_cell_matches.groupBy("location").agg(radius.alias("radius")), "location"
    )
    probes = materialize(_expand_to_nearby_cells(queries, centroids), "cells")
    cross_cell_matches = _search_cells(probes, candidates, n_neighbors, block_size)
    return _rank_top_matches(same_cell_matches.union(cross_cell_matches), n_neighbors)


def _fit_cells(curves: DataFrame, n_neighbors: int) -> np.ndarray:
    """Fit cell centroids, seeded from a hash-based sample so dense regions get more of them."""
    seeds = curves.orderBy(xxhash64("location"), "location").take(
        math.isqrt(curves.count())
    )
    centroids = np.array([seed.curve for seed in seeds])
    for _ in range(_FITTING_PASSES):
        centroids = compute_cluster_stats(curves, centroids).means
    # Each curve needs enough neighbours in its own cell, so merge undersized cells into nearby ones.
    is_large_enough = compute_cluster_stats(curves, centroids).sizes > n_neighbors
    return centroids[is_large_enough] if is_large_enough.any() else centroids[:1]


def _expand_to_nearby_cells(queries: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Emit each query once for every other `cell` whose boundary is within its `radius`."""

    def expand_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            assigned_cells = batch.cell.to_numpy()
            radii = batch.radius.to_numpy()
            for rows, cells in vectors.find_cells_within_radius(
                np.stack(batch.curve), assigned_cells, radii, centroids
            ):
                yield batch[["location", "curve"]].iloc[rows].assign(cell=cells)

    return queries.mapInPandas(
        expand_batches, "location string, curve array<double>, cell int"
    )


def _search_cells(
    queries: DataFrame, candidates: DataFrame, top_k: int, block_size: int
) -> DataFrame:
    """Find each query's top matches within its cell, excluding self-matches.

    Queries and candidates in a large cell are split into blocks, and the blocks are cross-joined.
    Each query-candidate pair is therefore compared exactly once, in a task of bounded size.
    """
    sides = {"seeker": queries, "candidate": candidates}
    n_blocks = ceil(count("*") / block_size)
    block_counts = [
        df.groupBy("cell").agg(n_blocks.alias(f"n_{side}"))
        for side, df in sides.items()
    ]
    query_blocks, candidate_blocks = (
        sides[side]
        .join(block_counts[0].join(block_counts[1], "cell"), "cell")
        .selectExpr(
            "location",
            "curve",
            "cell",
            f"pmod(hash(location), n_{side}) AS {side}_block",
            f"explode(sequence(0, n_{other_side} - 1)) AS {other_side}_block",
        )
        .groupBy("cell", "seeker_block", "candidate_block")
        for side, other_side in (("seeker", "candidate"), ("candidate", "seeker"))
    )

    def find_top_matches(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if query_pdf.empty or candidate_pdf.empty:
            return pd.DataFrame(columns=["location", "neighbor", "similarity"])
        query_vectors = np.stack(query_pdf.curve)
        candidate_vectors = np.stack(candidate_pdf.curve)
        # Fetch one extra match, since a curve may match itself.
        top_indices = vectors.top_k_similar(
            query_vectors,
            candidate_vectors,
            candidate_pdf.location.to_numpy(),
            top_k + 1,
        )
        matches = pd.DataFrame(
            {
                "location": query_pdf.location.to_numpy().repeat(top_indices.shape[1]),
                "neighbor": candidate_pdf.location.to_numpy()[top_indices.ravel()],
                "similarity": (query_vectors[:, None] * candidate_vectors[top_indices])
                .sum(axis=2)
                .ravel()
                .clip(-1, 1),
            }
        )
        return matches[matches.location != matches.neighbor]

    return query_blocks.cogroup(candidate_blocks).applyInPandas(
        find_top_matches, _MATCH_SCHEMA
    )


def _rank_top_matches(matches: DataFrame, top_k: int) -> DataFrame:
    rank_window = Window.partitionBy("location").orderBy(desc("similarity"), "neighbor")
    rank_no = row_number().over(rank_window).alias("rank_no")
    return matches.select("location", rank_no, *matches.columns[1:]).where(
        f"rank_no <= {top_k}"
    )
