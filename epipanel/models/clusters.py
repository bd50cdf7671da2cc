"""Cluster locations by epidemic curve using k-means.

Spark's built-in k-means has partition-dependent initialization and can produce empty clusters.
This implementation samples initial centres from all curves, with randomness derived only from
location names, and guarantees that every cluster is non-empty.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, sqrt

from epipanel.functions.vectors import COPY_DECIMALS
from epipanel.models.centres import (
    ClusterStats,
    compute_cluster_stats,
    nearest_centre_column,
)

_MEANS_SCHEMA = "cluster_no int, n_locations bigint, mean_curve array<double>"


class Clustering(NamedTuple):
    """Each location's `cluster_no` and `distance` to the cluster mean, plus the mean curves."""

    members: DataFrame
    means: DataFrame


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


def cluster_curves(
    curves: DataFrame,
    n_clusters: int = 8,
    *,
    max_reassigned_fraction: float = 0.02,
    max_passes: int = 100,
) -> Clustering:
    """Cluster materialized `weekly_curves`. With few distinct curves, each gets its own cluster.

    Iterates until at most `max_reassigned_fraction` of the curves are closer to another cluster's
    mean than to their own. Raises `ConvergenceError` if that takes over `max_passes` iterations.
    """
    spark = curves.sparkSession
    centres = _seed_centres(curves, [], n_clusters)
    if not len(centres):
        empty_members = curves.selectExpr(
            "*", "int(NULL) AS cluster_no", "double(NULL) AS distance"
        )
        return Clustering(
            empty_members.drop("curve"), spark.createDataFrame([], _MEANS_SCHEMA)
        )

    stats = compute_cluster_stats(curves, centres)
    for _ in range(max_passes):
        if not stats.sizes.all():
            centres = _seed_centres(
                curves, list(centres[stats.sizes > 0]), len(centres)
            )
            stats = compute_cluster_stats(curves, centres)
            continue
        next_stats = compute_cluster_stats(curves, stats.means, earlier=centres)
        if next_stats.n_moved <= max_reassigned_fraction * stats.sizes.sum():
            return _build_clustering(curves, centres, stats)
        centres, stats = stats.means, next_stats
    raise ConvergenceError(
        f"Over {max_reassigned_fraction:.0%} of the curves still move after {max_passes} passes"
    )


def _seed_centres(
    curves: DataFrame, centres: list[np.ndarray], n_clusters: int
) -> np.ndarray:
    """Sample additional centres until there are `n_clusters` or every curve duplicates a centre.

    As in k-means++, curves are weighted by squared distance to the nearest centre. Each gets an
    exponentially distributed sampling key with its weight as the rate, and the minimum is selected.
    """
    while len(centres) < n_clusters:
        literals = (
            f"array({', '.join(f'{x!r}D' for x in centre.tolist())})"
            for centre in centres
        )
        min_squared_distance = (
            f"array_min(array({', '.join(['4D', *map(_squared_distance, literals)])}))"
        )
        exponential_draw = f"-ln((shiftrightunsigned(xxhash64({len(centres)}, location), 11) + 1) / pow(2, 53))"
        candidates = curves.withColumn("gap", expr(min_squared_distance)).filter(
            f"gap > 1e-{2 * COPY_DECIMALS}"
        )
        sampled_row = candidates.orderBy(
            expr(f"{exponential_draw} / gap"), "location"
        ).first()
        if sampled_row is None:
            break
        centres = [*centres, np.array(sampled_row.curve)]
    return np.array(centres)


def _squared_distance(centre: str) -> str:
    return f"aggregate(zip_with(curve, {centre}, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d)"


def _build_clustering(
    curves: DataFrame, centres: np.ndarray, stats: ClusterStats
) -> Clustering:
    rows = zip(range(len(centres)), stats.sizes.tolist(), stats.means.tolist())
    means = curves.sparkSession.createDataFrame(rows, _MEANS_SCHEMA)
    members = (
        curves.withColumn("cluster_no", nearest_centre_column(centres))
        .join(broadcast(means), "cluster_no")
        .withColumn("distance", sqrt(expr(_squared_distance("mean_curve"))))
    )
    return Clustering(
        members.select("location", "n_weeks", "cluster_no", "distance"), means
    )
