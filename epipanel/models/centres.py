"""A single k-means iteration over all curves. Only per-centre aggregates are collected."""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pandas_udf

from epipanel.functions import vectors
from epipanel.session import register_module_by_value

# Fixed-point unit. Summing integer multiples of it makes results independent of summation order.
_UNIT = 2.0**-36

register_module_by_value(vectors)


class ClusterStats(NamedTuple):
    """Size and mean curve of each cluster. An empty cluster keeps its centre as its mean."""

    sizes: np.ndarray
    means: np.ndarray
    n_moved: int


def nearest_centre_column(centres: np.ndarray) -> Column:
    """Return a column with the index of the centre nearest to `curve`."""

    @pandas_udf("int")
    def nearest_centre(curves: pd.Series) -> pd.Series:
        return pd.Series(vectors.nearest_centre(np.stack(curves), centres))

    return nearest_centre("curve")


def compute_cluster_stats(
    curves: DataFrame, centres: np.ndarray, earlier: np.ndarray | None = None
) -> ClusterStats:
    """Aggregate curves by nearest centre, counting reassignments from the `earlier` centres."""
    has_moved = (
        lit(False)
        if earlier is None
        else col("centre") != nearest_centre_column(earlier)
    )
    # Sum the high and low bits separately to avoid overflow.
    totals = (
        curves.withColumn("centre", nearest_centre_column(centres))
        .withColumn("has_moved", has_moved)
        .selectExpr("centre", "has_moved", "posexplode(curve) AS (week, value)")
        .withColumn("units", expr(f"bigint(rint(value / {_UNIT!r}D))"))
        .groupBy("centre", "week")
        .agg(
            expr(
                f"(sum(units >> 18) * {2**18}D + sum(units & {2**18 - 1})) / count(*) AS mean"
            ),
            expr("count(*) AS n"),
            expr("count_if(has_moved AND week = 0) AS n_moved"),
        )
        .toArrow()
    )
    sizes = np.zeros(len(centres), np.int64)
    means = centres.copy()
    sizes[totals["centre"]] = totals["n"]
    means[totals["centre"], totals["week"]] = totals["mean"].to_numpy() * _UNIT
    return ClusterStats(sizes, means, int(totals["n_moved"].to_numpy().sum()))
