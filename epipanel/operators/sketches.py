"""Approximate aggregates for very large feeds. Only fixed-size sketches are shuffled, not values.

With a million tasks, even one sketch per task is a lot of data. Feed-wide sketches are therefore
merged in two stages: first within groups of tasks, then globally.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from epipanel.functions.parsing import parse_name, quoted

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_DISTINCT_PRECISION = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# Top-k counters per reportable location. More counters give more accurate counts.
_COUNTERS_PER_NAME = 40

_TASK_GROUPS = 512


def estimate_distinct_counts(feed: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each string column."""
    string_cols = [name for name, dtype in feed.dtypes if dtype == "string"]

    def build_sketch(name: str) -> Column:
        column = col(quoted(name))
        # Hash first: the sketch skips empty strings, but they count as values here.
        sketch = hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _DISTINCT_PRECISION
        )
        return struct(count(column).alias("n_values"), sketch.alias("sketch")).alias(
            name
        )

    def merge_sketches(name: str) -> Column:
        partial = col(quoted(name))
        return struct(
            lit(name).alias("column_name"),
            coalesce(F.sum(partial.n_values), lit(0)).alias("n_values"),
            hll_sketch_estimate(hll_union_agg(partial.sketch)).alias("approx_distinct"),
        )

    partial_sketches = _group_by_task_group(feed).agg(*map(build_sketch, string_cols))
    return partial_sketches.agg(
        array(*map(merge_sketches, string_cols)).alias("totals")
    ).select(inline("totals"))


def estimate_daily_quantiles(
    metrics: DataFrame,
    value: str = "incidence_7d",
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """For each date, count the locations with a non-null `value` and estimate its percentiles."""
    probabilities = [percentile / 100 for percentile in percentiles]
    by_date = metrics.filter(col(value).isNotNull()).groupBy("date")
    daily_quantiles = by_date.agg(
        count("*").alias("n_locations"),
        percentile_approx(value, probabilities, _QUANTILE_ACCURACY).alias("quantiles"),
    )
    percentile_exprs = [
        f"quantiles[{index}] AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    ]
    return daily_quantiles.selectExpr("date", "n_locations", *percentile_exprs)


def find_heavy_hitters(feed: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    """Find locations with at least `min_fraction` of the rows, and estimate their row counts.

    Rows without a location are ignored. No qualifying location is missed, and none below half of
    `min_fraction` is returned: the cutoff is midway between the two, and the sketch's error is
    under a tenth of `min_fraction`.
    """
    top_k = math.ceil(2 / min_fraction)
    n_counters = top_k * _COUNTERS_PER_NAME
    sketch = expr(f"approx_top_k_accumulate(location, {n_counters}) AS sketch")
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {top_k})"
    )
    return (
        _group_by_task_group(
            feed.select(parse_name("location").alias("location")).dropna()
        )
        .agg(sketch, count("*").alias("n_rows"))
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(lit("all"))
        .agg(expr(f"{top_k_expr} AS frequent"), F.sum("n_rows").alias("total_rows"))
        .selectExpr("inline(frequent) AS (location, approx_rows)", "total_rows")
        .filter(col("approx_rows") >= col("total_rows") * (0.75 * min_fraction))
    )


def _group_by_task_group(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % _TASK_GROUPS).groupBy(
        "_group"
    )
