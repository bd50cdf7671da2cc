"""Pairwise comparison of incidence time series for locations that share a watchlist.

Each location's series is collected into one row before it is joined to its pairs. Dates are then
aligned within a task, which avoids a join that would shuffle a row for every pair, day and lag.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    sort_array,
    struct,
    unix_date,
)

from epipanel.functions import correlation
from epipanel.functions.numeric import round_half_even, snap_to_zero
from epipanel.functions.parsing import with_pushdown_barrier
from epipanel.operators.skew import find_hot_keys, allocate_salt_buckets, salted_join
from epipanel.operators.watchlists import per_list
from epipanel.session import register_module_by_value, get_shuffle_partitions
from epipanel.sources.tables import materialize

PAIR_KEY = ("location_a", "location_b")
MIN_COMMON_DAYS = 28

# Small enough for the pairs-by-days matrices to fit in the CPU cache.
_PAIR_BATCH_SIZE = 64

register_module_by_value(correlation)


def build_watchlist_pairs(
    metrics: DataFrame, watchlists: DataFrame, value: str = "incidence_7d"
) -> DataFrame:
    """Return distinct location pairs that share a watchlist, with series rounded as in reports.

    `location_a` sorts before `location_b`. Entries without a series are excluded. Joins are salted
    to handle skew from large watchlists and from locations that appear in many pairs.
    """
    series = materialize(_collect_series(metrics, value), "series")
    pairs = materialize(
        _pair_locations_within_lists(per_list(series.select("location"), watchlists)),
        "pairs",
    )
    hot_keys = find_hot_keys(
        pairs.select(explode(array(*PAIR_KEY)).alias("location")), ["location"]
    )
    # Pairs are small but expensive to process, so don't let byte size set the partition count.
    pairs = pairs.repartition(get_shuffle_partitions(pairs.sparkSession), *PAIR_KEY)
    for side, other_side in ("ab", "ba"):
        join_key = f"location_{side}"
        pairs = salted_join(
            pairs,
            series.toDF(join_key, f"days_{side}", f"values_{side}"),
            [join_key],
            salt_by=f"location_{other_side}",
            hot=hot_keys.withColumnRenamed("location", join_key),
        )
    return pairs.select(*PAIR_KEY, "days_a", "values_a", "days_b", "values_b")


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Compute means, days each side is higher and Pearson correlation over a pair's common days.

    Expects the output of `build_watchlist_pairs`. Pairs with no common days are dropped, and the
    correlation is null if either series is constant.
    """
    series_maps = "map_from_arrays(days_a, values_a), map_from_arrays(days_b, values_b)"
    aligned_values = f"map_values(map_zip_with({series_maps}, (day, a, b) -> named_struct('a', a, 'b', b)))"
    common_values = (
        f"filter({aligned_values}, day -> day.a IS NOT NULL AND day.b IS NOT NULL)"
    )
    # Min-max scale so squares cannot overflow. A constant series has zero range and becomes null.
    bounds = ", ".join(f"array_min(common.{s}), array_max(common.{s})" for s in "ab")
    scaled_values = ", ".join(
        f"try_divide({s} - low_{s}, high_{s} - low_{s})" for s in "ab"
    )
    agg_exprs = [
        "count(*) AS n_days",
        "avg(a) AS mean_a",
        "avg(b) AS mean_b",
        "count_if(a > b) AS days_a_higher",
        "count_if(b > a) AS days_b_higher",
        f"corr({scaled_values}) AS correlation",
    ]
    snapped_cols = {
        name: snap_to_zero(col(name)) for name in ("mean_a", "mean_b", "correlation")
    }
    return (
        pairs.select(
            *PAIR_KEY, with_pushdown_barrier(expr(common_values)).alias("common")
        )
        .selectExpr("*", f"stack(1, {bounds}) AS (low_a, high_a, low_b, high_b)")
        .selectExpr("*", "inline(common)")
        .groupBy(*PAIR_KEY)
        .agg(*map(expr, agg_exprs))
        .withColumns(snapped_cols)
        .withColumn("correlation", expr("correlation / greatest(abs(correlation), 1)"))
    )


def lead_lag(
    pairs: DataFrame, max_lag: int = 14, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Find the lag in days that maximises each pair's correlation; positive if `location_a` leads.

    Expects the output of `build_watchlist_pairs`. A valid lag needs at least `min_days` overlapping
    days over which neither series is constant. Ties go to the smallest absolute lag, then to the
    negative one. Pairs with no valid lag are dropped.
    """
    if max_lag < 0 or min_days < 1:
        raise ValueError("max_lag must be at least 0, and min_days at least 1")

    def compute_lags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAIR_BATCH_SIZE):
                chunk = batch[start : start + _PAIR_BATCH_SIZE]
                best_lags = correlation.find_best_lags(chunk, max_lag, min_days)
                result_batch = pa.record_batch(
                    {name: chunk[name] for name in PAIR_KEY} | best_lags
                )
                yield result_batch.filter(~np.isnan(best_lags["correlation"]))

    output_schema = "location_a string, location_b string, lag_days int, correlation double, n_days bigint"
    return pairs.mapInArrow(compute_lags, output_schema)


def _collect_series(metrics: DataFrame, value: str) -> DataFrame:
    point = struct(
        unix_date("date").alias("day"), round_half_even(col(value)).alias("value")
    )
    by_location = metrics.filter(isnotnull(value)).groupBy("location")
    series = by_location.agg(sort_array(collect_list(point)).alias("points"))
    return series.select("location", "points.day", "points.value")


def _pair_locations_within_lists(entries: DataFrame) -> DataFrame:
    left, right = (entries.withColumnRenamed("location", name) for name in PAIR_KEY)
    pair_counts = entries.groupBy("list_id").agg(expr("count(*) * count(*) AS n_pairs"))
    hot_keys = allocate_salt_buckets(pair_counts, ["list_id"], "n_pairs")
    pairs = salted_join(left, right, ["list_id"], salt_by="location_a", hot=hot_keys)
    return pairs.filter("location_a < location_b").select(*PAIR_KEY).distinct()
