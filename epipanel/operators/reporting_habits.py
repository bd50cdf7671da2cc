"""Source reporting patterns: delays, weekly batches and spikes from data entry errors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    lit,
    weekday,
    when,
)

from epipanel.functions.rolling import date_range_window
from epipanel.layout import DAY_KEY
from epipanel.operators.cleaning import coerce_types
from epipanel.operators.columns import require_columns


def compute_reporting_delays(feed: DataFrame, on_time_days: int = 2) -> DataFrame:
    """Compute reporting delay statistics per location, to gauge how reliable its latest data is.

    The delay is the number of days from a date to the first arrival of a non-null count for it, so
    placeholders and re-sent rows have no effect. `late_pct` is the percentage of dates delayed by
    more than `on_time_days`.
    """
    typed = coerce_types(require_columns(feed, (*DAY_KEY, "new_cases", "received_at")))
    first_arrival = expr("min(if(new_cases IS NULL, NULL, received_at)) AS arrived")
    agg_exprs = [
        "count(*) AS n_days",
        "int(percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)) AS median_delay",
        "int(percentile_disc(0.95) WITHIN GROUP (ORDER BY delay)) AS p95_delay",
        "max(delay) AS max_delay",
        f"count_if(delay > {on_time_days}) / count(*) * 100 AS late_pct",
    ]
    return (
        typed.groupBy(*DAY_KEY)
        .agg(first_arrival)
        .dropna()
        .withColumn("delay", datediff("arrived", "date"))
        .groupBy("location")
        .agg(*map(expr, agg_exprs))
    )


def detect_spike_days(
    panel: DataFrame, factor: float = 5, min_cases: float = 50, window_days: int = 14
) -> DataFrame:
    """Find days whose count exceeds `factor` times the maximum within `window_days` on either side.

    The range check misses these spikes in large populations. Comparing with the maximum avoids
    false positives for sources that report weekly. All spikes with a positive count are returned,
    with two low-confidence flags: `is_small` (fewer than `min_cases` cases) and `is_sparse` (fewer
    than `window_days` neighbouring rows).
    """
    preceding_window = date_range_window(-window_days, -1)
    following_window = date_range_window(1, window_days)
    highest_nearby = greatest(
        F.max("new_cases").over(preceding_window),
        F.max("new_cases").over(following_window),
    )
    n_nearby = count("*").over(preceding_window) + count("*").over(following_window)
    return (
        panel.withColumns({"highest_nearby": highest_nearby, "n_nearby": n_nearby})
        .filter(f"new_cases > greatest(highest_nearby * {factor}, 0) AND n_nearby > 0")
        .selectExpr(
            *DAY_KEY,
            "new_cases",
            "highest_nearby",
            f"new_cases < {min_cases} AS is_small",
            f"n_nearby < {window_days} AS is_sparse",
        )
    )


def spread_weekly_reports(
    panel: DataFrame, min_batch_reports: int = 4, min_batch_fraction: float = 0.75
) -> DataFrame:
    """Add `spread_cases`, which distributes weekly reported counts over the days they cover.

    A *batch report* is a positive count with only zeros in the preceding six days. A location
    reports weekly if its batch reports on one weekday number at least `min_batch_reports` and make
    up at least `min_batch_fraction` of its positive-count days. Each of those reports is split
    evenly across its own row and the preceding zero rows, so totals are preserved.
    """
    preceding_window = date_range_window(-6, -1)
    is_batch_report = (col("new_cases") > 0) & (
        F.max(F.abs("new_cases")).over(preceding_window) == 0
    )
    n_positive = count_if(col("new_cases") > 0).over(Window.partitionBy("location"))
    n_batch_reports = count("share").over(
        Window.partitionBy("location", weekday("date"))
    )
    is_weekly = n_batch_reports >= greatest(
        lit(min_batch_reports), n_positive * min_batch_fraction
    )
    daily_share = F.max("share").over(date_range_window(0, 6))
    return (
        panel.withColumn("n_sharing", count("*").over(preceding_window) + 1)
        .withColumn("share", when(is_batch_report, col("new_cases") / col("n_sharing")))
        .withColumn("share", when(is_weekly, col("share")))
        .select(
            *DAY_KEY,
            "new_cases",
            coalesce(daily_share, "new_cases").alias("spread_cases"),
        )
    )
