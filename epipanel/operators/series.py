"""Per-location time series operators. Each function shuffles its input by location once."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    dayofmonth,
    exp,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    ln,
    regr_slope,
    trunc,
    when,
)

from epipanel.functions.numeric import (
    RELATIVE_TOLERANCE,
    guarded_ratio,
    per_capita,
    snap_to_zero,
)
from epipanel.functions.rolling import date_asc_window, date_desc_window
from epipanel.layout import DAY_KEY

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def find_reporting_gaps(panel: DataFrame) -> DataFrame:
    """Find the missing date ranges between consecutive panel rows of each location."""
    with_previous_date = panel.withColumn(
        "previous", lag("date").over(date_asc_window())
    )
    return with_previous_date.filter("datediff(date, previous) > 1").selectExpr(
        "location",
        "date_add(previous, 1) AS gap_start",
        "date_sub(date, 1) AS gap_end",
        "datediff(date, previous) - 1 AS missing_days",
    )


def weekly_totals(panel: DataFrame) -> DataFrame:
    """Aggregate cases by week, with per-capita rate, running total and week-over-week growth.

    Weeks start on Monday. The rate uses the population from the week's latest row.
    """
    by_location = panel.select(*DAY_KEY, "new_cases", "population").repartition(
        "location"
    )
    sum_tolerance = F.sum(F.abs("new_cases") * RELATIVE_TOLERANCE)
    weeks = by_location.groupBy(
        "location", trunc("date", "week").alias("week_start")
    ).agg(
        expr("int(count(*)) AS days_reported"),
        snap_to_zero(F.sum("new_cases"), sum_tolerance).alias("cases"),
        expr("max_by(population, date) AS population"),
    )
    week_window = Window.partitionBy("location").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(week_window)) == 7
    )
    previous_week_cases = when(is_consecutive_week, lag("cases").over(week_window))
    return weeks.withColumns(
        {
            "cases_per_100k": per_capita(col("cases"), col("population")),
            "cumulative_cases": F.sum("cases").over(
                week_window.rowsBetween(*_CUMULATIVE_FRAME)
            ),
            "growth": guarded_ratio(col("cases"), previous_week_cases),
        }
    ).drop("population")


def find_growth_episodes(growth: DataFrame, min_rows: int = 7) -> DataFrame:
    """Find maximal runs of at least `min_rows` consecutive rows with a growth factor above 1.

    Uses gaps and islands: the running count of non-growing rows identifies each run.
    """
    date_window = date_asc_window()
    is_growing = expr("coalesce(growth_7d > 1, false)")
    with_run_ids = growth.withColumns(
        {
            "run": count_if(~is_growing).over(
                date_window.rowsBetween(*_CUMULATIVE_FRAME)
            ),
            "is_last": lead("date").over(date_window).isNull(),
        }
    )
    agg_exprs = [
        "min(date) AS start_date",
        "max(date) AS end_date",
        "count(*) AS n_rows",
        "max(cases_7d) AS peak_cases_7d",
        "min(struct(-cases_7d, date)).date AS peak_date",
        "bool_or(is_last) AS ongoing",
    ]
    runs = (
        with_run_ids.filter(is_growing)
        .groupBy("location", "run")
        .agg(*map(expr, agg_exprs))
    )
    return runs.filter(col("n_rows") >= min_rows).drop("run")


def fit_monthly_growth_rates(growth: DataFrame, min_points: int = 7) -> DataFrame:
    """Fit an exponential trend to the positive 7-day sums of each location and month."""
    slope = regr_slope(ln("cases_7d"), dayofmonth("date"))
    return (
        growth.filter("cases_7d > 0")
        .groupBy("location", trunc("date", "month").alias("month_start"))
        .agg(expr("int(count(*)) AS n_points"), snap_to_zero(slope).alias("daily_rate"))
        .filter(col("n_points") >= min_points)
        .withColumn("weekly_factor", exp(col("daily_rate") * 7))
        .withColumn("doubling_days", guarded_ratio(lit(math.log(2)), col("daily_rate")))
    )


def compute_vaccination_coverage(complete_days: DataFrame) -> DataFrame:
    """Compute the daily percentage of people vaccinated, forward-filling the last reported count.

    Expects the output of `get_complete_days`, where missing counts are still null rather than 0.
    """
    cumulative_window = date_asc_window().rowsBetween(*_CUMULATIVE_FRAME)
    vaccinated = col("people_vaccinated")
    forward_filled = complete_days.withColumns(
        {
            "people_vaccinated": last(vaccinated, ignorenulls=True).over(
                cumulative_window
            ),
            "reported_on": F.max(when(vaccinated.isNotNull(), col("date"))).over(
                cumulative_window
            ),
        }
    )
    coverage = guarded_ratio(vaccinated, col("population")) * 100
    return forward_filled.select(
        *DAY_KEY, vaccinated, "reported_on", coverage.alias("coverage_pct")
    )


def absorb_negative_counts(panel: DataFrame) -> DataFrame:
    """Add `adjusted_cases`, deducting negative counts from preceding days, most recent first.

    Counts are floored at 0, and any deficit that earlier days cannot cover is dropped. A day's
    deduction is the largest cumulative deficit of any range starting right after it. In reverse
    date order, that is the drawdown of the sum of later counts from its running maximum, so no
    loop is needed.
    """
    reverse_cumulative_window = date_desc_window().rowsBetween(*_CUMULATIVE_FRAME)
    later_days_window = date_desc_window().rowsBetween(Window.unboundedPreceding, -1)
    # A day's deduction never exceeds the total of later corrections. Capping counts at that total
    # prevents an outlier from causing floating-point precision loss in the running sums.
    total_corrections = F.sum(expr("greatest(-new_cases, 0)")).over(
        reverse_cumulative_window
    )
    deficit = F.max("later").over(reverse_cumulative_window) - col("later")
    return (
        panel.withColumn("offered", least("new_cases", total_corrections))
        .withColumn(
            "later", coalesce(F.sum("offered").over(later_days_window), lit(0.0))
        )
        .withColumn("adjusted_cases", greatest(col("new_cases") - deficit, lit(0.0)))
        .select(*DAY_KEY, "new_cases", "adjusted_cases")
    )
