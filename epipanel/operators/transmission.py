"""Transmission and fatality estimates. Both use calendar-day windows rather than row windows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt, when

from epipanel.functions.numeric import guarded_ratio, snap_to_zero
from epipanel.functions.rolling import date_range_window, rolling_mean
from epipanel.layout import DAY_KEY
from epipanel.operators.cleaning import coerce_types, first_reports
from epipanel.operators.columns import require_columns

# Weakly informative gamma prior on the reproduction number (mean 5, standard deviation 5).
PRIOR_SHAPE, PRIOR_RATE = 1.0, 0.2


def compute_serial_interval(
    mean: float = 4.8, sd: float = 2.3, max_days: int = 14
) -> tuple[float, ...]:
    """Return the serial interval as a discretised gamma distribution over days 1 to `max_days`."""
    shape, rate = (mean / sd) ** 2, mean / sd**2
    density = [
        days ** (shape - 1) * math.exp(-rate * days) for days in range(1, max_days + 1)
    ]
    return tuple(value / sum(density) for value in density)


DEFAULT_SERIAL_INTERVAL = compute_serial_interval()


def estimate_reproduction_number(
    panel: DataFrame,
    serial_interval: Sequence[float] = DEFAULT_SERIAL_INTERVAL,
    *,
    min_cases: float = 12,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Estimate the effective reproduction number over a trailing 7-day window.

    Follows Cori et al. ("A New Framework and Software to Estimate Time-Varying Reproduction
    Numbers During Epidemics", 2013): the window's cases divided by the infection pressure, the
    sum of earlier cases weighted by `serial_interval`. Negative counts are clamped to 0.

    A day is included if its non-missing lags carry at least `min_coverage` of the weight; their
    weights are renormalised to compensate for gaps. Returns one row per panel day, with `cases`
    summed over the window's included days. The estimate is null if the window has no infection
    pressure or fewer than `min_cases` cases.
    """
    weights = dict(enumerate(serial_interval, start=1))
    lagged_cases = {
        f"ago_{lag}": F.max("cases").over(date_range_window(-lag, -lag))
        for lag in weights
    }
    coverage = " + ".join(
        f"nvl2(ago_{lag}, {weight!r}D, 0)" for lag, weight in weights.items()
    )
    weighted_sum = " + ".join(
        f"nvl(ago_{lag} * {weight!r}D, 0)" for lag, weight in weights.items()
    )
    week_window = date_range_window(-6, 0)
    shape = col("cases") + PRIOR_SHAPE
    rate = col("pressure") + PRIOR_RATE
    has_enough_data = expr(f"cases >= {min_cases} AND pressure > 0")
    if_covered = f"if({coverage} >= {min_coverage}, {{}}, NULL)".format
    pressure = if_covered(f"try_divide({weighted_sum}, {coverage})")
    return (
        panel.selectExpr(*DAY_KEY, "greatest(new_cases, 0) AS cases")
        .withColumns(lagged_cases)
        .selectExpr(
            *DAY_KEY, f"{if_covered('cases')} AS cases", f"{pressure} AS pressure"
        )
        .withColumns(
            {name: F.sum(name).over(week_window) for name in ("cases", "pressure")}
        )
        .withColumn("r_mean", when(has_enough_data, shape / rate))
        .withColumn("r_sd", when(has_enough_data, sqrt(shape) / rate))
        .drop("pressure")
    )


def compute_case_fatality(
    feed: DataFrame, window_days: int = 28, lag_days: int = 14
) -> DataFrame:
    """Compute the rolling case fatality ratio: deaths as a percentage of cases `lag_days` earlier.

    Both are averaged over reported days, using each day's first report, so gaps do not bias the
    ratio. Returns one row per reported day and does not require a population. A mean is null
    unless at least half of its window was reported. The percentage is null if either mean is null
    or there are no cases.
    """
    value_columns = ("new_cases", "new_deaths")
    typed = coerce_types(
        require_columns(feed, ("src_order", *DAY_KEY, *value_columns)), value_columns
    )
    current_window = date_range_window(1 - window_days, 0)
    lagged_window = date_range_window(1 - window_days - lag_days, -lag_days)
    means = {
        "daily_deaths": rolling_mean(
            "new_deaths", current_window, min_values=window_days // 2
        ),
        "daily_cases_before": rolling_mean(
            "new_cases", lagged_window, min_values=window_days // 2
        ),
    }
    fatality_ratio = guarded_ratio(
        col("daily_deaths"), snap_to_zero(col("daily_cases_before"))
    )
    return (
        first_reports(typed, value_columns)
        .withColumns(means)
        .select(*DAY_KEY, *means, (fatality_ratio * 100).alias("fatality_pct"))
    )
