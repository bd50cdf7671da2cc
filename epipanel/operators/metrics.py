"""The two headline metrics: 7-day incidence and week-over-week growth."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, lit, row_number

from epipanel.functions.numeric import (
    PER_CAPITA_SCALE,
    RELATIVE_TOLERANCE,
    TOLERANCE,
    finite_or_null,
    guarded_ratio,
    per_capita,
    ratio,
    snap_to_zero,
)
from epipanel.functions.rolling import (
    date_range_window,
    date_asc_window,
    date_desc_window,
    rolling_mean,
    rolling_sum,
)
from epipanel.layout import DAY_KEY, GROWTH_VALUES, INCIDENCE_VALUES


@dataclass(frozen=True)
class MetricRules:
    """Configuration for the metric calculations.

    Attributes:
        measure: the panel column that holds the daily count.
        span: the rolling window size in rows. With gaps in a series, it covers more calendar days.
        per: the population size that incidence is scaled to.
        min_values: the minimum number of values in a window for a non-null result.
        positive_base: whether growth requires a positive previous sum, or just a non-zero one.
        zero_within: the absolute tolerance for snapping a sum to zero. A relative tolerance always
            applies to counts that cancel out, which keeps growth independent of the unit.
    """

    measure: str = "new_cases"
    span: int = 7
    per: float = PER_CAPITA_SCALE
    min_values: int = 1
    positive_base: bool = True
    zero_within: float = 0.0

    def __post_init__(self) -> None:
        if not 1 <= self.min_values <= self.span:
            raise ValueError(
                f"min_values must lie between 1 and the span of {self.span}"
            )

    @property
    def history(self) -> int:
        """The number of preceding rows needed to compute one row's metrics."""
        return 2 * self.span - 1


DEFAULT_RULES = MetricRules()
SNAP_TO_ZERO_RULES = MetricRules(zero_within=TOLERANCE)
FULL_WINDOW_RULES = MetricRules(
    min_values=7, positive_base=False, zero_within=TOLERANCE
)


def add_metrics(
    panel: DataFrame, rules: MetricRules = DEFAULT_RULES, *, by: Sequence[str] = ()
) -> DataFrame:
    """Add incidence and growth columns to a panel, using one shuffle and one sort.

    `incidence_daily` is the daily per-capita rate, and `incidence_7d` is its rolling mean.
    `cases_7d` is the rolling sum of counts, `cases_7d_prev` is that sum lagged by `rules.span`
    rows, and `growth_7d` is their ratio. Values are not rounded.
    """
    date_window = date_asc_window(by)
    rolling_window = date_window.rowsBetween(1 - rules.span, 0)
    divide = guarded_ratio if rules.positive_base else ratio
    daily_rate = per_capita(col(rules.measure), col("population"), rules.per)
    sum_tolerance = F.sum(F.abs("_count") * RELATIVE_TOLERANCE).over(rolling_window)
    rolling_cols = {
        "incidence_7d": rolling_mean(
            "incidence_daily", rolling_window, rules.min_values
        ),
        "cases_7d": rolling_sum("_count", rolling_window, rules.min_values),
        "_residue": greatest(sum_tolerance, lit(rules.zero_within)),
    }
    snapped_cols = {
        "incidence_7d": snap_to_zero(col("incidence_7d")),
        "cases_7d": snap_to_zero(col("cases_7d"), col("_residue")),
    }
    return (
        panel.withColumns(
            {
                "incidence_daily": daily_rate,
                "_count": finite_or_null(col(rules.measure)),
            }
        )
        .withColumns(rolling_cols)
        .withColumns(snapped_cols)
        .drop("_count", "_residue")
        .withColumn("cases_7d_prev", lag("cases_7d", rules.span).over(date_window))
        .withColumn("growth_7d", divide(col("cases_7d"), col("cases_7d_prev")))
    )


def incidence(panel: DataFrame, rules: MetricRules = DEFAULT_RULES) -> DataFrame:
    """Compute the incidence table for a panel."""
    return add_metrics(panel, rules).select(*DAY_KEY, *INCIDENCE_VALUES)


def growth(panel: DataFrame, rules: MetricRules = DEFAULT_RULES) -> DataFrame:
    """Compute the growth table for a panel."""
    return add_metrics(panel, rules).select(*DAY_KEY, *GROWTH_VALUES)


def calendar_metrics(panel: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute both metrics over calendar-day windows, so gaps leave fewer rows in each sum.

    `days_reported` is the number of days in the window that have a row.
    """
    current_window = date_range_window(1 - window_days, 0)
    previous_window = date_range_window(1 - 2 * window_days, -window_days)
    rolling_cols = {
        "incidence_7d": rolling_mean("incidence_daily", current_window),
        "cases_7d": rolling_sum("new_cases", current_window),
        "cases_7d_prev": rolling_sum("new_cases", previous_window),
    }
    return (
        panel.withColumn(
            "incidence_daily", per_capita(col("new_cases"), col("population"))
        )
        .withColumns(
            {
                "days_reported": count("*").over(current_window).cast("int"),
                **rolling_cols,
            }
        )
        .withColumns({name: snap_to_zero(col(name)) for name in rolling_cols})
        .withColumn("growth_7d", guarded_ratio(col("cases_7d"), col("cases_7d_prev")))
        .select(*DAY_KEY, "days_reported", "incidence_7d", *GROWTH_VALUES)
    )


def get_latest_rows(
    panel: DataFrame, n_rows: int, *, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest `n_rows` rows for each location, regardless of their age."""
    ranked = panel.withColumn("_age", row_number().over(date_desc_window(by)))
    return ranked.filter(col("_age") <= n_rows).drop("_age")
