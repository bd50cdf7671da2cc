"""Summaries of each location's latest metric values.

Values come from the latest *row*, even if null, so stale values are never reported as current.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from epipanel.functions.numeric import round_half_even
from epipanel.layout import DAY_KEY
from epipanel.operators.columns import add_missing_columns, missing_columns
from epipanel.operators.metrics import (
    DEFAULT_RULES,
    MetricRules,
    add_metrics,
    get_latest_rows,
)

SUMMARY_TYPES = {
    "location": "string",
    "last_data_date": "date",
    "incidence_date": "date",
    "incidence_7d": "double",
    "growth_date": "date",
    "growth_7d": "double",
    "cases_7d": "double",
    "cases_7d_prev": "double",
}
_INCIDENCE_COLUMNS = ("incidence_7d",)
_GROWTH_COLUMNS = ("growth_7d", "cases_7d", "cases_7d_prev")


def latest_row(
    df: DataFrame, value_cols: Sequence[str], *, by: Sequence[str] = ()
) -> DataFrame:
    """Return each location's latest date, with `value_cols` from that row."""
    return df.groupBy(*by, "location").agg(
        F.max("date").alias("date"),
        *(max_by(name, "date").alias(name) for name in value_cols)
    )


def get_latest_values(metrics: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
    """Build the summary from a table with both metrics. Needs no shuffle after `add_metrics`."""
    date_cols = dict.fromkeys(
        ("last_data_date", "incidence_date", "growth_date"), col("date")
    )
    return _format_summary(
        latest_row(metrics, _INCIDENCE_COLUMNS + _GROWTH_COLUMNS, by=by).withColumns(
            date_cols
        ),
        by,
    )


def summarize_panel(
    panel: DataFrame, rules: MetricRules = DEFAULT_RULES, *, by: Sequence[str] = ()
) -> DataFrame:
    """Build the summary directly from a panel, computing metrics only for the rows it needs."""
    latest_rows = get_latest_rows(panel, rules.history + 1, by=by)
    return get_latest_values(add_metrics(latest_rows, rules, by=by), by=by)


def build_latest_summary(
    panel: DataFrame, incidence: DataFrame | None, growth: DataFrame | None
) -> DataFrame:
    """Build the summary from three separate tables, with one row per location in the panel.

    A metric's columns are null if its table is None, empty, missing required columns or has no rows
    for the location. The summary is empty if the panel lacks the location or date column.
    """
    if missing_columns(panel, DAY_KEY):
        return _format_summary(panel.sparkSession.range(0))
    summary = latest_row(panel, ()).withColumnRenamed("date", "last_data_date")
    metric_sources = (
        ("incidence_date", incidence, _INCIDENCE_COLUMNS),
        ("growth_date", growth, _GROWTH_COLUMNS),
    )
    for date_col, table, value_cols in metric_sources:
        if table is not None and not missing_columns(table, (*DAY_KEY, *value_cols)):
            latest = latest_row(table, value_cols).withColumnRenamed("date", date_col)
            summary = summary.join(latest, "location", "left")
    return _format_summary(summary)


def _format_summary(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Conform to the summary schema and column order, rounding the two rates but not the sums."""
    rounded_rates = {
        name: round_half_even(col(name)) for name in ("incidence_7d", "growth_7d")
    }
    with_all_columns = add_missing_columns(summary, SUMMARY_TYPES)
    return with_all_columns.withColumns(rounded_rates).select(*by, *SUMMARY_TYPES)
