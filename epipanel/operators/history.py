"""Point-in-time versions of the latest-values summary, excluding rows that arrived later."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from epipanel.layout import DAY_KEY
from epipanel.operators.cleaning import coerce_types, first_reports
from epipanel.operators.metrics import DEFAULT_RULES, add_metrics
from epipanel.operators.summary import get_latest_values

_VALUE_COLUMNS = ("new_cases", "population")


def build_panel_versions(feed: DataFrame, as_of_dates: Sequence[dt.date]) -> DataFrame:
    """Return each panel row valid at the start of any of `as_of_dates`, with its validity interval.

    A row is valid from `known_from` (inclusive) to `known_until` (exclusive). `known_until` is the
    first as-of date by which a report with a lower `src_order` had arrived, or null if none had.
    """
    when_clauses = " ".join(
        f"WHEN date(received_at) < DATE'{d}' THEN DATE'{d}'"
        for d in sorted(as_of_dates)
    )
    received = feed.withColumn("known_from", expr(f"CASE {when_clauses} END")).dropna(
        subset="known_from"
    )
    deduplicated = first_reports(
        coerce_types(received, _VALUE_COLUMNS), _VALUE_COLUMNS, by=["known_from"]
    )
    preceding_window = (
        Window.partitionBy(*DAY_KEY)
        .orderBy("src_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deduplicated.repartition("location")
        .withColumn("known_until", F.min("known_from").over(preceding_window))
        .filter("known_until IS NULL OR known_from < known_until")
        .dropna(subset=_VALUE_COLUMNS)
        .select(*DAY_KEY, *_VALUE_COLUMNS, "known_from", "known_until")
    )


def summarize_as_of(feed: DataFrame, as_of_dates: Sequence[dt.date]) -> DataFrame:
    """Return each location's latest values from rows received before each as-of date (`known_on`).

    The feed is cleaned once for all dates. Each location's versions are then collected into one
    array, and for each date only the recent rows needed to compute the latest values are exploded.
    """
    if not as_of_dates:
        raise ValueError("Name at least one day")
    version = struct("date", *_VALUE_COLUMNS, "known_from", "known_until")
    valid_versions = """filter(versions, v ->
        v.known_from <= known_on AND (v.known_until IS NULL OR known_on < v.known_until))"""
    n_required_rows = DEFAULT_RULES.history + 1
    recent = (
        build_panel_versions(feed, as_of_dates)
        .groupBy("location")
        .agg(sort_array(collect_list(version), asc=False).alias("versions"))
        .withColumn("known_on", explode(lit(sorted(set(as_of_dates)))))
        .selectExpr("known_on", "location", f"{valid_versions} AS panel")
        .withColumn("n_days", array_size("panel").cast("bigint"))
        .selectExpr(
            "known_on",
            "location",
            "n_days",
            f"inline(slice(panel, 1, {n_required_rows}))",
        )
    )
    by = ["known_on", "n_days"]
    return get_latest_values(add_metrics(recent, by=by), by=by).select(
        "known_on",
        "location",
        "n_days",
        "last_data_date",
        "incidence_7d",
        "growth_7d",
        "cases_7d",
    )
