"""Queries that compare locations: latest values, pivot tables and pairwise statistics."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from epipanel.layout import DAY_KEY
from epipanel.operators import comparison, groups, history, pairs, summary
from epipanel.operators.cleaning import coerce_types, filter_locations
from epipanel.operators.metrics import incidence
from epipanel.operators.watchlists import members
from epipanel.queries import inputs
from epipanel.sources.tables import materialize

# The first day of each month from October 2023 to November 2024.
MONTH_STARTS = tuple(
    dt.date(2023 + month // 12, month % 12 + 1, 1) for month in range(9, 23)
)


def latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's latest date, incidence, growth and weekly sums, sorted by location."""
    return summary.summarize_panel(inputs.panel(spark, data_dir)).orderBy("location")


def latest_summary_missing_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all locations, with incidence for watchlist locations only and no growth values."""
    panel = materialize(
        inputs.panel(spark, data_dir).drop("people_vaccinated"), "panel"
    )
    watchlist_panel = filter_locations(panel, inputs.watchlists(spark, data_dir))
    return summary.build_latest_summary(panel, incidence(watchlist_panel), growth=None)


def summary_as_known(
    spark: SparkSession, data_dir: str, days: Sequence[dt.date] = MONTH_STARTS
) -> DataFrame:
    """Return a point-in-time summary for each date in `days`, using only rows received earlier."""
    return history.summarize_as_of(inputs.feed(spark, data_dir), days)


def compare_incidence(
    spark: SparkSession,
    data_dir: str,
    compared: Sequence[str] = inputs.COMPARED_LOCATIONS,
) -> DataFrame:
    """Pivot 7-day incidence into one column per compared location, ordered by date."""
    metrics = inputs.metrics(spark, data_dir, compared)
    return comparison.side_by_side(metrics, "incidence_7d", compared)


def compare_growth(
    spark: SparkSession,
    data_dir: str,
    compared: Sequence[str] = inputs.COMPARED_LOCATIONS,
) -> DataFrame:
    """Pivot the growth factor into one column per compared location, ordered by date."""
    metrics = inputs.metrics(spark, data_dir, compared)
    return comparison.side_by_side(metrics, "growth_7d", compared)


def pivot_last(
    spark: SparkSession,
    data_dir: str,
    compared: Sequence[str] = inputs.COMPARED_LOCATIONS,
) -> DataFrame:
    """Pivot daily cases into one column per compared location, using the last reported value."""
    typed = coerce_types(inputs.feed(spark, data_dir))
    return comparison.side_by_side(
        typed, "new_cases", compared, last_by="src_order", decimals=None
    )


def compare_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect locations and their values into arrays per watchlist, metric and date."""
    watchlists = inputs.watchlists(spark, data_dir)
    return comparison.compare_locations_per_list(
        inputs.metrics(spark, data_dir, watchlists), watchlists
    )


def compare_discovered_locations(
    spark: SparkSession,
    data_dir: str,
    list_id: int | None = None,
    metric: str = "incidence_7d",
) -> DataFrame:
    """Pivot a metric for one watchlist into one column per location that has a value.

    Defaults to the watchlist with the most locations.
    """
    entries = members(inputs.watchlists(spark, data_dir))
    if list_id is None:
        list_sizes = entries.groupBy("list_id").count()
        largest_list = list_sizes.orderBy(desc("count"), "list_id").first()
        list_id = largest_list.list_id if largest_list else None
    metrics = inputs.metrics(spark, data_dir, entries.filter(col("list_id") == list_id))
    materialized = materialize(metrics.select(*DAY_KEY, metric), "list")
    return comparison.compare_locations(materialized, metric)


def watchlist_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incidence time series of each pair of locations that share a watchlist."""
    return pairs.compare_pairs(_load_listed_pairs(spark, data_dir))


def pair_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lead or lag in days for each pair of locations that share a watchlist."""
    return pairs.lead_lag(_load_listed_pairs(spark, data_dir))


def synchronized_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watchlist locations into connected components linked by correlated incidence."""
    return groups.find_synchronized_groups(watchlist_pair_comparison(spark, data_dir))


def _load_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    watchlists = inputs.watchlists(spark, data_dir)
    return pairs.build_watchlist_pairs(
        inputs.metrics(spark, data_dir, watchlists), watchlists
    )
