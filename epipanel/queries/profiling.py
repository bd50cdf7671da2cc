"""Data profiling queries: feed profiles, samples and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from epipanel.operators import profiling, sketches
from epipanel.queries import inputs
from epipanel.sources.numbering import with_row_numbers


def sorted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 feed rows for watchlist locations, sorted by location and date."""
    return profiling.get_sorted_sample(
        inputs.feed(spark, data_dir), inputs.watchlists(spark, data_dir)
    )


def entity_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's first 20 distinct location names to help debug unmatched watchlists."""
    return profiling.sample_location_names(inputs.feed(spark, data_dir))


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the panel's row count, date range and locations for each watchlist."""
    watchlists = inputs.watchlists(spark, data_dir)
    return profiling.summarize_panel_per_list(
        inputs.panel(spark, data_dir, watchlists), watchlists
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing value counts and min/max values for every column the jobs use."""
    return profiling.profile_column_completeness(inputs.feed(spark, data_dir))


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all locations to show which are comparable, numbering rows in name order."""
    profiles = profiling.profile_locations(inputs.feed(spark, data_dir))
    numbered_profiles = with_row_numbers(profiles, "location")
    return numbered_profiles.select("location", "row_no", *profiles.columns[1:])


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each string column in the feed."""
    return sketches.estimate_distinct_counts(inputs.feed(spark, data_dir))


def approx_incidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of 7-day incidence across all locations."""
    return sketches.estimate_daily_quantiles(inputs.metrics(spark, data_dir))


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: locations that account for at least 1% of the feed's rows."""
    return sketches.find_heavy_hitters(inputs.feed(spark, data_dir))
