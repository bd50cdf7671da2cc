"""Queries for incidence, growth, their variants and per-location time series analysis."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from epipanel.layout import DAY_KEY
from epipanel.operators import metrics, regions, series, transmission, waves
from epipanel.operators.cleaning import clean_panel, get_complete_days
from epipanel.queries import inputs
from epipanel.sources.tables import save

_NAMES_FOR_DEATHS = {
    "incidence_daily": "mortality_daily",
    "incidence_7d": "mortality_7d",
    "cases_7d": "deaths_7d",
    "cases_7d_prev": "deaths_7d_prev",
    "growth_7d": "death_growth_7d",
}


def incidence_7d(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return daily cases per 100,000 people and their seven-row rolling mean."""
    output_dir = inputs.resolve_output_folder(spark, output, "incidence")
    return save(
        metrics.incidence(inputs.panel(spark, data_dir)), f"{output_dir}/incidence"
    )


def growth_7d(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return rolling weekly case totals and their week-over-week growth factor."""
    output_dir = inputs.resolve_output_folder(spark, output, "growth")
    return save(metrics.growth(inputs.panel(spark, data_dir)), f"{output_dir}/growth")


def metrics_full_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add metrics to the panel, requiring full windows and allowing a negative growth baseline."""
    return metrics.add_metrics(inputs.panel(spark, data_dir), metrics.FULL_WINDOW_RULES)


def death_metrics_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the incidence and growth metrics for deaths instead of cases."""
    panel = clean_panel(inputs.feed(spark, data_dir), measure="new_deaths")
    df = metrics.add_metrics(
        panel, replace(metrics.SNAP_TO_ZERO_RULES, measure="new_deaths")
    )
    return df.select(*DAY_KEY, *_NAMES_FOR_DEATHS).withColumnsRenamed(_NAMES_FOR_DEATHS)


def calendar_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidence and growth over seven calendar days, as gaps distort row-based windows."""
    return metrics.calendar_metrics(inputs.panel(spark, data_dir))


def weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cases, case rate, cumulative cases and growth per location and calendar week."""
    return series.weekly_totals(inputs.panel(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges in each cleaned time series."""
    return series.find_reporting_gaps(inputs.panel(spark, data_dir))


def growth_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of sustained week-over-week growth for each location."""
    return series.find_growth_episodes(inputs.metrics(spark, data_dir))


def growth_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit exponential growth per location and month, returning weekly factor and doubling time."""
    return series.fit_monthly_growth_rates(inputs.metrics(spark, data_dir))


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective reproduction number and its uncertainty per location and day."""
    return transmission.estimate_reproduction_number(inputs.panel(spark, data_dir))


def case_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four-week case fatality ratio as a percentage, with cases lagged by two weeks."""
    return transmission.compute_case_fatality(inputs.feed(spark, data_dir))


def wave_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the start, peak and end of each location's epidemic waves."""
    return waves.wave_segments(inputs.metrics(spark, data_dir))


def vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily vaccination coverage per location, forward-filling the last reported count."""
    return series.compute_vaccination_coverage(
        get_complete_days(inputs.feed(spark, data_dir))
    )


def absorb_negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily cases by deducting each negative correction from the preceding days."""
    return series.absorb_negative_counts(inputs.panel(spark, data_dir))


def continent_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily population-weighted incidence per continent as a baseline for its locations."""
    feed = inputs.feed(spark, data_dir)
    return regions.compute_region_incidence(
        clean_panel(feed), regions.get_most_frequent_regions(feed)
    )


def daily_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten locations with the highest 7-day incidence on each day."""
    return regions.rank_daily_hotspots(inputs.metrics(spark, data_dir))
