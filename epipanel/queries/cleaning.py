"""Queries that clean the main feed and audit the rows and issues that cleaning drops or masks."""

from pyspark.sql import DataFrame, SparkSession

from epipanel.layout import REQUIRED_COLUMNS, STANDARD_COLUMNS
from epipanel.operators import (
    audit,
    cleaning,
    reporting_habits,
    second_source,
    spellings,
)
from epipanel.operators.checks import Limits, filter_signal_rows
from epipanel.operators.columns import harmonize
from epipanel.queries import inputs
from epipanel.sources.tables import materialize, save


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's location, date and numeric columns. Unparseable values become null."""
    typed = cleaning.coerce_types(inputs.feed(spark, data_dir))
    return typed.select("src_order", *STANDARD_COLUMNS)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by location and date, keeping the first report and adding a report count."""
    return cleaning.first_reports(cleaning.coerce_types(inputs.feed(spark, data_dir)))


def clean_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the cleaned panel, with one typed, complete row per location and date."""
    output_dir = inputs.resolve_output_folder(spark, output, "panel")
    return save(inputs.panel(spark, data_dir), f"{output_dir}/panel")


def clean_listed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned panel for locations on at least one watchlist."""
    return inputs.panel(spark, data_dir, inputs.watchlists(spark, data_dir))


def filter_any_signal(
    spark: SparkSession, data_dir: str, limits: Limits = inputs.LIMITS
) -> DataFrame:
    """Return feed rows with at least one non-null signal column, flagging future dates."""
    signal_rows = filter_signal_rows(inputs.feed(spark, data_dir), limits)
    return signal_rows.select("src_order", "location", "date", "n_signals", "is_future")


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rows dropped by cleaning and return the rejection reason for each."""
    output_dir = inputs.resolve_output_folder(spark, output, "rejected")
    quarantine = save(
        audit.find_rejected_rows(inputs.feed(spark, data_dir)),
        f"{output_dir}/quarantine",
    )
    return quarantine.selectExpr(
        "src_order",
        "location AS raw_location",
        "date AS raw_date",
        "reason",
        "first_src_order",
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with conflicting duplicates, and days dropped due to an incomplete first report."""
    return audit.find_duplicate_conflicts(inputs.feed(spark, data_dir))


def cumulative_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where the change in cumulative cases or deaths differs from the daily count."""
    return audit.find_cumulative_mismatches(inputs.feed(spark, data_dir))


def location_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ from the canonical spelling only by case, accents or Unicode form."""
    name_counts = spellings.count_spellings(inputs.feed(spark, data_dir))
    return spellings.find_name_variants(materialize(name_counts, "names"))


def watchlist_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find whitespace-padded, misspelt or unknown watchlist entries and suggest corrections."""
    name_counts = spellings.count_spellings(inputs.feed(spark, data_dir))
    return spellings.find_noncanonical_entries(
        inputs.watchlists(spark, data_dir), name_counts
    )


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, p95 and maximum reporting delay in days for each location."""
    return reporting_habits.compute_reporting_delays(inputs.feed(spark, data_dir))


def spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counts far above all others within 14 days either side, such as data-entry errors."""
    return reporting_habits.detect_spike_days(inputs.panel(spark, data_dir))


def spread_weekly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cases with weekly reports distributed evenly over the days they cover."""
    return reporting_habits.spread_weekly_reports(inputs.panel(spark, data_dir))


def merge_agency_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the panel with missing dates and locations filled from the agency feed."""
    main_panel = cleaning.clean_panel(
        harmonize(inputs.feed(spark, data_dir), required=REQUIRED_COLUMNS)
    )
    merged = second_source.fill_from_agency(
        main_panel, inputs.load_agency_panel(spark, data_dir)
    )
    return save(
        merged, f"{inputs.resolve_output_folder(spark, output, 'merged')}/panel"
    )


def reconcile_agency_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile date coverage and case counts between the main and agency feeds per location."""
    main_panel = inputs.panel(spark, data_dir)
    agency_panel = inputs.load_agency_panel(spark, data_dir)
    return second_source.reconcile(main_panel, agency_panel)
