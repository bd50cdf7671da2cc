"""Ingestion queries for CSV feeds with varying headers, multiple copies and column aliases."""

import logging

from pyspark.sql import DataFrame, SparkSession

from epipanel.layout import DAY_KEY, PANEL_FIGURES
from epipanel.operators.checks import Limits
from epipanel.operators.columns import harmonize
from epipanel.plans import feeds
from epipanel.plans.logs import log_rows
from epipanel.queries import inputs
from epipanel.sources import feed_copies
from epipanel.sources.catalog import load
from epipanel.sources.csv_files import read_csv, write_csv
from epipanel.sources.tables import materialize, save


def csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the fields of all well-formed lines as strings. Save and log malformed lines."""
    files, lines = inputs.load_landed_files(spark, data_dir)
    output_dir = inputs.resolve_output_folder(spark, output, "scan")
    malformed = save(
        feed_copies.malformed_lines(files, lines), f"{output_dir}/malformed_lines"
    )
    log_rows(malformed.drop("line_text"), "Malformed line", logging.WARNING)
    return feed_copies.scan_fields(files, lines)


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that have an unclosed quote or too many fields, to send back to their source."""
    return feed_copies.malformed_lines(*inputs.load_landed_files(spark, data_dir))


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema from all values in each column."""
    return feed_copies.infer_types(
        feed_copies.scan_fields(*inputs.load_landed_files(spark, data_dir))
    )


def harmonize_headers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map each file's columns to their standard names. Save and log header errors."""
    files = load(spark, data_dir, "feed_files")
    output_dir = inputs.resolve_output_folder(spark, output, "headers")
    log_rows(
        save(feed_copies.find_header_errors(files), f"{output_dir}/errors"),
        "File",
        logging.ERROR,
    )
    return feed_copies.explode_header_columns(files)


def harmonize_agency_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the agency feed's columns to the standard names, leaving values unchanged."""
    return harmonize(load(spark, data_dir, "agency_reports"))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns missing from each file, without reading its data lines."""
    return feed_copies.find_missing_columns(load(spark, data_dir, "feed_files"))


def source_fallback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report which copy of each feed is selected and why higher-priority copies were skipped."""
    stages = inputs.stages(spark, output, "copies")
    copies = feeds.select_copies(*inputs.load_landed_files(spark, data_dir), stages)
    return copies.select("file_id", "feed_name", "status")


def ingest_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Harmonize and save each feed's first usable copy. Return its standard columns as strings."""
    stages = inputs.stages(spark, output, "feeds")
    ingested = feeds.ingest_feeds(*inputs.load_landed_files(spark, data_dir), stages)
    return ingested.raw.drop("other_columns")


def check_feed_files(
    spark: SparkSession, data_dir: str, limits: Limits = inputs.LIMITS
) -> DataFrame:
    """Run both input checks on the watchlist locations of each feed that has a usable copy."""
    files, lines = inputs.load_landed_files(spark, data_dir)
    copies = materialize(feed_copies.choose_copies(files, lines), "copies")
    results = feeds.check_feeds(
        copies, lines, limits, inputs.watchlists(spark, data_dir)
    )
    key_check_columns = (
        "n_rows",
        "n_missing_date",
        "n_missing_population",
        "keys_passed",
    )
    return results.select(
        "feed_name", *key_check_columns, "n_signal_rows", "max_date", "dates_passed"
    )


def feed_file_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: Limits = inputs.LIMITS,
) -> DataFrame:
    """Ingest, validate and report on all feeds. Return the latest values per feed and location."""
    stages = inputs.stages(spark, output, "feed-reports")
    files, lines = inputs.load_landed_files(spark, data_dir)
    return feeds.run_feed_reports(files, lines, stages, limits)["latest"]


def stale_copy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows added, removed or changed in each feed's newest copy versus the selected copy."""
    changes = feeds.diff_stale_copies(*inputs.load_landed_files(spark, data_dir))
    value_exprs = [
        f"{version}.{column} AS {version}_{column.removeprefix('new_')}"
        for column in PANEL_FIGURES
        for version in ("old", "new")
    ]
    return changes.selectExpr("feed_name", *DAY_KEY, "change", *value_exprs)


def csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the main feed to CSV and read it back, including values with special characters."""
    feed = inputs.feed(spark, data_dir)
    output_dir = inputs.resolve_output_folder(spark, output, "export")
    write_csv(feed, f"{output_dir}/feed")
    return read_csv(spark, f"{output_dir}/feed", feed.schema)
