"""Streaming queries that run until all available input files have been processed.

Rerunning a query with the same `output` resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from epipanel.operators.checks import Limits
from epipanel.plans.incremental import RevisedPanel
from epipanel.queries import inputs
from epipanel.sources.catalog import load, load_stream
from epipanel.streaming.ingest import LineIngest
from epipanel.streaming.monitoring import ArrivalChecks, WatchlistAlerts
from epipanel.streaming.panel import StreamingPanel, stream_revisions
from epipanel.streaming.runner import await_streams


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse incoming CSV lines, quarantine invalid ones and return every line with its status."""
    feed_files = load(spark, data_dir, "feed_files")
    ingest = LineIngest(
        feed_files, inputs.resolve_output_folder(spark, output, "lines")
    )
    await_streams(*ingest.start(load_stream(spark, data_dir, "feed_lines")))
    quarantined_lines = ingest.read("quarantine").drop("line_text")
    return ingest.read("raw").unionByName(quarantined_lines, allowMissingColumns=True)


def stream_clean_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the panel, handling duplicate and out-of-order reports."""
    pipeline = StreamingPanel(
        spark, inputs.resolve_output_folder(spark, output, "live")
    )
    await_streams(pipeline.start(load_stream(spark, data_dir, "daily_reports")))
    return pipeline.panel.read()


def stream_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update incidence and growth, recomputing subsequent days when a late report fills a gap."""
    pipeline = StreamingPanel(
        spark, inputs.resolve_output_folder(spark, output, "live"), keep_metrics=True
    )
    await_streams(pipeline.start(load_stream(spark, data_dir, "daily_reports")))
    return pipeline.metrics.read()


def stream_latest_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a summary table of each location's latest incidence and growth."""
    pipeline = StreamingPanel(
        spark, inputs.resolve_output_folder(spark, output, "live"), keep_summary=True
    )
    await_streams(pipeline.start(load_stream(spark, data_dir, "daily_reports")))
    return pipeline.summary.read()


def stream_upsert_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert revisions into the stored panel, handling duplicate and out-of-order delivery."""
    panel = RevisedPanel(spark, inputs.resolve_output_folder(spark, output, "revised"))
    if not panel.table.stored.commits():
        panel.start_from(inputs.panel(spark, data_dir))
    await_streams(
        stream_revisions(load_stream(spark, data_dir, "report_revisions"), panel)
    )
    return panel.read()


def stream_input_checks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: Limits = inputs.LIMITS,
) -> DataFrame:
    """Run the key and date input checks on the rows received each day."""
    checks = ArrivalChecks(
        spark, inputs.resolve_output_folder(spark, output, "arrivals"), limits
    )
    await_streams(checks.start(load_stream(spark, data_dir, "daily_reports")))
    return checks.verdicts.read()


def stream_watchlist_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: Limits = inputs.LIMITS,
) -> DataFrame:
    """Generate per-watchlist alerts for incoming rows that would fail the input checks."""
    output_dir = inputs.resolve_output_folder(spark, output, "alerts")
    monitor = WatchlistAlerts(inputs.watchlists(spark, data_dir), output_dir, limits)
    await_streams(monitor.start(load_stream(spark, data_dir, "daily_reports")))
    return monitor.alerts.read()
