"""Incremental updates to stored tables: appending new days and upserting revisions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from epipanel.functions.parsing import parse_date
from epipanel.layout import METRIC_COLUMNS
from epipanel.operators.cleaning import clean_panel
from epipanel.operators.metrics import SNAP_TO_ZERO_RULES
from epipanel.plans import incremental
from epipanel.queries import inputs
from epipanel.sources.catalog import load

HISTORY_THROUGH = dt.date(2024, 10, 20)


def append_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    through: dt.date = HISTORY_THROUGH,
) -> DataFrame:
    """Backfill history in one run, append later days in a second run and return all rows."""
    output_dir = inputs.resolve_output_folder(spark, output, "daily")
    daily_metrics = incremental.DailyMetrics(spark, output_dir, SNAP_TO_ZERO_RULES)
    feed = inputs.feed(spark, data_dir)
    is_history = parse_date("date") <= through
    if not daily_metrics.table.commits():
        daily_metrics.append(clean_panel(feed.filter(is_history)))
    daily_metrics.append(clean_panel(feed.filter(~is_history)))
    return daily_metrics.table.read().select(*METRIC_COLUMNS, "run_no")


def upsert_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the panel, upsert the revisions and return the updated panel."""
    panel = incremental.RevisedPanel(
        spark, inputs.resolve_output_folder(spark, output, "revised")
    )
    panel.start_from(inputs.panel(spark, data_dir))
    panel.revise(load(spark, data_dir, "report_revisions"))
    return panel.read()


def refresh_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the panel and its metrics, upsert the revisions and recompute the affected metrics."""
    output_dir = inputs.resolve_output_folder(spark, output, "refreshed")
    panel = incremental.RevisedPanel(spark, output_dir)
    metrics_table = incremental.get_metrics_table(spark, output_dir)
    panel.start_from(inputs.panel(spark, data_dir))
    incremental.refresh_metrics(panel.table, metrics_table, SNAP_TO_ZERO_RULES)
    panel.revise(load(spark, data_dir, "report_revisions"))
    incremental.refresh_metrics(panel.table, metrics_table, SNAP_TO_ZERO_RULES)
    return metrics_table.read()
