"""Reports and exports. Each query writes its tables and returns results read back from them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epipanel.layout import DAY_KEY
from epipanel.operators.checks import Limits
from epipanel.plans import exports
from epipanel.plans.report import Report, ReportSettings, join_report_tables
from epipanel.plans.watchlist_reports import run_watchlist_reports
from epipanel.queries import inputs
from epipanel.session import cached, run_concurrently
from epipanel.sources.tables import StageStore, read_run, save, get_table_metadata


def report_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compared: Sequence[str] = inputs.COMPARED_LOCATIONS,
) -> DataFrame:
    """Write the six report tables with CSV copies and return the size of each written table."""
    output_dir = inputs.resolve_output_folder(spark, output, "report")
    settings = ReportSettings(compared=compared)
    report_path = exports.export_report(
        inputs.panel(spark, data_dir), output_dir, settings
    )
    return exports.measure_report(spark, report_path)


def report_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str = "resumable",
) -> DataFrame:
    """Simulate an interrupted write of the growth table, then resume from the stored tables.

    Rerunning with the same `output` and `run_id` skips all stages and writes nothing.
    """
    output_dir = inputs.resolve_output_folder(spark, output, "report")

    def create_report() -> Report:
        load_panel = partial(inputs.panel, spark, data_dir)
        return Report(
            StageStore(spark, output_dir, run_id), load_panel, ReportSettings()
        )

    interrupted = create_report()
    with cached(interrupted.metrics()) as metrics:
        run_concurrently(spark, interrupted.panel, interrupted.incidence)
        if get_table_metadata(spark, f"{output_dir}/growth") is None:
            save(metrics.filter("cases_7d_prev IS NULL"), f"{output_dir}/growth")
    resumed = create_report()
    with cached(resumed.metrics()):
        run_concurrently(
            spark, resumed.panel, resumed.incidence, resumed.growth, resumed.latest
        )
    tables = read_run(spark, output_dir, ("panel", "incidence", "growth", "latest"))
    value_columns = (
        "new_cases",
        "incidence_7d",
        "cases_7d",
        "growth_7d",
        "last_data_date",
    )
    return join_report_tables(tables).select(*DAY_KEY, *value_columns)


def watchlist_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: Limits = inputs.LIMITS,
) -> DataFrame:
    """Write a validated report for each watchlist and return the latest values."""
    feed = inputs.feed(spark, data_dir)
    watchlists = inputs.watchlists(spark, data_dir)
    stages = inputs.stages(spark, output, "watchlist-reports")
    return run_watchlist_reports(feed, watchlists, stages, limits)["latest"]


def sorted_panel_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the panel as CSV sorted by location and date, and return it with row numbers."""
    output_dir = inputs.resolve_output_folder(spark, output, "export")
    return exports.export_sorted(inputs.panel(spark, data_dir), f"{output_dir}/panel")
