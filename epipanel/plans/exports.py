"""Export jobs that read their output back, so results reflect what was actually written."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from epipanel.functions.parsing import quoted
from epipanel.layout import DAY_KEY
from epipanel.operators.changes import find_changed_days, summarize_changes_by_location
from epipanel.plans.report import (
    Report,
    ReportSettings,
    get_csv_copy_path,
    get_current_version_path,
    publish,
    read_report,
    compute_sorted_metrics,
)
from epipanel.session import cached
from epipanel.sources.csv_files import read_csv, read_csv_numbered, write_csv
from epipanel.sources.tables import StageStore


def export_report(
    panel: DataFrame, target: str, settings: ReportSettings, run_id: str | None = None
) -> str:
    """Write a panel's six report tables with `publish` and return the output path.

    The panel and its metrics are computed once, even if the write is retried at the fallback path.
    """
    metrics = compute_sorted_metrics(panel, settings.rules)

    def write(stages: StageStore) -> None:
        Report(stages, lambda: panel, settings, metrics).write()

    with cached(metrics):
        return publish(panel.sparkSession, target, write, run_id)


def compare_reports(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Return changed-day counts and old and new latest values per location in either report."""
    old = read_report(spark, old_path)
    new = read_report(spark, new_path)
    changed_days = find_changed_days(old["panel"], new["panel"])
    return summarize_changes_by_location(changed_days, old["latest"], new["latest"])


def measure_report(spark: SparkSession, path: str) -> DataFrame:
    """Return column, row, null and CSV record counts per report table. Requires CSV copies."""
    counts = []
    version_path = get_current_version_path(spark, path)
    for name, table in read_report(spark, path).items():
        null_count = " + ".join(
            f"int({quoted(column)} IS NULL)" for column in table.columns
        )
        key_exprs = (f"'{name}' AS table_name", f"{len(table.columns)} AS n_columns")
        csv_copy = read_csv(
            spark, f"{version_path}/{get_csv_copy_path(name)}", table.schema
        )
        counts.append(
            table.selectExpr(
                *key_exprs, "count(*) n_rows", f"sum({null_count}) n_null_cells"
            )
        )
        counts.append(csv_copy.selectExpr(*key_exprs, "count(*) csv_rows"))
    all_counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts
    )
    agg_exprs = [
        f"coalesce(sum({n}), 0) AS {n}" for n in ("n_rows", "n_null_cells", "csv_rows")
    ]
    table_stats = all_counts.groupBy("table_name", "n_columns").agg(
        *map(expr, agg_exprs)
    )
    return table_stats.withColumn("report_path", lit(path))


def export_sorted(panel: DataFrame, path: str) -> DataFrame:
    """Write a panel as CSV, globally sorted by location and date, and read it back numbered."""
    write_csv(panel.orderBy(*DAY_KEY), path)
    return read_csv_numbered(panel.sparkSession, path, panel.schema)
