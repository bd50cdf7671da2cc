"""Queries that run the four data-quality checks on the whole feed and per watchlist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from epipanel.layout import DAY_KEY, INCIDENCE_VALUES, REQUIRED_COLUMNS
from epipanel.operators import checks, verdicts
from epipanel.operators.checks import Limits
from epipanel.operators.cleaning import clean_panel
from epipanel.operators.columns import missing_columns
from epipanel.operators.metrics import add_metrics, growth, incidence
from epipanel.plans.logs import logger
from epipanel.queries import inputs
from epipanel.queries.inputs import LIMITS
from epipanel.sources.tables import save


def check_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: Limits = LIMITS,
) -> DataFrame:
    """Run all four checks across all locations, then save and return the results."""
    feed = inputs.feed(spark, data_dir)
    metrics = _compute_metrics_or_empty(feed)
    report = verdicts.check_report(feed, metrics, metrics, limits)
    return save(
        report, f"{inputs.resolve_output_folder(spark, output, 'checks')}/checks"
    )


def check_no_future_dates(
    spark: SparkSession, data_dir: str, limits: Limits = LIMITS
) -> DataFrame:
    """Check per watchlist that no row with a signal value is dated after tomorrow (by default)."""
    return _run_input_checks_per_list(spark, data_dir, limits).select(
        "list_id",
        col("dates_passed").alias("passed"),
        col("n_signal_rows").alias("rows_used"),
        "max_date",
        lit(limits.today).alias("as_of"),
        lit(limits.tolerance_days).alias("tolerance_days"),
    )


def check_key_completeness(
    spark: SparkSession, data_dir: str, limits: Limits = LIMITS
) -> DataFrame:
    """Check per watchlist that date is never null and population is at least 90% non-null."""
    return _run_input_checks_per_list(spark, data_dir, limits).selectExpr(
        "list_id",
        "keys_passed AS passed",
        "n_rows",
        "n_missing_date",
        "n_missing_population",
    )


def check_incidence_range(
    spark: SparkSession, data_dir: str, limits: Limits = LIMITS
) -> DataFrame:
    """Check per watchlist that every 7-day incidence is non-null and between 0 and 2000."""
    return _run_output_checks_per_list(spark, data_dir, limits).selectExpr(
        "list_id", "range_passed AS passed", "n_rows", "n_violations"
    )


def check_growth_sanity(
    spark: SparkSession, data_dir: str, limits: Limits = LIMITS
) -> DataFrame:
    """Count missing, non-positive and extreme growth factors per watchlist (informational only)."""
    count_columns = ("n_rows", "n_non_finite", "n_non_positive", "n_extreme")
    results = _run_output_checks_per_list(spark, data_dir, limits)
    return results.selectExpr("list_id", "growth_passed AS passed", *count_columns)


def violation_sample(
    spark: SparkSession, data_dir: str, limits: Limits = LIMITS
) -> DataFrame:
    """Return the first ten rows per watchlist that fail the incidence range check."""
    watchlists = inputs.watchlists(spark, data_dir)
    metrics = inputs.metrics(spark, data_dir, watchlists)
    sample = checks.sample_violations_per_list(metrics, watchlists, limits)
    return sample.select("list_id", "row_no", *DAY_KEY, *INCIDENCE_VALUES)


def incidence_out_of_range(
    spark: SparkSession, data_dir: str, limits: Limits = LIMITS
) -> DataFrame:
    """Return each location and date whose 7-day incidence is missing or out of range."""
    return checks.find_range_violations(
        incidence(inputs.panel(spark, data_dir)), limits
    )


def growth_anomaly_flags(
    spark: SparkSession, data_dir: str, limits: Limits = LIMITS
) -> DataFrame:
    """Return each location and date whose growth factor is missing, non-positive or extreme."""
    return checks.find_growth_anomalies(growth(inputs.panel(spark, data_dir)), limits)


def _compute_metrics_or_empty(
    feed: DataFrame, watchlists: DataFrame | None = None
) -> DataFrame:
    """Return the metrics, or an empty `location`-only table if required columns are missing."""
    if missing_columns(feed, REQUIRED_COLUMNS):
        return feed.limit(0).selectExpr("string(NULL) AS location")
    return add_metrics(clean_panel(feed, watchlists))


def _run_input_checks_per_list(
    spark: SparkSession, data_dir: str, limits: Limits
) -> DataFrame:
    inspection = checks.input_checks(inputs.feed(spark, data_dir), limits, listed=True)
    return _run_checks_per_list(inspection, inputs.watchlists(spark, data_dir))


def _run_output_checks_per_list(
    spark: SparkSession, data_dir: str, limits: Limits
) -> DataFrame:
    watchlists = inputs.watchlists(spark, data_dir)
    metrics = _compute_metrics_or_empty(inputs.feed(spark, data_dir), watchlists)
    return _run_checks_per_list(checks.output_checks(metrics, limits), watchlists)


def _run_checks_per_list(
    inspection: checks.Inspection, watchlists: DataFrame
) -> DataFrame:
    for check in inspection.checks:
        if check.absent:
            logger.error(
                "Check %s lacks the columns: %s", check.name, ", ".join(check.absent)
            )
    return inspection.per_list(watchlists)
