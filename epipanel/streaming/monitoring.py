"""Streaming data quality checks. Failures are recorded in a table and do not stop the query.

Running aggregates are held in Spark's state store, with one row per arrival day or a few per
location. Each micro-batch upserts the full values of changed aggregates, so replays are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from epipanel.operators.checks import Limits, input_checks, with_check_columns
from epipanel.operators.watchlists import per_list
from epipanel.plans.incremental import sync_derived_table
from epipanel.sources.commits import KeyedTable
from epipanel.streaming.runner import start_foreach_batch

CHECK_RESULT_SCHEMA = """
    received_day date, n_rows bigint, n_missing_location bigint, n_missing_date bigint,
    n_missing_population bigint, keys_passed boolean, n_signal_rows bigint, max_date date,
    dates_passed boolean"""
ALERT_SCHEMA = """
    list_id bigint, location string, reason string, n_rows bigint,
    first_received_at timestamp_ntz, last_received_at timestamp_ntz"""


def check_arrivals(reports: DataFrame, limits: Limits) -> DataFrame:
    """Run both input checks per `received_day`, using that day as the current date."""
    arrivals = reports.withColumn("received_day", col("received_at").cast("date"))
    checks = input_checks(
        arrivals.dropna(subset="received_at"), limits, today="received_day"
    )
    return checks.overall(by=["received_day"]).select(
        StructType.fromDDL(CHECK_RESULT_SCHEMA).names
    )


def build_location_alerts(reports: DataFrame, limits: Limits) -> DataFrame:
    """Count check violations by raw location and `reason`, with first and last arrival times."""
    reason_expr = f"""stack(3,
        if(date IS NULL, 'bad_date', NULL),
        if(has_population, NULL, 'no_population'),
        if(date > DATE'{limits.last_day}' AND has_signal, 'future_date', NULL)) AS reason"""
    return (
        with_check_columns(reports.dropna(subset="location"))
        .selectExpr("location", "received_at", reason_expr)
        .dropna(subset="reason")
        .groupBy("location", "reason")
        .agg(
            count("*").alias("n_rows"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


class ArrivalChecks:
    """Maintains the `verdicts` table of check results per arrival day."""

    def __init__(self, spark: SparkSession, folder: str, limits: Limits) -> None:
        self.folder, self.limits = folder, limits
        self.verdicts = KeyedTable(
            spark, f"{folder}/verdicts", ["received_day"], schema=CHECK_RESULT_SCHEMA
        )

    def start(self, reports: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume validating a stream of reports."""
        check_results = check_arrivals(reports, self.limits)
        return start_foreach_batch(
            check_results, self.verdicts.merge, f"{self.folder}/checkpoint", every
        )


class WatchlistAlerts:
    """Maintains the `alerts` table for watchlist owners.

    Totals are aggregated for every location and then joined to the watchlists, so the streaming
    state is independent of the watchlists. Dates are validated against `limits.today`, so restart
    the query with new limits each day.
    """

    def __init__(self, watchlists: DataFrame, folder: str, limits: Limits) -> None:
        spark = watchlists.sparkSession
        self.watchlists = watchlists
        self.folder = folder
        self.limits = limits
        self.by_location = KeyedTable(
            spark, f"{folder}/by_location", ["location", "reason"]
        )
        self.alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            ["list_id", "location", "reason"],
            schema=ALERT_SCHEMA,
        )

    def start(self, reports: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume generating alerts from a stream of reports."""
        totals = build_location_alerts(reports, self.limits)
        return start_foreach_batch(
            totals, self._store, f"{self.folder}/checkpoint", every
        )

    def _store(self, totals: DataFrame) -> None:
        def join_watchlists(df: DataFrame) -> DataFrame:
            return per_list(df, self.watchlists).select("list_id", *totals.columns)

        def build_alert_updates(changes: DataFrame, _: int) -> DataFrame:
            return join_watchlists(
                self.by_location.read(only=changes.select("location", "reason"))
            )

        self.by_location.merge(totals)
        sync_derived_table(
            self.by_location, self.alerts, join_watchlists, build_alert_updates
        )
