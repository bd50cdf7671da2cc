"""Update stored tables incrementally, without a full recompute or rewrite.

Every step can be interrupted at any point and rerun. Writes are atomic and idempotent, so
reprocessing the same input gives the same result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    sort_array,
)

from epipanel.functions.rolling import date_asc_window
from epipanel.layout import DAY_KEY, METRIC_COLUMNS, METRIC_SCHEMA
from epipanel.operators.columns import add_missing_columns
from epipanel.operators.metrics import (
    DEFAULT_RULES,
    MetricRules,
    add_metrics,
    get_latest_rows,
)
from epipanel.operators.revisions import (
    PRECEDENCE,
    get_rejected_revisions,
    winning_revisions,
)
from epipanel.operators.summary import SUMMARY_TYPES, summarize_panel
from epipanel.session import run_concurrently
from epipanel.sources.commits import COMMIT_NO, DELETED, Commit, KeyedTable, StoredTable
from epipanel.sources.tables import materialize

# Rows retained per location beyond the required lookback, to handle slightly late-arriving data.
EXTRA_TAIL_ROWS = 28


class DailyMetrics:
    """An append-only table of panel rows and their metrics, to which each run adds new days.

    A companion `tails` table holds the latest rows per location. Each run reads it and the previous
    run's output, and only scans the full history for days that are too old for the tail to cover.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: MetricRules = DEFAULT_RULES
    ) -> None:
        self.table = StoredTable(spark, f"{folder}/metrics")
        self.tails = StoredTable(spark, f"{folder}/tails")
        self.rules = rules
        self.tail_rows = rules.history + EXTRA_TAIL_ROWS

    def append(self, panel: DataFrame) -> None:
        """Append the panel days that are not yet stored, with their metrics and a `run_no`.

        Existing rows are never rewritten, even if a late-arriving day affects their metrics. Use
        `refresh_metrics` when they need to be recomputed.
        """
        commits = self.table.commits()
        df = panel.withColumn("is_new", lit(True))
        if commits:
            incoming = materialize(df, "offered")
            existing = self._rows_around(incoming, commits).withColumn(
                "is_new", lit(False)
            )
            dedup_window = Window.partitionBy("location").orderBy("date", "is_new")
            df = (
                incoming.unionByName(existing.select(incoming.columns))
                .withColumn("day_before", lag("date").over(dedup_window))
                .filter("date IS DISTINCT FROM day_before")
            )
        new_rows = (
            add_metrics(df, self.rules).filter("is_new").drop("is_new", "day_before")
        )
        self.table.append(new_rows.withColumn("run_no", lit(len(commits) + 1)))

    def _rows_around(self, incoming: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        """Return the stored rows needed to deduplicate incoming rows and cover their lookback."""
        tails = self._current_tails(commits)
        dates = tails.groupBy("location").agg(
            sort_array(collect_list("date")).alias("dates")
        )
        backfill_locations = (
            incoming.join(
                dates.filter(array_size("dates") == self.tail_rows), "location"
            )
            .filter(f"date <= dates[{self.rules.history - 1}]")
            .select("location")
        )
        if backfill_locations.isEmpty():
            return tails
        full_history = self.table.read().join(
            backfill_locations, "location", "left_semi"
        )
        return full_history.unionByName(
            tails.join(backfill_locations, "location", "left_anti")
        )

    def _current_tails(self, commits: Sequence[Commit]) -> DataFrame:
        pending_commits = self.tails.missed(commits)
        if not pending_commits:
            return self.tails.read()
        df = self.table.read_commits(pending_commits).drop(COMMIT_NO)
        if pending_commits != commits:
            df = df.unionByName(self.tails.read())
        return self.tails.replace(
            get_latest_rows(df, self.tail_rows), commits[-1].number
        )


class RevisedPanel:
    """A stored panel that accepts revisions, with a quarantine table for rejected ones.

    Conflicts are resolved by issue time rather than merge time, so revisions can arrive out of
    order or be replayed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.table = KeyedTable(
            spark,
            f"{folder}/panel",
            DAY_KEY,
            precedence=PRECEDENCE,
            cluster_by=["location"],
        )
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", ["revision_id"])

    def start_from(self, panel: DataFrame) -> None:
        """Initialise the table from a cleaned panel, replacing any existing data and revisions."""
        revision_columns = {"revision_id": "bigint", "issued_at": "timestamp_ntz"}
        self.table.replace(add_missing_columns(panel, revision_columns))

    def revise(self, revisions: DataFrame) -> None:
        """Apply valid revisions as upserts and deletes, and quarantine invalid ones."""
        changes = winning_revisions(revisions).withColumnRenamed("withdrawn", DELETED)
        run_concurrently(
            self.spark,
            lambda: self.table.merge(changes),
            lambda: self.quarantine.merge(get_rejected_revisions(revisions)),
        )

    def read(self) -> DataFrame:
        """Return the current panel. `revision_id` is null for days that were never revised."""
        return self.table.read().drop("issued_at")


def get_metrics_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of daily incidence and growth maintained by `refresh_metrics`."""
    return KeyedTable(spark, f"{folder}/metrics", DAY_KEY, schema=METRIC_SCHEMA)


def get_summary_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of latest values per location maintained by `refresh_summary`."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SUMMARY_TYPES.items()
    )
    return KeyedTable(spark, f"{folder}/latest", ["location"], schema=schema)


def sync_derived_table(
    source: KeyedTable,
    target: KeyedTable,
    rebuild: Callable[[DataFrame], DataFrame],
    compute_updates: Callable[[DataFrame, int], DataFrame],
) -> None:
    """Sync a derived table to its source's latest commit, applying all pending commits.

    Args:
        rebuild: builds the full target from the source rows. Used on the first sync and after the
            source is overwritten. Compacting the source's commits does not affect this.
        compute_updates: returns the changes to merge into the target, given the source rows merged
            since the last sync and their lowest possible commit number.
    """
    commits = source.stored.commits()
    last_synced = target.stored.last_followed()
    if not commits or last_synced >= commits[-1].number:
        return
    if last_synced < commits[0].first_number:
        target.replace(rebuild(source.read()), commits[-1].number)
    else:
        target.merge(
            compute_updates(source.changes_after(last_synced), last_synced + 1),
            commits[-1].number,
        )


def refresh_metrics(
    panel: KeyedTable, metrics: KeyedTable, rules: MetricRules = DEFAULT_RULES
) -> None:
    """Incrementally sync the metrics table with the stored panel.

    Only locations with changes are recomputed. For those, only the changed days and the subsequent
    rows that depend on them are written.
    """

    def compute_updates(changes: DataFrame, start_commit: int) -> DataFrame:
        cumulative_window = date_asc_window().rowsBetween(Window.unboundedPreceding, 0)
        affected = (
            panel.winners(only=changes.select("location").distinct())
            .withColumn("place", count_if(~col(DELETED)).over(cumulative_window))
            .withColumn(
                "changed_at", expr(f"if({COMMIT_NO} >= {start_commit}, place, NULL)")
            )
            .withColumn(
                "distance", col("place") - F.max("changed_at").over(cumulative_window)
            )
        )
        # Tombstones get their own window partition so they don't affect the metrics of live rows.
        recomputed = add_metrics(affected, rules, by=[DELETED])
        return recomputed.filter(f"distance <= {rules.history}").select(
            *METRIC_COLUMNS, DELETED
        )

    sync_derived_table(
        panel,
        metrics,
        lambda df: add_metrics(df, rules).select(*METRIC_COLUMNS),
        compute_updates,
    )


def refresh_summary(panel: KeyedTable, summary: KeyedTable) -> None:
    """Sync the summary table with the stored panel, recomputing only locations with changes."""

    def compute_updates(changes: DataFrame, _: int) -> DataFrame:
        changed_locations = changes.select("location").distinct()
        latest = summarize_panel(panel.read(only=changed_locations))
        return changed_locations.join(latest, "location", "left").withColumn(
            DELETED, isnull("last_data_date")
        )

    sync_derived_table(panel, summary, summarize_panel, compute_updates)
