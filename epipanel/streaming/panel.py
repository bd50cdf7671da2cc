"""Incrementally update the panel, metrics and summary from streams of reports and revisions.

Since any day can still change, Spark's state store would have to hold the whole panel forever.
These queries are therefore stateless. Each micro-batch is deduplicated and upserted into the stored
table, where row precedence depends only on the data, so arrival order and replays have no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from epipanel.layout import DAY_KEY, PANEL_COLUMNS, PANEL_SCHEMA
from epipanel.operators.cleaning import coerce_types, first_reports
from epipanel.operators.metrics import SNAP_TO_ZERO_RULES
from epipanel.plans.incremental import (
    RevisedPanel,
    get_metrics_table,
    refresh_metrics,
    refresh_summary,
    get_summary_table,
)
from epipanel.sources.commits import DELETED, KeyedTable
from epipanel.streaming.runner import start_foreach_batch


class StreamingPanel:
    """Maintains the `panel` table, and optionally `metrics` and `summary`, from a report stream."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        keep_metrics: bool = False,
        keep_summary: bool = False,
    ) -> None:
        self.folder = folder
        self.keep_metrics = keep_metrics
        self.keep_summary = keep_summary
        self.panel = KeyedTable(
            spark,
            f"{folder}/panel",
            DAY_KEY,
            schema=f"{PANEL_SCHEMA}, src_order bigint",
            # Bitwise NOT prioritizes the lowest src_order and, unlike negation, cannot overflow.
            precedence="~src_order",
            cluster_by=["location"],
        )
        self.metrics = get_metrics_table(spark, folder)
        self.summary = get_summary_table(spark, folder)

    def start(self, reports: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume updating the tables from a stream of reports."""
        return start_foreach_batch(
            reports, self.add, f"{self.folder}/checkpoint", every
        )

    def add(self, reports: DataFrame) -> None:
        """Upsert one batch of reports.

        An incomplete first report is stored as a tombstone, which removes a complete report that
        arrived earlier and suppresses those that arrive later.
        """
        deduplicated = first_reports(coerce_types(reports)).fillna(
            0.0, ["people_vaccinated"]
        )
        is_incomplete = expr("new_cases IS NULL OR population IS NULL").alias(DELETED)
        self.panel.merge(
            deduplicated.select(*PANEL_COLUMNS, "src_order", is_incomplete)
        )
        if self.keep_metrics:
            refresh_metrics(self.panel, self.metrics, SNAP_TO_ZERO_RULES)
        if self.keep_summary:
            refresh_summary(self.panel, self.summary)


def stream_revisions(
    revisions: DataFrame, panel: RevisedPanel, every: str | None = None
) -> StreamingQuery:
    """Start or resume merging a stream of revisions into a stored panel."""
    return start_foreach_batch(
        revisions, panel.revise, f"{panel.folder}/checkpoint", every
    )
