"""Jobs over multiple landed CSV feeds: select a copy of each, ingest it and report on it.

All feeds are processed together, with `feed_name` as part of every key. An unreadable feed is
reported as an error and does not block the others.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from epipanel.functions.parsing import with_pushdown_barrier
from epipanel.layout import (
    GROWTH_VALUES,
    INCIDENCE_VALUES,
    METRIC_COLUMNS,
    SIGNAL_COLUMNS,
    STANDARD_COLUMNS,
)
from epipanel.operators.changes import find_changed_days
from epipanel.operators.checks import Limits, input_checks
from epipanel.operators.cleaning import Locations, clean_panel
from epipanel.operators.metrics import add_metrics
from epipanel.operators.summary import get_latest_values
from epipanel.operators.verdicts import check_report_per_group
from epipanel.plans.logs import log_rows
from epipanel.session import cached
from epipanel.sources.commits import StoredTable
from epipanel.sources.feed_copies import (
    choose_copies,
    read_chosen_copies,
    find_stale_copies,
    find_unusable_feeds,
)
from epipanel.sources.tables import StageStore, materialize

_FEED_KEY = ("feed_name",)
_OTHER_SIGNALS = tuple(name for name in SIGNAL_COLUMNS if name not in STANDARD_COLUMNS)


class IngestResult(NamedTuple):
    """Tables written by ingestion: the status of every copy and the lines of the chosen copies."""

    copies: DataFrame
    raw: DataFrame


def select_copies(files: DataFrame, lines: DataFrame, stages: StageStore) -> DataFrame:
    """Write each copy's status to `copies` and the feeds with no usable copy to `errors`."""
    copies = stages.table("copies", lambda: choose_copies(files, lines))
    log_rows(
        stages.table("errors", lambda: find_unusable_feeds(copies)),
        "Feed",
        logging.ERROR,
    )
    return copies


def get_raw_table(stages: StageStore) -> StoredTable:
    """Return the raw table, partitioned by `file_id` as feed names may be invalid folder names."""
    return StoredTable(stages.spark, f"{stages.folder}/raw", partition_by=["file_id"])


def ingest_feeds(
    files: DataFrame, lines: DataFrame, stages: StageStore
) -> IngestResult:
    """Overwrite the raw table with each feed's first usable copy, with harmonised columns.

    Readers see the previous version until the new one is fully written.
    """
    copies = select_copies(files, lines, stages)
    return IngestResult(
        copies, get_raw_table(stages).replace(read_chosen_copies(copies, lines))
    )


def check_feeds(
    copies: DataFrame, lines: DataFrame, limits: Limits, locations: Locations = None
) -> DataFrame:
    """Run both input checks on the given locations for each feed with a chosen copy."""
    feed = read_chosen_copies(copies, lines, STANDARD_COLUMNS + _OTHER_SIGNALS)
    # Unquoting and parsing ten columns in one generated method would exceed the JIT's size limit.
    # A generator between the two steps makes codegen emit a separate method for each.
    feed = feed.withColumn("location", with_pushdown_barrier(col("location")))
    inspection = input_checks(feed, limits, listed=locations is not None)
    return inspection.per_group(_get_feeds_with_chosen_copy(copies), locations)


def run_feed_reports(
    files: DataFrame, lines: DataFrame, stages: StageStore, limits: Limits
) -> dict[str, DataFrame]:
    """Ingest all feeds, then write `panel`, `incidence`, `growth`, `latest` and `checks` by feed.

    A feed missing a required column has an empty panel, and therefore no rows in the other tables.
    """
    copies, raw = ingest_feeds(files, lines, stages)
    feed = _to_feed_schema(raw)
    panel = stages.table("panel", lambda: clean_panel(feed, by=_FEED_KEY))
    with cached(
        add_metrics(panel, by=_FEED_KEY).select(*_FEED_KEY, *METRIC_COLUMNS)
    ) as metrics:
        builders = {
            "incidence": lambda: metrics.drop(*GROWTH_VALUES),
            "growth": lambda: metrics.drop(*INCIDENCE_VALUES),
            "latest": lambda: get_latest_values(metrics, by=_FEED_KEY),
            "checks": lambda: check_report_per_group(
                feed, metrics, limits, _get_feeds_with_chosen_copy(copies)
            ),
        }
        return {"panel": panel, **stages.tables(builders)}


def diff_stale_copies(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Diff each feed's chosen copy against its newest usable copy using `find_changed_days`."""
    copies = materialize(find_stale_copies(files, lines), "copies")
    feed = read_chosen_copies(copies.withColumn("status", lit("chosen")), lines)
    panels = clean_panel(feed.withColumnRenamed("line_no", "src_order"), by=["file_id"])
    copy_metadata = copies.select("file_id", "feed_name", "is_newest")
    panels = materialize(panels, "panels").join(copy_metadata, "file_id")
    return find_changed_days(
        panels.filter("NOT is_newest"), panels.filter("is_newest"), _FEED_KEY
    )


def _to_feed_schema(raw: DataFrame) -> DataFrame:
    """Add the `src_order` and signal columns that cleaning and the checks expect."""
    signals = {name: col("other_columns")[name] for name in _OTHER_SIGNALS}
    return raw.withColumns({"src_order": col("line_no"), **signals})


def _get_feeds_with_chosen_copy(copies: DataFrame) -> DataFrame:
    return copies.filter("status = 'chosen'").select(*_FEED_KEY)
