"""The comparison report: build six quality-checked tables from a CSV feed.

    feed -> raw -> metrics -> panel, incidence, growth, incidence_wide, growth_wide, latest

Each run writes to its own folder under the report path: a Parquet table for each output, `checks`
with the four check results, `overview` with the panel's coverage, and a sorted copy of each report
table under `csv`. The metrics are sorted once and cached, and the daily tables and their copies are
projections that preserve that order. Stored tables act as checkpoints, so completed ones survive an
interruption or executor loss. Once everything is written, a small pointer file in `editions`
commits the run as the current version. Until then, the previous version remains intact.
"""

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from epipanel.functions.parsing import ISO_DATE, parse_date, parse_name, parse_timestamp
from epipanel.layout import DAY_KEY, GROWTH_VALUES, INCIDENCE_VALUES, STANDARD_COLUMNS
from epipanel.operators.checks import Limits, with_has_signal
from epipanel.operators.cleaning import clean_panel, filter_locations
from epipanel.operators.columns import harmonize
from epipanel.operators.comparison import compare_locations, side_by_side
from epipanel.operators.metrics import DEFAULT_RULES, MetricRules, add_metrics
from epipanel.operators.profiling import sample_location_names, summarize_panel
from epipanel.operators.summary import get_latest_values
from epipanel.operators.verdicts import check_report
from epipanel.plans.logs import log_rows, logger
from epipanel.session import cached, run_concurrently
from epipanel.sources import folders
from epipanel.sources.csv_files import (
    explaining_damage,
    find_first_usable_copy,
    read_feed,
    write_csv,
)
from epipanel.sources.tables import StageStore, read_run

_DAILY_TABLES = {
    "panel": lambda metrics: metrics.drop(*INCIDENCE_VALUES, *GROWTH_VALUES),
    "incidence": lambda metrics: metrics.select(*DAY_KEY, *INCIDENCE_VALUES),
    "growth": lambda metrics: metrics.select(*DAY_KEY, *GROWTH_VALUES),
}
_SUMMARY_TABLES = ("incidence_wide", "growth_wide", "latest")
REPORT_TABLES = (*_DAILY_TABLES, *_SUMMARY_TABLES)


@dataclass(frozen=True)
class ReportSettings:
    """Configuration for a report.

    Attributes:
        locations: the locations to include, matched exactly against trimmed names. None means all.
        compared: the locations to pivot into columns in the two wide tables. Defaults to
            `locations` or, if that is unset, to every location that has a value.
        date_format: the feed's date format; see `parse_date`.
        keep_time: whether the time of day is part of the key, for feeds with several readings a
            day. All dates in the report are then timestamps without a time zone.
        csv_copies: whether to write a CSV copy of each report table.
    """

    locations: Sequence[str] | None = None
    compared: Sequence[str] | None = None
    limits: Limits = field(default_factory=Limits)
    rules: MetricRules = DEFAULT_RULES
    date_format: str = ISO_DATE
    keep_time: bool = False
    csv_copies: bool = True

    def __post_init__(self) -> None:
        if self.keep_time and self.date_format != ISO_DATE:
            raise ValueError(f"Only dates written as {ISO_DATE} can have a time of day")


def run_report(
    spark: SparkSession,
    source: str | Sequence[str],
    output: str,
    settings: ReportSettings,
    *,
    run_id: str | None = None,
) -> str:
    """Read, validate and clean a CSV feed, write its report and return the report path.

    Replaces any previous report. Failed checks are logged and stored but do not fail the run.
    A malformed record raises `MalformedFeedError`.

    Args:
        source: the feed's path, or the paths of several copies, of which the first usable is read.
        output: the report folder. If it cannot be written, a timestamped sibling folder is used.
        run_id: the run identifier. Reuse it to resume an interrupted run.
    """
    load_feed = partial(_load_feed, spark, source, settings)
    date_parser = parse_timestamp if settings.keep_time else parse_date
    clean = partial(clean_panel, measure=settings.rules.measure, read_date=date_parser)

    @explaining_damage()
    def write(stages: StageStore) -> None:
        # Parse the CSV only once. Cleaning and the checks both read the stored result.
        raw = stages.table("raw", lambda: _prune_feed(load_feed(), settings))
        report = Report(stages, lambda: clean(raw, settings.locations), settings)
        actions = (
            report.write,
            partial(report.checks, raw),
            partial(report.overview, load_feed),
        )
        with cached(report.metrics()):
            _, checks, overview = run_concurrently(spark, *actions)
        log_rows(overview, "Panel")
        failed_checks = checks.filter("NOT passed").select(
            "check_name", "n_flagged", "n_rows"
        )
        log_rows(failed_checks, "Failed check", logging.WARNING)

    return publish(spark, output, write, run_id)


def publish(
    spark: SparkSession,
    target: str,
    write: Callable[[StageStore], None],
    run_id: str | None = None,
) -> str:
    """Call `write`, commit its tables as the current report version and return the report path.

    If writing fails at any point, the report at `target` is unchanged and the whole run is retried
    at that path with a `_yyyyMMdd_HHmmss` suffix. A second failure is raised.
    """
    target, run_id = target.rstrip("/"), run_id or uuid.uuid4().hex

    def write_and_commit(path: str) -> str:
        folders.make_folder(spark, f"{path}/editions")
        logger.info("Run %s writes to %s", run_id, get_run_folder(path, run_id))
        write(StageStore(spark, get_run_folder(path, run_id), run_id))
        version, current_run_id = _get_latest_version(spark, path)
        if current_run_id != run_id:
            folders.write_text(spark, f"{path}/editions/{version + 1}", run_id)
        return path

    try:
        return write_and_commit(target)
    except (OSError, Py4JJavaError) as error:
        logger.warning("Could not write to %s: %.300s", target, error)
        return write_and_commit(f"{target}_{dt.datetime.now():%Y%m%d_%H%M%S}")


def get_run_folder(path: str, run_id: str) -> str:
    """Return the output folder of a report run."""
    return f"{path}/runs/{run_id}"


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the folder of a report's latest committed run."""
    _, run_id = _get_latest_version(spark, path)
    if run_id is None:
        raise FileNotFoundError(f"No finished report at {path}")
    return get_run_folder(path, run_id)


def _get_latest_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    names = folders.list_folder(spark, f"{path}/editions")
    version = max((int(name) for name in names if name.isdigit()), default=0)
    return version, folders.read_text(spark, f"{path}/editions/{version}")


def compute_sorted_metrics(panel: DataFrame, rules: MetricRules) -> DataFrame:
    """Return the panel with incidence and growth metrics, globally sorted by location and date.

    The order comes from the shuffle and sort that the window functions already need. Sorting before
    the shuffle as well clusters similar rows, which greatly improves shuffle compression.
    """
    partitioned = panel.sortWithinPartitions(*DAY_KEY).repartitionByRange("location")
    return add_metrics(partitioned, rules).sortWithinPartitions(*DAY_KEY)


@dataclass(frozen=True)
class Report:
    """The stages of a report run. Requesting a table materialises it after its dependencies.

    Attributes:
        load_panel: returns the cleaned panel. Only called if the panel stage has not completed.
        panel_metrics: the result of `compute_sorted_metrics` for that panel, if the caller reuses
            it across runs.
    """

    stages: StageStore
    load_panel: Callable[[], DataFrame]
    settings: ReportSettings
    panel_metrics: DataFrame | None = None

    def write(self) -> None:
        """Write all six report tables and, if enabled, their CSV copies.

        The largest are written last, so that little work is wasted if a write to the folder fails.
        """
        spark = self.stages.spark
        with cached(self.metrics()):
            run_concurrently(spark, *(getattr(self, name) for name in _SUMMARY_TABLES))
            csv_tables = REPORT_TABLES if self.settings.csv_copies else ()
            csv_writes = (partial(self._copy, name) for name in csv_tables)
            run_concurrently(
                spark, *csv_writes, *(getattr(self, name) for name in _DAILY_TABLES)
            )

    def metrics(self) -> DataFrame:
        """Return the panel with incidence and growth metrics, computed in one window pass.

        All other tables derive from this. It is not stored, so wrap it in `cached` when requesting
        several tables.
        """

        def build() -> DataFrame:
            if self.stages.has_finished("panel"):
                return compute_sorted_metrics(self.panel(), self.settings.rules)
            if self.panel_metrics is not None:
                return self.panel_metrics
            return compute_sorted_metrics(self.load_panel(), self.settings.rules)

        return self.stages.once("metrics", build)

    def panel(self) -> DataFrame:
        """Return the cleaned panel, with one complete row per location and day."""
        return self.stages.table(
            "panel", lambda: _DAILY_TABLES["panel"](self.metrics())
        )

    def incidence(self) -> DataFrame:
        """Return the daily and 7-day incidence for each panel row."""
        return self._stage("incidence", _DAILY_TABLES["incidence"])

    def growth(self) -> DataFrame:
        """Return the weekly sums and growth factor for each panel row."""
        return self._stage("growth", _DAILY_TABLES["growth"])

    def incidence_wide(self) -> DataFrame:
        """Return the 7-day incidence, pivoted to one column per compared location."""
        return self._stage("incidence_wide", partial(self._wide, value="incidence_7d"))

    def growth_wide(self) -> DataFrame:
        """Return the growth factor, pivoted to one column per compared location."""
        return self._stage("growth_wide", partial(self._wide, value="growth_7d"))

    def latest(self) -> DataFrame:
        """Return the latest date and its metrics for each location."""
        # Without a repartition, this small table would have as many files as the daily tables.
        return self._stage(
            "latest",
            lambda df: get_latest_values(df)
            .repartition("location")
            .orderBy("location"),
        )

    def checks(self, feed: DataFrame) -> DataFrame:
        """Return the results of the four data quality checks."""
        filtered_feed = filter_locations(feed, self.settings.locations)
        limits = self.settings.limits
        return self._stage(
            "checks", lambda df: check_report(filtered_feed, df, df, limits)
        )

    def overview(self, load_full_feed: Callable[[], DataFrame]) -> DataFrame:
        """Summarise panel coverage, with sample locations from the feed if the panel is empty."""

        def build(panel: DataFrame) -> DataFrame:
            examples = (
                sorted(sample_location_names(load_full_feed()).collect())
                if panel.isEmpty()
                else []
            )
            names = lit([example.location for example in examples]).cast(
                "array<string>"
            )
            summary = summarize_panel(
                panel, with_names=self.settings.locations is not None
            )
            return summary.withColumn("example_names", names)

        return self._stage("overview", build)

    def _stage(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        # Write the panel first: resumed runs start from it, and only one job populates the cache.
        self.panel()
        return self.stages.table(name, lambda: transform(self.metrics()))

    def _wide(self, df: DataFrame, value: str) -> DataFrame:
        locations = self.settings.compared or self.settings.locations
        return (
            side_by_side(df, value, locations)
            if locations
            else compare_locations(df, value)
        )

    def _copy(self, name: str) -> None:
        if name in _DAILY_TABLES:
            df = _DAILY_TABLES[name](self.metrics())
        else:
            table = getattr(self, name)()
            df = table.orderBy(
                *(column for column in table.columns[:2] if column in DAY_KEY)
            )
        self.stages.export(get_csv_copy_path(name), df, write_csv)


def read_report(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the six tables of a report's current version."""
    return read_run(spark, get_current_version_path(spark, path), REPORT_TABLES)


def join_report_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join each panel row to its metrics and its location's `last_data_date`."""
    # Join on location first, while the rows are still narrow and sorted.
    joined = (
        tables["panel"]
        .join(tables["latest"].select("location", "last_data_date"), "location")
        .join(tables["incidence"], list(DAY_KEY))
        .join(tables["growth"], list(DAY_KEY))
    )
    return joined.select(*joined.drop("last_data_date").columns, "last_data_date")


def get_csv_copy_path(name: str) -> str:
    """Return the path of a table's CSV copy, relative to the run folder."""
    return f"csv/{name}"


def _load_feed(
    spark: SparkSession, source: str | Sequence[str], settings: ReportSettings
) -> DataFrame:
    """Load the harmonised feed with ISO dates. A single copy is used as is, regardless of size."""
    copies = [source] if isinstance(source, str) else source
    path = copies[0] if len(copies) == 1 else find_first_usable_copy(spark, copies)
    required = (*DAY_KEY, settings.rules.measure, "population")
    feed = harmonize(read_feed(spark, path), required=required)
    if settings.date_format == ISO_DATE:
        return feed
    return feed.withColumn(
        "date", parse_date("date", settings.date_format).cast("string")
    )


def _prune_feed(feed: DataFrame, settings: ReportSettings) -> DataFrame:
    """Keep only the rows and columns needed by cleaning or the checks.

    Cleaning trims location names but the checks do not, so both forms are matched.
    """
    used_columns = {"src_order", settings.rules.measure, *STANDARD_COLUMNS}
    pruned = with_has_signal(
        feed, [name for name in feed.columns if name in used_columns]
    )
    if settings.locations is None:
        return pruned
    locations = list(settings.locations)
    return pruned.filter(
        parse_name("location").isin(locations) | col("location").isin(locations)
    )
