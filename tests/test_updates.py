"""Tests for appends, revisions, replayed batches and failed writes on stored tables."""

import datetime as dt
import re

import pytest
from pyspark.sql.functions import col

from epipanel.layout import METRIC_COLUMNS
from epipanel.operators.metrics import add_metrics
from epipanel.plans import feeds, incremental
from epipanel.queries import inputs, updates_sql
from epipanel.sources.catalog import SCHEMAS, load
from epipanel.sources.commits import DELETED, KeyedTable, StoredTable
from epipanel.sources.tables import StageStore, read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    get_file_mtimes,
    land,
    make_panel,
    get_physical_plan,
    rows_of,
    table,
)

SIMULATED_FAILURE = "made-up failure"


def make_revision_row(revision_id, location, day_no, cases, hour=0, withdrawn=None):
    issued_at = dt.datetime(2021, 6, 1, hour)
    return (
        revision_id,
        location,
        str(day(day_no)),
        cases,
        "100000",
        None,
        withdrawn,
        issued_at,
    )


def make_revisions_df(spark, *rows):
    return table(spark, SCHEMAS["report_revisions"], rows)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.replace(spark.range(2))
    failing_df = spark.range(9).selectExpr(
        f"if(id < 8, id, raise_error('{SIMULATED_FAILURE}')) AS id"
    )
    with pytest.raises(Exception, match=SIMULATED_FAILURE):
        stored_table.replace(failing_df)
    assert rows_of(stored_table.read()) == [(0,), (1,)]
    stored_table.replace(spark.range(5, 6))
    assert rows_of(stored_table.read()) == [(5,)]
    assert stored_table.superseded() == [
        f"{tmp_path}/commit_no={commit_no}" for commit_no in (1, 2)
    ]


def test_tombstone_survives_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), ["key"], precedence="version", max_commits=2
    )
    changes = [
        ("a", 1, False),
        ("b", 5, True),
        ("a", 3, False),
        ("b", 4, False),
        ("a", 2, False),
    ]
    for change in changes:
        keyed_table.merge(
            table(spark, f"key string, version int, {DELETED} boolean", [change])
        )
    assert rows_of(keyed_table.read()) == [("a", 3)]
    assert len(keyed_table.stored.commits()) == 2


def test_append_uses_history_without_rewriting_or_duplicating_rows(spark, tmp_path):
    cases_with_gap = {day_no: day_no for day_no in (*range(1, 20), 200)}
    panel_df = make_panel(
        spark, {"Paused": cases_with_gap, "Steady": range(30), "New": {25: 3, 26: 4}}
    )
    daily_metrics = incremental.DailyMetrics(spark, str(tmp_path))
    daily_metrics.append(panel_df.filter(col("date") <= day(20)))
    initial_mtimes = get_file_mtimes(tmp_path)
    daily_metrics.append(panel_df.filter(col("date").between(day(21), day(25))))
    for batch_df in (panel_df.filter(col("date") > day(23)), panel_df):
        daily_metrics.append(batch_df)
        assert_rows_equal(
            daily_metrics.table.read().drop("run_no"), add_metrics(panel_df)
        )
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert rows_of(daily_metrics.table.read().select("run_no").distinct()) == [
        (1,),
        (2,),
        (3,),
    ]


def test_append_keeps_new_rows_despite_mistyped_year_or_late_arrival(spark, tmp_path):
    cases = {day_no: day_no for day_no in range(1, 101)}
    panel_df = make_panel(
        spark, {"Mistyped": cases | {3700: 1}, "Late": cases, "Just late": cases}
    )
    new_days = {
        "Mistyped": 100,
        "Late": 20,
        "Just late": 99 - incremental.EXTRA_TAIL_ROWS,
    }
    is_new = " OR ".join(
        f"location = '{name}' AND date = '{day(n)}'" for name, n in new_days.items()
    )
    daily_metrics = incremental.DailyMetrics(spark, str(tmp_path))
    daily_metrics.append(panel_df.filter(f"NOT ({is_new})"))
    for batch_df in (panel_df.filter(is_new), panel_df):
        daily_metrics.append(batch_df)
        appended_df = daily_metrics.table.read().filter("run_no > 1").drop("run_no")
        assert_rows_equal(appended_df, add_metrics(panel_df).filter(is_new))


def test_revisions_are_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    panel = incremental.RevisedPanel(spark, str(tmp_path))
    metrics = incremental.get_metrics_table(spark, str(tmp_path))
    panel.start_from(inputs.panel(spark, awkward_dir))
    revisions_df = load(spark, awkward_dir, "report_revisions")
    for batch_filter in (
        "revision_id >= 100",
        "revision_id < 60",
        "revision_id BETWEEN 30 AND 120",
    ):
        panel.revise(revisions_df.filter(batch_filter))
        incremental.refresh_metrics(panel.table, metrics)
    assert_matches_sql(panel.read(), updates_sql.UPSERT_REVISIONS, awkward_dir)
    assert_matches_sql(metrics.read(), updates_sql.REFRESH_METRICS, awkward_dir)


def test_invalid_revisions_are_quarantined_once(spark, tmp_path):
    panel = incremental.RevisedPanel(spark, str(tmp_path))
    panel.start_from(make_panel(spark, {"A": [1, 2]}))
    invalid_rows = [
        make_revision_row(1, "A", 1, "n/a"),
        make_revision_row(1, "A", 1, "n/a"),
        make_revision_row(2, " ", 1, "3"),
    ]
    for _ in range(2):
        panel.revise(
            make_revisions_df(
                spark, *invalid_rows, make_revision_row(3, "A", 2, None, withdrawn=True)
            )
        )
    quarantined_rows = rows_of(
        panel.quarantine.read(), "revision_id", "new_cases", "reason"
    )
    assert quarantined_rows == [(1, "n/a", "no_cases"), (2, "3", "no_location")]
    assert rows_of(panel.read(), "date", "new_cases", "revision_id") == [
        (day(1), 1, None)
    ]


def test_refresh_writes_only_rows_affected_by_revisions(spark, tmp_path):
    panel = incremental.RevisedPanel(spark, str(tmp_path))
    metrics = incremental.get_metrics_table(spark, str(tmp_path))
    panel.start_from(
        make_panel(spark, dict.fromkeys(("Changed", "Cut", "Untouched"), range(60)))
    )
    incremental.refresh_metrics(panel.table, metrics)
    changes = make_revision_row(1, "Changed", 20, "500"), make_revision_row(
        2, "Cut", 20, None, withdrawn=True
    )
    panel.revise(make_revisions_df(spark, *changes))
    for _ in range(2):
        incremental.refresh_metrics(panel.table, metrics)

    assert_rows_equal(metrics.read(), add_metrics(panel.read()).select(*METRIC_COLUMNS))
    written_df = metrics.stored.read_commits(metrics.stored.commits()[1:])
    affected_keys = [
        (name, day(day_no)) for name in ("Changed", "Cut") for day_no in range(20, 34)
    ]
    assert rows_of(written_df, "location", "date") == affected_keys


def test_compaction_does_not_rebuild_metrics_or_rewrite_panel(spark, tmp_path):
    panel = incremental.RevisedPanel(spark, str(tmp_path))
    metrics = incremental.get_metrics_table(spark, str(tmp_path))
    panel.table.max_commits = 3
    panel.start_from(
        make_panel(spark, {f"L{n}": range(n, 500 * n, n) for n in range(1, 41)})
    )
    incremental.refresh_metrics(panel.table, metrics)
    for revision_id in range(1, 7):
        panel.revise(
            make_revisions_df(
                spark, make_revision_row(revision_id, f"L{revision_id}", 20, "7")
            )
        )
        # The third revision's commit is compacted before any refresh has processed it.
        if revision_id != 3:
            incremental.refresh_metrics(panel.table, metrics)

    assert_rows_equal(metrics.read(), add_metrics(panel.read()).select(*METRIC_COLUMNS))
    row_counts_df = (
        metrics.stored.read_commits(metrics.stored.commits()[1:])
        .groupBy("commit_no")
        .count()
    )
    assert [count for _, count in rows_of(row_counts_df)] == [14, 14, 28, 14, 14]
    assert [commit.folds_from for commit in panel.table.stored.commits()] == [
        None,
        2,
        None,
    ]
    single_location_df = panel.table.read(
        only=table(spark, "location string", [("L1",)])
    )
    assert re.search(
        r"PartitionFilters: \[.*bucket#\d+L = \d",
        get_physical_plan(single_location_df, "formatted"),
    )


def test_twenty_single_row_merges_each_write_fourteen_metric_rows(spark, tmp_path):
    panel = incremental.RevisedPanel(spark, str(tmp_path))
    metrics = incremental.get_metrics_table(spark, str(tmp_path))
    panel.start_from(
        make_panel(spark, {f"L{n}": range(n, 60 * n, n) for n in range(1, 21)})
    )
    incremental.refresh_metrics(panel.table, metrics)
    for revision_id in range(1, 21):
        panel.revise(
            make_revisions_df(
                spark, make_revision_row(revision_id, f"L{revision_id}", 20, "7")
            )
        )
        incremental.refresh_metrics(panel.table, metrics)
        assert metrics.stored.read_commits(metrics.stored.commits()[-1:]).count() == 14

    assert any(commit.folds_from for commit in panel.table.stored.commits())
    assert_rows_equal(metrics.read(), add_metrics(panel.read()).select(*METRIC_COLUMNS))


def test_empty_feed_name_is_allowed(spark, tmp_path):
    land(
        tmp_path,
        "feed_files",
        [(1, "", 1, "a.csv", "location,date,new_cases,population")],
    )
    land(tmp_path, "feed_lines", [(1, n, f"A,{day(n)},5,100000") for n in range(1, 61)])
    stages = StageStore(spark, str(tmp_path / "out"))
    files_df, lines_df = inputs.load_landed_files(spark, str(tmp_path))
    tables = feeds.run_feed_reports(files_df, lines_df, stages, inputs.LIMITS)
    for df in feeds.get_raw_table(stages).read(), *tables.values():
        assert set(rows_of(df, "feed_name")) == {("",)}


def test_ingest_keeps_other_columns_and_reports_unusable_feeds(
    spark, awkward_dir, tmp_path
):
    stages = StageStore(spark, str(tmp_path))
    tables = feeds.run_feed_reports(
        *inputs.load_landed_files(spark, awkward_dir), stages, inputs.LIMITS
    )
    aliased_rows = (
        feeds.get_raw_table(stages).read().filter("feed_name = 'aliased'").collect()
    )
    other_columns = [row.other_columns for row in aliased_rows]
    assert {tuple(columns) for columns in other_columns} == {('ref.no,_"old"',)}
    assert {'ref.no,_"old"': "1"} in other_columns and {
        'ref.no,_"old"': None
    } in other_columns
    errors_df = read_table(spark, str(tmp_path / "errors"))
    assert rows_of(errors_df) == [("retired", 1, "No usable copy: malformed")]
    expected_counts = [(name, 4) for name in ("007", "a/b=c ü", "aliased", "plain")]
    assert rows_of(tables["checks"].groupBy("feed_name").count()) == expected_counts
