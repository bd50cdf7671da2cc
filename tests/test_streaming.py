"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from epipanel.layout import METRIC_COLUMNS
from epipanel.operators.metrics import add_metrics
from epipanel.queries import streams, streams_sql
from epipanel.sources.catalog import SCHEMAS, load_stream
from epipanel.streaming import panel as streaming_panel
from epipanel.streaming.panel import StreamingPanel
from epipanel.streaming.runner import await_streams
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    land,
    report,
    rows_of,
)

STREAMED_TABLES = {
    "stream_ingest_lines": "feed_lines",
    "stream_clean_panel": "daily_reports",
    "stream_metrics": "daily_reports",
    "stream_latest_summary": "daily_reports",
    "stream_input_checks": "daily_reports",
    "stream_watchlist_alerts": "daily_reports",
    "stream_upsert_revisions": "report_revisions",
}


def remove_last_commit(output_dir):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in output_dir.rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_batch_replay_after_restart_does_not_drop_or_duplicate_rows(
    spark, awkward_dir, tmp_path, name
):
    query = getattr(streams, name)
    source_table = f"{STREAMED_TABLES[name]}.parquet"
    landing_dir = tmp_path / "landed"
    output_dir = tmp_path / "output"
    late_file = Path(source_table) / "part-00000.parquet"
    shutil.copytree(awkward_dir, landing_dir)
    (landing_dir / late_file).unlink()

    query(spark, str(landing_dir), str(output_dir))
    remove_last_commit(output_dir)
    shutil.copy(awkward_dir / late_file, landing_dir / late_file)
    result = query(spark, str(landing_dir), str(output_dir))
    assert_matches_sql(result, getattr(streams_sql, name.upper()), awkward_dir)


def test_tables_are_current_after_every_batch(spark, tmp_path):
    pipeline = StreamingPanel(
        spark, str(tmp_path / "live"), keep_metrics=True, keep_summary=True
    )

    def process_batch(*reports):
        land(tmp_path, "daily_reports", reports)
        await_streams(
            pipeline.start(load_stream(spark, str(tmp_path), "daily_reports"))
        )
        assert_rows_equal(
            pipeline.metrics.read(),
            add_metrics(pipeline.panel.read()).select(*METRIC_COLUMNS),
        )
        return rows_of(
            pipeline.summary.read(), "location", "last_data_date", "cases_7d"
        )

    first_summary = process_batch(report(50, "A", 2, 5), report(51, "B", 1, 7))
    assert first_summary == [("A", day(2), 5), ("B", day(1), 7)]
    # A's late-arriving day is counted. An incomplete report with a lower src_order removes B's only row.
    assert process_batch(report(60, "A", 1, 10), report(3, "B", 1, None)) == [
        ("A", day(2), 15)
    ]
    assert process_batch(report(4, "B", 1, 8), report(2, "A", 2, 1)) == [
        ("A", day(2), 11)
    ]


def test_running_stream_ingests_new_files(spark, tmp_path):
    land(tmp_path, "daily_reports", [report(1, "A", 1, 5)])
    pipeline = StreamingPanel(spark, str(tmp_path / "live"))
    stream = pipeline.start(
        load_stream(spark, str(tmp_path), "daily_reports"), every="1 second"
    )
    try:
        stream.processAllAvailable()
        land(tmp_path, "daily_reports", [report(2, "A", 2, 6)])
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert rows_of(pipeline.panel.read(), "new_cases") == [(5,), (6,)]


def test_restart_recovers_from_failure_between_table_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def inject_failure(*_):
        raise OSError("made-up failure")

    def run_stream():
        pipeline = StreamingPanel(spark, str(tmp_path), keep_metrics=True)
        await_streams(
            pipeline.start(
                load_stream(spark, awkward_dir, "daily_reports", files_per_batch=1)
            )
        )
        return pipeline.metrics.read()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(streaming_panel, "refresh_metrics", inject_failure)
        run_stream()
    assert_matches_sql(run_stream(), streams_sql.STREAM_METRICS, awkward_dir)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_starts_with_empty_source_folder(spark, tmp_path, name):
    (tmp_path / f"{STREAMED_TABLES[name]}.parquet").mkdir()
    for static_table in SCHEMAS.keys() - {STREAMED_TABLES[name]}:
        land(tmp_path, static_table, [])
    assert getattr(streams, name)(spark, str(tmp_path)).collect() == []


def test_alerts_count_rows_received_before_location_was_watchlisted(spark, tmp_path):
    land(tmp_path, "watchlists", [])
    for day_number in 1, 2:
        land(
            tmp_path,
            "daily_reports",
            [report(day_number, "A", day_number, 5, population=None)],
        )
        alerts = streams.stream_watchlist_alerts(
            spark, str(tmp_path), str(tmp_path / "alerts")
        )
        land(tmp_path, "watchlists", [(7, "A")])
    assert rows_of(alerts, "list_id", "reason", "n_rows") == [(7, "no_population", 2)]
