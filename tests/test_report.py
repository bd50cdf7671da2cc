"""End-to-end tests for the report, profiling and watchlist jobs and their CLI."""

import csv
import datetime as dt
import logging
import re
import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest

from epipanel import cli
from epipanel.operators.checks import Limits
from epipanel.operators.columns import LayoutError
from epipanel.plans.exports import compare_reports
from epipanel.plans.profile import run_profile
from epipanel.plans.report import (
    REPORT_TABLES,
    Report,
    ReportSettings,
    get_current_version_path,
    read_report,
    get_run_folder,
    run_report,
)
from epipanel.plans.watchlist_reports import run_watchlist_reports
from epipanel.queries import checks, cleaning_sql, comparisons_sql, inputs, reports
from epipanel.queries.index import all_queries
from epipanel.sources.csv_files import MalformedFeedError, read_csv
from epipanel.sources.tables import StageStore, read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    get_file_mtimes,
    rows_of,
)

SETTINGS = ReportSettings(
    locations=["North", "South End"], limits=Limits(today=day(15))
)


def write_feed(path, header, rows):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header.split(","), *rows])
    return str(path)


def read_records(folder):
    records = []
    for file in sorted(folder.glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as lines:
            records += csv.DictReader(lines)
    return records


def read_report_rows(spark, path):
    return {name: rows_of(df) for name, df in read_report(spark, path).items()}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    rows = [
        (
            location,
            day(day_number),
            day_number * scale,
            200_000,
            'said "maybe",\nthen left',
        )
        for day_number in range(1, 16)
        for scale, location in enumerate(["North", " South End", "Elsewhere"], start=1)
    ]
    late_duplicate = ("North", day(1), 999, 200_000, "")
    invalid_date_row = ("North", "n/a", 1, 200_000, "")
    path = tmp_path_factory.mktemp("source") / "feed.csv"
    return write_feed(
        path,
        "Entity,Fecha,New Cases,POP,Notes",
        [*rows, late_duplicate, invalid_date_row],
    )


@pytest.fixture(scope="module")
def finished(spark, source, tmp_path_factory):
    return run_report(spark, source, str(tmp_path_factory.mktemp("report")), SETTINGS)


@pytest.fixture(scope="module")
def edition(spark, finished):
    return get_current_version_path(spark, finished)


def test_report_compares_listed_locations(spark, finished, edition):
    tables = read_report(spark, finished)
    last_date = day(15)
    assert [tuple(row) for row in tables["latest"].collect()] == [
        ("North", last_date, last_date, 6, last_date, 2.4, 84, 35),
        ("South End", last_date, last_date, 12, last_date, 2.4, 168, 70),
    ]
    assert [df.count() for df in tables.values()] == [30, 30, 30, 15, 8, 2]
    assert tables["growth_wide"].columns == ["date", "north", "south_end"]
    overview = rows_of(read_table(spark, f"{edition}/overview"))
    assert overview == [(30, day(1), last_date, 2, "North|South End", [])]


def test_every_table_has_matching_sorted_csv_copy(spark, finished, edition):
    for name, df in read_report(spark, finished).items():
        keys = [
            list(record.values())[:2]
            for record in read_records(Path(edition, "csv", name))
        ]
        assert keys == sorted(keys)
        assert rows_of(read_csv(spark, f"{edition}/csv/{name}", df.schema)) == rows_of(
            df
        )


def test_failed_check_is_recorded_without_aborting_run(spark, edition):
    failed_checks = read_table(spark, f"{edition}/checks").filter("NOT passed")
    assert rows_of(failed_checks, "check_name", "n_rows", "n_flagged") == [
        ("key_completeness", 17, 1)
    ]


def test_new_run_replaces_all_locations_report(spark, source, finished, tmp_path):
    tables = read_report(
        spark, run_report(spark, source, str(tmp_path), ReportSettings())
    )
    assert tables["growth_wide"].columns == ["date", "Elsewhere", "North", "South End"]
    assert [df.count() for df in tables.values()] == [45, 45, 45, 15, 8, 3]
    csv_records = read_records(
        Path(get_current_version_path(spark, str(tmp_path)), "csv", "panel")
    )
    assert csv_records == sorted(
        csv_records, key=lambda record: (record["location"], record["date"])
    )
    run_report(spark, source, str(tmp_path), SETTINGS)
    assert read_report_rows(spark, str(tmp_path)) == read_report_rows(spark, finished)


def test_interrupted_run_resumes_without_source_feed(spark, source, finished, tmp_path):
    run_report(spark, source, str(tmp_path), SETTINGS, run_id="monday")
    # Simulate a run that was interrupted while writing the growth table.
    run_dir = Path(get_run_folder(str(tmp_path), "monday"))
    (run_dir / "growth" / "_FINISHED").unlink()
    (run_dir / "growth" / "part-99999.parquet").write_text("cut short")
    with pytest.raises(FileNotFoundError):
        read_report(spark, str(tmp_path))

    completed_mtimes = {
        name: get_file_mtimes(run_dir / name)
        for name in REPORT_TABLES
        if name != "growth"
    }
    run_report(spark, "/no/such/feed.csv", str(tmp_path), SETTINGS, run_id="monday")
    assert read_report_rows(spark, str(tmp_path)) == read_report_rows(spark, finished)
    assert completed_mtimes == {
        name: get_file_mtimes(run_dir / name) for name in completed_mtimes
    }

    all_mtimes = get_file_mtimes(tmp_path)
    run_report(spark, "/no/such/feed.csv", str(tmp_path), SETTINGS, run_id="monday")
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_failing_shared_stage_is_attempted_once(spark, tmp_path):
    load_panel = Mock(side_effect=OSError("made-up failure"))
    with pytest.raises(OSError, match="made-up failure"):
        Report(StageStore(spark, str(tmp_path)), load_panel, SETTINGS).write()
    assert load_panel.call_count == 1


def test_resuming_completed_report_modifies_no_files(spark, awkward_dir, tmp_path):
    first_result = reports.report_resume(spark, awkward_dir, str(tmp_path))
    all_mtimes = get_file_mtimes(tmp_path)
    assert_rows_equal(
        reports.report_resume(spark, "/no/such/tables", str(tmp_path)), first_result
    )
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_partial_write_failure_preserves_previous_report(spark, finished, tmp_path):
    target = str(shutil.copytree(finished, tmp_path / "report"))
    Path(get_run_folder(target, "next")).mkdir()
    Path(get_run_folder(target, "next"), "growth").write_text("in the way of one table")
    rows = [
        ("North", day(day_number), cases, 2e5)
        for day_number, cases in {1: 1, 2: 9, 20: 2}.items()
    ]
    feed = write_feed(tmp_path / "feed.csv", "location,date,new_cases,population", rows)
    path = run_report(spark, feed, target, SETTINGS, run_id="next")
    assert re.fullmatch(r"report_\d{8}_\d{6}", Path(path).name)
    assert read_report_rows(spark, target) == read_report_rows(spark, finished)
    assert rows_of(compare_reports(spark, target, path)) == [
        ("North", 1, 13, 1, day(15), day(20), 6, 2, 2.4, None),
        ("South End", 0, 15, 0, day(15), None, 12, None, 2.4, None),
    ]


def test_malformed_feed_without_fallback_produces_no_report(spark, tmp_path):
    # The unclosed quote is synthetic test data.
    lines = [
        f"A,{day(n)},1,9," + ('"oops' if n == 10 else "fine") for n in range(1, 101)
    ]
    (tmp_path / "feed.csv").write_text(
        "\n".join(["location,date,new_cases,pop,note", *lines])
    )
    with pytest.raises(
        MalformedFeedError, match="line 11 of .*feed.csv: a quote never closes"
    ):
        run_report(
            spark,
            str(tmp_path / "feed.csv"),
            str(tmp_path / "report"),
            ReportSettings(),
        )
    with pytest.raises(FileNotFoundError):
        read_report(spark, str(tmp_path / "report"))


def test_keep_time_includes_time_of_day_in_key(spark, tmp_path):
    timestamps = (
        "2021-01-01T18:30:00",
        "2021-01-01",
        "2021-01-01 00:00:00",
        "2021-01-01 25:00:00",
    )
    rows = [("A", timestamp, 2**n, 100_000) for n, timestamp in enumerate(timestamps)]
    feed = write_feed(tmp_path / "feed.csv", "location,date,new_cases,population", rows)
    path = run_report(
        spark, feed, str(tmp_path / "report"), ReportSettings(keep_time=True)
    )
    expected = [(dt.datetime(2021, 1, 1), 2), (dt.datetime(2021, 1, 1, 18, 30), 3)]
    assert rows_of(read_report(spark, path)["growth"], "date", "cases_7d") == expected
    (latest,) = read_records(
        Path(get_current_version_path(spark, path), "csv", "latest")
    )
    assert latest["last_data_date"].startswith("2021-01-01 18:30:00")


def test_check_only_measures_affect_checks_but_are_not_stored(spark, tmp_path):
    rows = [
        ("A", day(1), 1, 9, ""),
        ("A", day(30), "", 9, 5),
        ("A", day(31), "", 9, "x"),
    ]
    feed = write_feed(
        tmp_path / "feed.csv", "location,date,new_cases,pop,total_deaths", rows
    )
    settings = ReportSettings(limits=SETTINGS.limits, keep_time=True, csv_copies=False)
    version_path = get_current_version_path(
        spark, run_report(spark, feed, str(tmp_path / "report"), settings)
    )
    date_check = read_table(spark, f"{version_path}/checks").filter(
        "check_name = 'no_future_dates'"
    )
    assert rows_of(date_check, "n_rows", "n_flagged") == [(2, 1)]
    assert "total_deaths" not in read_table(spark, f"{version_path}/raw").columns


def test_unwritable_target_falls_back_to_timestamped_folder(
    spark, source, finished, tmp_path
):
    target = tmp_path / "report"
    target.write_text("someone else's file")
    path = run_report(spark, source, str(target), SETTINGS)
    assert re.fullmatch(r"report_\d{8}_\d{6}", Path(path).name)
    assert read_report_rows(spark, path) == read_report_rows(spark, finished)
    assert target.read_text() == "someone else's file"


def test_empty_report_lists_example_locations_from_feed(spark, source, tmp_path):
    path = run_report(spark, source, str(tmp_path), ReportSettings(locations=["north"]))
    assert not any(read_report_rows(spark, path).values())
    overview = read_table(
        spark, f"{get_current_version_path(spark, path)}/overview"
    ).first()
    assert overview.example_names == ["North", "South End", "Elsewhere"]


def test_missing_population_column_is_named_in_error(spark, tmp_path):
    feed = write_feed(
        tmp_path / "feed.csv", "location,date,new_cases", [("A", day(1), 1)]
    )
    with pytest.raises(LayoutError, match="Missing required columns: population"):
        run_report(spark, feed, str(tmp_path / "report"), SETTINGS)


def test_profile_counts_raw_rows_and_tolerates_missing_measure(spark, tmp_path):
    listed_rows = [
        ("B", "junk", -4),
        ("B", day(3), "x"),
        (" A", day(1), 99),
        ("A", day(1), 1),
    ]
    rows = [*listed_rows, ("C", day(9), 500)]
    feed = write_feed(tmp_path / "feed.csv", "location,date,new_cases", rows)
    profile = run_profile(spark, feed, str(tmp_path), ["A", "B"])
    assert rows_of(profile) == [
        (3, "2021-01-01 00:00:00 -> 2021-01-03 00:00:00", -4, 99, 25, None)
    ]
    sample = [record["new_cases"] for record in read_records(tmp_path / "sample")]
    assert sample == ["99.0", "1.0", "", "-4.0"]
    types = [record["column_type"] for record in read_records(tmp_path / "columns")]
    assert types == ["string", "date", "double"]


def test_each_watchlist_gets_tables_and_check_results(
    spark, awkward_dir, tmp_path, caplog
):
    feed = inputs.feed(spark, awkward_dir)
    watchlists = inputs.watchlists(spark, awkward_dir)
    with caplog.at_level(logging.WARNING, "epipanel"):
        stages = StageStore(spark, str(tmp_path))
        tables = run_watchlist_reports(feed, watchlists, stages, inputs.LIMITS)
    assert_matches_sql(
        tables["panel"], cleaning_sql.CLEAN_LISTED_LOCATIONS, awkward_dir
    )
    assert_matches_sql(
        tables["side_by_side"], comparisons_sql.COMPARE_WATCHLISTS, awkward_dir
    )
    assert rows_of(tables["unmatched_lists"]) == [(2,), (3,), (4,)]
    assert "List matches nothing: list_id=3" in caplog.text
    for name in (
        "no_future_dates",
        "key_completeness",
        "incidence_range",
        "growth_sanity",
    ):
        standalone = getattr(checks, f"check_{name}")(spark, awkward_dir)
        stored = tables["checks"].filter(f"check_name = '{name}'")
        assert_rows_equal(
            stored.select("list_id", "passed"), standalone.select("list_id", "passed")
        )


def test_cli_report_supports_fallback_source_and_custom_measure(
    spark, tmp_path, capsys
):
    rows = [
        ("Vale", f"{day(day_number):%d/%m/%Y}", 2, 100_000)
        for day_number in range(1, 61)
    ]
    feed = write_feed(tmp_path / "feed.csv", "country,date,new_deaths,population", rows)
    output = str(tmp_path / "report")
    options = [
        "--measure",
        "new_deaths",
        "--date-format",
        "dd/MM/yyyy",
        "--no-csv",
        "--strict",
    ]
    command = [
        "report",
        "/no/such/copy.csv",
        feed,
        "--output",
        output,
        "--today",
        str(day(58)),
    ]
    assert cli.main(command + options) == cli.FAILED_CHECK
    version_path = get_current_version_path(spark, output)
    assert capsys.readouterr().out == f"{version_path}\n"
    latest = read_report(spark, output)["latest"]
    assert rows_of(latest, "last_data_date", "cases_7d") == [(day(60), 14)]
    assert not Path(version_path, "csv").exists()


def test_cli_reports_missing_feed_path(spark, tmp_path, capsys):
    assert (
        cli.main(["profile", "/no/such.csv", "--output", str(tmp_path)])
        == cli.FAILED_TO_RUN
    )
    assert "/no/such.csv" in capsys.readouterr().err


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(all_queries())
    assert (
        cli.main(
            ["query", "clean_panel", "--data", awkward_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    result = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result, cleaning_sql.CLEAN_PANEL, awkward_dir)


def test_cli_query_accepts_only_supported_options(spark, awkward_dir, capsys):
    command = ["query", "compare_growth", "--data", awkward_dir, "--compare", "Flat"]
    assert cli.main(command) == 0
    assert "|2024-09-14|1.0|" in capsys.readouterr().out.replace(" ", "")
    assert cli.main([*command, "--today", "2024-01-01"]) == cli.FAILED_TO_RUN
    assert "compare_growth does not take --today" in capsys.readouterr().err


def test_docs_list_every_query():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"(?m)^\| `(\w+)` \|", query_docs) == list(all_queries())
