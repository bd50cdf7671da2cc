"""Tests that landing CSV files as tables preserves query results."""

import pytest

from epipanel import cli
from epipanel.operators.columns import LayoutError
from epipanel.plans.landing import PLAIN_TABLES, land_table
from epipanel.queries import cleaning, feeds, inputs
from epipanel.sources.catalog import load
from epipanel.sources.csv_files import write_csv
from tests.support import day, rows_of, session_setting


def test_landing_harmonizes_column_names_and_preserves_line_order(spark, tmp_path):
    source = tmp_path / "feed.csv"
    source.write_text(
        "Country,Fecha,New Cases,POP,Ref\nA,2021-01-01,5,9,x\nA,2021-01-01,<5,9,x\n"
    )
    assert (
        cli.main(["land", "daily_reports", str(source), "--data", str(tmp_path)]) == 0
    )
    landed = rows_of(
        inputs.feed(spark, str(tmp_path)), "src_order", "new_cases", "received_at"
    )
    assert landed == [(1, "5", None), (2, "<5", None)]
    assert rows_of(cleaning.clean_panel(spark, str(tmp_path))) == [
        ("A", day(1), 5, 9, 0)
    ]
    with pytest.raises(LayoutError, match="list_id"):
        land_table(spark, str(source), str(tmp_path), "watchlists")


@pytest.mark.parametrize("name", PLAIN_TABLES)
def test_exported_table_round_trips_except_for_null_tokens(
    spark, awkward_dir, tmp_path, name
):
    original = load(spark, awkward_dir, name)
    write_csv(original, str(tmp_path / "csv"))
    landed = land_table(spark, str(tmp_path / "csv"), str(tmp_path), name)
    assert landed.dtypes == original.dtypes
    assert rows_of(landed) == rows_of(original.replace(["", "NA", "NaN", "n/a"], None))


def test_landed_copies_preserve_lines_and_validation_status(
    spark, awkward_dir, tmp_path
):
    files, lines = map(rows_of, inputs.load_landed_files(spark, awkward_dir))
    paths_by_feed, expected_lines = {}, []
    for file_id, feed_name, _, file_name, header, _ in files:
        paths_by_feed.setdefault(feed_name, []).append(str(tmp_path / file_name))
        if header is not None:
            file_lines = [
                text for line_file_id, _, text in lines if line_file_id == file_id
            ]
            (tmp_path / file_name).write_text(
                "\n".join([header, *file_lines, ""]), encoding="utf-8"
            )
            expected_lines += file_lines
    options = [
        arg for name, paths in paths_by_feed.items() for arg in ("--feed", name, *paths)
    ]
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        assert cli.main(["land-copies", *options, "--data", str(tmp_path)]) == 0

    landed = rows_of(load(spark, str(tmp_path), "feed_lines"))
    assert [text for *_, text in landed] == expected_lines
    statuses = [
        rows_of(feeds.source_fallback(spark, d)) for d in (awkward_dir, str(tmp_path))
    ]
    assert [row[1:] for row in statuses[0]] == [row[1:] for row in statuses[1]]
