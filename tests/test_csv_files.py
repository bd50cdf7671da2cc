"""Tests for reading and writing CSV files. The malformed files are synthetic."""

import csv
import io
import random

import pytest

from epipanel.functions import csv_lines
from epipanel.operators.cleaning import clean_panel
from epipanel.operators.columns import LayoutError
from epipanel.plans.exports import export_sorted
from epipanel.queries import feeds, inputs
from epipanel.sources import csv_files
from epipanel.sources.csv_files import (
    MalformedFeedError,
    NoUsableCopyError,
    diagnose_copy,
    explaining_damage,
    find_first_usable_copy,
    read_feed,
)
from epipanel.sources.tables import save
from tests.support import rows_of, session_setting

HEADER = "location,date,new_cases,population\n"
LINE = "A,2021-01-01,5,1000\n"
BODY = LINE * 60


def write(directory, text, name="feed.csv"):
    (directory / name).write_bytes(text.encode())
    return str(directory / name)


@pytest.fixture(params=["128m", "17"], ids=["whole files", "tiny splits"])
def either_size(spark, request):
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", request.param),
        session_setting(spark, "spark.sql.files.maxPartitionNum", "3"),
    ):
        yield


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_round_trip_preserves_values_except_empty_strings(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = rows_of(inputs.feed(spark, data_dir).replace("", None))
    assert rows_of(feeds.csv_round_trip(spark, data_dir)) == expected


def test_write_csv_overwrites_previous_export(spark, tmp_path):
    csv_files.write_csv(spark.range(50, numPartitions=4), str(tmp_path))
    csv_files.write_csv(spark.range(1), str(tmp_path))
    assert rows_of(csv_files.read_csv(spark, str(tmp_path), spark.range(1).schema)) == [
        (0,)
    ]


@pytest.mark.parametrize("write_rows", [csv_files.write_csv, save])
def test_non_table_files_are_not_overwritten(spark, tmp_path, write_rows):
    unrelated_file = write(tmp_path, "keep me", "notes.txt")
    for path in (unrelated_file, str(tmp_path)):
        with pytest.raises(FileExistsError, match="notes.txt is not part of a table"):
            write_rows(spark.range(1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_sorted_export_is_ordered_across_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", 40)
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        exported = export_sorted(inputs.panel(spark, awkward_dir), str(tmp_path))
    keys_on_disk = []
    for file in sorted(tmp_path.glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as lines:
            keys_on_disk += [
                (record["location"], record["date"]) for record in csv.DictReader(lines)
            ]
    assert len(keys_on_disk) > 400 and keys_on_disk == sorted(keys_on_disk)
    actual = rows_of(exported.selectExpr("row_no", "location", "string(date)"))
    assert actual == [
        (row_no, *key) for row_no, key in enumerate(keys_on_disk, start=1)
    ]


@pytest.mark.usefixtures("either_size")
def test_read_feed_preserves_raw_text_and_converts_null_tokens(spark, tmp_path):
    text = '\ufeffName,"Ref.No",Note\r\n A ,NA,"two\nlines, ""quoted"" \\"\r\n\r\nB," NA"\r\n'
    feed = read_feed(spark, write(tmp_path, text)).drop("src_order")
    assert feed.columns == ["Name", "Ref.No", "Note"]
    assert rows_of(feed) == [
        (" A ", None, 'two\nlines, "quoted" \\'),
        ("B", " NA", None),
    ]


@pytest.mark.usefixtures("either_size")
def test_deduplication_keeps_earliest_line_across_file_splits(spark, tmp_path):
    for name, start in (("b.csv", 1000), ("a.csv", 0)):
        counts = range(start, 2 * start + 500)
        lines = [f"L{n // 50 % 10},2021-01-01,{n},9\n" for n in counts]
        write(tmp_path, HEADER + "".join(lines), name)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        panel = clean_panel(read_feed(spark, str(tmp_path)))
        assert rows_of(panel, "location", "new_cases") == [
            (f"L{n}", 50 * n) for n in range(10)
        ]


@pytest.mark.parametrize("last_line", ['"a,b"\n', '"a\nb"\n'])
def test_large_file_is_split_across_partitions(spark, tmp_path, last_line):
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", "100"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        feed = read_feed(spark, write(tmp_path, HEADER + BODY + last_line))
        partition_ids = rows_of(
            feed.filter("location = 'A'").selectExpr("spark_partition_id()")
        )
    assert len(partition_ids) == 60 and len(set(partition_ids)) > 1


def test_reads_split_and_unsplit_files_together(spark, tmp_path):
    write(tmp_path, HEADER + BODY * 10, "a.csv")
    write(tmp_path, HEADER + BODY, "b.csv")
    with session_setting(spark, "spark.sql.files.openCostInBytes", "1"):
        assert read_feed(spark, str(tmp_path)).count() == 660


@pytest.mark.usefixtures("either_size")
def test_multiline_records_stay_intact_across_split_boundaries(spark, tmp_path):
    rng = random.Random(11)
    fields = (
        'x"y',
        "plain",
        '"a,b"',
        '"\n"',
        '"\n\n,"""',
        '",\n""\n"',
        '"' + "long\n" * 90 + '"',
    )
    expected = []
    for name in ("a.csv", "b.csv"):
        body = "".join(",".join(rng.choices(fields, k=3)) + "\n" for _ in range(60))
        write(tmp_path, "first,second,third\n" + body, name)
        expected += map(tuple, csv.reader(io.StringIO(body)))
    feed = read_feed(spark, str(tmp_path))
    assert [row[1:] for row in feed.orderBy("src_order").collect()] == expected


@pytest.mark.usefixtures("either_size")
def test_handles_line_endings_and_blank_lines_at_any_split_size(spark, tmp_path):
    text = (
        "\r\n" * 20 + 'name,"long\nheading of two lines"\r\n"A\r\nB",1\r\n   \r\n"C"x,2'
    )
    feed = read_feed(spark, write(tmp_path, text))
    assert feed.columns == ["src_order", "name", "long\nheading of two lines"]
    assert rows_of(feed, "src_order.line_no", "name") == [
        (23, "A\r\nB"),
        (25, "   "),
        (26, "Cx"),
    ]


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(
    ("record", "problem"),
    [
        ('A,"2021-01-10,1,9\n', "a quote never closes"),
        ('A,"' + "too long\n" * 300 + '",1,9\n', "a quote never closes"),
        ("A,2021-01-10,1,204,100000\n", "more fields than the header"),
    ],
    ids=["open to the end", "open for too long", "too many fields"],
)
def test_malformed_record_raises_with_file_and_line_number(
    spark, tmp_path, monkeypatch, record, problem
):
    monkeypatch.setattr(csv_lines, "MAX_OPEN_BYTES", 2000)
    feed = read_feed(spark, write(tmp_path, HEADER + LINE * 9 + record + BODY))
    with pytest.raises(
        MalformedFeedError, match=f"line 11 of .*feed.csv: {problem}"
    ), explaining_damage():
        feed.filter("location = 'B'").count()


def test_src_order_column_takes_precedence_over_line_order(spark, tmp_path):
    lines = [
        "10,A,2021-01-01,1,9",
        "?,A,2021-01-01,3,9",
        "9,A,2021-01-01,2,9",
        ",B,2021-01-01,4,9",
    ]
    feed = read_feed(spark, write(tmp_path, f"src_order,{HEADER}" + "\n".join(lines)))
    assert rows_of(clean_panel(feed), "location", "new_cases") == [("A", 2), ("B", 4)]


@pytest.mark.usefixtures("either_size")
def test_header_mismatch_between_files_raises(spark, tmp_path):
    write(tmp_path, HEADER + BODY, "a.csv")
    write(tmp_path, "location,date,population,new_cases\n" + LINE, "b.csv")
    with pytest.raises(MalformedFeedError, match="same header"), explaining_damage():
        read_feed(spark, str(tmp_path)).collect()


def test_duplicate_column_name_in_header_raises(spark, tmp_path):
    with pytest.raises(LayoutError, match="collide"):
        read_feed(spark, write(tmp_path, "date,Date\n1,2\n"))


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(
    ("text", "problem"),
    [
        pytest.param((HEADER + BODY)[:1024], "too_small", id="1024 bytes"),
        pytest.param((HEADER + BODY)[:1025], None, id="1025 bytes"),
        pytest.param(
            HEADER + BODY + '\nB\n"C, ""D""",x"y\n', None, id="short and quoted lines"
        ),
        pytest.param(
            HEADER + BODY + "A,2021-01-02,5,1000,6\n", "malformed", id="a long line"
        ),
        pytest.param(
            HEADER + BODY + "A,2021-01-02,5,1000,\n", "malformed", id="an empty extra"
        ),
        pytest.param(
            HEADER + BODY + 'A,"2021-01', "malformed", id="cut inside a quote"
        ),
        pytest.param(
            '"' + HEADER + BODY, "malformed", id="an open quote in the header"
        ),
        pytest.param(
            "a,b,New Cases,new_cases\n" + BODY, "colliding", id="colliding names"
        ),
    ],
)
def test_diagnose_copy_validates_entire_file(spark, tmp_path, text, problem):
    assert diagnose_copy(spark, write(tmp_path, text)) == problem


def test_invalid_gzip_copy_is_reported_as_unreadable(spark, tmp_path):
    assert (
        diagnose_copy(spark, write(tmp_path, HEADER + BODY, "feed.csv.gz"))
        == "unreadable"
    )


def test_selects_first_usable_copy(spark, tmp_path):
    missing = str(tmp_path / "absent.csv")
    stub = write(tmp_path, "<html>", "stub.csv")
    valid, fallback = (
        write(tmp_path, HEADER + BODY, name) for name in ("good.csv", "spare.csv")
    )
    assert find_first_usable_copy(spark, [missing, stub, valid, fallback]) == valid
    with pytest.raises(
        NoUsableCopyError, match=r"absent.csv \(absent\).*stub.csv \(too_small\)"
    ):
        find_first_usable_copy(spark, [missing, stub])
