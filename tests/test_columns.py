"""Tests for harmonising column names in DataFrames and landed file headers."""

import csv
import io

import pytest

from epipanel.operators.columns import LayoutError, describe_columns, harmonize
from epipanel.sources.feed_copies import explode_header_columns, find_header_errors
from tests.support import rows_of, table

FILES_SCHEMA = "file_id bigint, feed_name string, header_line string"
HEADER_LAYOUTS = {
    (" Country ", "Fecha", "New Cases", "POP"): "location date new_cases population",
    ("country", "entity", "date"): "country location date population new_cases",
    ("location", "entity"): "location entity date population new_cases",
    ("Ref.No", "New  Deaths", "Población", "a`b"): (
        "ref.no new__deaths población a`b location date population new_cases"
    ),
}


def make_df_with_columns(spark, names):
    return (
        spark.range(1)
        .selectExpr(*(f"'{index}'" for index in range(len(names))))
        .toDF(*names)
    )


def to_csv_line(names):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="").writerow(names)
    return buffer.getvalue()


@pytest.mark.parametrize("names", HEADER_LAYOUTS)
def test_dataframes_and_landed_files_get_same_column_names(spark, names):
    expected = [*HEADER_LAYOUTS[names].split(), "people_vaccinated"]
    harmonized = harmonize(make_df_with_columns(spark, names))
    assert harmonized.columns == harmonize(harmonized).columns == expected
    header = explode_header_columns(
        table(spark, FILES_SCHEMA, [(1, "feed", to_csv_line(names))])
    )
    assert rows_of(header, "column_no", "column_name") == list(
        enumerate(expected, start=1)
    )


def test_preferred_vaccination_alias_is_renamed_without_coalescing(spark):
    feed = table(
        spark,
        "total_vaccinations string, people_fully_vaccinated string",
        [("9", None)],
    )
    row = harmonize(feed).first().asDict()
    assert (row["total_vaccinations"], row["people_vaccinated"]) == ("9", None)
    assert "people_fully_vaccinated" not in row


def test_column_name_collision_reports_clear_error(spark):
    message = "Column names collide once normalised: new_cases"
    with pytest.raises(LayoutError, match=message):
        harmonize(make_df_with_columns(spark, ["New Cases", "new_cases"]))
    files = table(
        spark, FILES_SCHEMA, [(1, "feed", "New Cases,new_cases"), (2, "feed", None)]
    )
    assert rows_of(find_header_errors(files)) == [(1, "feed", message)]


def test_missing_required_column_raises(spark):
    with pytest.raises(LayoutError, match="Missing required columns: population"):
        harmonize(
            make_df_with_columns(spark, ["entity"]), required=["location", "population"]
        )


def test_harmonize_accepts_custom_aliases(spark):
    feed = harmonize(
        make_df_with_columns(spark, ["Land"]), aliases={"location": ["land"]}
    )
    assert feed.columns == ["location"]


def test_columns_are_described_in_order(spark):
    column_info = describe_columns(table(spark, "b date, a double", []))
    assert rows_of(column_info) == [(1, "b", "date"), (2, "a", "double")]
