"""Tests for cleaning a feed into a panel and auditing the rejected rows."""

import datetime as dt

import pytest

from epipanel.functions.parsing import parse_timestamp
from epipanel.operators import audit, skew, spellings
from epipanel.operators.cleaning import clean_panel
from epipanel.operators.columns import LayoutError
from epipanel.queries import inputs
from tests.support import (
    FEED_SCHEMA,
    assert_rows_equal,
    day,
    report,
    rows_of,
    session_setting,
    shuffled_rows,
    table,
)

DIRTY_ROWS = [
    (1, " A ", "2021-01-01", "10", "1000", None),
    (2, "A", "2021-01-01", "99", "1000", "5"),
    (3, "A", "2021-01-02", "x", "1000", "5"),
    (4, "A", "2021-01-02", "7", "1000", "5"),
    (5, "A", "2021-02-30", "1", "1000", "5"),
    (6, "B", "2021-01-01", "-4", "2000", "8"),
    (7, "B", "2021-01-02", "3", None, "8"),
    (8, "B", "2021-01-03", "3", "0", None),
    (9, "b", "2021-01-04", "3", "2000", "8"),
    (10, None, "2021-01-04", "3", "2000", "8"),
]
EXPECTED_PANEL = [
    ("A", day(1), 10, 1000, 0),
    ("B", day(1), -4, 2000, 8),
    ("B", day(3), 3, 0, 0),
]


@pytest.fixture
def feed(spark):
    return table(spark, FEED_SCHEMA, reversed(DIRTY_ROWS))


def test_deduplication_picks_first_report_even_if_invalid(feed):
    assert_rows_equal(clean_panel(feed, ["A", "B"]), EXPECTED_PANEL)


@pytest.mark.parametrize("limit", [0, 100])
def test_filters_by_location_table_with_and_without_broadcast(
    spark, feed, monkeypatch, limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    locations = table(spark, "location string", zip(["A", "B", "A", None, " b"]))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_rows_equal(clean_panel(feed, locations), EXPECTED_PANEL)


def test_empty_location_list_returns_no_rows(feed):
    assert clean_panel(feed, []).isEmpty()


def test_location_filter_rejects_bare_string(feed):
    with pytest.raises(TypeError, match="list of locations"):
        clean_panel(feed, "AB")


def test_only_vaccination_column_is_optional(feed):
    assert (
        rows_of(clean_panel(feed.drop("people_vaccinated")), "people_vaccinated")
        == [(0,)] * 4
    )
    with pytest.raises(LayoutError, match="date, population"):
        clean_panel(feed.drop("population", "date"))


def test_timestamp_parser_keeps_same_day_reports_distinct(spark):
    rows = [report(1, "A", 1, 5), report(2, "A", 1, 6, date="2021-01-01T18:30:00")]
    panel = clean_panel(table(spark, FEED_SCHEMA, rows), read_date=parse_timestamp)
    timestamps = [dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 1, 18, 30)]
    assert rows_of(panel, "date") == list(zip(timestamps))


def test_cleaning_is_idempotent_and_independent_of_partitioning(spark, awkward_dir):
    feed = inputs.feed(spark, awkward_dir)
    panel = rows_of(clean_panel(feed))
    assert rows_of(clean_panel(clean_panel(feed))) == panel
    assert rows_of(clean_panel(feed.repartition(7))) == panel


def test_every_rejected_row_has_a_reason(feed):
    rejected = audit.find_rejected_rows(feed)
    assert rejected.columns == [*feed.columns, "reason", "first_src_order"]
    assert rows_of(rejected, "src_order", "reason", "first_src_order") == [
        (2, "duplicate", 1),
        (3, "no_cases", None),
        (4, "duplicate", 3),
        (5, "bad_date", None),
        (7, "no_population", None),
        (10, "no_location", None),
    ]
    assert rejected.count() + clean_panel(feed).count() == len(DIRTY_ROWS)


def test_audit_shuffles_only_keys_for_non_duplicate_rows(spark):
    feed = spark.range(20_000).selectExpr(
        "id AS src_order",
        "string(id % 19950) AS location",
        "'2021-01-01' AS date",
        "if(id = 700, 'x', '1') AS new_cases",
        "'9' AS population",
    )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        shuffled_rows(spark) as n_shuffled,
    ):
        rejected = rows_of(
            audit.find_rejected_rows(feed), "src_order", "reason", "first_src_order"
        )
    assert rejected == [
        (700, "no_cases", None),
        *((19_950 + n, "duplicate", n) for n in range(50)),
    ]
    assert 19_950 <= n_shuffled() < 22_000


def test_duplicate_conflicts_report_differing_values_and_dropped_days(feed):
    expected = [
        ("A", day(1), 2, 2, 10, 10, 99, False),
        ("A", day(2), 2, 1, None, 7, 7, True),
    ]
    assert rows_of(audit.find_duplicate_conflicts(feed)) == expected


def test_name_matching_ignores_case_accents_and_unicode_form(spark):
    raw_names = [
        "Véla",
        " Véla",
        "VELA",
        "Ve\u0301la",
        "Velan",
        "Οδός",
        "ΟΔΟΣ",
        "",
        None,
    ]
    spelling_counts = spellings.count_spellings(
        table(spark, "location string", zip(raw_names))
    )
    variants = [
        ("VELA", 1, "Véla", 2),
        ("Ve\u0301la", 1, "Véla", 2),
        ("Οδός", 1, "ΟΔΟΣ", 1),
    ]
    assert_rows_equal(spellings.find_name_variants(spelling_counts), variants)

    entries = [
        (1, "Véla"),
        (1, "Véla "),
        (1, "vela"),
        (2, "vela"),
        (2, "Atlantis"),
        (2, None),
    ]
    watchlists = table(spark, "list_id int, location string", entries)
    noncanonical = spellings.find_noncanonical_entries(watchlists, spelling_counts)
    assert rows_of(noncanonical) == [
        (1, "Véla ", "padded", "Véla"),
        (1, "vela", "other_spelling", "Véla"),
        (2, "Atlantis", "unknown", None),
        (2, "vela", "other_spelling", "Véla"),
    ]
