"""Tests for incidence and growth metrics and the summaries and pivot tables built from them."""

import pytest
from pyspark.sql.functions import col

from epipanel.operators import comparison, summary
from epipanel.operators.metrics import (
    FULL_WINDOW_RULES,
    MetricRules,
    add_metrics,
    calendar_metrics,
    growth,
    incidence,
)
from epipanel.queries import comparisons, inputs
from tests.support import (
    assert_rows_equal,
    day,
    is_close,
    land,
    make_panel,
    report,
    rows_of,
    session_setting,
    table,
)

VALUES = ("incidence_7d", "cases_7d", "cases_7d_prev", "growth_7d")


@pytest.fixture(scope="module")
def panel(spark):
    linear_panel = make_panel(spark, {"A": range(1, 16)}, population=200_000)
    irregular_series = {
        "B": [0, 1, -3, 4, 0, 0, 0, 20, 0, 0, -20],
        "G": {1: 10, 2: 20, 20: 30},
    }
    return linear_panel.union(make_panel(spark, irregular_series)).union(
        make_panel(spark, {"Z": [5, 0]}, population=0)
    )


def collect_metrics_by_day(metrics):
    return {row[:2]: row[2:] for row in rows_of(metrics, "location", "date", *VALUES)}


@pytest.fixture(scope="module")
def standard(panel):
    return collect_metrics_by_day(add_metrics(panel))


@pytest.mark.parametrize(
    ("location", "day_no", "expected"),
    [
        pytest.param("A", 1, (0.5, 1, None, None), id="a partial span counts"),
        pytest.param("A", 7, (2, 28, None, None), id="the first full span"),
        pytest.param("A", 8, (2.5, 35, 1, 35), id="a full week over a partial one"),
        pytest.param("A", 15, (6, 84, 35, 2.4), id="two full weeks"),
        pytest.param("B", 3, (-2 / 3, -2, None, None), id="a negative week stays"),
        pytest.param("B", 8, (22 / 7, 22, 0, None), id="no growth from zero"),
        pytest.param("B", 10, (24 / 7, 24, -2, None), id="no growth from below zero"),
        pytest.param("B", 11, (0, 0, 2, 0), id="growth to zero"),
        pytest.param("G", 20, (20, 60, None, None), id="a span is rows and not days"),
        pytest.param("Z", 2, (None, 5, None, None), id="no rate without inhabitants"),
    ],
)
def test_standard_metrics(standard, location, day_no, expected):
    assert is_close(standard[location, day(day_no)], expected)


def test_strict_metrics_require_full_windows_and_allow_negative_baseline(spark):
    metrics = collect_metrics_by_day(
        add_metrics(make_panel(spark, {"A": [-1] * 7 + [2] * 7}), FULL_WINDOW_RULES)
    )
    assert metrics["A", day(6)] == (None, None, None, None)
    assert is_close(metrics["A", day(13)], (11 / 7, 11, None, None))
    assert is_close(metrics["A", day(14)], (2, 14, -7, -2))


def test_growth_is_null_when_baseline_counts_sum_to_zero(spark):
    metrics = collect_metrics_by_day(
        add_metrics(make_panel(spark, {"A": [0.1, 0.2, -0.3] + [0] * 4 + [5] * 7}))
    )
    assert metrics["A", day(14)][2:] == (0, None)


def test_summary_ignores_non_finite_counts_and_rounds_without_overflow(spark):
    panel = make_panel(spark, {"A": [1, "nan", "inf", 2], "Huge": [1e306]})
    latest = summary.summarize_panel(panel).select(
        "location", "incidence_7d", "cases_7d"
    )
    assert_rows_equal(latest, [("A", 1.5, 3), ("Huge", 1e306, 1e306)])


def test_window_size_and_rate_unit_are_configurable(spark):
    metrics = add_metrics(
        make_panel(spark, {"A": [1, 2, 3, 6]}), MetricRules(span=2, per=1e6)
    )
    assert is_close(collect_metrics_by_day(metrics)["A", day(4)], (45, 9, 3, 3))
    with pytest.raises(ValueError, match="min_values"):
        MetricRules(span=3, min_values=4)


def test_calendar_windows_differ_from_row_windows_only_at_date_gaps(panel, standard):
    calendar = collect_metrics_by_day(calendar_metrics(panel))
    assert [key for key in standard if not is_close(calendar[key], standard[key])] == [
        ("G", day(20))
    ]
    assert is_close(calendar["G", day(20)], (30, 30, None, None))


def test_growth_is_independent_of_scale_and_other_locations(panel):
    scaled_panel = panel.filter("location = 'B'").withColumn(
        "new_cases", col("new_cases") * 3.7
    )
    expected = growth(panel).filter("location = 'B'").select("date", "growth_7d")
    assert_rows_equal(growth(scaled_panel).select("date", "growth_7d"), expected)


def test_summary_rounds_rates_and_preserves_null_latest_value(spark):
    zero_tail_panel = make_panel(spark, {"Quiet": [4] + [0] * 14}, population=18e6)
    declining_panel = make_panel(
        spark, {"Fading": [0] * 7 + [10] + [0] * 6 + [8]}, population=34e6
    )
    last_date = day(15)
    assert rows_of(summary.summarize_panel(zero_tail_panel.union(declining_panel))) == [
        ("Fading", last_date, last_date, 0.003, last_date, 0.8, 8, 10),
        ("Quiet", last_date, last_date, 0, last_date, None, 0, 0),
    ]


def test_joined_summary_matches_single_table_summary(panel):
    joined = summary.build_latest_summary(panel, incidence(panel), growth(panel))
    assert_rows_equal(joined, summary.summarize_panel(panel))
    assert_rows_equal(joined, summary.get_latest_values(add_metrics(panel)))


def test_missing_empty_or_incomplete_metric_table_yields_nulls(panel):
    full_summary = rows_of(summary.summarize_panel(panel))
    expected = [(*row[:4], None, None, None, None) for row in full_summary]
    for invalid_df in (None, growth(panel).limit(0), growth(panel).drop("cases_7d")):
        assert_rows_equal(
            summary.build_latest_summary(panel, incidence(panel), invalid_df), expected
        )


def test_invalid_panel_yields_empty_summary_with_full_schema(panel):
    result = summary.build_latest_summary(panel.drop("date"), None, None)
    assert (dict(result.dtypes), result.count()) == (summary.SUMMARY_TYPES, 0)


def test_pivot_omits_all_null_dates_and_locations(panel):
    wide = comparison.compare_locations(growth(panel), "growth_7d")
    assert wide.columns == ["date", "A", "B"]
    assert [row.date for row in wide.collect()] == [
        day(day_no) for day_no in range(8, 16)
    ]
    assert rows_of(wide)[:3] == [
        (day(8), 35, None),
        (day(9), 14, 21),
        (day(10), 8.167, None),
    ]


def test_pivot_includes_column_for_every_requested_location(panel):
    wide = comparison.side_by_side(growth(panel), "growth_7d", ["No Such", "G"])
    assert (wide.columns, wide.count()) == (["date", "g", "no_such"], 0)


def test_invalid_input_yields_empty_pivot_with_only_date_column(panel):
    for invalid_df in (panel, growth(panel).limit(0)):
        wide = comparison.compare_locations(invalid_df, "growth_7d")
        assert (wide.dtypes, wide.count()) == ([("date", "date")], 0)


def test_pivot_disambiguates_colliding_column_names(spark):
    rows = [
        (name, day(1), float(n)) for n, name in enumerate(["St. A", "date", "st. a"])
    ]
    df = table(spark, "location string, date date, value double", rows)
    wide = comparison.compare_locations(df, "value")
    assert wide.first().asDict() == {
        "date": day(1),
        "St. A": 0,
        "date_2": 1,
        "st. a_2": 2,
    }


def test_longest_watchlist_is_pivoted_without_truncation(spark, tmp_path):
    names = [f"L{n:04}" for n in range(1001)]
    land(
        tmp_path,
        "daily_reports",
        [report(n, name, 1, n) for n, name in enumerate(names)],
    )
    land(tmp_path, "watchlists", [(1, names[0]), *((2, name) for name in names)])
    wide = comparisons.compare_discovered_locations(spark, str(tmp_path))
    assert wide.columns == ["date", *names]
    assert wide.first() == (day(1), *range(len(names)))


def test_exceeding_pivot_max_values_raises(spark, panel):
    with (
        session_setting(spark, comparison.PIVOT_MAX_VALUES_CONF, "2"),
        pytest.raises(ValueError, match="do not fit"),
    ):
        comparison.compare_locations(incidence(panel), "incidence_7d")


def test_watchlist_values_match_in_wide_and_array_formats(spark, awkward_dir):
    wide = comparisons.compare_discovered_locations(spark, awkward_dir, list_id=0)
    cells = {
        (row.date, n, row[n])
        for row in wide.collect()
        for n in inputs.COMPARED_LOCATIONS
    }
    arrays = comparisons.compare_watchlists(spark, awkward_dir)
    watchlist_rows = arrays.filter("list_id = 0 AND metric = 'incidence_7d'").collect()
    expected = {
        (row.date, *cell)
        for row in watchlist_rows
        for cell in zip(row.locations, row.cells)
    }
    assert {cell for cell in cells if cell[2] is not None} == expected
