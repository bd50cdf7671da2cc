"""Query tests on small inputs with hand-computed results, covering ties, nulls and boundaries."""

import datetime as dt

import pytest

from epipanel.queries import checks, cleaning, comparisons, feeds, metrics, profiling
from tests.support import assert_rows_equal, day, land, report


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the named input tables and runs a query against them."""

    def write_inputs_and_run(query, *args, **tables):
        for name, rows in tables.items():
            land(tmp_path, name, rows)
        return query(spark, str(tmp_path), *args)

    return write_inputs_and_run


def midnight(day_no):
    return dt.datetime.combine(day(day_no), dt.time.min)


def test_summary_uses_only_reports_received_before_as_of_date(run):
    reports = [
        report(5, "A", 1, 10, received_at=midnight(5) - dt.timedelta(microseconds=1)),
        report(1, "A", 1, 4, received_at=midnight(5)),
        report(6, "A", 2, 3, received_at=midnight(6)),
        report(7, "A", 3, 99),
        report(9, "B", 30, 8, received_at=midnight(2)),
        report(8, "B", 30, None, received_at=midnight(7)),
    ]
    summary_df = run(
        comparisons.summary_as_known, [day(1), day(5), day(9)], daily_reports=reports
    )
    expected = [
        (day(5), "A", 1, day(1), 10, None, 10),
        (day(5), "B", 1, day(30), 8, None, 8),
        (day(9), "A", 2, day(2), 3.5, None, 7),
    ]
    assert_rows_equal(summary_df, expected)


def test_continent_incidence_is_population_weighted_and_breaks_ties_alphabetically(run):
    reports = [
        report(1, "A", 1, 10, continent="West"),
        report(2, "A", 2, 30, continent=" East "),
        report(3, "B", 1, 70, continent="East", population="300000"),
        report(4, "Empty", 1, 9, continent="East", population="0"),
        report(5, "Nowhere", 1, 2, continent=" "),
    ]
    expected = [
        ("(none)", day(1), 1, 2.0, 1e5, 2.0, 2.0),
        ("East", day(1), 2, 80.0, 4e5, 20.0, 20.0),
        ("East", day(2), 1, 30.0, 1e5, 30.0, 25.0),
    ]
    assert_rows_equal(run(metrics.continent_incidence, daily_reports=reports), expected)


def test_hotspots_tie_after_rounding_and_are_limited_to_top_ten(run):
    reports = [
        report(n, name, 1, 5 + n / 100_000) for n, name in enumerate("ABCDEFGHIJK")
    ]
    reports += [report(20, "Z", 1, 5.001), report(21, "No rate", 1, 99, population="0")]
    expected = [
        (day(1), rank, name, 5.0, None)
        for rank, name in enumerate("ABCDEFGHI", start=2)
    ]
    hotspots_df = run(metrics.daily_hotspots, daily_reports=reports)
    assert_rows_equal(hotspots_df, [(day(1), 1, "Z", 5.001, None), *expected])


def test_vaccinations_are_forward_filled_from_last_numeric_panel_value(run):
    counts = [None, "150000", "n/a", "7", "0", None]
    reports = [
        report(n, "A", n, 1, people_vaccinated=count)
        for n, count in enumerate(counts, 1)
    ]
    reports[3]["new_cases"], reports[5]["population"] = None, "0"
    expected = [
        ("A", day(1), None, None, None),
        ("A", day(2), 150_000.0, day(2), 150.0),
        ("A", day(3), 150_000.0, day(2), 150.0),
        ("A", day(5), 0.0, day(5), 0.0),
        ("A", day(6), 0.0, day(5), None),
    ]
    assert_rows_equal(
        run(metrics.vaccination_coverage, daily_reports=reports), expected
    )


def test_weeks_start_on_monday_and_growth_requires_positive_previous_calendar_week(run):
    counts = {3: 4, 4: 10, 10: -2, 18: -5, 25: 6}
    reports = [report(n, "A", n, count) for n, count in counts.items()]
    reports[2]["population"], reports[4]["population"] = "200000", "0"
    expected = [
        ("A", day(-3), 1, 4.0, 4.0, 4.0, None),
        ("A", day(4), 2, 8.0, 4.0, 12.0, 2.0),
        ("A", day(18), 1, -5.0, -5.0, 7.0, None),
        ("A", day(25), 1, 6.0, None, 13.0, None),
    ]
    assert_rows_equal(run(metrics.weekly_totals, daily_reports=reports), expected)


def test_cumulative_totals_are_compared_with_previous_calendar_day(run):
    cases_by_day = {
        1: (5, 5),
        2: (-2, 3),
        3: (1, 4.0000005),
        4: (1, 9),
        6: (1, 50),
        7: (None, 99),
    }
    reports = [
        report(n, "A", n, new, total_cases=str(total))
        for n, (new, total) in cases_by_day.items()
    ]
    reports[4] |= {"total_deaths": "1"}
    reports[5] |= {"new_deaths": "0", "total_deaths": "3"}
    expected = [
        ("A", day(4), "cases", 1.0, 4.9999995),
        ("A", day(7), "deaths", 0.0, 2.0),
    ]
    assert_rows_equal(
        run(cleaning.cumulative_mismatches, daily_reports=reports), expected
    )


def test_secondary_source_fills_missing_days_without_coalescing_columns(run):
    reports = [
        report(n, "A", n, cases) for n, cases in enumerate([7, 5, None, 1], start=1)
    ]
    agency_reports = [
        (1, None, " A", "01/01/2021", "7.0", "9", None, "3"),
        (2, None, "A", "02/01/2021", "-1", "9", None, None),
        (3, None, "A", "03/01/2021", "2", "9", "8", None),
        (4, None, "A", "2021-01-05", "2", "9", None, None),
        (5, "A", "a", "01/01/2021", "6", "9", None, "4"),
    ]
    expected_merged = [
        ("A", day(1), 7.0, 1e5, 0.0, "main"),
        ("A", day(2), 5.0, 1e5, 0.0, "main"),
        ("A", day(3), 2.0, 9.0, 0.0, "agency"),
        ("A", day(4), 1.0, 1e5, 0.0, "main"),
        ("a", day(1), 6.0, 9.0, 4.0, "agency"),
    ]
    assert_rows_equal(
        run(
            cleaning.merge_agency_feed,
            daily_reports=reports,
            agency_reports=agency_reports,
        ),
        expected_merged,
    )
    expected_reconciled = [("A", 1, 1, 1, 1, 6.0), ("a", 0, 1, 0, 0, 0.0)]
    assert_rows_equal(run(cleaning.reconcile_agency_feed), expected_reconciled)


def test_single_value_can_widen_inferred_column_type(run):
    files = [
        (1, "f", 1, "a.csv", "whole,gap,long,junk,none"),
        (2, "f", 2, "b.csv", "unread"),
    ]
    lines = [
        (1, 1, f"{'9' * 18},1,{'9' * 19},1"),
        (1, 2, " -07 ,NA,1,12d"),
        (1, 3, 'x,"cut'),
    ]
    expected = [
        (1, 1, "whole", "bigint", 2, 0),
        (1, 2, "gap", "double", 1, 1),
        (1, 3, "long", "double", 2, 0),
        (1, 4, "junk", "string", 2, 0),
        (1, 5, "none", "double", 0, 2),
    ]
    assert_rows_equal(
        run(feeds.describe_schema, feed_files=files, feed_lines=lines), expected
    )


def test_pivot_uses_last_reported_numeric_value(run):
    reports = [report(1, "A", 1, 1), report(3, " A", 1, 0.12345, population=None)]
    reports += [report(4, "A", 1, "n/a"), report(5, "A", 2, None), report(6, "a", 3, 1)]
    pivoted_df = run(comparisons.pivot_last, ["A", "B"], daily_reports=reports)
    assert_rows_equal(pivoted_df, [(day(1), 0.12345, None)])


def test_violation_sample_keeps_first_ten_per_watchlist_and_excludes_boundary_values(
    run,
):
    reports = [
        report(1, "At 0", 1, 0),
        report(2, "At 2000", 1, 2000),
        report(3, "High", 1, 2000.001),
    ]
    reports += [report(10 + n, "No rate", n, 1, population="0") for n in range(1, 12)]
    watchlists = [(1, row["location"]) for row in reports] + [(2, "At 0"), (2, None)]
    expected = [(1, n + 1, "No rate", day(n), None, None) for n in range(1, 10)]
    sample_df = run(
        checks.violation_sample, daily_reports=reports, watchlists=watchlists
    )
    assert_rows_equal(
        sample_df, [(1, 1, "High", day(1), 2000.001, 2000.001), *expected]
    )


def test_profiles_count_duplicates_and_distinguish_invalid_values_from_nulls(run):
    reports = [report(1, "b", 2, -3, people_vaccinated="0"), report(2, " b", 2, 8)]
    reports += [report(3, "C", 1, "<5", date="2021-02-30"), report(4, " ", 1, None)]
    completeness_df = run(profiling.column_completeness, daily_reports=reports)
    expected = [
        ("date", 4, 0, 1, 25.0, None, None),
        ("location", 4, 0, 1, 25.0, None, None),
        ("new_cases", 4, 1, 2, 50.0, -3.0, 8.0),
        ("new_deaths", 4, 4, 4, 100.0, None, None),
    ]
    assert_rows_equal(
        completeness_df.filter(
            completeness_df.column_name.isin([row[0] for row in expected])
        ),
        expected,
    )
    expected_coverage = [
        ("C", 1, 1, 0, None, None, None, None, 100.0, 100.0),
        ("b", 2, 2, 1, day(2), day(2), -3.0, 8.0, 0.0, 50.0),
    ]
    assert_rows_equal(run(profiling.location_coverage), expected_coverage)


def test_stale_copy_is_compared_with_latest_usable_copy(run):
    files = [
        (1, "", 1, "local.csv", "location,date,new_cases,population", None),
        (2, "", 2, "download.csv", "Pop,Entity,Fecha,New Cases", midnight(1)),
        (3, "", 3, "stub.csv", "<html>", midnight(2)),
    ]
    lines = [(1, n, f"A,{day(n)},7,100") for n in range(1, 61)]
    lines += [(2, n, f'1e2,"A",{day(n)},{8 if n == 30 else 7.0}') for n in range(2, 62)]
    expected = [
        ("", "A", day(1), "removed", 7.0, None, 100.0, None, 0.0, None),
        ("", "A", day(30), "changed", 7.0, 8.0, 100.0, 100.0, 0.0, 0.0),
        ("", "A", day(61), "added", None, 7.0, None, 100.0, None, 0.0),
    ]
    assert_rows_equal(
        run(feeds.stale_copy_changes, feed_files=files, feed_lines=lines), expected
    )
