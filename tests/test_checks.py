"""Boundary tests for the four data quality checks."""

import json
import math

import pytest

from epipanel.operators import checks, verdicts
from epipanel.operators.checks import Limits
from epipanel.queries.checks import check_report
from tests.support import FEED_SCHEMA, day, report, rows_of, table

LIMITS = Limits(today=day(10))
METRICS_SCHEMA = "location string, date date, incidence_7d double, growth_7d double"


def run_input_checks(spark, rows):
    return (
        checks.input_checks(table(spark, FEED_SCHEMA, rows), LIMITS).overall().first()
    )


def make_metrics(spark, values):
    return table(
        spark,
        METRICS_SCHEMA,
        [("A", day(n), v, v) for n, v in enumerate(values, start=1)],
    )


@pytest.mark.parametrize(
    ("rows", "passed"),
    [
        pytest.param([report(1, "A", 11, 0)], True, id="tomorrow"),
        pytest.param([report(1, "A", 12, 0)], False, id="the day after tomorrow"),
        pytest.param(
            [report(1, "A", 9, 4), report(2, "A", 999, "n/a")], True, id="a placeholder"
        ),
        pytest.param(
            [report(1, "A", 12, None, people_vaccinated="3")],
            False,
            id="another signal",
        ),
        pytest.param([report(1, "A", 1, 4, date="soon")], False, id="no valid date"),
        pytest.param([], True, id="no rows"),
    ],
)
def test_no_future_dates(spark, rows, passed):
    assert run_input_checks(spark, rows).dates_passed is passed


@pytest.mark.parametrize(
    ("flaws", "passed"),
    [
        pytest.param([{"population": None}], True, id="a tenth without population"),
        pytest.param(
            [{"population": None}, {"population": "many"}], False, id="a fifth"
        ),
        pytest.param([{"population": "0"}] * 5, True, id="zero is a population"),
        pytest.param([{"date": "2021-02-30"}], False, id="one bad date"),
        pytest.param([{"location": " "}], False, id="one blank location"),
    ],
)
def test_key_completeness(spark, flaws, passed):
    rows = [
        report(1, "A", 1, 4) | overrides
        for overrides in flaws + [{}] * (10 - len(flaws))
    ]
    assert run_input_checks(spark, rows).keys_passed is passed


def test_per_list_checks_require_exact_location_match(spark):
    feed_df = table(
        spark,
        FEED_SCHEMA,
        [report(1, " A", 99, 1), report(2, "A", 1, 1), report(3, "", 1, 1)],
    )
    lists_df = table(
        spark, "list_id int, location string", [(1, "A"), (1, "A"), (2, ""), (3, None)]
    )
    results_df = checks.input_checks(feed_df, LIMITS, listed=True).per_list(lists_df)
    actual = rows_of(results_df, "list_id", "n_rows", "dates_passed", "keys_passed")
    assert actual == [(1, 1, True, True), (2, 1, True, True), (3, 0, True, True)]


def test_feed_without_signal_columns_keeps_all_rows(spark):
    feed_df = table(spark, FEED_SCHEMA, [report(1, "A", 12, None)])
    assert checks.filter_signal_rows(feed_df, LIMITS).isEmpty()
    no_signals_df = checks.filter_signal_rows(
        feed_df.drop("new_cases", "people_vaccinated"), LIMITS
    )
    assert rows_of(no_signals_df, "n_signals", "is_future") == [(0, True)]


def test_incidence_range_bounds_are_inclusive(spark):
    valid_df = make_metrics(spark, [0, 2000, -1e-10, 2000 + 1e-10])
    assert checks.output_checks(valid_df, LIMITS).overall().first().range_passed
    invalid_df = make_metrics(spark, [-0.001, 2000.001, None, math.nan])
    violations_df = checks.find_range_violations(invalid_df, LIMITS)
    reasons = [reason for _, reason in rows_of(violations_df, "date", "reason")]
    assert reasons == ["negative", "too_high", "missing", "missing"]


def test_growth_check_counts_overlapping_anomalies_without_failing(spark):
    metrics_df = make_metrics(
        spark, [None, math.nan, math.inf, -math.inf, -1, 0, 1, 10, 10.5]
    )
    totals_df = checks.output_checks(metrics_df, LIMITS).overall()
    actual = rows_of(
        totals_df, "growth_passed", "n_non_finite", "n_non_positive", "n_extreme"
    )
    assert actual == [(True, 4, 3, 2)]


def test_report_counts_all_violations_and_samples_first_ten(spark):
    feed_df = table(spark, FEED_SCHEMA, [])
    metrics_df = make_metrics(spark, [-1] * 12)
    report_df = verdicts.check_report(feed_df, metrics_df, metrics_df, LIMITS)
    result = report_df.filter("check_name = 'incidence_range'").first()
    assert (result.passed, result.n_flagged) == (False, 12)
    sample_dates = [row["date"] for row in json.loads(result.metrics)["sample"]]
    assert sample_dates == [str(day(day_number)) for day_number in range(1, 11)]


def test_missing_columns_fail_three_checks_and_are_reported(spark, tmp_path):
    feed_df = table(spark, FEED_SCHEMA, [report(1, "A", 1, 4)]).drop("date")
    feed_df.write.parquet(str(tmp_path / "daily_reports.parquet"))
    actual = {
        row.check_name: (row.passed, json.loads(row.metrics)["missing_columns"])
        for row in check_report(spark, str(tmp_path)).collect()
    }
    assert actual == {
        "no_future_dates": (False, ["date"]),
        "key_completeness": (False, ["date"]),
        "incidence_range": (False, ["incidence_7d"]),
        "growth_sanity": (True, ["growth_7d"]),
    }
