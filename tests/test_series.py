"""Time series tests: gaps, episodes, corrections, waves, reporting patterns and transmission."""

import datetime as dt
import math
import random

import pytest

from epipanel.operators import reporting_habits, series, transmission
from epipanel.operators.metrics import add_metrics
from epipanel.queries import metrics
from epipanel.sources.catalog import SCHEMAS
from tests.support import assert_rows_equal, day, make_panel, report, rows_of, table


def gaussian_peak(day_number, peak_day, height, width=12):
    return height * math.exp(-(((day_number - peak_day) / width) ** 2))


def absorb_corrections_reference(counts):
    adjusted = []
    for count in counts:
        deficit = max(-count, 0)
        for index in reversed(range(len(adjusted))):
            deduction = min(deficit, adjusted[index])
            adjusted[index] -= deduction
            deficit -= deduction
        adjusted.append(max(count, 0))
    return adjusted


def test_absorb_negative_counts_matches_sequential_reference(spark):
    rng = random.Random(1)
    choices = (0, 0.1, 3, 40, -0.7, -5, -100)
    counts_by_location = {
        f"L{n}": rng.choices(choices, k=rng.randint(1, 30)) for n in range(200)
    }
    counts_by_location["After a wild count"] = [3, 0.25, -1, 7, 1e17, -2]
    expected = [
        (location, day(day_number), count, adjusted)
        for location, counts in counts_by_location.items()
        for day_number, (count, adjusted) in enumerate(
            zip(counts, absorb_corrections_reference(counts)), start=1
        )
    ]
    assert_rows_equal(
        series.absorb_negative_counts(make_panel(spark, counts_by_location)), expected
    )


def test_gaps_are_detected_only_between_reported_days(spark):
    panel = make_panel(spark, {"A": {3: 1, 4: 1, 6: 1, 10: 1}, "B": {20: 1}})
    gaps = [("A", day(5), day(5), 1), ("A", day(7), day(9), 3)]
    assert rows_of(series.find_reporting_gaps(panel)) == gaps


def test_growth_episode_requires_seven_rising_rows_and_spans_gaps(spark):
    days = (*range(1, 11), *range(21, 25))
    panel = make_panel(
        spark,
        {"Seven": {day_number: day_number for day_number in days}, "Six": range(1, 14)},
    )
    episodes = series.find_growth_episodes(add_metrics(panel))
    assert rows_of(episodes) == [("Seven", day(8), day(24), 7, 117, day(24), True)]


def test_monthly_growth_fit_recovers_doubling_time(spark):
    panel = make_panel(
        spark, {"Up": [2 ** (n / 5) for n in range(59)], "Flat": [3] * 59}
    )
    february = series.fit_monthly_growth_rates(add_metrics(panel)).filter(
        "month(month_start) = 2"
    )
    actual = february.select("location", "weekly_factor", "doubling_days")
    assert_rows_equal(actual, [("Flat", 1.0, None), ("Up", 2 ** (7 / 5), 5.0)])


def test_waves_are_numbered_in_order_and_never_overlap(spark, sample_dir):
    waves = sorted(
        metrics.wave_segments(spark, sample_dir).dropna(subset="wave_no").collect()
    )
    assert all(wave.start_date <= wave.peak_date <= wave.end_date for wave in waves)
    for wave, next_wave in zip(waves, waves[1:]):
        if wave.location == next_wave.location:
            assert (
                next_wave.wave_no == wave.wave_no + 1
                and wave.end_date < next_wave.start_date
            )
        else:
            assert next_wave.wave_no == 1


def test_reporting_delay_uses_first_arrival_with_non_null_count(spark):
    arrivals = [(1, None, 1), (1, 5, 2), (1, 6, 30), (2, 5, 3), (3, 5, 13), (4, 5, 6)]
    rows = [
        report(
            order,
            "A",
            day_number,
            cases,
            received_at=dt.datetime.combine(day(received_day), dt.time.max),
        )
        for order, (day_number, cases, received_day) in enumerate(arrivals)
    ]
    feed = table(
        spark, SCHEMAS["daily_reports"], [*rows, report(9, "Never stamped", 1, 5)]
    )
    assert rows_of(reporting_habits.compute_reporting_delays(feed)) == [
        ("A", 4, 1, 10, 10, 25)
    ]


def test_spike_detection_ignores_weekly_reports_and_fast_growth(spark):
    counts_by_location = {
        "Typo": [80] * 20 + [8000] + [80] * 20,
        "Weekly": [0, 0, 0, 700, 0, 0, 0] * 6,
        "Growing": [2 ** (n / 2) for n in range(40)],
        "Short": [1, 5000, 1],
        "Small": [1] * 20 + [6, 1],
        "Just not": [10] * 20 + [50, 10],
    }
    spikes = reporting_habits.detect_spike_days(make_panel(spark, counts_by_location))
    assert rows_of(spikes) == [
        ("Short", day(2), 5000, 1, False, True),
        ("Small", day(21), 6, 1, True, False),
        ("Typo", day(21), 8000, 80, False, False),
    ]


def test_redistribution_affects_only_weekly_reporters_and_preserves_totals(spark):
    weekly = {
        day_number: 0 if day_number % 7 else 42
        for day_number in range(1, 31)
        if day_number != 3
    }
    sporadic = [0 if day_number % 9 else 1 for day_number in range(1, 60)]
    panel = make_panel(spark, {"Weekly": weekly, "Sporadic": sporadic})
    redistributed = [
        row[-1] for row in rows_of(reporting_habits.spread_weekly_reports(panel))
    ]
    assert redistributed == sporadic + [7] * 6 + [6] * 21 + [0, 0]


@pytest.mark.parametrize("true_number", [0.8, 1.5])
def test_recovers_reproduction_number_of_renewal_process(spark, true_number):
    cases = [1e6] * 14
    for _ in range(40):
        infectiousness = sum(
            w * count
            for w, count in zip(transmission.DEFAULT_SERIAL_INTERVAL, reversed(cases))
        )
        cases.append(true_number * infectiousness)
    with_gap = {
        day_number: count
        for day_number, count in enumerate(cases, start=1)
        if day_number != 40
    }
    panel = make_panel(spark, {"Whole": cases, "Gap": with_gap, "Too few": [1] * 54})
    estimates = transmission.estimate_reproduction_number(panel)
    assert rows_of(estimates, "location", "date") == rows_of(panel, "location", "date")
    expected = {
        "Whole": pytest.approx(true_number, rel=1e-4),
        "Gap": pytest.approx(true_number, rel=0.02),
        "Too few": None,
    }
    for row in estimates.filter(f"date >= '{day(35)}'").collect():
        assert row.r_mean == expected[row.location]


def test_case_fatality_lags_cases_by_two_weeks(spark):
    rows = [report(n, "A", n, 50 * (n + 14), new_deaths=str(n)) for n in range(1, 61)]
    fatality = transmission.compute_case_fatality(
        table(spark, SCHEMAS["daily_reports"], rows)
    )
    rates = dict(rows_of(fatality, "date", "fatality_pct"))
    assert [rates[day(day_number)] is None for day_number in range(1, 61)] == [
        True
    ] * 27 + [False] * 33
    assert [rates[day(day_number)] for day_number in range(42, 61)] == pytest.approx(
        [2] * 19
    )


@pytest.mark.parametrize(
    ("result", "column"),
    [
        (add_metrics, "growth_7d"),
        (series.weekly_totals, "growth"),
        (
            lambda panel: series.fit_monthly_growth_rates(add_metrics(panel)),
            "weekly_factor",
        ),
    ],
    ids=["daily", "weekly", "monthly"],
)
def test_growth_is_scale_invariant(spark, result, column):
    counts = [0.1, 0.2, -0.3, *[0] * 7, *range(5, 30)]
    counts_by_scale = {
        str(scale): [count * scale for count in counts] for scale in (1, 1e-12, 1e12)
    }
    rows = result(make_panel(spark, counts_by_scale))
    rows = rows_of(rows, *rows.columns[:2], column)
    baseline, scaled_down, scaled_up = (
        [row[2] for row in rows if row[0] == name] for name in counts_by_scale
    )
    assert (
        any(baseline)
        and scaled_down == pytest.approx(baseline)
        and scaled_up == pytest.approx(baseline)
    )
