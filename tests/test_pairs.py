"""Tests for location pairs and connected components, checked against brute-force references."""

import math
import random
import re
import statistics

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epipanel.functions.correlation import find_best_lags
from epipanel.operators import pairs
from epipanel.operators.groups import find_component_roots
from epipanel.operators.metrics import add_metrics
from tests.support import make_panel, get_physical_plan, rows_of, table

DAYS = st.integers(0, 25) | st.sampled_from([-700_000, 60, 61, 2_900_000])
VALUES = (0, 0.001, 0.3, 7.7, -2, 1999, 1e9)
TIME_SERIES = st.dictionaries(DAYS, st.sampled_from(VALUES), min_size=1)


def pack_series_pairs(series_pairs):
    """Pack time series pairs into an Arrow batch in `build_watchlist_pairs` format, keyed by index."""
    rows = [
        dict.fromkeys(pairs.PAIR_KEY, f"{index:04}")
        for index in range(len(series_pairs))
    ]
    for row, pair in zip(rows, series_pairs):
        for side, series in zip("ab", pair):
            row[f"days_{side}"] = sorted(series)
            row[f"values_{side}"] = [float(series[day]) for day in sorted(series)]
    return pa.RecordBatch.from_pylist(rows)


def compared(spark, series_pairs):
    return pairs.compare_pairs(
        spark.createDataFrame(pa.table(pack_series_pairs(series_pairs)))
    )


def lagged_correlation_reference(series_a, series_b, lag):
    matches = [
        (value, series_b[day + lag])
        for day, value in series_a.items()
        if day + lag in series_b
    ]
    has_variance = matches and all(len(set(side)) > 1 for side in zip(*matches))
    return statistics.correlation(*zip(*matches)) if has_variance else math.nan, len(
        matches
    )


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(TIME_SERIES, TIME_SERIES), min_size=1, max_size=3))
def test_best_lag_matches_brute_force_search(series_pairs):
    results = zip(
        *find_best_lags(pack_series_pairs(series_pairs), max_lag=4, min_days=3).values()
    )
    for (series_a, series_b), actual in zip(series_pairs, results, strict=True):
        candidates = [
            (lag, *lagged_correlation_reference(series_a, series_b, lag))
            for lag in range(-4, 5)
        ]
        valid = [
            candidate
            for candidate in candidates
            if candidate[2] >= 3 and not math.isnan(candidate[1])
        ]
        expected = min(
            valid, key=lambda c: (-round(c[1], 9), abs(c[0]), c[0]), default=None
        )
        assert (None if math.isnan(actual[1]) else actual) == pytest.approx(
            expected, abs=1e-10
        )


def test_compare_pairs_uses_only_overlapping_days_and_no_python_udfs(spark):
    rng = random.Random(5)
    days = [-700_000, *range(12), 2_900_000]

    def make_random_series():
        return {
            day: rng.choice(VALUES)
            for day in rng.sample(days, rng.randint(1, len(days)))
        }

    series_pairs = [(make_random_series(), make_random_series()) for _ in range(500)]
    comparisons = compared(spark, series_pairs)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(comparisons))
    actual = {
        int(row[0]): row[2:]
        for row in comparisons.fillna(math.nan, "correlation").collect()
    }
    for index, pair in enumerate(series_pairs):
        if common_days := pair[0].keys() & pair[1].keys():
            means = [
                statistics.fmean(series[day] for day in common_days) for series in pair
            ]
            n_days_higher = [
                sum(a[day] > b[day] for day in common_days)
                for a, b in (pair, pair[::-1])
            ]
            correlation = lagged_correlation_reference(*pair, 0)[0]
            expected = (
                len(common_days),
                *means,
                *n_days_higher,
                0 if abs(correlation) <= 1e-9 else correlation,
            )
            assert actual.pop(index) == pytest.approx(
                expected, rel=1e-12, abs=1e-10, nan_ok=True
            )
    assert not actual


@pytest.mark.parametrize("scale", [1e100, 1e250])
def test_correlation_does_not_overflow_on_large_values(spark, scale):
    series_pairs = [[{day: scale * (day % 5) ** 2 for day in range(9)}] * 2]
    assert compared(spark, series_pairs).first().correlation == pytest.approx(1)
    assert next(
        zip(*find_best_lags(pack_series_pairs(series_pairs), 2, 3).values())
    ) == pytest.approx((0, 1, 9))


def test_only_watchlist_pairs_are_compared_and_leading_series_has_positive_lag(spark):
    wave = [round(100 + 90 * math.sin(day / 9)) for day in range(120)]
    case_series = {
        "Early": wave,
        "Late": dict(enumerate(wave, 6)),
        "Flat": [5] * 120,
        "Other": wave,
    }
    entries = [
        (1, "Late"),
        (1, "Early"),
        (1, "Flat"),
        (2, "Early"),
        (2, "Late"),
        (3, "Other"),
    ]
    watchlists = table(
        spark, "list_id bigint, location string", [*entries, (3, "Unknown"), (3, None)]
    )
    watchlist_pairs = pairs.build_watchlist_pairs(
        add_metrics(make_panel(spark, case_series)), watchlists
    )
    assert rows_of(pairs.lead_lag(watchlist_pairs)) == [
        ("Early", "Late", 5, pytest.approx(1), 120)
    ]
    is_constant = pairs.compare_pairs(watchlist_pairs).selectExpr(
        *pairs.PAIR_KEY, "correlation IS NULL"
    )
    assert rows_of(is_constant) == [
        ("Early", "Flat", True),
        ("Early", "Late", False),
        ("Flat", "Late", True),
    ]


def test_finds_connected_components_in_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    star_edges = [(5000, leaf) for leaf in range(1000, 4000)]
    random_edges = [
        (rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        *random_edges,
        *random_edges[:9],
        (700, 700),
    ]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components[a] |= components[b]
        components.update(dict.fromkeys(components[b], components[a]))
    roots = {node: min(component) for node, component in components.items()}
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        rows_of(find_component_roots(table(spark, "a int, b int", edges))) == expected
    )
