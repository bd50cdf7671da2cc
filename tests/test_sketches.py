"""Tests that sketch estimates stay within their documented error bounds."""

import math
import random
from collections import defaultdict

import pytest

from epipanel.operators import sketches
from epipanel.queries import inputs, profiling
from tests.support import day, rows_of, table


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    feed = inputs.feed(spark, folder).toArrow()
    estimates = rows_of(profiling.approx_distinct_profile(spark, folder))
    assert len(estimates) == 12
    for name, n_values, estimate in estimates:
        values = feed[name].drop_null()
        exact = len(values.unique())
        assert n_values == len(values)
        assert abs(estimate - exact) <= 0.05 * exact


def test_quantile_rank_error_is_within_half_a_percent(spark):
    rng = random.Random(5)
    values_by_date = defaultdict(list)
    for day_number, size in enumerate((1, 2, 150, 60_000), start=1):
        values_by_date[day(day_number)] = sorted(
            rng.paretovariate(1) - 2 for _ in range(size)
        )
    rows = [
        (date, value) for date, values in values_by_date.items() for value in values
    ]
    rows += [(day(1), None), (day(9), None)]
    metrics = table(spark, "date date, incidence_7d double", rows)
    actual = rows_of(sketches.estimate_daily_quantiles(metrics.repartition(16)))
    assert [row[:2] for row in actual] == [
        (date, len(values)) for date, values in values_by_date.items()
    ]
    for date, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = math.floor((quantile - 0.005) * n)
            high = math.ceil((quantile + 0.005) * n)
            assert (
                values_by_date[date][max(low, 1) - 1]
                <= estimate
                <= values_by_date[date][min(high, n) - 1]
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    expr = """CASE WHEN id < 100000 THEN if(id % 2 = 0, 'Flood', ' Flood ')
                   WHEN id < 103000 THEN 'One percent'
                   WHEN id < 104400 THEN 'Under half a percent'
                   WHEN id < 300000 THEN string(id)
                   WHEN id < 350000 THEN ' ' END AS location"""
    actual = rows_of(
        sketches.find_heavy_hitters(
            spark.range(400_000).repartition(8).selectExpr(expr)
        )
    )
    assert actual == [
        ("Flood", pytest.approx(100_000, abs=1500), 300_000),
        ("One percent", pytest.approx(3000, abs=1500), 300_000),
    ]
