"""Tests that pre-filtering before a join preserves every row and every match."""

import pytest

from epipanel.operators import screening
from tests.support import rows_of


@pytest.mark.parametrize("max_words", [1, screening.MAX_WORDS])
@pytest.mark.parametrize("n_keys", [0, 500])
def test_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, n_keys
):
    monkeypatch.setattr(screening, "MAX_WORDS", max_words)
    df = spark.range(6000).selectExpr("id", "nullif(id % 3000, 2999) AS key")
    keys = spark.range(n_keys).selectExpr("int(id) AS key")
    candidates, non_candidates = map(
        rows_of, screening.split_by_keys(df, keys, ["key"])
    )
    assert sorted(candidates + non_candidates) == rows_of(df)
    assert not {key for _, key in non_candidates} & set(range(n_keys))
