"""Tests for ordinal regression parameter recovery and quality classification of held-out documents."""

import random

import numpy as np
import pytest

from epipanel.llm.ordinal import fit_cumulative_logit
from epipanel.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    ratings_from_flags,
    score_quality,
)
from epipanel.sources.catalog import load
from tests.llm.support import documents, generate_edge_case_rows
from tests.support import data_dir, rows_of, table

RATINGS_SCHEMA = "doc_id long, grade int"


@pytest.fixture(scope="module")
def rated(spark):
    docs_df, labels_df = (
        load(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    return docs_df.join(ratings_from_flags(labels_df), "doc_id")


@pytest.fixture(scope="module")
def model(rated):
    return fit_quality_model(rated, rated.filter("doc_id % 2 = 0"), max_examples=1500)


def test_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-2, -0.5, 0, 2]
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_logit(features, ranks, np.full(3, 1e-3))
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.06
    )


def test_keeps_clean_and_drops_low_quality_holdout_documents(rated, model):
    scored_df = score_quality(rated.filter("doc_id % 2 = 1"), model).selectExpr(
        "grade", "int(quality.keep) AS kept", "quality.expected_grade"
    )
    toxic, low_quality, high_quality = rows_of(
        scored_df.groupBy("grade").avg("kept", "expected_grade")
    )
    assert high_quality[1] > 0.97
    assert max(toxic[1], low_quality[1]) < 0.15
    assert toxic[2] < 0.5 < low_quality[2] < 1.5 < high_quality[2]


def test_batch_scores_match_individual_scores_for_edge_case_rows(spark, model):
    docs_df = documents(spark, generate_edge_case_rows(random.Random(3), 0))
    scored_rows = score_quality(docs_df, model, min_grade=1, output="data").collect()
    assert len(scored_rows) == docs_df.count()
    for row in scored_rows:
        expected_scores = model.scores([(row.text or "").encode()])
        assert row.data.score == pytest.approx(expected_scores[0])
        assert row.data.tail_probability == pytest.approx(
            1 - model.chances(expected_scores)[0, 0]
        )
    assert drop_low_quality(docs_df, model).columns == docs_df.columns
    assert drop_low_quality(documents(spark, []), model).collect() == []


def test_null_flags_yield_null_grade_unless_toxic(spark):
    flags = [(1, 1, 0), (2, 0, 0), (3, 1, 1), (4, None, 1), (5, None, 0), (6, 1, None)]
    ratings_df = ratings_from_flags(
        table(spark, "doc_id long, quality int, toxic int", flags)
    )
    assert rows_of(ratings_df) == [(1, 2), (2, 1), (3, 0), (4, 0), (5, None), (6, None)]


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([], None), ([(1, 3), (1, 4), (2, None), (None, 1), (9, 1)], 3)],
    ids=["no ratings", "one grade"],
)
def test_insufficient_training_data_keeps_all_documents(spark, ratings, expected):
    docs_df = documents(spark, [(1, "a b"), (2, None)])
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, table(spark, RATINGS_SCHEMA, ratings))
    )
    assert (
        rows_of(scored_df, "quality.expected_grade", "quality.keep")
        == [(expected, True)] * 2
    )
