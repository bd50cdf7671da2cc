"""Tests for curve models against brute-force references and for forecasts on holdout data."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from epipanel.models import forecast
from epipanel.models.clusters import ConvergenceError, cluster_curves
from epipanel.models.neighbors import similar_curves
from epipanel.plans.training import RISES_TASK, WEEKLY_CASES_TASK, train_and_test
from epipanel.queries import inputs, metrics_sql, models
from epipanel.queries.models import TRAINING_THROUGH
from epipanel.sources.tables import StageStore, read_table
from tests.support import assert_rows_equal, day, make_panel, rows_of, run_sql, table

CURVES_SCHEMA = "location string, n_weeks int, curve array<double>"


def normalize(vector):
    return np.asarray(vector) / np.linalg.norm(vector)


def as_table(spark, curves):
    return table(
        spark,
        CURVES_SCHEMA,
        [(name, 60, curve.tolist()) for name, curve in curves.items()],
    )


@pytest.fixture(scope="module")
def sample_curves(sample_dir):
    weekly_values = defaultdict(lambda: defaultdict(list))
    for row in run_sql(metrics_sql.INCIDENCE_7D, sample_dir).to_pylist():
        week = (row["date"] - models.FIRST_WEEK).days // 7
        if 0 <= week < 60 and row["incidence_daily"] is not None:
            weekly_values[row["location"]][week].append(row["incidence_daily"])
    means = {
        name: [np.mean(by_week.get(week, 0)) for week in range(60)]
        for name, by_week in weekly_values.items()
    }
    return {
        name: normalize(curve)
        for name, curve in means.items()
        if len(weekly_values[name]) >= 50 and any(curve)
    }


@pytest.fixture(scope="module")
def many_curves():
    """Generate curves with two random peaks each; a third are duplicates of a single curve."""
    rng = np.random.default_rng(2)
    weeks = np.arange(60)
    curves = {}
    for index in range(4200):
        peaks = np.exp(-(((weeks - rng.uniform(0, 60, (2, 1))) / 4) ** 2))
        curves[f"L{index}"] = normalize(
            rng.uniform(0.2, 1, 2) @ peaks + rng.uniform(0, 0.05, 60)
        )
    return curves | {f"Copy{index}": curves["L0"] for index in range(2100)}


def assert_neighbor_recall(neighbors, curves):
    names = list(curves)
    matrix = np.array(list(curves.values()))
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, -2)
    k = min(5, len(names) - 1)
    kth_similarity = dict(zip(names, np.sort(cosines)[:, -k]))
    rows = sorted(neighbors.collect())
    assert [row[:2] for row in rows] == [
        (n, r + 1) for n in sorted(names) for r in range(k)
    ]
    assert rows == sorted(
        rows, key=lambda row: (row.location, -row.similarity, row.neighbor)
    )
    assert len(
        {(r.location, r.neighbor) for r in rows if r.location != r.neighbor}
    ) == len(rows)
    true_cosines = [curves[row.location] @ curves[row.neighbor] for row in rows]
    assert np.allclose(
        [row.similarity for row in rows], true_cosines, rtol=0, atol=1e-11
    )
    assert (
        np.mean(
            [row.similarity >= kth_similarity[row.location] - 1e-11 for row in rows]
        )
        >= 0.9
    )


def assert_valid_clusters(members, curves):
    rows = members.collect()
    assert sorted(row.location for row in rows) == sorted(curves)
    points = np.array([curves[row.location] for row in rows])
    labels = np.array([row.cluster_no for row in rows])
    n_clusters = min(8, len(np.unique(points.round(9), axis=0)))
    assert set(labels) == set(range(n_clusters))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(n_clusters)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert np.allclose(
        [row.distance for row in rows], assigned_distances, rtol=0, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    return centroids


def test_neighbor_recall_on_sample_data(spark, sample_dir, sample_curves):
    assert_neighbor_recall(models.similar_curves(spark, sample_dir), sample_curves)


def test_neighbor_recall_with_oversized_cells_and_many_duplicates(spark, many_curves):
    curves = as_table(spark, many_curves)
    neighbors = similar_curves(curves, block_size=128)
    assert_neighbor_recall(neighbors, many_curves)
    assert_rows_equal(
        similar_curves(curves.repartition(3, "location"), block_size=128), neighbors
    )


def test_small_input_returns_all_other_curves_as_neighbors(spark):
    curves = {
        "A": normalize([1, 0]),
        "B": normalize([-1, 0]),
        "C": normalize([1, 1]),
        "D": normalize([1, 1]),
    }
    assert_neighbor_recall(similar_curves(as_table(spark, curves)), curves)
    assert similar_curves(as_table(spark, {"A": normalize([1, 0])})).isEmpty()


def test_sample_clusters_are_valid_and_match_stored_centroids(
    spark, sample_dir, sample_curves, tmp_path
):
    members = models.curve_clusters(spark, sample_dir, str(tmp_path))
    centroids = assert_valid_clusters(members, sample_curves)
    stored = rows_of(
        spark.read.parquet(str(tmp_path / "mean_curves")), "cluster_no", "mean_curve"
    )
    assert np.allclose([curve for _, curve in stored], centroids)


def test_clusters_do_not_depend_on_partitioning(spark, many_curves):
    curves = as_table(spark, many_curves)
    members = cluster_curves(curves).members
    assert_valid_clusters(members, many_curves)
    assert_rows_equal(
        cluster_curves(curves.repartition(3, "location")).members, members
    )


def test_clustering_raises_when_not_converged(spark, many_curves):
    with pytest.raises(ConvergenceError):
        cluster_curves(as_table(spark, many_curves), max_passes=1)


def test_cluster_count_is_capped_at_distinct_curve_count(spark):
    curves = {
        f"L{n}": normalize(np.array([1, n % 3, 0.7]) * (n + 1)) for n in range(20)
    }
    assert (
        len(
            assert_valid_clusters(
                cluster_curves(as_table(spark, curves)).members, curves
            )
        )
        == 3
    )


def query_next_week_outcomes(data_dir, outcome_expr):
    sql = f"""WITH growth AS ({metrics_sql.GROWTH_7D})
              SELECT now.location, now.date, {outcome_expr} FROM growth now
              LEFT JOIN growth later ON later.location = now.location AND later.date = now.date + 7
              WHERE now.date > '{TRAINING_THROUGH}'"""
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_forecast_outperforms_naive_baseline(spark, sample_dir, tmp_path):
    predictions = models.forecast_weekly_cases(spark, sample_dir, str(tmp_path))
    outcomes = predictions.select("location", "date", "actual_cases_7d")
    assert_rows_equal(outcomes, query_next_week_outcomes(sample_dir, "later.cases_7d"))
    counts = predictions.drop("location", "date").toPandas()
    assert counts.predicted_cases_7d.between(0, 1e18).all()
    log_counts = np.log1p(counts.dropna().clip(lower=0))
    errors = log_counts.sub(log_counts.actual_cases_7d, axis="index").abs().mean()
    assert errors.predicted_cases_7d < errors.cases_7d
    evaluation = read_table(spark, str(tmp_path / "evaluation"))
    assert_rows_equal(
        evaluation, [(len(log_counts), errors.predicted_cases_7d, errors.cases_7d)]
    )


def test_rise_classifier_meets_minimum_auc(spark, sample_dir, tmp_path):
    predictions = models.rise_probability(spark, sample_dir, str(tmp_path))
    outcomes = query_next_week_outcomes(sample_dir, "later.growth_7d > 1")
    assert_rows_equal(predictions.drop("probability"), outcomes)
    assert predictions.toPandas().probability.between(0, 1).all()
    labeled = predictions.dropna().toPandas()
    n_positive = labeled.rose.sum()
    n_negative = (~labeled.rose).sum()
    ranks = pd.Series(labeled.probability).rank()[labeled.rose]
    auc = (ranks.sum() - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)
    assert auc >= 0.65
    evaluation = read_table(spark, str(tmp_path / "evaluation")).first()
    assert evaluation == (n_positive, n_negative, pytest.approx(auc, abs=1e-12))


@pytest.mark.parametrize(
    "task", [WEEKLY_CASES_TASK, RISES_TASK], ids=["cases", "rises"]
)
def test_future_data_does_not_leak_into_model_or_predictions(
    spark, sample_dir, tmp_path, task
):
    def run(panel, name):
        return train_and_test(
            panel, task, TRAINING_THROUGH, StageStore(spark, str(tmp_path / name))
        )

    panel = inputs.panel(spark, sample_dir)
    unchanged_filter = "location < 'M' AND date <= '2024-09-01'"
    perturbed_expr = f"if(date <= '{TRAINING_THROUGH}' OR {unchanged_filter}, new_cases, 9 * new_cases + 5)"
    baseline = run(panel, "real")
    perturbed = run(panel.withColumn("new_cases", expr(perturbed_expr)), "other")
    assert rows_of(baseline["model"]) == rows_of(perturbed["model"])

    columns = ("location", "date", baseline["predictions"].columns[-1])
    examples = read_table(spark, str(tmp_path / "other" / "examples"))
    predictions = task.predict(
        examples, forecast.LinearModel.from_table(perturbed["model"])
    )
    holdout_filter = f"{unchanged_filter} AND date > '{TRAINING_THROUGH}'"
    expected = rows_of(baseline["predictions"].where(holdout_filter), *columns)
    assert rows_of(predictions.where(holdout_filter), *columns) == expected


@pytest.mark.parametrize(
    ("task", "highest"), [(WEEKLY_CASES_TASK, 2e15), (RISES_TASK, 1)]
)
def test_extreme_counts_yield_bounded_predictions(spark, tmp_path, task, highest):
    case_series = {
        "Wild": [3, 1e308, -1e308, 0, -7, 1e308, 1e308, 0.5] * 8,
        "Tame": range(64),
    }
    tables = train_and_test(
        make_panel(spark, case_series), task, day(40), StageStore(spark, str(tmp_path))
    )
    predicted = [row[-1] for row in tables["predictions"].collect()]
    assert len(predicted) == 48 and all(0 <= value <= highest for value in predicted)


@pytest.mark.parametrize(
    ("task", "neutral"), [(WEEKLY_CASES_TASK, 4.0), (RISES_TASK, 0.5)]
)
def test_prediction_falls_back_to_baseline_without_training_data(
    spark, tmp_path, task, neutral
):
    tables = train_and_test(
        make_panel(spark, {"A": [4]}), task, day(0), StageStore(spark, str(tmp_path))
    )
    assert tables["predictions"].first()[-1] == pytest.approx(neutral)
