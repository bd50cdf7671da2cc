"""Cross-location models: curve similarity, clustering and one-week-ahead forecasts."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from epipanel.models import clusters, neighbors
from epipanel.models.curves import weekly_curves
from epipanel.plans.training import RISES_TASK, WEEKLY_CASES_TASK, train_and_test
from epipanel.queries import inputs
from epipanel.sources.tables import materialize, save

FIRST_WEEK = dt.date(2023, 9, 4)
CURVE_WEEKS = 60
MIN_REPORTED_WEEKS = 50
TRAINING_THROUGH = dt.date(2024, 7, 31)


def similar_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's five nearest neighbors by incidence curve similarity."""
    return neighbors.similar_curves(_materialize_curves(spark, data_dir))


def curve_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign locations to eight clusters by incidence curve and save each cluster's mean curve."""
    assignments, mean_curves = clusters.cluster_curves(
        _materialize_curves(spark, data_dir)
    )
    save(
        mean_curves,
        f"{inputs.resolve_output_folder(spark, output, 'clusters')}/mean_curves",
    )
    return assignments


def forecast_weekly_cases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    through: dt.date = TRAINING_THROUGH,
) -> DataFrame:
    """Predict weekly cases seven days ahead for dates after the training cutoff."""
    panel = inputs.panel(spark, data_dir)
    stages = inputs.stages(spark, output, "forecast")
    return train_and_test(panel, WEEKLY_CASES_TASK, through, stages)["predictions"]


def rise_probability(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    through: dt.date = TRAINING_THROUGH,
) -> DataFrame:
    """Predict the probability of rising cases a week ahead for dates after the training cutoff."""
    panel = inputs.panel(spark, data_dir)
    stages = inputs.stages(spark, output, "early-warning")
    return train_and_test(panel, RISES_TASK, through, stages)["predictions"]


def _materialize_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    incidence = inputs.metrics(spark, data_dir)
    curves = weekly_curves(incidence, FIRST_WEEK, CURVE_WEEKS, MIN_REPORTED_WEEKS)
    return materialize(curves, "curves")
