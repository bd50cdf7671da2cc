"""Train and store a model, then evaluate it on a time-based holdout set."""

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epipanel.models import forecast
from epipanel.models.forecast import LinearModel
from epipanel.operators.metrics import add_metrics
from epipanel.plans.logs import log_rows
from epipanel.sources.tables import StageStore


class PredictionTask(NamedTuple):
    """The fit, predict and evaluate functions for a prediction target."""

    fit: Callable[[DataFrame, dt.date], LinearModel]
    predict: Callable[[DataFrame, LinearModel], DataFrame]
    evaluate: Callable[[DataFrame], DataFrame]


WEEKLY_CASES_TASK = PredictionTask(
    forecast.fit_cases, forecast.predict_cases, forecast.forecast_errors
)
RISES_TASK = PredictionTask(
    forecast.fit_rises, forecast.predict_rises, forecast.roc_area
)


def train_and_test(
    panel: DataFrame, task: PredictionTask, cutoff: dt.date, stages: StageStore
) -> dict[str, DataFrame]:
    """Train on data up to `cutoff` and write `model`, `predictions` and `evaluation`.

    Predictions and evaluation cover all dates after the cutoff.
    """
    examples = stages.table("examples", lambda: forecast.examples(add_metrics(panel)))
    model = task.fit(examples, cutoff)
    tables = stages.tables(
        {
            "model": lambda: model.as_table(stages.spark),
            "predictions": lambda: task.predict(
                examples.filter(col("date") > cutoff), model
            ),
        }
    )
    tables["evaluation"] = stages.table(
        "evaluation", lambda: task.evaluate(tables["predictions"])
    )
    log_rows(tables["evaluation"], f"On days after {cutoff}")
    return tables
