"""Forecast each location's weekly cases and the probability of a rise, one week ahead.

Both are linear models that share features and are trained across all locations. Features are
changes in log weekly cases (the *level*), so small and large locations can be pooled. To avoid
leakage, features are backward-looking and training labels must fall within the training period.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expm1, expr, greatest, least, lit

from epipanel.functions.rolling import date_asc_window
from epipanel.layout import DAY_KEY

HORIZON_DAYS = 7

# Round stored weights to remove run-to-run floating-point noise from distributed sums.
_WEIGHT_DECIMALS = 6

# Probabilities are ranked within bands, formed by rounding to this many decimals.
_BAND_DECIMALS = 4


def _log_level(cases: str) -> str:
    return f"ln(1 + least(greatest({cases}, 0), 1e15))"


def _clip(value: str, limit: float) -> str:
    return f"least(greatest(coalesce({value}, 0), -{limit}), {limit})"


# `level_N` is `level` lagged by N rows. Trends get more weight where counts are large and stable.
_LEVEL_ABOVE_MEDIAN = (
    "level - array_sort(array(level, nvl(level_7, level), nvl(level_14, level)))[1]"
)
_STEADINESS = "(1 - 50 / (exp(level) + 49))"
_TRENDS = {
    "last_week": _clip("level - level_7", 1),
    "week_before": _clip("level_7 - level_14", 1),
    "last_days": _clip("level - level_3", 0.5),
}
FEATURES = {
    **_TRENDS,
    **{f"steady_{name}": f"{trend} * {_STEADINESS}" for name, trend in _TRENDS.items()},
    "steadiness": _STEADINESS,
    "short_week": f"{_log_level('cases_7d * 7 / rows_in_week')} - level",
    "outlier": f"{_LEVEL_ABOVE_MEDIAN} - {_clip(_LEVEL_ABOVE_MEDIAN, 1)}",
    "corrections": f"{_log_level('uncorrected_7d')} - level",
}


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature. The all-zero default predicts no change."""

    intercept: float = 0.0
    weights: tuple[float, ...] = (0.0,) * len(FEATURES)

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of each row's `features`."""
        terms = (
            f"features[{i}] * {weight!r}D" for i, weight in enumerate(self.weights)
        )
        return expr(" + ".join((f"{self.intercept!r}D", *terms)))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as (`term`, `weight`) rows for storage or inspection."""
        terms = zip(("intercept", *FEATURES), (self.intercept, *self.weights))
        rows = ", ".join(f"('{term}', {weight!r}D)" for term, weight in terms)
        return spark.sql(f"VALUES {rows} AS model(term, weight)").coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> "LinearModel":
        """Load a model from a table produced by `as_table`."""
        weights = dict(table.select("term", "weight").collect())
        return cls(weights["intercept"], tuple(weights[name] for name in FEATURES))


def examples(metrics: DataFrame) -> DataFrame:
    """Build `features` and one-week-ahead labels for each row of `add_metrics` output.

    `actual_cases_7d` and `rose` are null if the future row or its underlying metric is missing.
    """
    location_window = date_asc_window()
    week_window = location_window.rowsBetween(-6, 0)
    # Only SQL supports a range frame directly on the date, which lets all windows share one sort.
    horizon_window = f"""OVER (PARTITION BY location ORDER BY date
                      RANGE BETWEEN {HORIZON_DAYS} FOLLOWING AND {HORIZON_DAYS} FOLLOWING)"""
    window_columns = {
        **{
            f"level_{lag}": F.lag("level", lag).over(location_window)
            for lag in (3, 7, 14)
        },
        "rows_in_week": count("*").over(week_window),
        "uncorrected_7d": F.sum(expr("greatest(new_cases, 0)")).over(week_window),
        "actual_cases_7d": expr(f"max(cases_7d) {horizon_window}"),
        "rose": expr(f"max(growth_7d) {horizon_window} > 1"),
    }
    features = f"array({', '.join(FEATURES.values())}) AS features"
    rows = metrics.withColumn("level", expr(_log_level("cases_7d"))).withColumns(
        window_columns
    )
    return rows.selectExpr(*DAY_KEY, "cases_7d", "actual_cases_7d", "rose", features)


def fit_cases(rows: DataFrame, through: dt.date) -> LinearModel:
    """Fit the weekly change in log cases on materialized `examples` up to the `through` date."""
    log_change = f"{_log_level('actual_cases_7d')} - {_log_level('cases_7d')}"
    labelled = rows.filter("actual_cases_7d IS NOT NULL")
    return _fit(
        LinearRegression(solver="normal", regParam=1e-3), labelled, log_change, through
    )


def fit_rises(rows: DataFrame, through: dt.date) -> LinearModel:
    """Fit the log-odds of a rise on materialized `examples` up to the `through` date."""
    estimator = LogisticRegression(
        regParam=1e-3, maxIter=25, tol=1e-4, family="binomial"
    )
    return _fit(estimator, rows.filter("rose IS NOT NULL"), "double(rose)", through)


def _fit(
    estimator: Estimator, rows: DataFrame, label: str, through: dt.date
) -> LinearModel:
    """Fit a model, or return the all-zero model if there are fewer than two distinct labels."""
    training = rows.filter(
        col("date") <= through - dt.timedelta(days=HORIZON_DAYS)
    ).select(
        array_to_vector(col("features")).alias("features"), expr(label).alias("label")
    )
    if not training.selectExpr("min(label) < max(label)").first()[0]:
        return LinearModel()
    fitted = estimator.fit(training)
    values = (fitted.intercept, *fitted.coefficients.toArray())
    intercept, *weights = (round(float(value), _WEIGHT_DECIMALS) for value in values)
    return LinearModel(intercept, tuple(weights))


def predict_cases(rows: DataFrame, model: LinearModel) -> DataFrame:
    """Return each example's weekly cases with the actual and predicted values one week ahead."""
    level = least(
        expr(_log_level("cases_7d")) + model.score(), expr(_log_level("1e15"))
    )
    predicted = greatest(expm1(level), lit(0.0)).alias("predicted_cases_7d")
    return rows.select(*DAY_KEY, "cases_7d", "actual_cases_7d", predicted)


def predict_rises(rows: DataFrame, model: LinearModel) -> DataFrame:
    """Return each example's `rose` label and predicted `probability` of a rise one week ahead."""
    return rows.select(
        *DAY_KEY, "rose", (1 / (1 + exp(-model.score()))).alias("probability")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the log-scale mean absolute error of `predict_cases` and of a no-change baseline."""
    actual = _log_level("actual_cases_7d")
    return forecasts.filter("actual_cases_7d IS NOT NULL").selectExpr(
        "count(*) AS n_rows",
        f"avg(abs({_log_level('predicted_cases_7d')} - {actual})) AS model_error",
        f"avg(abs({_log_level('cases_7d')} - {actual})) AS no_change_error",
    )


def roc_area(warnings: DataFrame) -> DataFrame:
    """Compute the ROC AUC of `predict_rises` output, counting ties as half.

    Each probability band is ranked separately, so at most 10,001 totals go to a single partition.
    """
    totals = F.sum("n_rose").alias("n_rose"), F.sum("n_other").alias("n_other")
    cumulative_negatives = F.sum("n_other").over(
        Window.partitionBy("band").orderBy("probability")
    )
    negatives_below_band = F.sum("n_other").over(Window.orderBy("band")) - col(
        "n_other"
    )
    bands = (
        warnings.groupBy("probability")
        .agg(expr("count_if(rose) AS n_rose"), expr("count_if(NOT rose) AS n_other"))
        .withColumn("band", F.round("probability", _BAND_DECIMALS))
        .withColumn("outranked", cumulative_negatives - col("n_other") / 2)
        .groupBy("band")
        .agg(*totals, expr("sum(n_rose * outranked) AS n_wins"))
        .withColumn(
            "n_wins",
            col("n_wins") + col("n_rose").cast("double") * negatives_below_band,
        )
    )
    return bands.selectExpr(
        "coalesce(sum(n_rose), 0) AS n_rose",
        "coalesce(sum(n_other), 0) AS n_other",
        "try_divide(sum(n_wins), double(sum(n_rose)) * sum(n_other)) AS roc_area",
    )
