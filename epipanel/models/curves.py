"""Represent each location's epidemic curve as a vector."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from epipanel.functions.numeric import TOLERANCE
from epipanel.functions.vectors import COPY_DECIMALS
from epipanel.sources.tables import materialize


def weekly_curves(
    incidence: DataFrame, start_date: dt.date, n_weeks: int, min_weeks: int
) -> DataFrame:
    """Return each location's weekly means of daily incidence as an L2-normalized `curve`.

    Missing weeks are filled with 0, and the `n_weeks` column counts observed weeks. Locations with
    fewer than `min_weeks` observed weeks, or only zeros, have no comparable shape and are dropped.
    """
    daily_incidence = incidence.selectExpr(
        "location",
        "incidence_daily",
        f"int(floor(datediff(date, DATE'{start_date}') / 7)) AS week",
    ).filter(f"incidence_daily IS NOT NULL AND week BETWEEN 0 AND {n_weeks - 1}")
    curve_expr = f"transform(sequence(0, {n_weeks - 1}), week -> coalesce(means[week], 0) / length)"
    return (
        daily_incidence.repartition("location")
        .groupBy("location", "week")
        # Sum daily values in sorted order so that curves are bit-identical across runs.
        .agg(expr("sort_array(collect_list(incidence_daily)) AS rates"))
        .selectExpr(
            "*", "aggregate(rates, 0D, (sum, rate) -> sum + rate) / size(rates) AS mean"
        )
        .groupBy("location")
        .agg(
            expr("int(count(*)) AS n_weeks"),
            expr(
                "map_from_entries(sort_array(collect_list(struct(week, mean)))) AS means"
            ),
            expr("max(abs(mean)) AS largest"),
        )
        .filter(f"n_weeks >= {min_weeks} AND largest > {TOLERANCE}")
        .selectExpr(
            "*", "aggregate(map_values(means), 0D, (sum, m) -> hypot(sum, m)) AS length"
        )
        .selectExpr("location", "n_weeks", f"{curve_expr} AS curve")
    )


def limit_duplicate_curves(curves: DataFrame, max_copies: int) -> DataFrame:
    """Materialize the first `max_copies` rows per distinct curve, ordered by location."""
    quantized_curve = expr(
        f"transform(curve, value -> int(rint(value * 1e{COPY_DECIMALS})))"
    )
    row_number = F.row_number().over(Window.partitionBy("shape").orderBy("location"))
    ranked = curves.withColumn("shape", quantized_curve).withColumn(
        "copy_no", row_number
    )
    return materialize(
        ranked.filter(col("copy_no") <= max_copies).select(curves.columns), "curves"
    )
