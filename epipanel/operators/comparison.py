"""Compare metrics across locations by date.

A date is included only if at least one location has a value for it. Gaps are never filled.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit, max_by

from epipanel.functions.numeric import REPORT_DECIMALS, round_half_even
from epipanel.layout import DAY_KEY
from epipanel.operators.cleaning import filter_locations
from epipanel.operators.columns import missing_columns, normalize_name
from epipanel.operators.watchlists import per_list

COMPARED_METRICS = ("incidence_7d", "growth_7d")
PIVOT_MAX_VALUES_CONF = "spark.sql.pivotMaxValues"


def side_by_side(
    df: DataFrame,
    value: str,
    locations: Iterable[str],
    *,
    last_by: str | None = None,
    decimals: int | None = REPORT_DECIMALS,
) -> DataFrame:
    """Pivot `value` into one column per given location, ordered by date.

    Locations without rows still get a column. Columns are sorted, and their names are normalised
    to lower case with underscores for spaces.

    Args:
        last_by: the ordering column for resolving duplicate days; the row with its highest value
            is used. A null `value` never overrides an earlier non-null one.
        decimals: the number of decimal places, or None to skip rounding.
    """
    names = sorted(set(locations))
    wide = _pivot(filter_locations(df, names), value, names, last_by, decimals)
    return wide.toDF(*_make_headers_unique(["date", *map(normalize_name, names)]))


def compare_locations(
    df: DataFrame, value: str, *, decimals: int | None = REPORT_DECIMALS
) -> DataFrame:
    """Pivot `value` into one column per location with a non-null value, ordered by date.

    Columns are sorted and keep the original location names. If the input is empty or lacks required
    columns, the result is empty and has only `date`. Collecting the locations runs a separate job,
    so pass a materialized DataFrame. Exceeding Spark's `PIVOT_MAX_VALUES_CONF` limit raises an
    error; `compare_locations_per_list` supports any number of locations.
    """
    if missing_columns(df, (*DAY_KEY, value)):
        return df.sparkSession.range(0).selectExpr("CAST(NULL AS DATE) AS date")
    distinct_locations = (
        df.dropna(subset=[*DAY_KEY, value]).select("location").distinct()
    )
    max_locations = int(df.sparkSession.conf.get(PIVOT_MAX_VALUES_CONF))
    names = sorted(
        row.location for row in distinct_locations.limit(max_locations + 1).collect()
    )
    if len(names) > max_locations:
        hint = f"name those to compare, or raise {PIVOT_MAX_VALUES_CONF}"
        raise ValueError(
            f"Over {max_locations} locations do not fit a wide table: {hint}"
        )
    return _pivot(df, value, names, None, decimals).toDF(
        *_make_headers_unique(["date", *names])
    )


def _pivot(
    df: DataFrame,
    value: str,
    names: list[str],
    last_by: str | None,
    decimals: int | None,
) -> DataFrame:
    """Pivot on each name's index, since names may differ only by case and columns cannot."""
    agg_expr = max_by(value, last_by) if last_by else F.max(value)
    location_index = array_position(lit(names).cast("array<string>"), col("location"))
    return (
        df.dropna(subset=[*DAY_KEY, value])
        .withColumn("_place", location_index)
        .groupBy("date")
        .pivot("_place", list(range(1, len(names) + 1)))
        .agg(agg_expr if decimals is None else round_half_even(agg_expr, decimals))
        .orderBy("date")
    )


def _make_headers_unique(names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to any name that collides case-insensitively with an earlier one."""
    headers: dict[str, str] = {}
    for name in names:
        header, counter = name, 1
        while header.lower() in headers:
            counter += 1
            header = f"{name}_{counter}"
        headers[header.lower()] = header
    return list(headers.values())


def compare_locations_per_list(
    metrics: DataFrame,
    watchlists: DataFrame,
    metric_columns: Sequence[str] = COMPARED_METRICS,
) -> DataFrame:
    """Return sorted `locations` and their rounded values (`cells`) per watchlist, metric and date.

    Null values are omitted. Using arrays instead of pivoted columns lets watchlists of any length
    share one schema. All metrics go through the same join and shuffle.
    """
    rounded = metrics.select(
        *DAY_KEY, *(round_half_even(col(name)).alias(name) for name in metric_columns)
    )
    collect_template = "sort_array(collect_list((location, {0} AS cell)) FILTER (WHERE {0} IS NOT NULL))"
    agg_exprs = [
        expr(collect_template.format(name)).alias(name) for name in metric_columns
    ]
    stack_args = ", ".join(
        f"'{name}', {name}.location, {name}.cell" for name in metric_columns
    )
    return (
        per_list(rounded, watchlists)
        # Partial aggregation would not shrink the shuffle, since every value is kept.
        .repartition("list_id", "date")
        .groupBy("list_id", "date")
        .agg(*agg_exprs)
        .selectExpr(
            "*",
            f"stack({len(metric_columns)}, {stack_args}) AS (metric, locations, cells)",
        )
        .filter("array_size(cells) > 0")
        .select("list_id", "metric", "date", "locations", "cells")
    )
