"""Clean a feed into a panel with one typed, complete row per location and day."""

import operator
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    min_by,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from epipanel.functions.parsing import parse_date, parse_name, parse_number
from epipanel.layout import DAY_KEY, PANEL_FIGURES
from epipanel.operators.columns import add_missing_columns, require_columns
from epipanel.operators.skew import can_broadcast

DateReader = Callable[[str], Column]

# Locations to keep: a short list, a DataFrame with a `location` column, or None for all.
Locations = Sequence[str] | DataFrame | None

# Lists up to this size also get a substring filter on the untrimmed column, for predicate pushdown.
_MAX_PUSHDOWN_NAMES = 16


def coerce_types(
    feed: DataFrame,
    figures: Sequence[str] = PANEL_FIGURES,
    *,
    read_date: DateReader = parse_date,
) -> DataFrame:
    """Parse location, date and any `figures` columns in the feed. Other columns pass through."""
    parsers = {"location": parse_name, "date": read_date} | dict.fromkeys(
        figures, parse_number
    )
    present = set(feed.columns)
    return feed.withColumns(
        {name: parse(name) for name, parse in parsers.items() if name in present}
    )


def filter_locations(df: DataFrame, locations: Locations) -> DataFrame:
    """Keep rows whose location exactly matches one of `locations`, without duplicating rows.

    A large locations table triggers a shuffle by location. In that case, pass only pre-aggregated
    rows so that no location is a hot key.
    """
    if locations is None:
        return df
    if isinstance(locations, str):
        raise TypeError(f"Give a list of locations, not the single text {locations!r}")
    if isinstance(locations, DataFrame):
        names = locations.select(col("location").alias("_listed")).distinct()
        return df.join(names, col("location") == col("_listed"), "left_semi")
    return df.filter(col("location").isin(list(locations)))


def aggregate_locations(
    typed: DataFrame, locations: Locations, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-location aggregation to the given locations of a feed.

    If the locations are small enough to broadcast, rows are filtered as they are read. Otherwise
    the filter runs after the aggregation, to avoid shuffling all the raw rows of a skewed location.
    """
    if not isinstance(locations, DataFrame):
        return aggregate(filter_locations(typed, locations))
    names = locations.select("location")
    if can_broadcast(names):
        return aggregate(typed.join(broadcast(names), "location", "left_semi"))
    return filter_locations(aggregate(typed), locations)


def first_reports(
    typed: DataFrame, figures: Sequence[str] = PANEL_FIGURES, *, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by location and day, keeping the lowest `src_order` and adding `n_reports`.

    All values come from the first report, including nulls. Rows without a location or date are
    dropped. This uses an aggregation rather than a window, so even a heavily duplicated key is
    reduced to one row per task before the shuffle.
    """
    grouped = typed.groupBy(*by, *DAY_KEY)
    n_reports = expr("count(*) AS n_reports")
    if isinstance(typed.schema["src_order"].dataType, StructType):
        first = F.min(struct("src_order", *figures)).alias("first")
        deduplicated = grouped.agg(first, n_reports).select(
            *by, *DAY_KEY, "first.*", "n_reports"
        )
    else:
        # Fixed-width buffers allow a hash aggregation; a struct would force a sort.
        first_values = [min_by(name, "src_order").alias(name) for name in figures]
        deduplicated = grouped.agg(
            F.min("src_order").alias("src_order"), *first_values, n_reports
        )
    # Referencing an aggregate column blocks filter pushdown, which would parse every key twice.
    return deduplicated.dropna(subset=[*DAY_KEY, "src_order"])


def get_complete_days(
    feed: DataFrame,
    locations: Locations = None,
    *,
    measure: str = "new_cases",
    by: Sequence[str] = (),
    read_date: DateReader = parse_date,
) -> DataFrame:
    """Return the first reports with a non-null measure and population; vaccinations may be null.

    Deduplication runs before the null filter, so a day with an incomplete first report is dropped
    even if a later report is complete. If `src_order` is missing, the current row order is used.
    """
    require_columns(feed, (*DAY_KEY, measure, "population"))
    if "src_order" not in feed.columns:
        feed = feed.withColumn("src_order", monotonically_increasing_id())
    feed = add_missing_columns(feed, {"people_vaccinated": "string"})
    if (
        isinstance(locations, (list, tuple))
        and 0 < len(locations) <= _MAX_PUSHDOWN_NAMES
    ):
        feed = feed.filter(
            reduce(operator.or_, map(col("location").contains, locations))
        )
    value_columns = (measure, "population", "people_vaccinated")
    typed = coerce_types(feed, value_columns, read_date=read_date)
    deduplicated = aggregate_locations(
        typed, locations, partial(first_reports, figures=value_columns, by=by)
    )
    return deduplicated.dropna(subset=[measure, "population"]).select(
        *by, *DAY_KEY, *value_columns
    )


def clean_panel(
    feed: DataFrame,
    locations: Locations = None,
    *,
    measure: str = "new_cases",
    by: Sequence[str] = (),
    read_date: DateReader = parse_date,
) -> DataFrame:
    """Build a panel from a harmonised feed with `get_complete_days`; null vaccinations become 0.

    Negative counts, zero populations and future dates are kept; the checks report them.

    Args:
        locations: the locations to keep, matched exactly against the feed's trimmed names.
        measure: the daily count column that must be non-null.
        by: columns that identify separate feeds in one table; each is cleaned independently.
        read_date: the date parser. Use `parse_timestamp` to keep intraday readings separate.
    """
    complete_days = get_complete_days(
        feed, locations, measure=measure, by=by, read_date=read_date
    )
    return complete_days.fillna(0.0, ["people_vaccinated"])
