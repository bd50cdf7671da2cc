"""Feed profiling: summary statistics, completeness and samples.

Profiles describe the raw feed, so duplicate and incomplete rows are included.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, count, inline, row_number

from epipanel.functions.parsing import date_range_label, parse_name
from epipanel.layout import DAY_KEY, SIGNAL_COLUMNS
from epipanel.operators.cleaning import Locations, coerce_types, filter_locations
from epipanel.operators.columns import add_missing_columns, require_columns
from epipanel.operators.watchlists import per_list, pad_empty_groups

SAMPLE_ROWS = 50
SAMPLE_NAMES = 20

_PROFILED_COLUMNS = ("new_cases", "people_vaccinated")
_MISSING_PCT_EXPRS = [
    f"try_divide(n_missing_{name}, n_rows) * 100 AS missing_{name}_pct"
    for name in _PROFILED_COLUMNS
]


def aggregate_location_stats(feed: DataFrame, *extra_agg_exprs: str) -> DataFrame:
    """Aggregate stats by trimmed location name, including null. Absent columns get null stats."""
    feed_columns = set(require_columns(feed, DAY_KEY).columns)
    typed = add_missing_columns(
        coerce_types(feed, _PROFILED_COLUMNS), {"new_cases": "double"}
    )
    missing_count_exprs = {
        name: f"count_if({name} IS NULL)" if name in feed_columns else "bigint(NULL)"
        for name in _PROFILED_COLUMNS
    }
    agg_exprs = [
        "count(*) AS n_rows",
        *extra_agg_exprs,
        "min(date) AS first_date",
        "max(date) AS last_date",
        "min(new_cases) AS min_new_cases",
        "max(new_cases) AS max_new_cases",
        *(f"{expr} AS n_missing_{name}" for name, expr in missing_count_exprs.items()),
    ]
    return typed.groupBy("location").agg(*map(F.expr, agg_exprs))


def profile_locations(feed: DataFrame) -> DataFrame:
    """Compute row counts, date coverage, min/max cases and missing percentages per location."""
    location_stats = aggregate_location_stats(feed, "count(DISTINCT date) AS n_dates")
    non_null_stats = location_stats.dropna(subset=["location", "n_rows"])
    return non_null_stats.selectExpr("*", *_MISSING_PCT_EXPRS).drop(
        *(f"n_missing_{n}" for n in _PROFILED_COLUMNS)
    )


def profile(location_stats: DataFrame, n_columns: int) -> DataFrame:
    """Roll up `aggregate_location_stats` to one row: date range, min/max cases and missing rates."""
    totals = location_stats.agg(
        date_range_label(F.min("first_date"), F.max("last_date")).alias("date_range"),
        F.min("min_new_cases").alias("min_new_cases"),
        F.max("max_new_cases").alias("max_new_cases"),
        *(
            F.sum(name).alias(name)
            for name in ("n_rows", *(f"n_missing_{n}" for n in _PROFILED_COLUMNS))
        ),
    )
    range_cols = ("date_range", "min_new_cases", "max_new_cases")
    return totals.selectExpr(
        f"bigint({n_columns}) AS n_columns", *range_cols, *_MISSING_PCT_EXPRS
    )


def profile_column_completeness(
    feed: DataFrame, figures: Sequence[str] = ("population", *SIGNAL_COLUMNS)
) -> DataFrame:
    """Count nulls before and after parsing for location, date and each column in `figures`.

    Also reports the min and max of the numeric columns. Everything is computed in a single pass.
    """
    columns = (*DAY_KEY, *figures)
    raw = add_missing_columns(feed, dict.fromkeys(columns, "string"))
    with_raw_copies = raw.selectExpr(
        *columns, *(f"{name} AS raw_{name}" for name in columns)
    )

    def build_stats_expr(name: str) -> str:
        numeric_expr = name if name in figures else "double(NULL)"
        return f"""struct('{name}' AS column_name, count(*) AS n_rows,
                          count(*) - count(raw_{name}) AS n_null,
                          count(*) - count({name}) AS n_missing,
                          try_divide(count(*) - count({name}), count(*)) * 100 AS missing_pct,
                          min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value)"""

    column_stats = array(*(F.expr(build_stats_expr(name)) for name in columns)).alias(
        "totals"
    )
    return (
        coerce_types(with_raw_copies, figures)
        .agg(column_stats)
        .select(inline("totals"))
    )


def get_first_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first `limit` rows by `order_by` (ascending, nulls last), prepending `row_no`."""
    sort_cols = [asc_nulls_last(name) for name in order_by]
    row_no = row_number().over(Window.orderBy(*sort_cols)).alias("row_no")
    return df.orderBy(*sort_cols).limit(limit).select(row_no, "*")


def get_first_location_names(
    distinct_locations: DataFrame, limit: int = SAMPLE_ROWS
) -> list[str]:
    """Return the first `limit` names in sort order, the only ones `get_sorted_sample` can include.

    Collecting them up front avoids shuffling the feed's wide rows on a skewed key.
    """
    return [
        row.location
        for row in distinct_locations.select("location").orderBy("location").take(limit)
    ]


def get_sorted_sample(
    feed: DataFrame, locations: Locations = None, limit: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the first rows for `locations` by location, date and `src_order`, with all columns."""
    with_parsed_keys = coerce_types(
        require_columns(feed, (*DAY_KEY, "src_order")), figures=()
    )
    if isinstance(locations, DataFrame):
        matched_locations = filter_locations(
            with_parsed_keys.select("location").distinct(), locations
        )
        locations = get_first_location_names(matched_locations, limit)
    return coerce_types(
        get_first_rows(
            filter_locations(with_parsed_keys, locations),
            (*DAY_KEY, "src_order"),
            limit,
        )
    )


def sample_location_names(feed: DataFrame, limit: int = SAMPLE_NAMES) -> DataFrame:
    """Return the feed's first distinct trimmed names, to help debug a watchlist with no matches."""
    by_location = feed.groupBy(parse_name("location").alias("location"))
    first_seen = by_location.agg(F.min("src_order").alias("first_src_order")).dropna()
    return get_first_rows(first_seen, ["first_src_order"], limit)


def compute_panel_extent(panel: DataFrame) -> DataFrame:
    """Compute the row count and the first and last date for each location in the panel."""
    return panel.groupBy("location").agg(
        count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


_EXTENT_AGG_EXPRS = (
    "coalesce(sum(n_rows), 0) AS n_rows",
    "min(first_date) AS first_date",
    "max(last_date) AS last_date",
    "count(location) AS n_locations",
)
_LOCATION_NAMES_EXPR = (
    "array_join(sort_array(collect_list(location)), '|') AS locations"
)


def summarize_panel(panel: DataFrame, *, with_names: bool = False) -> DataFrame:
    """Return one row with the panel's row count, date range and number of locations.

    `with_names` also collects the location names. Use it only on a panel filtered to a list of
    locations.
    """
    return compute_panel_extent(panel).selectExpr(
        *_EXTENT_AGG_EXPRS, *([_LOCATION_NAMES_EXPR] if with_names else [])
    )


def summarize_panel_per_list(panel: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return the `summarize_panel` columns, with names, for each watchlist, even if unmatched."""
    list_extents = per_list(compute_panel_extent(panel), watchlists)
    by_list = pad_empty_groups(list_extents, watchlists.select("list_id")).groupBy(
        "list_id"
    )
    return by_list.agg(*map(F.expr, (*_EXTENT_AGG_EXPRS, _LOCATION_NAMES_EXPR)))
