"""Audit a feed for rejected rows, conflicting duplicates and inconsistent cumulative totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    expr,
    inline,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from epipanel.functions.parsing import (
    with_pushdown_barrier,
    parse_date,
    parse_name,
    parse_number,
)
from epipanel.functions.rolling import date_asc_window
from epipanel.layout import DAY_KEY, REQUIRED_COLUMNS
from epipanel.operators.cleaning import coerce_types, first_reports
from epipanel.operators.columns import require_columns
from epipanel.operators.screening import split_by_keys
from epipanel.operators.skew import allocate_salt_buckets, salted_join
from epipanel.sources.tables import materialize

# Maps each measure to its (daily count, cumulative total) columns.
CUMULATIVE_COLUMNS = {
    "cases": ("new_cases", "total_cases"),
    "deaths": ("new_deaths", "total_deaths"),
}
TOTAL_TOLERANCE = 1e-6


def find_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return every row that cleaning drops, unchanged, with the first applicable `reason`.

    The reasons are no_location, bad_date, duplicate, no_cases and no_population. For a duplicate,
    `first_src_order` identifies the report that took precedence.

    Duplicates are detected from the key columns alone. Only potential duplicates are shuffled as
    full rows; all other rows are validated without a shuffle.
    """
    require_columns(feed, ("src_order", *REQUIRED_COLUMNS))
    join_keys = ["_location", "_date"]
    key_counts = first_reports(coerce_types(feed, ()), ()).toDF(
        *join_keys, "_first", "n_reports"
    )
    duplicate_keys = materialize(key_counts.filter("n_reports > 1"), "repeated-days")
    keyed = feed.withColumns(
        {"_location": parse_name("location"), "_date": parse_date("date")}
    )
    hot_keys = allocate_salt_buckets(duplicate_keys, join_keys, "n_reports")
    candidates, non_duplicates = split_by_keys(keyed, duplicate_keys, join_keys)
    joined = salted_join(
        candidates,
        duplicate_keys,
        join_keys,
        salt_by="src_order",
        how="left",
        hot=hot_keys,
    )
    all_rows = joined.unionByName(non_duplicates, allowMissingColumns=True)
    is_duplicate = col("src_order") != col("_first")
    reason = (
        when(isnull("_location"), "no_location")
        .when(isnull("_date"), "bad_date")
        .when(is_duplicate, "duplicate")
        .when(parse_number("new_cases").isNull(), "no_cases")
        .when(parse_number("population").isNull(), "no_population")
    )
    return (
        all_rows.withColumn("reason", with_pushdown_barrier(reason))
        .filter("reason IS NOT NULL")
        .withColumn("first_src_order", when(is_duplicate, col("_first")))
        .drop(*join_keys, "_first", "n_reports")
    )


def find_duplicate_conflicts(feed: DataFrame) -> DataFrame:
    """Return days that have conflicting case counts or are dropped despite a complete report."""
    typed = coerce_types(feed).selectExpr(
        "*", "new_cases IS NOT NULL AND population IS NOT NULL AS is_complete"
    )
    agg_exprs = [
        "count(*) AS n_reports",
        "count(DISTINCT new_cases) AS n_values",
        "min_by(new_cases, src_order) AS first_cases",
        "min(new_cases) AS min_cases",
        "max(new_cases) AS max_cases",
        "bool_or(is_complete) AND NOT min_by(is_complete, src_order) AS day_lost",
    ]
    daily_stats = typed.groupBy(*DAY_KEY).agg(*map(expr, agg_exprs))
    return daily_stats.dropna(subset=[*DAY_KEY, "n_reports"]).filter(
        "n_values > 1 OR day_lost"
    )


def find_cumulative_mismatches(feed: DataFrame) -> DataFrame:
    """Return days where the change in a cumulative total differs from the daily count.

    Each day is compared only with the previous calendar day, and only if all values are non-null.
    """
    value_columns = [name for pair in CUMULATIVE_COLUMNS.values() for name in pair]
    window = date_asc_window()
    is_consecutive = datediff("date", lag("date").over(window)) == 1
    comparisons = [
        struct(
            lit(measure).alias("measure"),
            col(daily).alias("daily_count"),
            when(is_consecutive, col(total) - lag(total).over(window)).alias(
                "total_change"
            ),
        )
        for measure, (daily, total) in CUMULATIVE_COLUMNS.items()
    ]
    return (
        first_reports(coerce_types(feed, value_columns), value_columns)
        .withColumn("tests", array(*comparisons))
        .select(*DAY_KEY, inline("tests"))
        .filter(f"abs(daily_count - total_change) > {TOTAL_TOLERANCE}")
    )
