"""The profiling job: summarise a CSV feed before any downstream processing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epipanel.operators.cleaning import Locations, coerce_types, filter_locations
from epipanel.operators.columns import describe_columns
from epipanel.operators.profiling import (
    get_first_location_names,
    aggregate_location_stats,
    profile,
    get_sorted_sample,
)
from epipanel.plans.logs import log_rows
from epipanel.session import run_concurrently
from epipanel.sources.csv_files import (
    explaining_damage,
    has_explicit_src_order,
    read_csv,
    read_feed,
    write_csv,
)
from epipanel.sources.tables import materialize

# Columns that hold ingestion metadata rather than reported data.
METADATA_COLUMNS = ("src_order", "received_at")


@explaining_damage()
def run_profile(
    spark: SparkSession, source: str, output: str, locations: Locations = None
) -> DataFrame:
    """Write `profile`, `sample` and `columns` as CSV folders and return the profile as written.

    Column names are not harmonised, so the feed must have columns named `location` and `date`.
    """
    # Materialise to parse the CSV only once. The aggregation then reads just four columns.
    feed = materialize(read_feed(spark, source), "feed")
    internal_columns = [] if has_explicit_src_order(feed) else ["src_order"]
    n_columns = sum(name not in METADATA_COLUMNS for name in feed.columns)
    stats = materialize(
        filter_locations(aggregate_location_stats(feed), locations), "tallies"
    )
    tables = {
        "profile": profile(stats, n_columns),
        "sample": get_sorted_sample(
            feed, None if locations is None else get_first_location_names(stats)
        ),
        "columns": describe_columns(coerce_types(feed).drop(*internal_columns)),
    }
    writes = [
        partial(write_csv, df.drop(*internal_columns), f"{output}/{n}")
        for n, df in tables.items()
    ]
    run_concurrently(spark, *writes)
    saved_profile = read_csv(spark, f"{output}/profile", tables["profile"].schema)
    log_rows(saved_profile, "Profile")
    return saved_profile
