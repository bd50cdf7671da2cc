"""Watchlists: sets of locations to compare, held in a table of `list_id` and `location`.

Entries are matched exactly. Results are computed once per location and joined to the watchlists
last, so a location's compute cost does not depend on how many watchlists contain it.
"""

from pyspark.sql import DataFrame

from epipanel.operators.skew import salted_join


def members(watchlists: DataFrame) -> DataFrame:
    """Return the distinct non-null locations of each watchlist."""
    return (
        watchlists.select("list_id", "location")
        .filter("location IS NOT NULL")
        .distinct()
    )


def per_list(df: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Join per-location aggregates to every watchlist containing the location, adding `list_id`."""
    return salted_join(members(watchlists), df, ["location"], salt_by="list_id")


def pad_empty_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Append a null-filled row per key in `groups` so that empty groups appear in aggregations."""
    return df.unionByName(groups, allowMissingColumns=True)
