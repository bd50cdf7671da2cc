"""Detect changes between two snapshots of a panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct

from epipanel.layout import DAY_KEY, PANEL_FIGURES

CHANGE_TYPES = ("added", "removed", "changed")
_LATEST_COLUMNS = ("last_data_date", "incidence_7d", "growth_7d")


def find_changed_days(
    old: DataFrame, new: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the days that differ between two panels, with `change` and `old`/`new` structs.

    Values are compared numerically. A struct is null if the day is missing from that panel.
    """
    join_keys = [*by, *DAY_KEY]
    change = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                     WHEN old != new THEN 'changed' END AS change"""
    joined = _join_old_and_new(old, new, join_keys, PANEL_FIGURES)
    return joined.selectExpr(*join_keys, change, "old", "new").filter(
        "change IS NOT NULL"
    )


def summarize_changes_by_location(
    changed_days: DataFrame, old_latest: DataFrame, new_latest: DataFrame
) -> DataFrame:
    """Return change counts and the old and new latest values for each location in either summary.

    `changed_days` is the output of `find_changed_days`.
    """
    count_exprs = {
        f"days_{change}": count_if(col("change") == change) for change in CHANGE_TYPES
    }
    change_counts = changed_days.groupBy("location").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    value_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in _LATEST_COLUMNS
        for side in ("old", "new")
    ]
    joined = _join_old_and_new(
        old_latest, new_latest, ["location"], _LATEST_COLUMNS
    ).join(change_counts, "location", "left")
    return joined.fillna(0, list(count_exprs)).selectExpr(
        "location", *count_exprs, *value_exprs
    )


def _join_old_and_new(
    old: DataFrame, new: DataFrame, join_keys: list[str], value_columns: Sequence[str]
) -> DataFrame:
    old = old.select(*join_keys, struct(*value_columns).alias("old"))
    return old.join(
        new.select(*join_keys, struct(*value_columns).alias("new")), join_keys, "full"
    )
