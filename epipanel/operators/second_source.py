"""Gap filling and reconciliation between two sources of the same data.

Cleaning leaves both panels partitioned by location and date, so joining them needs no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from epipanel.layout import DAY_KEY, PANEL_FIGURES


def fill_from_agency(main: DataFrame, agency: DataFrame) -> DataFrame:
    """Fill days missing from `main` with `agency` rows. Each row comes entirely from its `origin`."""
    main_values = main.select(*DAY_KEY, struct(*PANEL_FIGURES).alias("ours"))
    agency_values = agency.select(*DAY_KEY, struct(*PANEL_FIGURES).alias("theirs"))
    merged = main_values.join(agency_values, list(DAY_KEY), "full").selectExpr(
        *DAY_KEY,
        "coalesce(ours, theirs) AS figures",
        "if(ours IS NULL, 'agency', 'main') AS origin",
    )
    return merged.select(*DAY_KEY, "figures.*", "origin")


def reconcile(main: DataFrame, agency: DataFrame) -> DataFrame:
    """For each location, count days found in only one panel and compare cases on shared days."""
    main_cases = main.selectExpr(*DAY_KEY, "new_cases AS ours")
    agency_cases = agency.selectExpr(*DAY_KEY, "new_cases AS theirs")
    agg_exprs = [
        "count_if(theirs IS NULL) AS days_main_only",
        "count_if(ours IS NULL) AS days_agency_only",
        "count_if(ours = theirs) AS days_equal",
        "count_if(ours != theirs) AS days_different",
        "coalesce(sum(abs(ours - theirs)), 0) AS total_abs_difference",
    ]
    return (
        main_cases.join(agency_cases, list(DAY_KEY), "full")
        .groupBy("location")
        .agg(*map(expr, agg_exprs))
    )
