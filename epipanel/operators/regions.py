"""Cross-location comparisons: regional aggregates and daily hotspot rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, row_number, struct

from epipanel.functions.numeric import round_half_even
from epipanel.functions.parsing import parse_name
from epipanel.layout import INCIDENCE_VALUES
from epipanel.operators.metrics import add_metrics

NO_REGION = "(none)"


def get_most_frequent_regions(
    feed: DataFrame, region_col: str = "continent"
) -> DataFrame:
    """Return the most frequent region for each location, breaking ties by ascending name."""
    group_cols = [parse_name(name).alias(name) for name in ("location", region_col)]
    region_counts = feed.groupBy(*group_cols).agg(count("*").alias("n_rows")).dropna()
    return region_counts.groupBy("location").agg(
        F.min(struct(-col("n_rows"), region_col))[region_col].alias(region_col)
    )


def compute_region_incidence(
    panel: DataFrame, regions: DataFrame, region_col: str = "continent"
) -> DataFrame:
    """Compute population-weighted incidence per region and day: total cases over total population."""
    daily_totals = (
        panel.filter("population > 0")
        .join(regions, "location", "left")
        .groupBy(coalesce(region_col, lit(NO_REGION)).alias("location"), "date")
        .agg(
            count("*").alias("n_locations"),
            F.sum("new_cases").alias("new_cases"),
            F.sum("population").alias("population"),
        )
    )
    rates = add_metrics(daily_totals).select(*daily_totals.columns, *INCIDENCE_VALUES)
    return rates.withColumnRenamed("location", region_col)


def rank_daily_hotspots(metrics: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's `top_n` locations by rounded incidence, breaking ties by ascending name.

    Spark limits each partition to its top `top_n` rows per date before the shuffle.
    """
    rank_window = Window.partitionBy("date").orderBy(desc("incidence_7d"), "location")
    return (
        metrics.filter("incidence_7d IS NOT NULL")
        .withColumn("incidence_7d", round_half_even(col("incidence_7d")))
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select("date", "rank_no", "location", "incidence_7d", "growth_7d")
    )
