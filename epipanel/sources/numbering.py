"""Assign global row numbers to a sorted table without moving it to a single partition.

A row's number is its position within its file plus the row count of all earlier files. Only the
per-file row counts are processed in a single partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, regexp_extract

from epipanel.sources.tables import materialize


def number_across_files(df: DataFrame) -> DataFrame:
    """Replace `_file` and `_place` with a global `row_no` as the first column.

    `_file` is the Spark part file name and `_place` is the row's 1-based position in that file.
    """
    # Sort numerically: the task and file counters in part file names can exceed their zero padding.
    counters = [
        regexp_extract("_file", p, 1).cast("int") for p in (r"^part-(\d+)", r"c(\d+)\.")
    ]
    window = Window.orderBy(*counters).rowsBetween(Window.unboundedPreceding, 0)
    sizes = df.groupBy("_file").agg(count("*").alias("_rows"))
    offsets = sizes.select(
        "_file", (F.sum("_rows").over(window) - col("_rows")).alias("_before")
    )
    return (
        df.join(materialize(offsets, "offsets"), "_file")
        .selectExpr("_before + _place AS row_no", "*")
        .drop("_file", "_place", "_before")
    )


def with_row_numbers(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a 1-based `row_no`, ordered by `order_by` ascending with nulls last."""
    sorted_df = materialize(df.orderBy(*map(asc_nulls_last, order_by)), "sorted")
    indexed = sorted_df.withColumns(
        {"_file": col("_metadata.file_name"), "_place": col("_metadata.row_index") + 1}
    )
    return number_across_files(indexed)
