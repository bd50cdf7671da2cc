"""Shared helpers for document comparison: ID deduplication and materialized intermediate tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct, to_json, xxhash64

from epipanel.sources.folders import new_work_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the highest `order_by` value per key.

    Checks for duplicate keys first, so full rows are not shuffled if the keys are already unique.
    """
    rows = rows.filter(col(key).isNotNull())
    if rows.groupBy(key).agg(count("*").alias("n")).filter("n > 1").isEmpty():
        return rows
    full_row = struct("*")
    ranked = rows.select(
        key, full_row.alias("row"), xxhash64(to_json(full_row)).alias("tie")
    )
    top_row = max_by("row", struct(col("row")[order_by], "tie"))
    return ranked.groupBy(key).agg(top_row.alias("row")).select("row.*")


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replace null texts with empty strings, and deduplicate by ID."""
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "nvl(string(text), '') AS text")
    return deduplicate_by_id(texts)


def temp_column_name(rows: DataFrame) -> str:
    """Return a temporary column name longer than any existing one, so it cannot collide."""
    return "working" + "_" * max(map(len, rows.columns))


def store(rows: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by materializing `rows` as compressed Parquet in the shared folder.

    Upstream shuffle files are not needed after the write, so Spark is set to clean them up
    immediately. Peak disk usage then depends on the largest step rather than the sum of all steps.
    """
    spark = rows.sparkSession
    path = new_work_folder(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
