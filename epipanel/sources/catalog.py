"""Catalog of source tables, each a `<name>.parquet` file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

# Streaming reads need an explicit schema. Dates and measures are kept as raw source strings.
SCHEMAS = {
    "daily_reports": """
        src_order bigint, location string, date string, population string, new_cases string,
        total_cases string, new_deaths string, total_deaths string, people_vaccinated string,
        people_fully_vaccinated string, total_vaccinations string, continent string, notes string,
        received_at timestamp_ntz""",
    "agency_reports": """
        src_order bigint, country string, entity string, fecha string, nuevos_casos string,
        poblacion string, total_vaccinations string, people_fully_vaccinated string""",
    "report_revisions": """
        revision_id bigint, location string, date string, new_cases string, population string,
        people_vaccinated string, withdrawn boolean, issued_at timestamp_ntz""",
    "watchlists": "list_id bigint, location string",
    "feed_files": """
        file_id bigint, feed_name string, preference int, file_path string, header_line string,
        fetched_at timestamp_ntz""",
    "feed_lines": "file_id bigint, line_no bigint, line_text string",
}

# Cap the files per micro-batch to limit reprocessing if a stream restarts during a backlog.
FILES_PER_BATCH = 10_000


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a source table."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its stored schema so that jobs can detect missing columns."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def load_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table's existing and newly added files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The braces make the path a glob. Without a glob, the streaming source rejects a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
