"""Load CSV files into the landing tables read by the predefined queries.

No cleaning is applied. Dates and numbers stay strings so that checks and audits see the raw values.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from epipanel.layout import ALIASES, REQUIRED_COLUMNS
from epipanel.operators.columns import add_missing_columns, harmonize
from epipanel.sources import folders
from epipanel.sources.catalog import SCHEMAS, get_table_path
from epipanel.sources.csv_files import (
    explaining_damage,
    has_explicit_src_order,
    read_feed,
)
from epipanel.sources.numbering import with_row_numbers
from epipanel.sources.tables import materialize, save
from epipanel.sources.text_lines import number_lines

# Tables loaded from a single CSV feed each. The other two are written by `land_copies`.
PLAIN_TABLES = ("daily_reports", "agency_reports", "report_revisions", "watchlists")


@explaining_damage()
def land_table(spark: SparkSession, source: str, data_dir: str, name: str) -> DataFrame:
    """Overwrite one of the `PLAIN_TABLES` with the rows of a CSV feed.

    Columns are matched by harmonised name. The table's ID column and those needed for cleaning are
    required; other missing columns are filled with null. If the feed has no `src_order`, it is
    derived from line order.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    aliases = {
        column: alt_names
        for column, alt_names in ALIASES.items()
        if column in schema.names
    }
    required = [
        schema.names[0],
        *(column for column in REQUIRED_COLUMNS if column in aliases),
    ]
    feed = harmonize(read_feed(spark, source), required=required, aliases=aliases)
    feed = add_missing_columns(feed, dict.fromkeys(schema.names, "string")).select(
        schema.names
    )
    if "src_order" in schema.names and not has_explicit_src_order(feed):
        feed = with_row_numbers(feed, "src_order").withColumn(
            "src_order", col("row_no")
        )
    typed_columns = [col(field.name).try_cast(field.dataType) for field in schema]
    return save(feed.select(typed_columns), get_table_path(data_dir, name))


def land_copies(
    spark: SparkSession, feeds: Mapping[str, Sequence[str]], data_dir: str
) -> None:
    """Overwrite `feed_files` and `feed_lines` with each feed's copies, given in preference order.

    Each copy is a single file, read as unparsed lines, so missing or corrupt files are recorded
    as they are.
    """
    copies = [
        (name, *copy)
        for name, paths in feeds.items()
        for copy in enumerate(paths, start=1)
    ]
    files = [(file_id, *copy) for file_id, copy in enumerate(copies, start=1)]
    lines_per_file = [
        _read_copy_lines(spark, path, file_id)
        for file_id, *_, path in files
        if folders.exists(spark, path)
    ]
    if not lines_per_file:
        raise FileNotFoundError("None of the copies exists")
    lines = materialize(reduce(DataFrame.union, lines_per_file), "lines")
    first_lines = lines.filter("line_no = 1")
    headers = first_lines.selectExpr(
        "file_id", "line_text AS header_line", "fetched_at"
    )
    manifest = spark.createDataFrame(
        files, "file_id bigint, feed_name string, preference int, file_path string"
    )
    data_lines = lines.filter("line_no > 1").select("file_id", "line_no", "line_text")
    save(data_lines, get_table_path(data_dir, "feed_lines"))
    save(
        manifest.join(headers, "file_id", "left"),
        get_table_path(data_dir, "feed_files"),
    )


def _read_copy_lines(spark: SparkSession, path: str, file_id: int) -> DataFrame:
    text = spark.read.text(path)
    if len(text.inputFiles()) > 1:
        raise ValueError(f"A copy is a single file, but {path} holds several")
    return number_lines(text).selectExpr(
        f"bigint({file_id}) AS file_id",
        "line_no",
        "line_text",
        "CAST(modified_at AS TIMESTAMP_NTZ) AS fetched_at",
    )
