"""CSV I/O on the cluster's file system: read feeds, select a usable copy and write exports."""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    format_string,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from epipanel.functions.csv_text import null_if_missing, split_record, unquote
from epipanel.functions.parsing import with_pushdown_barrier, quoted
from epipanel.operators.columns import (
    LayoutError,
    normalize_name,
    require_distinct,
    resolve_standard_names,
)
from epipanel.sources import folders
from epipanel.sources.numbering import number_across_files
from epipanel.sources.text_lines import read_csv_records

logger = logging.getLogger(__name__)

# A copy of this size or smaller is treated as an error page or stub rather than a feed.
MAX_STUB_BYTES = 1024

# Limit the size of exported files, so that a single task can read each one in full.
RECORDS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class NoUsableCopyError(RuntimeError):
    """Raised when every copy of a feed is missing, too small or corrupt."""


class MalformedFeedError(ValueError):
    """Raised when a feed record cannot be parsed. The message includes its file and line."""


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting existing output.

    Nulls and empty strings are written as empty fields, and quotes are escaped by doubling.
    Write errors propagate to the caller.
    """
    folders.require_replaceable(rows.sparkSession, path)
    options = {"emptyValue": "", "lineSep": "\n", "maxRecordsPerFile": RECORDS_PER_FILE}
    rows.write.mode("overwrite").options(**_DIALECT, **options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output, keeping tokens such as NA as text. Malformed records raise."""
    options = {"multiLine": True, "lineSep": "\n", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**_DIALECT, **options).csv(path)


def read_csv_numbered(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export with `read_csv` and add `row_no`, the row number across all its files."""
    df = read_csv(spark, path, schema)
    indexed = df.withColumns(
        {"_file": col("_metadata.file_name"), "_read": monotonically_increasing_id()}
    )
    file_row_no = row_number().over(Window.partitionBy("_file").orderBy("_read"))
    return number_across_files(indexed.withColumn("_place", file_row_no).drop("_read"))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV feed as strings, from one file or a directory of files with the same header.

    Missing-value tokens become null and short records are padded with nulls. `src_order` gives
    the source order of the records. It comes from the feed's own column of that name if present,
    and otherwise from the file name and line number.

    Files of any size are split across tasks and parsed by the same rules. An unclosed quote, a
    record with more fields than the header, or a mismatched header fails the job that reads it,
    reporting the file and line; see `explaining_damage`.
    """
    records, header_text = read_csv_records(spark, path)
    records = records.withColumn("fields", with_pushdown_barrier(_parse_fields("text")))
    (header,) = header_text.select(_parse_fields("text")).first() or ([],)
    if header is None:
        raise MalformedFeedError(f"A quote in the header of {path} never closes")
    names = [
        name or f"unnamed_{position}" for position, name in enumerate(header, start=1)
    ]
    require_distinct(name.lower() for name in names)
    field_exprs = {name: f"get(fields, {index})" for index, name in enumerate(names)}
    order_expr = "struct(file, line_no)"
    for name in names:
        if normalize_name(name) == "src_order":
            # Sort rows with a missing or invalid `src_order` last instead of dropping them.
            order_expr = (
                f"coalesce(try_cast({field_exprs.pop(name)} AS BIGINT), {2**63 - 1})"
            )
    columns = [
        f"{null_if_missing(expr)} AS {quoted(name)}"
        for name, expr in field_exprs.items()
    ]
    data_records = records.filter(_is_data_record(header))
    return data_records.selectExpr(f"{order_expr} AS src_order", *columns)


@contextmanager
def explaining_damage() -> Iterator[None]:
    """Re-raise Spark job failures caused by a malformed record as `MalformedFeedError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(
            r"Damaged record at line \d+ of \S+: [a-z ]+[a-z]", str(error)
        ):
            raise MalformedFeedError(match.group()) from None
        raise


def has_explicit_src_order(feed: DataFrame) -> bool:
    """Return whether `read_feed` took `src_order` from a column rather than from file positions."""
    return not isinstance(feed.schema["src_order"].dataType, StructType)


def diagnose_copy(spark: SparkSession, path: str) -> str | None:
    """Validate a feed copy and return the reason it is unusable, or None if it is usable.

    The reason is one of absent, too_small, colliding, malformed or unreadable. Every record is
    scanned. Short records are allowed; a record with more fields than the header or with an
    unclosed quote is malformed.
    """
    if not folders.exists(spark, path):
        return "absent"
    if folders.size_in_bytes(spark, path) <= MAX_STUB_BYTES:
        return "too_small"
    try:
        with explaining_damage():
            feed = read_feed(spark, path)
            resolve_standard_names(feed.columns)
            feed.count()
    except LayoutError:
        return "colliding"
    except MalformedFeedError as error:
        logger.warning("%s", error)
        return "malformed"
    except (PySparkException, Py4JJavaError):
        logger.exception("Could not read %s", path)
        return "unreadable"
    return None


def find_first_usable_copy(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return the first path that passes `diagnose_copy`, without reading the remaining ones."""
    rejected = []
    for path in paths:
        problem = diagnose_copy(spark, path)
        if problem is None:
            return path
        logger.warning("Passing over %s: %s", path, problem)
        rejected.append(f"{path} ({problem})")
    raise NoUsableCopyError(f"No usable copy among: {', '.join(rejected)}")


def _parse_fields(record: str) -> Column:
    """A record's fields without their quotes; null if a quote never closes."""
    unquoted = f"transform({split_record(record)}, field -> {unquote('field')})"
    return F.expr(f"""if(contains({record}, '"'), {unquoted}, split({record}, ','))""")


def _is_data_record(header: Sequence[str]) -> Column:
    """Build a filter that drops headers and raises if `fields` is null or does not fit `header`."""
    mismatch = col("is_header") & (col("fields") != lit(header).cast("array<string>"))
    problem = (
        when(isnull("fields"), "a quote never closes")
        .when(mismatch, "the files do not all have the same header")
        .when(array_size("fields") > len(header), "more fields than the header")
    )
    message = format_string(
        "Damaged record at line %d of %s: %s.", "line_no", "file", problem
    )
    return when(problem.isNull(), ~col("is_header")).otherwise(raise_error(message))
