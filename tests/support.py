"""Helpers for building small tables and comparing results."""

import datetime as dt
import io
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epipanel.layout import PANEL_SCHEMA
from epipanel.sources.catalog import SCHEMAS

FEED_SCHEMA = """src_order bigint, location string, date string, new_cases string, population string,
          people_vaccinated string"""


def data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def day(day_number: int) -> dt.date:
    """Convert a day number to a date, where day 1 is 2021-01-01."""
    return dt.date(2021, 1, 1) + dt.timedelta(days=day_number - 1)


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from sequences or mappings, filling missing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a small DataFrame from a DDL schema and rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_panel(
    spark: SparkSession,
    cases_by_location: Mapping[str, Sequence | Mapping],
    population: float = 100_000.0,
) -> DataFrame:
    """Build a panel from each location's case counts, listed from day 1 or keyed by day number."""
    rows = []
    for location, counts in cases_by_location.items():
        daily_counts = (
            counts.items()
            if isinstance(counts, Mapping)
            else enumerate(counts, start=1)
        )
        rows += [
            (location, day(n), float(cases), float(population), 0.0)
            for n, cases in daily_counts
        ]
    return table(spark, PANEL_SCHEMA, rows)


def make_large_panel(spark: SparkSession) -> DataFrame:
    """Build a panel of 100 locations and 200 days in descending date order."""
    return spark.range(20_000).selectExpr(
        "string(id % 100) AS location",
        "DATE'2021-01-01' + int(199 - id DIV 100) AS date",
        "double(1 + id % 13) AS new_cases",
        "1e5 AS population",
        "0e0 AS people_vaccinated",
    )


def report(
    src_order: int, location: str | None, day_number: int, cases: object, **overrides
) -> dict:
    """Build a feed row. Population defaults to 100,000 unless set in `overrides`."""
    measures = {
        "new_cases": None if cases is None else str(cases),
        "population": "100000",
    }
    key = {"src_order": src_order, "location": location, "date": str(day(day_number))}
    return key | measures | overrides


def land(landing_dir: Path, name: str, rows: Iterable[Sequence | Mapping]) -> None:
    """Append a Parquet part file to a table in the landing directory."""
    table_dir = landing_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    # Write to a hidden file and then rename it, so a running stream cannot read a partial file.
    temp_path = part_path.with_name(f".{part_path.name}")
    pq.write_table(make_arrow_table(SCHEMAS[name], rows), temp_path)
    temp_path.rename(part_path)


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sort_rows(
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by exact-valued columns first, so floating-point error cannot change the order."""
    rows = list(rows)
    inexact_columns = {
        i
        for row in rows
        for i, v in enumerate(row)
        if isinstance(v, (float, list, dict))
    }

    def sort_key(row: tuple) -> list:
        column_order = sorted(range(len(row)), key=inexact_columns.__contains__)
        return [(row[i] is None, row[i]) for i in column_order]

    return sorted(rows, key=sort_key)


def is_close(actual: object, expected: object) -> bool:
    """Compare values, tolerating floating-point differences caused by summation order."""
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    return actual == expected


def assert_rows_equal(frame: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_rows = rows_of(frame)
    expected_rows = (
        rows_of(expected) if isinstance(expected, DataFrame) else sort_rows(expected)
    )
    differences = [
        pair for pair in zip(actual_rows, expected_rows) if not is_close(*pair)
    ]
    assert not differences, f"{len(differences)} rows differ, first: {differences[0]}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(frame: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's initial physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        frame.explain(mode=mode)
    return output.getvalue()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that counts the shuffle records written by jobs run within this block."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex

    def count_shuffle_records() -> int:
        jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag))
        stages = {
            stage
            for job in jobs
            for stage in job.stageIds
            if tracker.getStageInfo(stage)
        }
        return sum(
            jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
            for stage in stages
        )

    sc.addJobTag(job_tag)
    try:
        yield count_shuffle_records
    finally:
        sc.removeJobTag(job_tag)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def run_sql(sql: str, landing_dir: str) -> pa.Table:
    """Run an in-process DuckDB query over the tables in the landing directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(landing_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(frame: DataFrame, sql: str, landing_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    expected = run_sql(sql, landing_dir)
    schema = to_arrow_schema(frame.schema.toNullable())
    assert frame.columns == expected.column_names
    assert schema.types == expected.schema.types
    assert_rows_equal(frame, zip(*(column.to_pylist() for column in expected.columns)))
