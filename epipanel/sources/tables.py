"""Read and write Parquet tables for resumable jobs.

A table is complete only once its `_FINISHED` marker exists. The marker is written last and stores
the schema, so partial writes are never read and an empty table keeps its columns.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epipanel.session import run_concurrently
from epipanel.sources import folders

_FINISHED_MARKER = "_FINISHED"


def save(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write Parquet, overwriting any existing table, and return a DataFrame over the new files."""
    folders.require_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return _scan(rows.sparkSession, path, rows.schema)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing the rows to the shared directory, which survives executor loss.

    This also gives Spark accurate size statistics, so it broadcasts the result only if it is small.
    """
    return save(rows, folders.new_work_folder(rows.sparkSession, prefix))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **metadata: Any
) -> DataFrame:
    """`save` the rows, then write a completion marker containing the schema and `metadata`."""
    saved_df = save(rows, path, partition_by)
    _write_metadata(rows.sparkSession, path, schema=rows.schema.jsonValue(), **metadata)
    return saved_df


def get_table_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return a table's `schema` and other metadata, or None if it is missing or incomplete."""
    metadata = _read_metadata(spark, path)
    return (
        metadata | {"schema": StructType.fromJson(metadata["schema"])}
        if metadata
        else None
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `write_table`, raising if it is missing or incomplete."""
    metadata = get_table_metadata(spark, path)
    if metadata is None:
        raise FileNotFoundError(f"No finished table at {path}")
    return _scan(spark, path, metadata["schema"])


def read_run(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read tables written by `StageStore`, raising unless the same run completed all of them."""
    tables = {name: read_table(spark, f"{folder}/{name}") for name in names}
    if (
        len({_read_metadata(spark, f"{folder}/{name}").get("run_id") for name in names})
        > 1
    ):
        raise FileNotFoundError(
            f"The run that is replacing the tables in {folder} is unfinished"
        )
    return tables


def _write_metadata(spark: SparkSession, path: str, **metadata: Any) -> None:
    folders.write_text(spark, f"{path}/{_FINISHED_MARKER}", json.dumps(metadata))


def _read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    return json.loads(folders.read_text(spark, f"{path}/{_FINISHED_MARKER}") or "{}")


def _scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*schema.names)


class StageStore:
    """Stores the stage outputs of a job run under one directory.

    Rerun with the same `run_id` to resume. Tables completed by that run are reused; incomplete
    tables and those from other runs are overwritten.
    """

    def __init__(
        self, spark: SparkSession, folder: str, run_id: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.run_id = run_id or uuid.uuid4().hex
        self._outcomes: dict[str, Future[DataFrame]] = {}

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return a stage's stored table, calling `build` only if this run has not completed it.

        Thread-safe: the first caller writes the table and all share its result or exception.
        """
        return self.once(name, partial(self._reuse_or_write, name, build, partition_by))

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Memoize a DataFrame shared between stages.

        Thread-safe: the first caller runs `build` and all share its result or exception.
        """
        future: Future[DataFrame] = Future()
        if self._outcomes.setdefault(name, future) is future:
            try:
                future.set_result(build())
            except BaseException as error:
                future.set_exception(error)
        return self._outcomes[name].result()

    def tables(
        self,
        builders: Mapping[str, Callable[[], DataFrame]],
        partition_by: Sequence[str] = (),
    ) -> dict[str, DataFrame]:
        """Build and store independent stages concurrently, returning their tables by name."""
        actions = [
            partial(self.table, *stage, partition_by) for stage in builders.items()
        ]
        return dict(zip(builders, run_concurrently(self.spark, *actions)))

    def export(
        self, name: str, rows: DataFrame, write: Callable[[DataFrame, str], None]
    ) -> None:
        """Write an output-only stage in another format, such as CSV, unless this run already has."""
        path = f"{self.folder}/{name}"
        if not self.has_finished(name):
            write(rows, path)
            _write_metadata(self.spark, path, run_id=self.run_id)

    def has_finished(self, name: str) -> bool:
        """Return whether this run has finished writing the stage."""
        return (
            _read_metadata(self.spark, f"{self.folder}/{name}").get("run_id")
            == self.run_id
        )

    def _reuse_or_write(
        self, name: str, build: Callable[[], DataFrame], partition_by: Sequence[str]
    ) -> DataFrame:
        path = f"{self.folder}/{name}"
        if self.has_finished(name):
            return read_table(self.spark, path)
        return write_table(build(), path, partition_by, run_id=self.run_id)
