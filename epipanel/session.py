"""Helpers for creating a SparkSession and sharing it across a job's actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from types import ModuleType
from typing import Any

from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Jobs do not depend on these settings and run on any session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Recording the Python call site of every expression triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A single report or micro-batch exceeds the default codegen cache size of 100 classes.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName("epipanel").config(
        map=defaults | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def register_module_by_value(module: ModuleType) -> None:
    """Register a module for pickling by value, so its functions are serialized with the tasks.

    Executors then need only NumPy and pandas installed, not this package.
    """
    cloudpickle.register_pickle_by_value(module)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that a small write does not leave the cluster idle.

    Waits for all actions to finish, then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit.

    Lineage is preserved, so lost blocks are recomputed. If the DataFrame is already cached, the
    code that cached it remains responsible for unpersisting it.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
