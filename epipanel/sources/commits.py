"""Versioned tables on plain Parquet.

Every write creates a new numbered directory, a *commit*, and existing commits are never modified
or deleted. Writes therefore do not affect concurrent readers, and an interrupted write leaves the
table unchanged. Each table supports only one writer at a time.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from epipanel.sources import folders
from epipanel.sources.tables import get_table_metadata, write_table

COMMIT_NO = "commit_no"
DELETED = "_deleted"
BUCKET = "bucket"

# Bucket count for a new keyed table. Aim for a few gigabytes per bucket.
BUCKETS_SETTING = "spark.epipanel.buckets"
DEFAULT_BUCKETS = 8

# In a compacted commit, the number of the original commit that last wrote the row's key.
_CHANGED_IN = "_changed_in"


class Commit(NamedTuple):
    """Metadata for a completed write.

    Attributes:
        is_full: whether the commit is a full snapshot that supersedes all earlier commits.
        source_commit: for a derived table, the source table's latest commit at write time.
        folds_from: for a compacted commit, the first of the immediately preceding commits that
            it replaces. Compaction does not change the table's data.
        n_buckets: for a keyed table, the number of buckets.
    """

    number: int
    schema: StructType
    is_full: bool
    source_commit: int | None
    folds_from: int | None = None
    n_buckets: int | None = None

    @property
    def first_number(self) -> int:
        """The number of the oldest commit that this commit covers."""
        return self.folds_from or self.number


class StoredTable:
    """A table with atomic overwrites and appends."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by

    def commits(self) -> list[Commit]:
        """Return the completed commits in the current snapshot, oldest first."""
        active: list[Commit] = []
        for number in reversed(self._started()):
            if active and number >= active[0].first_number:
                continue
            if metadata := get_table_metadata(self.spark, self._folder(number)):
                active.insert(0, Commit(number, **metadata))
                if active[0].is_full:
                    break
        return active

    def last_followed(self) -> int:
        """Return the latest source commit applied to this derived table, or 0 if there is none."""
        return max((commit.source_commit or 0 for commit in self.commits()), default=0)

    def missed(self, source_commits: Sequence[Commit]) -> list[Commit]:
        """Return the source commits not yet applied to this derived table."""
        last_applied = self.last_followed()
        return [commit for commit in source_commits if commit.number > last_applied]

    def size_in_bytes(self, commit: Commit) -> int:
        """Return a commit's size on disk."""
        return folders.size_in_bytes(self.spark, self._folder(commit.number))

    def superseded(self) -> list[str]:
        """Return the directories that new readers do not need, for a retention policy to delete."""
        active = {commit.number for commit in self.commits()}
        unused = [number for number in self._started() if number not in active]
        return [
            self._folder(number) for number in unused if number < max(active, default=0)
        ]

    def replace(self, df: DataFrame, source_commit: int | None = None) -> DataFrame:
        """Overwrite the table and return a DataFrame over the written rows."""
        return self.commit(df, is_full=True, source_commit=source_commit)

    def append(self, df: DataFrame, source_commit: int | None = None) -> DataFrame:
        """Append to the table and return a DataFrame over the written rows."""
        return self.commit(df, is_full=False, source_commit=source_commit)

    def read(self) -> DataFrame:
        """Read all rows of the table."""
        return self.read_commits(self.commits()).drop(COMMIT_NO)

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits in a single scan, including the `COMMIT_NO` column."""
        if not commits:
            raise FileNotFoundError(f"No finished table at {self.path}")
        schema = StructType(
            [*commits[-1].schema, StructField(COMMIT_NO, IntegerType())]
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(self._folder(c.number) for c in commits)).select(
            *schema.names
        )

    def _folder(self, number: int) -> str:
        return f"{self.path}/{COMMIT_NO}={number}"

    def _started(self) -> list[int]:
        parts = (
            name.partition("=") for name in folders.list_folder(self.spark, self.path)
        )
        return sorted(int(number) for key, _, number in parts if key == COMMIT_NO)

    def commit(self, df: DataFrame, **metadata: object) -> DataFrame:
        """Write the next commit and return its stored rows. `metadata` holds `Commit` fields."""
        number = 1 + max(self._started(), default=0)
        return write_table(df, self._folder(number), self.partition_by, **metadata)


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    A merge writes only the changed rows, so its cost scales with the change set, not the table.
    Reads deduplicate by key, keeping the row with the highest precedence. A delete is a tombstone
    row with `DELETED` set to true. Tombstones are retained so that a late-arriving row with lower
    precedence cannot undo the delete.

    Rows are partitioned by a hash of `cluster_by`, so key lookups prune the other buckets.

    Args:
        schema: DDL schema of the empty DataFrame returned before the table's first write.
        precedence: an SQL expression that ranks a key's rows. By default the latest merge wins.
        cluster_by: the key columns to repartition by on read, so that a downstream step on the
            same columns avoids another shuffle. Group sizes must be bounded.
        max_commits: the commit count at which a merge first compacts the recent commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        schema: str | None = None,
        precedence: str = COMMIT_NO,
        cluster_by: Sequence[str] = (),
        max_commits: int = 16,
    ) -> None:
        self.stored = StoredTable(spark, path, [BUCKET])
        self.schema = schema
        self.keys = keys
        self.cluster_by = cluster_by or keys
        self.precedence = precedence
        self.max_commits = max_commits

    def replace(self, df: DataFrame, source_commit: int | None = None) -> None:
        """Overwrite the table with `df`, which must have one row per key."""
        n_buckets = int(
            self.stored.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        self._commit(df, n_buckets, is_full=True, source_commit=source_commit)

    def merge(self, changes: DataFrame, source_commit: int | None = None) -> None:
        """Apply the upserts and deletes in `changes`, which must have one row per key."""
        commits = self.stored.commits()
        if not commits:
            self.replace(changes, source_commit)
            return
        if len(commits) >= self.max_commits:
            self._fold(commits)
        self._commit(
            changes, commits[0].n_buckets, is_full=False, source_commit=source_commit
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in `only`.

        `only` must contain the `cluster_by` columns and may contain other key columns.
        """
        if self.schema and not self.stored.commits():
            return self.stored.spark.createDataFrame([], self.schema)
        return self.winners(only).filter(~F.col(DELETED)).drop(DELETED, COMMIT_NO)

    def winners(self, only: DataFrame | None = None) -> DataFrame:
        """Return each key's highest-precedence row and latest `COMMIT_NO`, including tombstones."""
        return self._winners(self.stored.commits(), only)

    def changes_after(self, number: int) -> DataFrame:
        """Return the rows merged after the given commit, even if they have since been compacted."""
        newer_commits = [
            commit for commit in self.stored.commits() if commit.number > number
        ]
        return self._rows(newer_commits).drop(BUCKET).filter(F.col(COMMIT_NO) > number)

    def _fold(self, commits: Sequence[Commit]) -> None:
        """Compact at least the newer half of the commits into one.

        The range extends backwards while the preceding commit is no larger than all later ones
        combined, so a large table is rewritten only once its changes add up to its own size.
        """
        sizes = list(map(self.stored.size_in_bytes, commits))
        start = (len(commits) - 1) // 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        self._commit(
            self._winners(commits[start:]).withColumnRenamed(COMMIT_NO, _CHANGED_IN),
            commits[0].n_buckets,
            is_full=start == 0,
            source_commit=commits[-1].source_commit,
            folds_from=commits[start].first_number,
        )

    def _commit(self, df: DataFrame, n_buckets: int, **metadata: object) -> None:
        defaults = {DELETED: lit(False), _CHANGED_IN: lit(None).cast("int")}
        missing_columns = {
            name: col for name, col in defaults.items() if name not in df.columns
        }
        output = df.withColumns(missing_columns | {BUCKET: self._bucket(n_buckets)})
        # Rebalance by bucket; otherwise every task would write a small file to every bucket.
        self.stored.commit(
            output.hint("rebalance", F.col(BUCKET)), n_buckets=n_buckets, **metadata
        )

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self.cluster_by), lit(n_buckets))

    def _rows(self, commits: Sequence[Commit]) -> DataFrame:
        df = self.stored.read_commits(commits)
        return df.withColumn(COMMIT_NO, coalesce(_CHANGED_IN, COMMIT_NO)).drop(
            _CHANGED_IN
        )

    def _winners(
        self, commits: Sequence[Commit], only: DataFrame | None = None
    ) -> DataFrame:
        df = self._rows(commits)
        columns = df.drop(BUCKET).columns
        if only is not None:
            buckets = (
                only.select(self._bucket(commits[0].n_buckets)).distinct().collect()
            )
            df = df.filter(F.col(BUCKET).isin([bucket for (bucket,) in buckets]))
            df = df.join(only, only.columns, "left_semi")
        if len(commits) == 1:
            return df.select(*columns)
        values = struct(
            *(name for name in columns if name not in (*self.keys, COMMIT_NO))
        )
        return (
            df.repartition(*self.cluster_by)
            .groupBy(*self.keys)
            .agg(
                max_by(values, expr(self.precedence)).alias("winner"),
                F.max(COMMIT_NO).alias(COMMIT_NO),
            )
            .select(*self.keys, "winner.*", COMMIT_NO)
            .select(*columns)
        )
