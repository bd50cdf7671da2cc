"""Read text files as numbered lines or as multiline CSV records.

Spark's CSV source reads a multiline file in a single task, since a split cannot know whether it
starts inside a quoted field. Here a first pass computes each split's end state for both cases.
Those few rows determine every split's start state, and a second pass reads all splits in parallel.
No text is shuffled or persisted.
"""

import sys
from collections.abc import Iterator
from dataclasses import asdict, astuple
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lit, row_number

from epipanel.functions import csv_lines
from epipanel.functions.csv_lines import ReadState
from epipanel.functions.csv_text import stays_inside_quotes, ends_inside_quotes
from epipanel.session import register_module_by_value

# Broadcast size limit for the partial records carried across split boundaries.
MAX_CARRIED_BYTES = 256 << 20

_SPLIT_KEY = ("file", "start", "length")
_PROGRESS_DDL = "struct<n_lines: long, has_header: boolean, open_text: binary>"
_PROGRESS_ARROW_TYPE = pa.struct(
    {"n_lines": "int64", "has_header": "bool", "open_text": "binary"}
)
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_WHOLE_FILE_STATE = astuple(ReadState()), True

Split = tuple[str, int, int]

register_module_by_value(csv_lines)
register_module_by_value(sys.modules[__name__])


class CsvText(NamedTuple):
    """Raw CSV `records`, and a `header` DataFrame with at most one row of header `text`."""

    records: DataFrame
    header: DataFrame


def number_lines(text_df: DataFrame) -> DataFrame:
    """Return each line with its `file` and a `line_no` that increases from 1 and may have gaps."""
    lines = text_df.selectExpr(
        "value AS line_text",
        "_metadata.file_path AS file",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
    )
    # A split's line count is less than twice its byte length, so each is numbered independently.
    split_window = Window.partitionBy("file", "split").orderBy("position")
    return lines.withColumn(
        "line_no", 2 * col("split") + row_number().over(split_window)
    )


def read_csv_records(spark: SparkSession, path: str) -> CsvText:
    """Read non-empty CSV records with their `text`, first `line_no`, `is_header` flag and `file`.

    Lines may end in LF or CRLF; line endings inside quotes are preserved. A record with an
    unterminated quote is returned as just the quote character.
    """
    # Both scans need identical splits. Without this setting, they change with the executor count.
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    text_df = spark.read.text(path, lineSep="\n")
    first_line = _select_lines_with_metadata(text_df).drop("file").first()
    # A file no larger than an existing split is not split, so Spark prunes it without reading it.
    large_files = text_df.filter(
        col("_metadata.file_size") > (first_line.length if first_line else 0)
    )
    # Split size depends on all files in a scan, so both scans must list the same files.
    split_lines = _select_lines_with_metadata(text_df).filter("NOT is_whole_file")
    start_states = spark.sparkContext.broadcast(
        {} if large_files.isEmpty() else _compute_split_start_states(split_lines)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (*split_key, is_whole_file), split_batches in _group_by_split(batches):
            start_state, is_last = (
                _WHOLE_FILE_STATE
                if is_whole_file
                else start_states.value[tuple(split_key)]
            )
            for records in (
                _assemble_records(split_batches, ReadState(*start_state), is_last)
                if start_state
                else ()
            ):
                yield records.append_column(
                    "file", pa.repeat(split_key[0], len(records))
                )

    schema = "text binary, line_no long, is_header boolean, file string"
    records = _select_lines_with_metadata(text_df).mapInArrow(read_partition, schema)
    header = records.filter("is_header").select("text").limit(1)
    if (
        first_line
        and first_line.start == 0
        and first_line.text.rstrip(b"\r")
        and not first_line.opens
    ):
        header = spark.range(1, numPartitions=1).select(
            lit(first_line.text).alias("text")
        )
    without_cr = expr(
        "string(if(endswith(text, X'0D'), left(text, length(text) - 1), text))"
    )
    return CsvText(
        records.withColumn("text", without_cr), header.withColumn("text", without_cr)
    )


def _select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_length AS length",
        "_metadata.file_block_length = _metadata.file_size AS is_whole_file",
        "binary(value) AS text",
        f"{ends_inside_quotes('value')} AS opens",
        f"{stays_inside_quotes('value')} AS stays_open",
    )


def _assemble_records(
    split_batches: Iterator[pa.RecordBatch], state: ReadState, is_last: bool
) -> Iterator[pa.RecordBatch]:
    yield from map(state.take, split_batches)
    if state.is_lost or (is_last and state.open_text is not None):
        yield state.unclosed()


def _compute_split_start_states(
    lines: DataFrame,
) -> dict[Split, tuple[tuple | None, bool]]:
    """Map each split to its initial `ReadState`, as a plain tuple, and an end-of-file flag."""
    key_ddl = "file string, start long, length long"
    states_df = (
        lines.mapInArrow(
            _scan_both_quote_states,
            f"{key_ddl}, outside {_PROGRESS_DDL}, inside {_PROGRESS_DDL}",
        )
        .groupBy("file")
        .applyInArrow(
            _chain_split_states, f"{key_ddl}, begun {_PROGRESS_DDL}, is_last boolean"
        )
    )
    start_states, carried_bytes = {}, 0
    for *split_key, start_state, is_last in states_df.toLocalIterator():
        start_states[tuple(split_key)] = start_state and tuple(start_state), is_last
        carried_bytes += len(start_state and start_state.open_text or b"")
        if carried_bytes > MAX_CARRIED_BYTES:
            raise ValueError(
                "Too many records are cut; raise spark.sql.files.maxPartitionBytes"
            )
    return start_states


def _scan_both_quote_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each split's end states for starting `outside` and `inside` quotes; null on failure."""
    for split_key, split_batches in _group_by_split(batches):
        states = {"outside": ReadState(), "inside": ReadState(open_text=b"")}
        for batch in split_batches:
            for state in states.values():
                state.take(batch)
        end_states = {
            case: pa.array(
                [None if state.is_lost else asdict(state)], _PROGRESS_ARROW_TYPE
            )
            for case, state in states.items()
        }
        yield pa.record_batch(
            {name: [value] for name, value in zip(_SPLIT_KEY, split_key)} | end_states
        )


def _chain_split_states(splits: pa.Table) -> pa.Table:
    """Resolve the start state of each split in a file from the previous split's end state."""
    splits = splits.sort_by("start")
    states = [ReadState()]
    for split in splits.to_struct_array():
        start_state = states[-1]
        in_quotes = start_state and start_state.open_text is not None
        split_state = (
            start_state and split["inside" if in_quotes else "outside"].as_py()
        )
        states.append(
            split_state and _advance_progress(start_state, ReadState(**split_state))
        )
    start_state = pa.array(
        [state and asdict(state) for state in states[:-1]], _PROGRESS_ARROW_TYPE
    )
    is_last = pa.array([state is None for state in [*states[1:-1], None]])
    return (
        splits.select(_SPLIT_KEY)
        .append_column("begun", start_state)
        .append_column("is_last", is_last)
    )


def _advance_progress(
    start_state: ReadState, split_state: ReadState
) -> ReadState | None:
    """Return the state after a split, extending the partial record if no record was completed."""
    continues_record = start_state.open_text is not None and not split_state.has_header
    open_text = (
        start_state.open_text + split_state.open_text
        if continues_record
        else split_state.open_text
    )
    end_state = ReadState(
        start_state.n_lines + split_state.n_lines,
        start_state.has_header or split_state.has_header,
        open_text,
    )
    return None if end_state.is_lost else end_state


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator]]:
    """Group a task's batches of lines by split, with `is_whole_file` appended to the split key."""
    key_columns = [*_SPLIT_KEY, "is_whole_file"]

    def slice_by_split() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_changes = (
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "start")
            )
            boundaries = pc.indices_nonzero(pc.or_(*key_changes)).to_numpy() + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    return groupby(
        slice_by_split(),
        key=lambda batch: tuple(batch[name][0].as_py() for name in key_columns),
    )
