"""Convert folders of legacy ARC files to WARC, deduplicating payloads.

Payloads are never shuffled. The first pass reads record metadata and digests, which Spark uses to
identify revisits. The second pass streams each ARC file into one WARC file and needs only that
file's revisits. Each task holds one record in memory at a time. Record IDs are deterministic and
output files get their final name only once complete, so tasks are idempotent and safe to retry.

Tasks open files through PyArrow, which supports shared local folders, HDFS, S3 and GCS.
"""

import gzip
import io
import posixpath
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    struct,
    to_timestamp,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epipanel.llm.archive_records import (
    ArchiveError,
    format_warc,
    parse_arc,
    parse_warc,
    sha1_base32,
    split_http,
)
from epipanel.llm.corpus import store
from epipanel.operators.skew import allocate_salt_buckets, salted_join
from epipanel.session import get_shuffle_partitions
from epipanel.sources import folders

# Output schema of both readers. `position` is the record's zero-based index within `file`.
RECORD_SCHEMA = """file string, position long, record_id string, record_type string, url string,
    ip string, date string, content_type string, refers_to string, payload_digest string,
    payload_bytes long, http_headers binary, payload binary"""

_HTTP_RESPONSE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 4 << 20

Record = dict[str, Any]


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `.arc` and `.arc.gz` files as WARC-style records with `RECORD_SCHEMA`.

    Version blocks map to `warcinfo`, HTTP and DNS responses to `response`, and everything else to
    `resource`. A corrupt file raises an error that includes its path; an empty file yields no rows.
    """
    return _map_files(
        _list_files(spark, folder, "arc"), _read_arc_records, RECORD_SCHEMA
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files as records with `RECORD_SCHEMA`.

    A revisit has an empty payload, the original payload's digest, and the original record's ID in
    `refers_to`. A corrupt file raises an error that includes its path.
    """
    return _map_files(
        _list_files(spark, folder, "warc"), _read_warc_records, RECORD_SCHEMA
    )


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    min_revisit_bytes: int = 0,
    preference: Column | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Convert each ARC file in `source` to a `.warc.gz` in `target`, which must have no WARC files.

    HTTP responses with identical payloads of at least `min_revisit_bytes` are deduplicated: one
    remains a response and the rest become revisits of it, keeping their own HTTP headers. The
    record with the highest `preference`, an expression over the `RECORD_SCHEMA` columns other than
    `payload`, is retained; the default is the earliest. Null preferences rank lowest, and the
    highest record ID breaks ties.

    Returns one row per output `file` with its `source`, `n_records` and `n_revisits`, or no rows
    for an empty folder. Each record is a separate gzip member, as indexing tools expect.
    """
    target = folders.make_folder(spark, target)
    if not _list_files(spark, target, "warc").isEmpty():
        raise FileExistsError(f"{target} already holds archives")
    files = _list_files(spark, source, "arc")
    metadata_schema = RECORD_SCHEMA.replace("payload binary", "check_sum string")
    if preference is None:
        preference = -unix_seconds(to_timestamp("date"))
    responses = (
        _map_files(files, _read_arc_metadata, metadata_schema)
        .where(
            (col("content_type") == _HTTP_RESPONSE) & (col("record_type") == "response")
        )
        .where(col("payload_bytes") >= min_revisit_bytes)
        .select(
            "file",
            "position",
            # SHA-1 has known collisions, so the deduplication key includes a second hash.
            concat("payload_digest", "check_sum").alias("content"),
            struct(preference.alias("preference"), "record_id", "url", "date").alias(
                "record"
            ),
        )
    )
    inputs = files.join(
        _revisits_by_file(store(responses, "arc-responses")), "file", "left"
    )
    convert = partial(_convert_file, target=target, compression_level=compression_level)
    summary_schema = "file string, source string, n_records long, n_revisits long"
    return store(_map_files(inputs, convert, summary_schema), "warc-files")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the record that each revisit refers to."""
    originals = records.where("record_type != 'revisit'").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    return salted_join(
        records, originals, ["refers_to"], salt_by="record_id", how="left"
    )


@contextmanager
def new_file(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt and rename it to `uri` on success."""
    fs, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _list_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List matching files. Only the path is selected, so Spark does not read their contents."""
    reader = spark.read.format("binaryFile")
    files = reader.load(folder, pathGlobFilter=f"*.{{{extension},{extension}.gz}}")
    return files.selectExpr("path AS file")


def _map_files(
    files: DataFrame, func: Callable[..., Iterable[Record]], schema: str
) -> DataFrame:
    """Call `func` with each row of `files` as keyword arguments, batching output by byte size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for file_row in (
            file_row for batch in batches for file_row in batch.to_struct_array()
        ):
            for row in func(**file_row.as_py()):
                rows.append(row)
                batch_bytes += 1024 + len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Paths are so small that AQE would coalesce them into one partition. An explicit partition
    # count prevents this, provided that no upstream join uses the same key.
    partitioned = files.repartition(
        get_shuffle_partitions(files.sparkSession), xxhash64("file")
    )
    return partitioned.mapInArrow(process_partition, schema)


def _parse_file(file: str, parse: Callable[[BinaryIO], Iterator]) -> Iterator:
    """Yield a file's `(position, record)` pairs, inferring compression from its extension."""
    fs, path = _resolve_filesystem(file)
    with fs.open_input_stream(path) as stream:
        try:
            yield from enumerate(parse(io.BufferedReader(stream, 1 << 20)))
        except (ArchiveError, OSError) as error:
            raise ArchiveError(f"Cannot read {file}: {error}") from error


def _read_arc_records(file: str) -> Iterator[Record]:
    for position, arc in _parse_file(file, parse_arc):
        http_headers, payload = split_http(arc.block)
        digest = sha1_base32(payload)
        if arc.url.startswith("filedesc:"):
            record_type = "warcinfo"
        else:
            record_type = (
                "response" if http_headers or arc.url.startswith("dns:") else "resource"
            )
        record_key = (
            f"{posixpath.basename(file)} {position} {arc.url} {arc.date} {digest}"
        )
        yield {
            "file": file,
            "position": position,
            "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
            "record_type": record_type,
            "url": None if record_type == "warcinfo" else arc.url,
            "ip": None if arc.ip in ("-", "0", "0.0.0.0") else arc.ip,
            "date": arc.date,
            "content_type": (
                _HTTP_RESPONSE if http_headers else _media_type(arc.content_type)
            ),
            "payload_digest": digest,
            "payload_bytes": len(payload),
            "http_headers": http_headers,
            "payload": payload,
        }


def _media_type(content_type: str) -> str:
    return content_type if "/" in content_type else "application/octet-stream"


def _read_arc_metadata(file: str) -> Iterator[Record]:
    for record in _read_arc_records(file):
        record["check_sum"] = xxhash.xxh3_64_hexdigest(record.pop("payload"))
        yield record


def _read_warc_records(file: str) -> Iterator[Record]:
    for position, (headers, block) in _parse_file(file, parse_warc):
        is_http = headers.get("content-type", "").startswith("application/http")
        http_headers, payload = split_http(block) if is_http else (b"", block)
        if headers.get("warc-type") == "revisit":
            digest = (
                headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
            )
        else:
            digest = sha1_base32(payload)
        yield {
            "file": file,
            "position": position,
            "record_id": headers.get("warc-record-id"),
            "record_type": headers.get("warc-type"),
            "url": headers.get("warc-target-uri"),
            "ip": headers.get("warc-ip-address"),
            "date": headers.get("warc-date"),
            "content_type": headers.get("content-type"),
            "refers_to": headers.get("warc-refers-to"),
            "payload_digest": digest,
            "payload_bytes": len(payload),
            "http_headers": http_headers,
            "payload": payload,
        }


def _revisits_by_file(responses: DataFrame) -> DataFrame:
    """Collect `revisits` per file: each duplicate's `position` and its `original` record."""
    originals = responses.groupBy("content").agg(
        F.max("record").alias("original"), count("*").alias("n")
    )
    originals = store(originals.where("n > 1"), "repeated-payloads")
    hot_keys = allocate_salt_buckets(originals, ["content"], "n")
    revisit = struct(
        "position", col("original").dropFields("preference").alias("original")
    )
    return (
        salted_join(
            responses, originals, ["content"], salt_by="record.record_id", hot=hot_keys
        )
        .where("record.record_id != original.record_id")
        .groupBy("file")
        .agg(collect_list(revisit).alias("revisits"))
    )


def _convert_file(
    file: str, revisits: list[Record] | None, target: str, compression_level: int
) -> Iterator[Record]:
    originals = {revisit["position"]: revisit["original"] for revisit in revisits or ()}
    name = posixpath.basename(file).removesuffix(".arc.gz") + ".warc.gz"
    type_counts = Counter()
    with new_file(f"{target}/{name}") as stream:
        for record in _read_arc_records(file):
            headers, block = _to_warc_record(
                record, originals.get(record["position"]), name
            )
            stream.write(
                gzip.compress(format_warc(headers, block), compression_level, mtime=0)
            )
            type_counts[headers["WARC-Type"]] += 1
    counts = {"n_records": type_counts.total(), "n_revisits": type_counts["revisit"]}
    yield {"file": f"{target}/{name}", "source": file, **counts}


def _to_warc_record(
    record: Record, original: Record | None, file_name: str
) -> tuple[dict, bytes]:
    headers = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["date"],
        "WARC-Target-URI": record["url"],
        "Content-Type": record["content_type"],
    }
    if record["record_type"] == "warcinfo":
        return headers | {"WARC-Filename": file_name}, record["payload"]
    headers["WARC-IP-Address"] = record["ip"]
    headers["WARC-Payload-Digest"] = f"sha1:{record['payload_digest']}"
    if original is None:
        return headers, record["http_headers"] + record["payload"]
    return (
        headers
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        },
        record["http_headers"],
    )
