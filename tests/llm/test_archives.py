"""Round-trip tests for ARC to WARC conversion, using synthetic valid and corrupt archives."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.errors import PythonException

from epipanel.llm.archive_records import (
    ArchiveError,
    format_warc,
    parse_arc,
    parse_warc,
)
from epipanel.llm.archives import (
    convert_arc_to_warc,
    read_arc,
    read_warc,
    resolve_revisits,
)
from tests.support import rows_of, session_setting

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
HEADER_LIKE_PAYLOAD = (
    b"\nhttp://x/ 1.2.3.4 19990101000000 a/b 3\r\n\r\nWARC/1.1\r\n\0\xff"
)
LARGE_PAYLOAD = bytes(range(256)) * 70_000


def arc(version: int, captures) -> list[bytes]:
    """Build the records of an ARC file from (url, date, content type, block) captures."""
    version_record = (
        "filedesc://made-up.arc",
        "19960923142103",
        "text/plain",
        b"%d 0 Test\nURL\n" % version,
    )
    v2_fields = " 200 - - 0 made-up.arc" if version == 2 else ""
    return [
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
        for url, date, content_type, block in [version_record, *captures]
    ]


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "old crawl"
    folder.mkdir()
    uncompressed_captures = [
        (
            "http://a/late copy",
            "19990102030405",
            "text/html",
            HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
        ),
        (
            "http://a/large",
            "199901020304",
            "text/html; charset=x",
            HTTP_HEADERS + LARGE_PAYLOAD,
        ),
        ("http://a/empty", "19990102030405", "no-type", HTTP_HEADERS),
        ("ftp://a/file", "19990102030405", "no-type", HEADER_LIKE_PAYLOAD),
    ]
    gzip_captures = [
        (
            "http://b/early",
            "19980102030405",
            "text/html",
            b"HTTP/1.1 200\n\n" + HEADER_LIKE_PAYLOAD,
        ),
        ("http://b/empty", "19990102030405", "text/html", HTTP_HEADERS),
        ("dns:b", "19990102030405", "text/dns", b""),
        *[("http://b/twice", "19990102030405", "text/html", HTTP_HEADERS + b"tie")] * 2,
    ]
    (folder / "one.arc").write_bytes(b"".join(arc(1, uncompressed_captures)))
    (folder / "one.arc.gz").write_bytes(
        b"".join(map(gzip.compress, arc(2, gzip_captures)))
    )
    return str(folder)


def test_conversion_preserves_captures_and_deduplicates_payloads(
    spark, source, tmp_path
):
    target = str(tmp_path / "warc")
    manifest = convert_arc_to_warc(spark, source, target, min_revisit_bytes=1)
    assert rows_of(manifest, "n_records", "n_revisits") == [(5, 1), (6, 1)]
    arc_rows = {row.record_id: row for row in read_arc(spark, source).collect()}
    warc_rows = resolve_revisits(read_warc(spark, target), "url", "payload").collect()
    assert len(warc_rows) == len(arc_rows) == 11
    for row in warc_rows:
        arc_row = arc_rows[row.record_id]
        payload = (row.original or row).payload
        assert (row.url, row.date, row.http_headers) == (
            arc_row.url,
            arc_row.date,
            arc_row.http_headers,
        )
        assert payload == arc_row.payload
        assert (
            row.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
    by_url = {row.url: row for row in warc_rows}
    assert by_url["http://a/late%20copy"].original == (
        "http://b/early",
        HEADER_LIKE_PAYLOAD,
    )
    assert by_url["http://a/large"].date == "1999-01-02T03:04:00Z"
    assert by_url["http://a/large"].payload == LARGE_PAYLOAD
    urls = None, "ftp://a/file", "dns:b", "http://a/empty", "http://b/empty"
    assert [by_url[url].record_type for url in urls] == ["warcinfo", "resource"] + [
        "response"
    ] * 3


def test_conversion_is_deterministic_and_does_not_overwrite_archives(
    spark, source, tmp_path
):
    output_dirs = [tmp_path / "first", tmp_path / "second"]
    for output_dir in output_dirs:
        convert_arc_to_warc(spark, source, str(output_dir))
    first, second = (
        {file.name: file.read_bytes() for file in output_dir.iterdir()}
        for output_dir in output_dirs
    )
    assert first == second
    assert sorted(first) == ["one.arc.warc.gz", "one.warc.gz"]
    with pytest.raises(FileExistsError):
        convert_arc_to_warc(spark, source, str(output_dirs[0]))


def test_files_are_converted_by_multiple_tasks(spark, tmp_path):
    for i in range(12):
        capture = f"http://a/{i}", "19990102030405", "text/html", HTTP_HEADERS + b"copy"
        (tmp_path / f"{i}.arc").write_bytes(b"".join(arc(1, [capture])))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        manifest = convert_arc_to_warc(spark, str(tmp_path), str(tmp_path / "warc"))
    assert sum(row.n_revisits for row in manifest.collect()) == 11
    assert len(manifest.inputFiles()) > 1


def test_empty_directory_returns_no_rows_and_truncated_file_raises(spark, tmp_path):
    assert (
        convert_arc_to_warc(spark, str(tmp_path), str(tmp_path / "warc")).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "warc")).collect() == []
    (tmp_path / "cut.arc.gz").write_bytes(gzip.compress(b"".join(arc(1, [])))[:-20])
    with pytest.raises(PythonException, match="cut.arc.gz"):
        read_arc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("data", "problem"),
    [
        (b"http://a/ 0 19990102030405 a/b 0\n", "no version block"),
        (arc(3, [])[0], "no version block"),
        (
            arc(1, [])[0] + b"http://a/ 0 19990102030405 a/b 99999999999999\nshort",
            "lacks",
        ),
        (arc(1, [])[0] + b"http://a/ 0 19990102030405 a/b -1\n", "no length"),
        (arc(1, [])[0] + b"http://a/ 0 19991302030405 a/b 0\n", "no date"),
        (arc(2, [])[0] + b"http://a/ 0 19990102030405 a/b 0\n", "unreadable header"),
    ],
)
def test_rejects_corrupt_arc(data, problem):
    with pytest.raises(ArchiveError, match=problem):
        list(parse_arc(io.BytesIO(data)))


def test_rejects_warc_block_with_digest_mismatch():
    record = format_warc({"WARC-Type": "resource"}, b"block")
    with pytest.raises(ArchiveError, match="digest"):
        list(parse_warc(io.BytesIO(record.replace(b"block", b"clock"))))
