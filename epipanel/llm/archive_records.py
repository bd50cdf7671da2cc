"""Parse and format web archive records: ARC versions 1 and 2 (1996), and WARC 1.1 (ISO 28500).

Both formats are read using the lengths declared in their headers, never by scanning for the next
header, so payloads may contain arbitrary bytes.
"""

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

# URLs and content types may contain spaces, so matching is anchored on the date and the line end.
# Version 2 adds a result code, checksum, location, offset and file name before the length.
_ARC_FIELDS = rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{14}|\d{12}) (?P<type>.*?)"
_ARC_HEADERS = {
    b"1": re.compile(_ARC_FIELDS + rb" (?P<length>\d+)"),
    b"2": re.compile(_ARC_FIELDS + rb" (?:\d+|-) \S+ .+ \d+ \S+ (?P<length>\d+)"),
}
_BLANK_LINE = re.compile(rb"\n\r?\n")
_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 24


class ArchiveError(ValueError):
    """Raised when an archive is corrupt."""


class ArcRecord(NamedTuple):
    """A single capture. `date` is in ISO format, and `block` is the full stored content."""

    url: str
    ip: str
    date: str
    content_type: str
    block: bytes


def parse_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records from an ARC file. Each `filedesc:` record sets the version for later ones."""
    header_pattern = None
    while (line := _read_nonblank_line(stream)) is not None:
        block = _read_block(stream, line.rpartition(b" ")[2])
        if line.startswith(b"filedesc:"):
            header_pattern = _ARC_HEADERS.get(block.partition(b" ")[0])
        if header_pattern is None:
            raise ArchiveError("no version block for ARC 1 or 2")
        if (header := header_pattern.fullmatch(line)) is None:
            raise ArchiveError(f"unreadable header {line[:200]!r}")
        url, ip, content_type = (
            _decode_header_field(header[name]) for name in ("url", "ip", "type")
        )
        yield ArcRecord(
            url.replace(" ", "%20"),
            ip,
            _parse_arc_date(header["date"]),
            content_type,
            block,
        )


def parse_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) per record, lowercasing header names and verifying the SHA-1 digest."""
    while (line := _read_nonblank_line(stream)) is not None:
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"expected a record, found {line[:200]!r}")
        headers, name = {}, None
        while (
            text := stream.readline(_MAX_LINE_BYTES).rstrip().decode(errors="replace")
        ):
            if name and text[0] in " \t":
                headers[name] += " " + text.lstrip()
            else:
                name, _, value = text.partition(":")
                headers[name := name.lower()] = value.lstrip(" \t")
        block = _read_block(stream, headers.get("content-length", "").encode())
        digest_match = re.fullmatch(
            "sha1:([A-Z2-7]{32})", headers.get("warc-block-digest", "")
        )
        if digest_match and digest_match[1] != sha1_base32(block):
            raise ArchiveError(f"wrong block digest in {headers.get('warc-record-id')}")
        yield headers, block


def format_warc(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block digest and length and omitting None headers."""
    computed_headers = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    fields = (headers | computed_headers).items()
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines, "", ""]).encode(), block, b"\r\n\r\n"]
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP status line and headers (empty if not HTTP) and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        blank_line.end() if (blank_line := _BLANK_LINE.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used by web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _read_nonblank_line(stream: BinaryIO) -> bytes | None:
    """Return the next non-blank line, or None at EOF."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.strip():
            return line.rstrip()
    return None


def _read_block(stream: BinaryIO, declared_length: bytes) -> bytes:
    """Read a block in chunks, so that a corrupt length hits EOF instead of exhausting memory."""
    if not declared_length.isdigit():
        raise ArchiveError(f"{declared_length[:200]!r} is no length")
    chunks, remaining = [], int(declared_length)
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ArchiveError(
            f"the last record lacks {remaining} of its {int(declared_length)} bytes"
        )
    return b"".join(chunks)


def _decode_header_field(raw: bytes) -> str:
    """Decode a header field, percent-encoding any bytes that are not printable ASCII."""
    return re.sub(rb"[^ -~]", lambda match: b"%%%02X" % match[0][0], raw).decode()


def _parse_arc_date(digits: bytes) -> str:
    fields = [digits[:4], *(digits[i : i + 2] for i in range(4, len(digits), 2))]
    try:
        return datetime(*map(int, fields)).isoformat() + "Z"
    except ValueError as error:
        raise ArchiveError(f"{digits.decode()} is no date") from error
