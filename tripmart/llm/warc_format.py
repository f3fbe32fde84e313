"""Chunked reading and writing of the WARC 1.1 record format (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

# Maps chunk table columns to WARC header fields. WARC-Page-ID is an extension defined by this library.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "page_id": "WARC-Page-ID",
}

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_END_OF_RECORD = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24
_GZIP_WBITS = 31


def compress_record(chunks: Iterable[Mapping], level: int) -> Iterator[bytes]:
    """Compress one record's ordered chunk rows into a gzip member, yielding the bytes incrementally."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    remaining = 0
    for chunk_no, chunk in enumerate(chunks):
        if chunk["chunk_no"] != chunk_no:
            raise ValueError(f"record {chunk['record_id']} lacks chunk {chunk_no}")
        if chunk_no == 0:
            remaining = chunk["payload_bytes"]
            yield compressor.compress(_build_header(chunk))
        remaining -= len(chunk["data"])
        yield compressor.compress(chunk["data"])
    if remaining:
        raise ValueError(
            f"the chunks of record {chunk['record_id']} do not add up to its payload_bytes"
        )
    yield compressor.compress(_END_OF_RECORD) + compressor.flush()


def _build_header(record: Mapping) -> bytes:
    fields = {field: record[column] for column, field in FIELDS.items()} | {
        "WARC-Profile": (
            _REVISIT_PROFILE if record["record_type"] == "revisit" else None
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(_HTTP_HEADER) + record["payload_bytes"]),
    }
    lines = [
        f"{field}: {_escape_control_chars(value)}\r\n"
        for field, value in fields.items()
        if value is not None
    ]
    return "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + _HTTP_HEADER


def _escape_control_chars(value: str) -> str:
    return (
        value
        if value.isprintable()
        else re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", value)
    )


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Parse an uncompressed WARC stream into chunk table rows. Raises ``ValueError`` on a truncated record."""
    while version := stream.readline(_MAX_HEADER_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields, _ = _read_fields(stream, _MAX_HEADER_BYTES)
        record = {column: fields.get(field.lower()) for column, field in FIELDS.items()}
        if not fields.get("content-length", "").isdigit():
            raise ValueError(f"record {record['record_id']} has no Content-Length")
        remaining = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            remaining -= _read_fields(stream, min(remaining, _MAX_HEADER_BYTES))[1]
        record["payload_bytes"] = remaining

        hasher = hashlib.sha1()
        for chunk_no in range(max(1, -(-remaining // chunk_bytes))):
            data = stream.read(min(remaining, chunk_bytes))
            if len(data) < min(remaining, chunk_bytes):
                raise ValueError(f"record {record['record_id']} is cut off")
            remaining -= len(data)
            hasher.update(data)
            digest = f"sha1:{base64.b32encode(hasher.digest()).decode()}"
            yield record | {
                "chunk_no": chunk_no,
                "data": data,
                "running_digest": digest,
                "is_last": not remaining,
            }


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse ``name: value`` headers up to a blank line or ``max_bytes``. Returns the fields and the byte count."""
    fields, name, bytes_read = {}, "", 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip(" \t")
        else:
            raw_name, _, value = text.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip(" \t")
    return fields, bytes_read
