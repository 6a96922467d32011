"""Encode and decode WARC 1.1 response and revisit records, one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Standard WARC profile for a revisit whose payload matches that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_READ_BYTES = 2**15


class Record(NamedTuple):
    page_id: int | None
    url: str | None
    date: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def encode(
    page_id: int, url: str | None, date: str, payload: bytes, original: int | None
) -> bytes:
    """Encode a gzipped response, or a revisit of page ``original``. Page ids use custom headers."""
    digest = _digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b"
        % (len(payload), payload if original is None else b"")
    )
    fields = {
        "WARC-Type": RESPONSE if original is None else REVISIT,
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, string.punctuation) if url else f"urn:page:{page_id}"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields["Refers-To-Page-ID"] = original
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(_BLANK_LINE.join([header.encode(), block, b""]))
        + compressor.flush()
    )


def decode(content: bytes) -> Record | None:
    """Parse one decompressed response or revisit record.

    Return None for other record types. Raise ``ValueError`` if the record is corrupt.
    """
    header, _, body = content.partition(_BLANK_LINE)
    fields = _parse_headers(header)
    length = _parse_int(fields.get("content-length"))
    if (
        not header.startswith(b"WARC/")
        or length is None
        or body[length:] != _BLANK_LINE
    ):
        raise ValueError("not one whole WARC record")
    if (record_type := fields.get("warc-type")) not in (RESPONSE, REVISIT):
        return None
    http_header, _, payload = body[:length].partition(_BLANK_LINE)
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = expected_digest if algorithm == "sha1" else None
    if record_type == REVISIT:
        payload_fields = (
            _parse_int(_parse_headers(http_header).get("content-length")),
            expected_digest,
            None,
        )
    else:
        payload_fields = (len(payload), _digest(payload), payload)
        if expected_digest not in (None, payload_fields[1]):
            raise ValueError(
                f"the payload of {fields.get('warc-record-id')} fails its digest"
            )
    page_id, refers_to = (
        _parse_int(fields.get(name)) for name in ("page-id", "refers-to-page-id")
    )
    url = fields.get("warc-target-uri")
    date = fields.get("warc-date")
    return Record(page_id, url, date, record_type, refers_to, *payload_fields)


def iter_gzip_members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and content, buffering one at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (buffer := file.read(_READ_BYTES)):
                raise ValueError(
                    f"the archive is cut off in the record at byte {offset}"
                )
            chunks.append(decompressor.decompress(buffer))
        buffer = decompressor.unused_data
        end = file.tell() - len(buffer)
        yield offset, end - offset, b"".join(chunks)
        offset = end


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{digest}').urn}>"


def _parse_headers(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
