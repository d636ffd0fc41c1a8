"""Serialize and parse individual WARC 1.1 (ISO 28500) records containing HTTP responses."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31


class Page(NamedTuple):
    """A page to write. ``copy`` indexes rows with the same ID and payload; ``original`` is the revisit target's ID and URL."""

    page_id: int | None
    url: str | None
    payload: bytes
    copy: int
    original: Mapping | None


class Record(NamedTuple):
    """A parsed record. Revisit records have no ``payload``, but carry the size and digest of the original payload."""

    page_id: int | None
    url: str
    record_type: str
    record_id: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None
    payload: bytes | None


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress_record(page: Page, date: str, level: int) -> bytes:
    """Serialize a page's record as one gzip member with no timestamp, generating all headers and digests."""
    payload_digest = digest(page.payload)
    block = _encode_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(page.payload),
        },
    )
    fields = {
        "WARC-Type": "response" if page.original is None else "revisit",
        "WARC-Record-ID": _record_id(page.page_id, payload_digest, page.copy),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page.page_id, page.url),
        "WARC-Page-ID": page.page_id,
    }
    if page.original is None:
        block += page.payload
    else:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page.original["page_id"], payload_digest, 0),
            "WARC-Refers-To-Target-URI": _target_uri(
                page.original["page_id"], page.original["url"]
            ),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": page.original["page_id"],
        }
    fields |= {
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _encode_headers(_VERSION, fields) + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Parse records from an uncompressed stream, raising ``ValueError`` on a length or digest mismatch."""
    while first_line := stream.readline():
        if first_line.rstrip() != _VERSION.encode():
            raise ValueError(f"Expected a record but found {first_line[:40]!r}.")
        fields = _fields(iter(lambda: stream.readline().rstrip(), b""))
        block = stream.read(int(fields["Content-Length"]))
        record_id = fields["WARC-Record-ID"]
        http_headers, _, payload = block.partition(_BLANK_LINE)
        size = int(_fields(http_headers.splitlines()[1:])["Content-Length"])
        payload_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        is_response = fields["WARC-Type"] == "response"
        is_block_valid = (
            stream.read(len(_BLANK_LINE)) == _BLANK_LINE
            and fields["WARC-Block-Digest"] == f"sha1:{digest(block)}"
        )
        if not is_block_valid or (
            is_response and (len(payload), digest(payload)) != (size, payload_digest)
        ):
            raise ValueError(f"Record {record_id} is damaged.")
        page_id, refers_to = (
            fields.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
        )
        yield Record(
            page_id=page_id and int(page_id),
            url=fields["WARC-Target-URI"],
            record_type=fields["WARC-Type"],
            record_id=record_id,
            payload_bytes=size,
            payload_digest=payload_digest,
            refers_to=refers_to and int(refers_to),
            refers_to_record=fields.get("WARC-Refers-To"),
            payload=payload if is_response else None,
        )


def _encode_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _fields(lines: Iterator[bytes] | list[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _record_id(page_id: int | None, payload_digest: str, copy_index: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{payload_digest}:{copy_index}')}>"


def _target_uri(page_id: int | None, url: str | None) -> str:
    """Percent-encode the URL to prevent header injection via line breaks, or return a page URN if there is no URL."""
    return (
        quote(url, safe=_URI_PUNCTUATION)
        if url
        else f"urn:page:{'unknown' if page_id is None else page_id}"
    )
