"""Serialization and parsing of individual WARC 1.1 records."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK_BYTES = 1 << 20
_CHUNKED_HEADER = re.compile(rb"(?i)\ntransfer-encoding:[^\n]*chunked")
_CHUNK_FRAME = re.compile(rb"(?:\A|\r\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, the web archive convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode URL characters that could break a header line."""
    return quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;=")


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {_escape_target_uri(url)} {digest}').urn}>"


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record with no payload if ``original`` is given."""
    digest = payload_digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join((f"WARC/1.1\r\n{lines}\r\n".encode(), block, RECORD_END))


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into fields keyed by lowercase name, skipping the first line."""
    lines = re.sub(
        r"\n[ \t]+", " ", header.decode(errors="replace").replace("\r", "")
    ).split("\n")
    parts = (line.partition(":") for line in lines[1:])
    return {
        name.strip().lower(): value.strip() for name, colon, value in parts if colon
    }


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its trailing blank line. Return ``b""`` at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if not line:
        return b""
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    lines = [line]
    while line not in (b"\r\n", b"\n"):
        if not (line := stream.readline()):
            raise EOFError("the archive ends within a header")
        lines.append(line)
    return b"".join(lines)


def read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """Yield a record's content block in chunks, up to the Content-Length in ``fields``."""
    remaining = _parse_int(fields.get("content-length"))
    if remaining is None or remaining < 0:
        raise ValueError("a record does not state its length")
    while remaining:
        if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
            raise EOFError("the archive ends within a record")
        remaining -= len(chunk)
        yield chunk


def _parse_int(text: str | None) -> int | None:
    is_int64 = (
        re.fullmatch(r"-?[0-9]{1,19}", text or "") and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, returning it unchanged if the framing is missing or incomplete.

    Some crawlers decode the body but keep the ``Transfer-Encoding: chunked`` header.
    """
    chunks, offset = [], 0
    while frame := _CHUNK_FRAME.match(body, offset):
        if not (size := int(frame[1], 16)):
            return b"".join(chunks)
        offset = frame.end() + size
        chunks.append(body[frame.end() : offset])
    return body


def read_record(stream: BinaryIO) -> dict:
    """Read and parse the next record.

    Revisit records have no payload, so their size and digest come from the headers.
    """
    fields = parse_header_fields(read_header(stream))
    payload = b"".join(read_block(stream, fields))
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, payload, *_ = *re.split(rb"\n\r?\n", payload, maxsplit=1), b""
        if _CHUNKED_HEADER.search(http_header):
            payload = _decode_chunked(payload)
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(parse_header_fields(http_header).get("content-length"))
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = payload_digest(payload)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
