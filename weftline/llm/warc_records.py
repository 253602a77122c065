"""Serialize and parse WARC 1.1 records. Headers are deterministic, so identical pages produce identical bytes."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

_VERSION_LINE = b"WARC/1.1\r\n"
_RECORD_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_GZIP_WBITS = 31


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the compressed ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        headers, b"software: weftline\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Mapping[str, Any],
    copy_index: int,
    original: Mapping[str, Any] | None,
    date: str,
) -> bytes:
    """Build a compressed ``response``, or a ``revisit`` of ``original``. ``copy_index`` distinguishes duplicate rows."""
    payload_digest = base64.b32encode(page["sha1"]).decode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(
            date, page["page_id"], page["url"], payload_digest, copy_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(page["n_bytes"]).encode()
    if not original:
        return _compress_record(headers, http_header + page["payload"])
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            date, original["page_id"], original["url"], payload_digest, 0
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _compress_record(headers, http_header)


def read_pages(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield the response and revisit records of an uncompressed stream, verifying their digests."""
    while version := stream.readline():
        if version != _VERSION_LINE:
            raise ValueError("a WARC record does not begin with its version")
        headers = {}
        while line := stream.readline().decode().rstrip("\r\n"):
            name, _, value = line.partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR
            or headers["WARC-Block-Digest"] != f"sha1:{sha1_base32(block)}"
        ):
            raise ValueError(f"WARC record {headers['WARC-Record-ID']} is damaged")
        if headers["WARC-Type"] != "warcinfo":
            yield _page(headers, block)


def _page(headers: Mapping[str, str], block: bytes) -> dict[str, Any]:
    http_header, _, payload = block.partition(_RECORD_TERMINATOR)
    is_response = headers["WARC-Type"] == "response"
    payload_digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if is_response and sha1_base32(payload) != payload_digest:
        raise ValueError(
            f"the payload of WARC record {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to": refers_to,
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_bytes": int(http_header.rpartition(b"Content-Length: ")[2]),
        "payload_digest": payload_digest,
        "payload": payload if is_response else None,
    }


def _compress_record(headers: Mapping[str, Any], block: bytes) -> bytes:
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    return zlib.compress(
        _VERSION_LINE + lines.encode() + b"\r\n" + block + _RECORD_TERMINATOR,
        wbits=_GZIP_WBITS,
    )


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"
