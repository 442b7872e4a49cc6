"""Encode and decode individual WARC 1.1 records, and format their CDXJ index lines."""

import base64
import hashlib
import json
import re
import string
import zlib
from datetime import datetime
from urllib.parse import quote

from tallymill.llm.zip_directory import ArchiveError

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PATTERN = re.compile(r"\w+://([^/?#]*)(.*)")


def target_uri(url: str | None) -> str:
    """Return a header-safe URL, with spaces, control characters and non-ASCII characters percent-encoded."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def encode_record(page: dict, uri: str, captured_at: datetime) -> bytes:
    """Encode a page as a WARC record in one gzip member. If ``refers_to`` is set, it is a revisit with no payload."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE,
        level=1,
        wbits=_GZIP_WBITS,
    )


def decode_record(data: bytes) -> dict:
    """Parse one gzipped or uncompressed WARC record. For HTTP records, the payload excludes the HTTP headers."""
    if data.startswith(b"\x1f\x8b"):
        try:
            data = zlib.decompress(data, _GZIP_WBITS)
        except zlib.error as error:
            raise ArchiveError(f"A record is damaged: {error}") from error
    header_bytes, _, body = data.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise ArchiveError(
            "The index points at something that is not a whole WARC record."
        )
    block = body[: int(length)]
    page_id = headers.get("warc-page-id", "")
    is_http = headers.get("content-type", "").startswith("application/http")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "refers_to": headers.get("warc-refers-to"),
        "stated_digest": headers.get("warc-payload-digest"),
        "payload": block.partition(_BLANK_LINE)[2] if is_http else block,
    }


def format_index_line(
    uri: str, captured_at: datetime, file_name: str, offset: int, length: int
) -> str:
    """Format a CDXJ index line. Its SURT-style key reverses the host so that a site's pages sort together."""
    key = uri.lower()
    if url_match := _URL_PATTERN.fullmatch(key):
        key = ",".join(reversed(url_match[1].split("."))) + ")" + (url_match[2] or "/")
    location_json = json.dumps(
        {"url": uri, "filename": file_name, "offset": offset, "length": length}
    )
    return f"{key} {captured_at:%Y%m%d%H%M%S} {location_json}\n"
