"""Serialize and parse individual WARC 1.1 records and their CDXJ index lines."""

import gzip
import json
import re
import uuid
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

RECORD_SCHEMA = (
    "record_id string, record_type string, url string, captured_at string, page_id bigint, "
    "refers_to string, status int, content_type string, content_encoding string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_FIELD = "WARC-Page-ID"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_SIGNATURE = b"\x1f\x8b"


class Capture(NamedTuple):
    """A page to archive. If ``original`` is set, it is written as a revisit of that page ID, without a payload."""

    page_id: int | None
    url: str | None
    digest: str
    original: int | None
    payload: bytes

    @property
    def target(self) -> str:
        """The header-safe URL, with whitespace, control and non-ASCII characters percent-encoded."""
        return quote(self.url or "about:blank", safe=punctuation)

    def record(self, captured_at: str) -> bytes:
        """Serialize the WARC record, gzipped individually so that it can be read directly from its offset."""
        is_revisit = self.original is not None
        http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(self.payload)}"
        block = (
            http_header.encode() + _BLANK_LINE + (b"" if is_revisit else self.payload)
        )
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": self._record_id(self.page_id),
            "WARC-Date": captured_at,
            "WARC-Target-URI": self.target,
            "WARC-Payload-Digest": f"sha256:{self.digest}",
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": self._record_id(self.original) if is_revisit else None,
            _PAGE_ID_FIELD: self.page_id,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        header = "\r\n".join(
            [
                "WARC/1.1",
                *(
                    f"{name}: {value}"
                    for name, value in fields.items()
                    if value is not None
                ),
            ]
        )
        return gzip.compress(
            b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]),
            compresslevel=3,
            mtime=0,
        )

    def index_line(
        self, captured_at: str, filename: str, offset: int, length: int
    ) -> str:
        """Build the CDXJ line that locates the record. It starts with a SURT-style URL key, so lines sort by site."""
        host, _, path = self.target.lower().split("://", 1)[-1].partition("/")
        entry = {
            "url": self.target,
            "mime": "text/html" if self.original is None else "warc/revisit",
            "status": 200,
            "digest": f"sha256:{self.digest}",
            "filename": filename,
            "offset": offset,
            "length": length,
        }
        timestamp = re.sub(r"\D", "", captured_at)
        return f"{','.join(reversed(host.split('.')))})/{path} {timestamp} {json.dumps(entry)}\n"

    def _record_id(self, page_id: int | None) -> str:
        """Derive a deterministic ID from the content, so a revisit can reference a record written by another task."""
        return (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{self.digest}')}>"
        )


def parse_index_line(line: bytes) -> tuple[str, str, str, int, int] | None:
    """Parse a CDXJ line into ``(url, timestamp, filename, offset, length)``, or None for a blank or metadata line."""
    if not line.strip() or line.startswith(b"!"):
        return None
    _, timestamp, entry_json = line.split(b" ", 2)
    entry = json.loads(entry_json)
    return (
        entry["url"],
        timestamp.decode(),
        entry["filename"],
        int(entry["offset"]),
        int(entry["length"]),
    )


def parse_record(data: bytes) -> tuple:
    """Parse one WARC record, optionally gzipped, into a row matching ``RECORD_SCHEMA``."""
    data = gzip.decompress(data) if data.startswith(_GZIP_SIGNATURE) else data
    version, warc_headers, body = _parse_headers(data)
    if not version.startswith("WARC/") or len(body) < int(
        warc_headers["content-length"]
    ):
        raise ValueError("an index entry does not point at a whole WARC record")
    payload = body[: int(warc_headers["content-length"])]
    status = None
    headers = warc_headers
    if payload and warc_headers.get("content-type", "").startswith("application/http"):
        start_line, headers, payload = _parse_headers(payload)
        status = int(start_line.split()[1]) if start_line.startswith("HTTP/") else None
        payload = (
            _decode_chunked(payload)
            if headers.get("transfer-encoding", "").lower() == "chunked"
            else payload
        )
    page_id_match = re.fullmatch(
        r"-?\d{1,19}", warc_headers.get(_PAGE_ID_FIELD.lower(), "")
    )
    return (
        *map(
            warc_headers.get,
            ["warc-record-id", "warc-type", "warc-target-uri", "warc-date"],
        ),
        int(page_id_match.group()) if page_id_match else None,
        warc_headers.get("warc-refers-to"),
        status,
        *map(headers.get, ["content-type", "content-encoding"]),
        payload,
    )


def _parse_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    start_line, *lines = header.decode(errors="replace").split("\r\n")
    return (
        start_line,
        {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        },
        body,
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding. Some crawlers store the body already decoded but keep the header."""
    size_pattern = re.compile(rb"([0-9a-fA-F]+)(?:;[^\r\n]*)?\r\n")
    chunks = []
    position = 0
    while match := size_pattern.match(body, position):
        end = match.end() + int(match.group(1), 16)
        chunks.append(body[match.end() : end])
        position = min(end + 2, len(body))
    return b"".join(chunks) if chunks else body
