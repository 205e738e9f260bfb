"""Serialize and parse WARC 1.1 records and their CDXJ index lines."""

import gzip
import hashlib
import json
import re
import string
import uuid
from urllib.parse import quote

# Standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_FIELD = "Page-ID"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"

RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to_record string, "
    "declared_digest string, payload binary"
)


def _make_record_id(*key_parts) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(key_parts))}>"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode the URL as a single line of visible ASCII so it cannot corrupt a header or the index."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a gzipped record: a revisit with no payload if ``original`` is set, otherwise a response."""
    payload = page["payload"]
    digest = page["digest"]
    original = page["original"]
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_header + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        _PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(
            original["page_id"], original["url"], digest
        )
        fields["WARC-Refers-To-Target-URI"] = encode_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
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
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, compresslevel=4, mtime=0
    )


def parse_record(data: bytes) -> tuple:
    """Parse a plain or gzipped record into a :data:`RECORD_SCHEMA` row, verifying any SHA-256 payload digest."""
    header, _, body = (
        gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    ).partition(_BLANK_LINE)
    version, *lines = header.decode("utf-8", "replace").split("\r\n")
    fields = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("it is not a complete WARC record")
    payload = body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]

    record_type = fields.get("warc-type")
    digest = fields.get("warc-payload-digest")
    if record_type != "revisit" and re.fullmatch("sha256:[0-9a-f]{64}", digest or ""):
        if digest != f"sha256:{hashlib.sha256(payload).hexdigest()}":
            raise ValueError("the payload does not match its digest")
    page_id = fields.get(_PAGE_ID_FIELD.lower())
    record_ids = fields.get("warc-record-id"), fields.get("warc-refers-to")
    return (
        int(page_id) if page_id else None,
        fields.get("warc-target-uri"),
        record_type,
        *record_ids,
        digest,
        payload,
    )


def format_index_line(
    page: dict, date: str, file_name: str, offset: int, length: int
) -> str:
    """Format a CDXJ line, keyed by the URL with its host reversed (SURT) so that a site's pages sort together."""
    url = encode_target_uri(page["url"])
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    surt_key = f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
    entry = {
        "url": url,
        "mime": "warc/revisit" if page["original"] else "text/html",
        "status": "200",
        "digest": f"sha256:{page['digest']}",
        "filename": file_name,
        "offset": offset,
        "length": length,
    }
    return f"{surt_key} {re.sub('[^0-9]', '', date)} {json.dumps(entry)}\n"


def parse_index_line(line: bytes) -> dict | None:
    """Parse the JSON fields of a CDXJ line. Return ``None`` for blank and metadata lines."""
    return (
        json.loads(line.split(b" ", 2)[-1])
        if line.strip() and not line.startswith(b"!")
        else None
    )
