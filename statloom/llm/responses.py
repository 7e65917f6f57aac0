"""Parse archived HTTP responses and extract their headers, plain text and links."""

import codecs
import operator
import re
import zlib
from itertools import repeat
from typing import NamedTuple

from statloom.llm.html_blocks import BLOCK_TAGS, MARKUP_PATTERN, decode_html_entities
from statloom.llm.warc import Headers, headers_to_dict, parse_headers

STATUS_LINE_PATTERN = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
CHUNK_HEADER_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,12})(?:[ ;][^\n]*)?\r?\n")
CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.-]+)""", re.IGNORECASE)
TITLE_PATTERN = re.compile(r"<title(?:\s[^<>]*)?>([^<]*)", re.IGNORECASE)
HREF_PATTERN = re.compile(
    r"""\shref\s*=\s*(?:"([^"]+)"|'([^']+)'|([^\s"']+))""", re.IGNORECASE
)
# The null character is not valid in HTML, so it is a safe sentinel for line-breaking tags.
BREAK_MARKER = "\0"
BREAK_MARKER_BY_TAG = {
    variant: BREAK_MARKER
    for tag in BLOCK_TAGS | {"br"}
    for variant in (tag, tag.upper(), tag.capitalize())
}
# Number of leading bytes that browsers scan for a charset declaration.
SNIFF_BYTES = 1024
MAX_DECOMPRESSED_BYTES = 256 << 20


class Response(NamedTuple):
    """A parsed HTTP response. ``payload`` is the raw body, before any transfer or content decoding."""

    status: int | None
    headers: Headers
    payload: bytes


class Content(NamedTuple):
    """The visible text of a response body, one line per block, plus the title and link targets for HTML."""

    text: str
    title: str | None = None
    links: tuple[str, ...] = ()


def parse_response(block: bytes) -> Response:
    """Parse an HTTP response into status, headers and payload. A non-HTTP block is treated entirely as payload."""
    status_match = STATUS_LINE_PATTERN.match(block)
    if not status_match:
        return Response(None, [], block)
    head, *payload = BLANK_LINE_PATTERN.split(block, 1)
    return Response(
        int(status_match[1]), parse_headers(head.partition(b"\n")[2]), b"".join(payload)
    )


def read_content(response: Response) -> Content | None:
    """Extract content from an HTML or text response. Return None for other media types or if decompression fails."""
    headers = headers_to_dict(response.headers)
    content_type = headers.get("content-type", "text/html").lower()
    if "html" not in content_type and not content_type.startswith("text/"):
        return None
    body = response.payload
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    if (
        headers.get("content-encoding", "").lower() not in ("", "identity")
        and (body := _decompress_body(body)) is None
    ):
        return None
    text = _decode_body(body, content_type)
    return _extract_html_content(text) if "html" in content_type else Content(text)


def _extract_html_content(html: str) -> Content:
    parts = MARKUP_PATTERN.split(html.replace(BREAK_MARKER, ""))
    texts, tags, tag_attributes = (
        parts[offset :: MARKUP_PATTERN.groups + 1] for offset in (0, 3, 4)
    )
    visible_text = "".join(
        map(
            operator.add, texts, map(BREAK_MARKER_BY_TAG.get, [*tags, None], repeat(""))
        )
    )
    lines = map(
        _collapse_whitespace,
        filter(None, decode_html_entities(visible_text).split(BREAK_MARKER)),
    )
    href_matches = (
        HREF_PATTERN.search(attrs)
        for tag, attrs in zip(tags, tag_attributes)
        if attrs and tag in "aA"
    )
    links = tuple(
        decode_html_entities(match[match.lastindex]) for match in href_matches if match
    )
    title = TITLE_PATTERN.search(html)
    return Content(
        "\n".join(filter(None, lines)),
        title and _collapse_whitespace(decode_html_entities(title[1])),
        links,
    )


def _collapse_whitespace(text: str) -> str:
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers decode the body but keep the header, so a body without chunks is returned unchanged.
    """
    chunks, offset = [], 0
    while chunk_header := CHUNK_HEADER_PATTERN.match(body, offset):
        offset = chunk_header.end() + int(chunk_header[1], 16)
        chunks.append(body[chunk_header.end() : offset])
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes) -> bytes | None:
    """Decompress a gzip, zlib or raw deflate stream. Return None for any other input or a decompression bomb."""
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        return decompressed if decompressor.eof else None
    return None


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode the body using its BOM, header charset or in-page charset, in that order, defaulting to UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset = CHARSET_PATTERN.search(content_type) or CHARSET_PATTERN.search(
        body[:SNIFF_BYTES].decode("latin-1")
    )
    try:
        return body.decode(
            (
                charset[1]
                if charset and not body.startswith(codecs.BOM_UTF8)
                else "utf-8-sig"
            ),
            "replace",
        )
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")
