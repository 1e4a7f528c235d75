"""Extract the text, title and links from a raw HTTP response."""

import codecs
import html
import re
import sys
import zlib
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa

from loglode.llm.warc.records import HeaderFields

_END_OF_HEAD = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]{1,8})(?:;[^\n]*|[ \r]*)\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_CONTROL_BYTE = re.compile(rb"[\x00-\x08\x0E-\x1A\x1C-\x1F]")
_MARKUP_TYPES = ("text/html", "application/xhtml+xml")

_INVISIBLE_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
# Unterminated tags also match, which avoids rescanning and keeps matching linear on any input.
_TAG = re.compile(
    r"""<(/?[A-Za-z!?][^\s/<>]*+)((?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(>?)"""
)
_OVERLONG_CHAR_REF = re.compile(r"&#([0-9]{9,})")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# HTML elements that start a new line, table cells that share a line, and elements that link to another resource.
_BLOCK_ELEMENTS = (
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li "
    "main nav ol option p pre section table title tr ul"
).split()
_CELL_ELEMENTS = ["td", "th"]
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}

_LINE_END = "\0"
_TAG_SEPARATORS = {
    slash + name: separator
    for names, separator in ((_BLOCK_ELEMENTS, _LINE_END), (_CELL_ELEMENTS, " "))
    for name in names
    for slash in ("", "/")
}


class Page(NamedTuple):
    """Content extracted from a payload. Plain text has no title, meta tags or links."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def split_response(block: bytes) -> tuple[HeaderFields, bytes]:
    """Split a response into headers and body. A block without a status line is treated entirely as the body."""
    if not block.startswith((b"HTTP/", b"\r\n\r\n")):
        return HeaderFields(""), block
    delimiter = _END_OF_HEAD.search(block)
    return (
        HeaderFields(block[: delimiter.start()].decode("latin-1")),
        block[delimiter.end() :],
    )


def parse_page(
    headers: HeaderFields, body: bytes, max_payload_bytes: int | None
) -> Page:
    """Decode the body and parse any markup. Raise ``ValueError`` with the reason if no text can be extracted."""
    media_type = (
        headers.get("content-type", "text/html").partition(";")[0].strip().lower()
    )
    if not media_type.startswith(("text/", *_MARKUP_TYPES)):
        raise ValueError("not text")
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _dechunk(body)
    for encoding in reversed(
        headers.get("content-encoding", "").lower().replace(",", " ").split()
    ):
        if encoding != "identity":
            body = _decode_content_encoding(
                body, encoding, max_payload_bytes or sys.maxsize - 1
            )
    decoded = _decode_text(body, headers.get("content-type", ""))
    return (
        _parse_markup(decoded)
        if media_type in _MARKUP_TYPES
        else Page(decoded, None, [], [])
    )


def _dechunk(body: bytes) -> bytes:
    """Decode a chunked body. Unchunked bodies pass through, since crawlers often dechunk but keep the header."""
    chunks, offset = [], 0
    while (size_line := _CHUNK_SIZE.match(body, offset)) and (
        size := int(size_line[1], 16)
    ):
        offset = size_line.end() + size
        chunks.append(body[size_line.end() : offset])
    return b"".join(chunks) if size_line or chunks else body


def _decode_content_encoding(
    body: bytes, encoding: str, max_payload_bytes: int
) -> bytes:
    """Decompress a body. Uncompressed text passes through, since crawlers often decompress but keep the header."""
    decompressed = _try_decompress(body, encoding, max_payload_bytes + 1)
    if decompressed is not None and len(decompressed) > max_payload_bytes:
        raise ValueError("inflates beyond the limit")
    is_text = body.startswith(tuple(_BYTE_ORDER_MARKS)) or not _CONTROL_BYTE.search(
        body, 0, 1024
    )
    if decompressed is None and not is_text:
        raise ValueError("unknown content encoding")
    return body if decompressed is None else decompressed


def _try_decompress(body: bytes, encoding: str, max_length: int) -> bytes | None:
    """Return up to roughly ``max_length`` decompressed bytes, or None if the body can't be decompressed."""
    if encoding in _ARROW_CODECS:
        with suppress(OSError), pa.CompressedInputStream(
            pa.BufferReader(body), _ARROW_CODECS[encoding]
        ) as stream:
            decompressed = bytearray()
            while len(decompressed) < max_length and (chunk := stream.read(1 << 20)):
                decompressed += chunk
            return bytes(decompressed)
    for has_header, wbits in (True, 32 + zlib.MAX_WBITS), (False, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            decompressor = zlib.decompressobj(wbits)
            decompressed = decompressor.decompress(body, max_length)
            # Without a header, only the end-of-stream marker distinguishes raw deflate from text that happens to decode.
            if (
                decompressor.eof
                or len(decompressed) == max_length
                or (has_header and decompressed)
            ):
                return decompressed
    return None


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode using the charset from the byte order mark, else the header, else the page. Fall back to UTF-8."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    for charset in (
        bom_charsets
        or _CHARSET.findall(content_type)
        or _CHARSET.findall(body[:1024].decode("latin-1"))
    ):
        try:
            return body.decode(charset, "replace")
        except (LookupError, UnicodeError):
            continue
    return body.decode("utf-8", "replace")


def _parse_markup(markup: str) -> Page:
    """Parse HTML into a ``Page`` with one line of text per block element. Tags need not be closed or balanced."""
    parts = _TAG.split(_INVISIBLE_MARKUP.sub("", markup.replace(_LINE_END, "�")))
    text_parts = [parts[0]]
    title = None
    metas = []
    links = []
    for raw_name, attributes, closing_bracket, trailing_text in zip(
        parts[1::4], parts[2::4], parts[3::4], parts[4::4]
    ):
        if not closing_bracket:
            text_parts += "<", raw_name, attributes, trailing_text
            continue
        name = raw_name.lower()
        text_parts += _TAG_SEPARATORS.get(name, ""), trailing_text
        if name in _LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[name]):
                links.append(
                    {
                        "path": f"{name.upper()}@/{_LINK_ATTRIBUTES[name]}",
                        "url": url,
                        "text": _normalize_whitespace(trailing_text),
                    }
                )
        elif name == "meta":
            metas.append(_parse_attributes(attributes))
        elif name == "title" and title is None:
            title = _normalize_whitespace(trailing_text)
    lines = map(
        _normalize_whitespace, filter(None, "".join(text_parts).split(_LINE_END))
    )
    return Page("\n".join(filter(None, lines)), title, metas, links)


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_html("".join(value))
        for name, *value in _ATTRIBUTE.findall(source)
    }


def _normalize_whitespace(source: str) -> str:
    line = _unescape_html(source)
    return (
        line.strip()
        if line.isprintable() and "  " not in line
        else " ".join(line.split())
    )


def _unescape_html(source: str) -> str:
    """Unescape HTML character references, truncating overlong decimal ones.

    Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
    """
    if "&#" in source:
        source = _OVERLONG_CHAR_REF.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", source
        )
    return html.unescape(source)
