"""Parse the HTTP response in the content block of a WARC record."""

import codecs
import re
import zlib
from typing import NamedTuple

from kudoscope.llm.warc import parse_fields

_STATUS_LINE = re.compile(rb"(HTTP/[\d.]+) +(\d{3}) *([^\r\n]*)")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_START = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})(?:[ ;][^\n]*)?\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# The number of bytes that browsers scan for a charset declaration.
_CHARSET_SEARCH_BYTES = 1024
# Charsets that browsers decode as a superset (WHATWG Encoding), keyed by Python codec name.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "tis-620": "cp874",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "euc_kr": "cp949",
    "shift_jis": "cp932",
}
# Codecs that Python supports but browsers reject. Some of them take quadratic time.
_UNSUPPORTED_CODECS = (
    "idna",
    "punycode",
    "raw-unicode-escape",
    "unicode-escape",
    "utf-7",
)
# zlib `wbits` values for auto-detecting a gzip or zlib header, and for raw deflate.
_ANY_FRAME, _NO_FRAME = 47, -15


class ContentDecodingError(ValueError):
    """Raised when a response body cannot be decoded according to its Content-Encoding."""


class Response(NamedTuple):
    """An HTTP response. `payload` holds the raw bytes that follow the headers."""

    version: str
    status: int
    reason: str
    fields: list[tuple[str, str]]
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> "Response | None":
        """Parse the response in `block`, or return None if it does not start with a status line."""
        if not (status_match := _STATUS_LINE.match(block)):
            return None
        head, *payload = _BLANK_LINE.split(block, 1)
        version, code, reason = (
            part.decode("latin-1") for part in status_match.groups()
        )
        fields = parse_fields(head.decode("latin-1"))
        return cls(version, int(code), reason, fields, b"".join(payload))

    def field(self, name: str) -> str:
        """Return the first matching header's lowercased value, or "". `name` must be lowercase."""
        return next(
            (value.lower() for key, value in self.fields if key.lower() == name), ""
        )

    def entity(self) -> bytes:
        """Return the dechunked payload. Some crawlers dechunk it but keep the `chunked` header."""
        if "chunked" not in self.field("transfer-encoding") or not _CHUNK_START.match(
            self.payload
        ):
            return self.payload
        chunks, offset = [], 0
        while (match := _CHUNK_START.match(self.payload, offset)) and (
            size := int(match[1], 16)
        ):
            offset = match.end() + size
            chunks.append(self.payload[match.end() : offset])
        return b"".join(chunks)

    def text(self, max_inflated_bytes: int) -> str:
        """Decode the body using the charset from its BOM, header or markup, defaulting to UTF-8."""
        body = _decompress_body(
            self.entity(), self.field("content-encoding"), max_inflated_bytes
        )
        if body.startswith(codecs.BOM_UTF8):
            return body.decode("utf-8-sig", "replace")
        if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
            return body.decode("utf-16", "replace")
        header_charset = _detect_charset(self.field("content-type").encode())
        markup_charset = _detect_charset(body[:_CHARSET_SEARCH_BYTES])
        # The declaration was readable as ASCII, so the body cannot really be UTF-16 or UTF-32.
        if markup_charset and markup_charset.startswith(("utf-16", "utf-32")):
            markup_charset = None
        return body.decode(header_charset or markup_charset or "utf-8", "replace")


def _detect_charset(text: bytes) -> str | None:
    """Return the codec for the charset declared in `text`, or None if missing or unsupported."""
    if not (match := _CHARSET.search(text)):
        return None
    try:
        name = codecs.lookup(match[1].decode()).name
        b"text".decode(name, "replace")
    except (LookupError, UnicodeError):
        return None
    return None if name in _UNSUPPORTED_CODECS else _CHARSET_SUPERSETS.get(name, name)


def _decompress_body(body: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding in ("", "identity") or not body:
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ContentDecodingError(f"unsupported content coding {encoding}")
    for wbits in (_ANY_FRAME, _NO_FRAME) if encoding == "deflate" else (_ANY_FRAME,):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        if len(decompressed) > max_bytes:
            raise ContentDecodingError("body too large when inflated")
        return decompressed
    raise ContentDecodingError(f"damaged {encoding} body")
