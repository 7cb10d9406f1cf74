"""Derive metadata (WAT) and plain-text conversion (WET) records from WARC responses."""

import hashlib
import json
import uuid
from base64 import b32encode
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kudoscope.llm.columns import string_or_empty
from kudoscope.llm.html_lines import parse_html
from kudoscope.llm.http_messages import Response, ContentDecodingError
from kudoscope.llm.tasks import map_rows
from kudoscope.llm.warc import parse_fields, read_warc, write_warc
from kudoscope.scratch import materialize, scratch_scope

_DERIVED_SCHEMA = (
    "record_type STRING, record_id STRING, refers_to STRING, target_uri STRING, "
    "source_digest STRING, digests_match BOOLEAN, problem STRING, header STRING, block BINARY"
)
# Media types parsed as HTML. A response without a media type is also treated as HTML.
_HTML_TYPES = ("", "text/html", "application/xhtml+xml")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_INFLATED_BYTES = 1 << 28
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def derive_records(
    records: DataFrame, max_inflated_bytes: int = _MAX_INFLATED_BYTES
) -> DataFrame:
    """Derive a `metadata` record per response, plus a `conversion` record for HTML or text.

    Both reference the response in `WARC-Refers-To` and carry its URI and date. The metadata is JSON
    in WAT format. It preserves all WARC and HTTP fields, including the declared digests, and adds
    computed digests, the title, the links and the conversion record's id. The conversion holds all
    visible text, one line per block. Ids are derived from the response, so they are deterministic.

    Besides `header` and `block`, a row has `record_type`, `record_id`, `refers_to`, `target_uri`,
    the `source_digest` of the payload, whether the declared `digests_match` (null if there are
    none), and the `problem` that prevented a conversion, such as a decompressed body larger than
    `max_inflated_bytes`. No shuffle is required.

    Non-response rows and rows with a null header are skipped. A null block is treated as empty.
    An empty page yields an empty conversion, and long pages are not truncated. For duplicate
    fields, the first value is used. A missing response id is generated from the content. Rows are
    not deduplicated. Other columns are ignored, and empty input produces empty output.
    """

    def derive_partition(rows: Iterator[tuple[str, bytes | None]]) -> Iterator[tuple]:
        for header, block in rows:
            yield from _derive_from_response(header, block or b"", max_inflated_bytes)

    return map_rows(
        records.select(string_or_empty("header").alias("header"), "block"),
        _DERIVED_SCHEMA,
        derive_partition,
    )


def build_derivatives(
    spark: SparkSession,
    source: str,
    target: str,
    max_inflated_bytes: int = _MAX_INFLATED_BYTES,
) -> dict[str, int]:
    """Convert the WARC files under `source` into new `wat` and `wet` directories under `target`.

    The source is read once. Corrupt records are reported as Parquet in the `damage` directory.
    Returns the row count of each of the three outputs.
    """

    def derive_or_report(rows: Iterator[tuple]) -> Iterator[tuple]:
        for file, offset, header, block, error in rows:
            if error:
                yield "damage", file, offset, header, None, error
            else:
                for kind, *_, derived_header, derived_block in _derive_from_response(
                    header, block, max_inflated_bytes
                ):
                    yield kind, file, offset, derived_header, derived_block, None

    records = read_warc(spark, source)
    kind = F.col("kind")
    with scratch_scope():
        schema = f"kind STRING, {records.schema.toDDL()}"
        derived = materialize(map_rows(records, schema, derive_or_report))
        corrupt_records = derived.filter(kind == "damage").drop("kind", "block")
        corrupt_records.write.parquet(f"{target}/damage")
        return {
            "wat": write_warc(derived.filter(kind == "metadata"), f"{target}/wat"),
            "wet": write_warc(derived.filter(kind == "conversion"), f"{target}/wet"),
            "damage": corrupt_records.count(),
        }


def _digest(data: bytes) -> str:
    return f"sha1:{b32encode(hashlib.sha1(data).digest()).decode()}"


def _verify_digest(declared: str | None, *candidates: bytes) -> bool | None:
    """Return whether a Base32 or hex digest matches any candidate, or None if unverifiable."""
    algorithm, _, expected = (declared or "").lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    digests = (hashlib.new(algorithm, data).digest() for data in candidates)
    return any(
        expected == digest.hex()
        or expected.rstrip("=") == b32encode(digest).decode().lower().rstrip("=")
        for digest in digests
    )


def _fields_to_dict(fields: list[tuple[str, str]]) -> dict[str, str | list[str]]:
    """Map field names to values, collecting the values of a repeated field into a list."""
    grouped: dict[str, list[str]] = {}
    for name, value in fields:
        grouped.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in grouped.items()
    }


def _extract_text_and_metadata(
    response: Response, max_inflated_bytes: int
) -> tuple[str, dict]:
    """Return the plain text of a response and any metadata extracted from its HTML."""
    media_type = response.field("content-type").partition(";")[0].strip()
    if media_type == "text/plain":
        return response.text(max_inflated_bytes), {}
    if media_type not in _HTML_TYPES:
        raise ContentDecodingError(f"no text in {media_type}")
    page = parse_html(response.text(max_inflated_bytes))
    links = [{"path": "A@/href", "url": url} for url in page.links]
    html_metadata = {"HTML-Metadata": {"Head": {"Title": page.title}, "Links": links}}
    return "\n".join([line.text for line in page.lines]), html_metadata


def _derive_from_response(
    header: str, block: bytes, max_inflated_bytes: int
) -> Iterator[tuple]:
    fields = parse_fields(header)
    field_map = {name.lower(): value for name, value in reversed(fields)}
    if field_map.get("warc-type", "").lower() != "response":
        return
    response = Response.parse(block)
    block_digest = _digest(block)
    # Crawlers disagree on whether the payload digest covers the chunk framing.
    payloads = (response.entity(), response.payload) if response else (block,)
    checks = {
        _verify_digest(field_map.get("warc-block-digest"), block),
        _verify_digest(field_map.get("warc-payload-digest"), *payloads),
    } - {None}

    def make_record_id(kind: str) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {block_digest} {header}').urn}>"
        )

    source_id = field_map.get("warc-record-id") or make_record_id("response")
    uri = field_map.get("warc-target-uri")
    payload_digest = _digest(payloads[0])
    payload_metadata = {
        "Actual-Content-Length": len(block),
        "Block-Digest": block_digest,
    }
    text, error_message = None, None if response else "not an HTTP response"
    if response:
        status_line = dict(
            Version=response.version, Status=response.status, Reason=response.reason
        )
        payload_metadata["HTTP-Response-Metadata"] = http_metadata = {
            "Response-Message": status_line,
            "Headers": _fields_to_dict(response.fields),
            "Entity-Length": len(payloads[0]),
            "Entity-Digest": payload_digest,
        }
        try:
            text, html_metadata = _extract_text_and_metadata(
                response, max_inflated_bytes
            )
            http_metadata.update(html_metadata)
        except ContentDecodingError as error:
            error_message = str(error)

    def build_record(kind: str, record_id: str, media_type: str, content: str) -> tuple:
        data = content.encode(errors="replace")
        record_fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_id,
            "WARC-Refers-To": source_id,
            "WARC-Target-URI": uri,
            "WARC-Date": field_map.get("warc-date") or _UNKNOWN_DATE,
            "WARC-Truncated": (
                field_map.get("warc-truncated") if kind == "conversion" else None
            ),
            "WARC-Block-Digest": _digest(data),
            "Content-Type": media_type,
            "Content-Length": len(data),
        }
        lines = [
            f"{name}: {value}"
            for name, value in record_fields.items()
            if value is not None
        ]
        summary = (
            source_id,
            uri,
            payload_digest,
            all(checks) if checks else None,
            error_message,
        )
        return kind, record_id, *summary, "\r\n".join(["WARC/1.1", *lines]), data

    envelope = {
        "Format": header.partition("\n")[0].strip(),
        "WARC-Header-Metadata": _fields_to_dict(fields),
        "Payload-Metadata": payload_metadata,
    }
    conversion_id = None if text is None else make_record_id("conversion")
    metadata = json.dumps({"Envelope": envelope, "Conversion-Record-ID": conversion_id})
    yield build_record(
        "metadata", make_record_id("metadata"), "application/json", metadata
    )
    if text is not None:
        yield build_record(
            "conversion", conversion_id, "text/plain; charset=utf-8", text
        )
