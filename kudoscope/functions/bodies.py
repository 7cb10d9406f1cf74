"""Strict JSON parsing of response bodies."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}
# Bodies come from untrusted remote servers, so these envelope field names must be unguessable.
_SENTINEL = f"seal-{secrets.token_hex(16)}"
_VALUES_FIELD = f"values-{secrets.token_hex(16)}"


def parse_objects(body: Column, element_schema: str) -> Column:
    """Parse a JSON array of objects using `element_schema`. Return null for any other input.

    `from_json` alone is too lenient: it treats a single object, such as an error message, as a
    one-element array, and it ignores content after the closing bracket. Wrapping the body in a
    JSON envelope detects both cases in a single pass. A sentinel follows the body in the enclosing
    array, so a body that closes that array early is also detected.
    """
    prefix = f'{{"{_VALUES_FIELD}":['
    suffix = f',[{{"{_SENTINEL}":true}}]],"closed":true}}'
    wrapped_body = F.concat(F.lit(prefix), body, F.lit(suffix))
    schema_with_sentinel = (
        f"{element_schema.removesuffix('>')}, `{_SENTINEL}`: BOOLEAN>"
    )
    schema = f"`{_VALUES_FIELD}` ARRAY<ARRAY<{schema_with_sentinel}>>, closed BOOLEAN, doubtful STRING"
    # The parser skips fields it cannot read. That is acceptable for a type mismatch but not for
    # malformed JSON, so these rare bodies get a second, syntax-only pass.
    is_well_formed = F.from_json(wrapped_body, "closed BOOLEAN", _STRICT_JSON_OPTIONS)[
        "closed"
    ]

    def extract_items(envelope: Column) -> Column:
        items = F.get(envelope[_VALUES_FIELD], 0)
        has_sentinel = F.get(F.get(envelope[_VALUES_FIELD], 1), 0)[_SENTINEL]
        is_complete = (
            envelope["closed"]
            & has_sentinel
            & (F.array_size(envelope[_VALUES_FIELD]) == 2)
        )
        has_only_objects = F.forall(items, lambda item: item.isNotNull())
        return F.when(
            is_complete
            & has_only_objects
            & (envelope["doubtful"].isNull() | is_well_formed),
            items,
        )

    # Bind the envelope to a lambda argument so it is parsed once, not per use in `extract_items`.
    items = F.get(
        F.transform(
            F.array(F.from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS)),
            extract_items,
        ),
        0,
    )
    return F.transform(items, lambda item: item.dropFields(f"`{_SENTINEL}`"))


def page_kind(element_count: Column) -> Column:
    """Classify a page as `ok`, `empty` or `rejected` by its element count (null if unparsable)."""
    return (
        F.when(element_count > 0, "ok")
        .when(element_count == 0, "empty")
        .otherwise("rejected")
    )


def rejection_reason(body: Column) -> Column:
    """Return a human-readable quarantine reason for a body rejected by `parse_objects`."""
    return (
        F.when(body.isNull() | ~body.rlike(r"\S"), "no body")
        .when(body.rlike(r"^\s*\{"), "object instead of an array")
        .when(body.rlike(r"^\s*\["), "broken array or element that is not an object")
        .otherwise("not a JSON array")
    )
