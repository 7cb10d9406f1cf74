"""Parse and flatten raw API responses.

A *page* is a response with its body parsed into `items`, which is null unless the body is a JSON
array of objects. Parsing ignores the HTTP status, because servers also send error bodies with
status 200. An *observation* is one element of a page.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope import catalog
from kudoscope.functions.bodies import page_kind, parse_objects, rejection_reason
from kudoscope.functions.times import parse_instant

NOTES = "notes"
REACTIONS = "reactions"

# Deduplication key: rows that match on these columns are duplicates of the same response.
RESPONSE_KEY = ("request_key", "fetched_at")

_MINIMAL_OBJECT_SCHEMA = "STRUCT<id: STRING>"


def decode(
    responses: DataFrame, element_schema: str = _MINIMAL_OBJECT_SCHEMA
) -> DataFrame:
    """Parse each response body into an `items` array using `element_schema`."""
    # With a plain column, predicate pushdown would make each filter parse the body again.
    # Filters on a generator's output cannot be pushed below it.
    return responses.withColumn(
        "items", F.explode(F.array(parse_objects(F.col("body"), element_schema)))
    )


def parse_note_pages(responses: DataFrame) -> DataFrame:
    """Parse the responses to requests for an account's notes."""
    return decode(responses, catalog.NOTE_ELEMENT)


def parse_reaction_pages(responses: DataFrame) -> DataFrame:
    """Parse the responses to requests for a note's reactions."""
    return decode(responses, catalog.REACTION_ELEMENT)


def union_responses(
    note_responses: DataFrame, reaction_responses: DataFrame
) -> DataFrame:
    """Union note and reaction responses (batch or streaming), tagging each row with `source`."""
    return note_responses.withColumn("source", F.lit(NOTES)).unionByName(
        reaction_responses.withColumn("source", F.lit(REACTIONS))
    )


def with_rejection_reason(pages: DataFrame) -> DataFrame:
    """Add a rejection `reason` column, which is null for pages that can be loaded."""
    has_null_key = F.col("request_key").isNull() | F.col("fetched_at").isNull()
    reason = F.when(has_null_key, "unreadable landed record").when(
        F.col("items").isNull(), rejection_reason(F.col("body"))
    )
    return pages.withColumn("reason", reason)


def with_note_rejection_reason(pages: DataFrame) -> DataFrame:
    """Apply `with_rejection_reason` and also validate note timestamps.

    The whole page is rejected if any note with non-null text has an unparsable `createdAt`.
    """
    has_invalid_timestamp = F.exists(
        "items",
        lambda note: note["text"].isNotNull()
        & note["createdAt"].isNotNull()
        & parse_instant(note["createdAt"]).isNull(),
    )
    reason = F.coalesce("reason", F.when(has_invalid_timestamp, "unparsable createdAt"))
    return with_rejection_reason(pages).withColumn("reason", reason)


def flatten_notes(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per note with its `position`. Invalid timestamps become null."""
    return pages.select(
        *RESPONSE_KEY, F.posexplode("items").alias("index", "note")
    ).select(
        F.col("request_key").alias("accountid"),
        "fetched_at",
        (F.col("index") + 1).alias("position"),
        F.col("note.id").alias("noteid"),
        "note.text",
        parse_instant(F.col("note.createdAt")).alias("timestamp"),
    )


def drop_null_text(notes: DataFrame) -> DataFrame:
    """Drop notes with null text, such as image-only notes. Empty strings are kept."""
    return notes.filter(F.col("text").isNotNull())


def flatten_reactions(pages: DataFrame, home_host: str) -> DataFrame:
    """Explode pages into one row per reaction observation.

    The API returns no host for users on the home server, so a null host defaults to `home_host`.
    """
    return pages.select(
        *RESPONSE_KEY, F.posexplode("items.user").alias("index", "user")
    ).select(
        F.col("request_key").alias("noteid"),
        "fetched_at",
        (F.col("index") + 1).alias("position"),
        F.col("user.id").alias("userid"),
        "user.username",
        F.coalesce("user.host", F.lit(home_host)).alias("host"),
    )


def build_note_feed(responses: DataFrame, account_ids: list[str]) -> DataFrame:
    """Return every polled version of the given accounts' notes, deduplicating responses."""
    account_responses = responses.filter(F.col("request_key").isin(account_ids))
    return drop_null_text(flatten_notes(parse_note_pages(account_responses))).distinct()


def build_reaction_feed(responses: DataFrame, home_host: str) -> DataFrame:
    """Return every polled reaction observation, deduplicating responses."""
    return flatten_reactions(parse_reaction_pages(responses), home_host).distinct()


def classify(pages: DataFrame) -> DataFrame:
    """Return one row per `source` and response, with its copy count, kind and element count."""
    element_count = F.array_size("items").alias("elements")
    group_keys = ["source", *RESPONSE_KEY, "status"]
    return (
        pages.groupBy(*group_keys, element_count)
        .agg(F.count("*").alias("copies"))
        .select(
            *group_keys,
            "copies",
            page_kind(F.col("elements")).alias("kind"),
            "elements"
        )
    )
