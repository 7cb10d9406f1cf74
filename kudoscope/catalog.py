"""Specifications and schemas for every table that the library reads or writes."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and storage layout of a table.

    Attributes:
        keys: Primary key columns, for tables that support upserts.
        keeps_least: Whether upserts keep the minimum of the existing and incoming values instead
            of overwriting.
        partition_by: Partition columns.
        sort_by: Sort columns used during consolidation. Defaults to the keys.
        published: Whether the table is stored as a plain Parquet directory for external tools.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    keeps_least: bool = False
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    published: bool = False


# Schemas for the fields parsed from each array element of a response body.
NOTE_ELEMENT = "STRUCT<id: STRING, text: STRING, createdAt: STRING>"
REACTION_ELEMENT = "STRUCT<user: STRUCT<id: STRING, username: STRING, host: STRING>>"

RESPONSE_SCHEMA = "request_key STRING, status INT, body STRING, fetched_at TIMESTAMP"
_REACTION_SCHEMA = "noteid STRING, userid STRING, username STRING, host STRING"
_REQUEST_SCHEMA = (
    "action STRING, instance STRING, endpoint STRING, userid STRING, list_id STRING"
)

# Input tables, written by the poller or the sender, or maintained manually.
NOTE_RESPONSES = TableSpec("note_responses", RESPONSE_SCHEMA)
REACTION_RESPONSES = TableSpec("reaction_responses", RESPONSE_SCHEMA)
ACTION_RESULTS = TableSpec(
    "action_results", f"{_REQUEST_SCHEMA}, status INT, as_of DATE"
)
POLLED_ACCOUNTS = TableSpec(
    "polled_accounts", "accountid STRING, target_list_id STRING"
)
EXCLUDED_USERS = TableSpec("excluded_users", "userid STRING")
INSTANCE_CONFIG = TableSpec(
    "instance_config",
    "instance STRING, host STRING, is_home BOOLEAN, my_userid STRING, target_list_id STRING",
)

# Append-only tables.
NOTES = TableSpec(
    "notelist",
    "text STRING, noteid STRING, timestamp TIMESTAMP, accountid STRING",
    sort_by=("noteid",),
)
REACTIONS = TableSpec("reactionlist", _REACTION_SCHEMA, sort_by=("noteid", "userid"))

SOURCE_TABLES = (
    NOTE_RESPONSES,
    REACTION_RESPONSES,
    ACTION_RESULTS,
    POLLED_ACCOUNTS,
    EXCLUDED_USERS,
    INSTANCE_CONFIG,
    NOTES,
    REACTIONS,
)

# Written by the batch jobs.
OUTBOX = TableSpec(
    "outbox",
    f"{_REQUEST_SCHEMA}, num BIGINT, as_of DATE",
    partition_by=("as_of", "action"),
    published=True,
)
ACCOUNT_OUTBOX = replace(
    OUTBOX, name="account_outbox", schema=f"accountid STRING, {OUTBOX.schema}"
)
LOADED_ARRIVALS = TableSpec("loaded_arrivals", "job STRING, arrival STRING, as_of DATE")
RUN_STARTS = TableSpec("run_starts", "as_of DATE, notes_part INT, reactions_part INT")
RUN_LOG = TableSpec(
    "run_log",
    "as_of DATE, note_polls BIGINT, reaction_polls BIGINT, failed_polls BIGINT, "
    "notes_added BIGINT, reactions_added BIGINT, follow_requests BIGINT, list_requests BIGINT",
    keys=("as_of",),
)
REJECTED_RESPONSES = TableSpec(
    "rejected_responses", f"source STRING, {RESPONSE_SCHEMA}, reason STRING"
)
REACTION_HISTOGRAM = TableSpec(
    "reaction_histogram", "username STRING, num BIGINT", published=True
)
COMPACTED_REACTIONS = TableSpec(
    "compacted_reactions",
    f"{_REACTION_SCHEMA}, copies BIGINT, note_date DATE",
    partition_by=("note_date",),
)
COMPACTION_STATE = TableSpec(
    "compaction_state",
    "compacted_part INT, notes_part INT, reactions_part INT, zone STRING",
)
ERASURE = TableSpec("erasure", "ids BIGINT, checksum BIGINT")
KEYLESS_REACTIONS = TableSpec("keyless_reactions", _REACTION_SCHEMA)
DAILY_REACH = TableSpec(
    "daily_reach", "day DATE, reactions BIGINT, sketch BINARY", keys=("day",)
)
CURRENT_NOTES = TableSpec(
    "current_notes",
    "noteid STRING, text STRING, seen_at TIMESTAMP, outcome STRING, start_digest BINARY",
    keys=("noteid",),
)
USER_DIRECTORY = TableSpec(
    "user_directory",
    "userid STRING, username STRING, host STRING, seen_at TIMESTAMP, outcome STRING, "
    "start_digest BINARY",
    keys=("userid",),
)

# Maintained by the streaming jobs.
NEWEST_POLLS = TableSpec(
    "newest_polls", "source STRING, fetched_at TIMESTAMP", keys=("source",)
)
NAME_COUNTS = TableSpec(
    "name_counts",
    "userid STRING, username STRING, num BIGINT, last_part INT",
    keys=("userid", "username"),
)
FOUND_REACTIONS = TableSpec(
    "found_reactions",
    "noteid STRING, userid STRING, found_at TIMESTAMP, held_at TIMESTAMP",
    keys=("noteid", "userid"),
    keeps_least=True,
)
FOUND_NOTES = TableSpec(
    "found_notes",
    "noteid STRING, timestamp TIMESTAMP, found_at TIMESTAMP",
    keys=("noteid", "timestamp"),
    keeps_least=True,
)
REACTOR_TOTALS = TableSpec(
    "reactor_totals",
    "userid STRING, num BIGINT, first_found_at TIMESTAMP, last_found_at TIMESTAMP, last_part INT",
    keys=("userid",),
)
ALERT_PROGRESS = TableSpec("alert_progress", "notes_part INT, reactions_part INT")
FOLLOW_ALERTS = TableSpec(
    "follow_alerts", "userid STRING, num BIGINT, earned_at TIMESTAMP", keys=("userid",)
)
POLL_LOG = TableSpec(
    "poll_log",
    "source STRING, request_key STRING, fetched_at TIMESTAMP, period TIMESTAMP, kind STRING, "
    "status INT, elements INT",
    # `period` and `kind` are derived from the response. Making them keys allows predicate pushdown.
    keys=("period", "kind", "source", "request_key", "fetched_at"),
)
POLL_HEALTH = TableSpec(
    "poll_health",
    "source STRING, hour_start TIMESTAMP, responses BIGINT, rejected BIGINT, "
    "empty_pages BIGINT, rate_limited BIGINT, elements BIGINT",
    keys=("source", "hour_start"),
)
POLL_MINUTES = TableSpec(
    "poll_minutes",
    "minute TIMESTAMP, responses BIGINT, failures BIGINT",
    keys=("minute",),
)
POLL_OUTAGES = TableSpec(
    "poll_outages",
    "started_at TIMESTAMP, minutes INT, responses BIGINT, failures BIGINT, notes BIGINT",
)
ACTION_LEDGER = TableSpec(
    "action_ledger",
    "action STRING, instance STRING, userid STRING, list_id STRING, "
    "attempts BIGINT, successes BIGINT, first_success DATE, last_as_of DATE",
    keys=("action", "instance", "userid", "list_id"),
)
