"""Select the notes to poll for reactions next."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudoscope.operators.joins import split_join
from kudoscope.operators.ranking import top_per_group
from kudoscope.plans.facts import latest_timestamp_per_key


def _newest_first() -> list[Column]:
    return [F.desc_nulls_last("timestamp"), F.desc("noteid")]


def latest_notes(notes: DataFrame, k: int) -> DataFrame:
    """Return `(noteid, timestamp, position)` for the `k` latest notes across all accounts."""
    latest_notes = (
        latest_timestamp_per_key(notes, "noteid").orderBy(_newest_first()).limit(k)
    )
    sorted_notes = F.sort_array(
        F.collect_list(F.struct("timestamp", "noteid")), asc=False
    )
    return latest_notes.select(
        F.posexplode(sorted_notes).alias("index", "note")
    ).select("note.noteid", "note.timestamp", (F.col("index") + 1).alias("position"))


def account_poll_plan(notes: DataFrame, accounts: DataFrame, k: int) -> DataFrame:
    """Return `(accountid, noteid, timestamp, position)` for the `k` latest notes per account.

    Only polled accounts (those in `accounts`) are included.
    """
    note_timestamps = latest_timestamp_per_key(notes, "accountid", "noteid")
    account_notes = split_join(
        note_timestamps, accounts.select("accountid"), "accountid", "left_semi"
    )
    return top_per_group(account_notes, ["accountid"], _newest_first(), k)
