"""Reports that reconcile poll responses with the stored tables and monitor the poller."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudoscope.functions.times import elapsed_days, parse_instant
from kudoscope.operators.joins import prefilter, split_join
from kudoscope.operators.sequences import (
    assign_range_blocks,
    with_earlier_max,
    with_previous,
)
from kudoscope.plans.facts import (
    REACTION_KEY,
    latest_timestamp_per_key,
    distinct_reactions,
    note_times,
)
from kudoscope.plans.responses import (
    RESPONSE_KEY,
    decode,
    parse_note_pages,
    parse_reaction_pages,
)
from kudoscope.scratch import materialize

_TYPED_REACTION_SCHEMA = "STRUCT<type: STRING, user: STRUCT<id: STRING>>"


def _parse_valid_polls(responses: DataFrame) -> DataFrame:
    """Return `(noteid, fetched_at, userids)` per valid reaction response, parsed only once."""
    polls = parse_reaction_pages(responses).select(*RESPONSE_KEY, "items.user.id")
    return materialize(polls.toDF("noteid", "fetched_at", "userids").dropna())


def withdrawn_reactions(
    responses: DataFrame, reactions: DataFrame, page_size: int
) -> DataFrame:
    """Find stored reactions that are missing from their note's latest valid poll.

    Notes whose latest page is full are skipped, because the page may be truncated.
    """
    polls = _parse_valid_polls(responses)
    latest_polls = (
        polls.groupBy("noteid")
        .agg(
            F.max("fetched_at").alias("checked_at"),
            F.max_by("userids", "fetched_at").alias("shown"),
        )
        .filter(F.array_size("shown") < page_size)
    )
    missing_reactions = (
        split_join(
            distinct_reactions(prefilter(reactions, polls, "noteid")),
            latest_polls,
            "noteid",
        )
        .filter(F.array_position("shown", F.col("userid")) == 0)
        .select(*REACTION_KEY, "checked_at")
    )
    observations = polls.select(
        "noteid", F.explode("userids").alias("userid"), "fetched_at"
    )
    return (
        missing_reactions.unionByName(observations, allowMissingColumns=True)
        .groupBy(REACTION_KEY)
        .agg(
            F.max("checked_at").alias("checked_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
        .dropna(subset="checked_at")
    )


def reaction_timeline(
    responses: DataFrame, notes: DataFrame, page_size: int
) -> DataFrame:
    """Derive each polled reaction's emoji and creation time bounds, which are not stored.

    A reaction was made between `made_after` and `first_seen_at`, the first poll that contains it.
    The lower bound is the later of the note's timestamp and the last preceding untruncated poll.
    Viral notes account for many polls, so polls are split into range blocks to limit skew.
    """
    pages = decode(responses, _TYPED_REACTION_SCHEMA).withColumnRenamed(
        "request_key", "noteid"
    )
    polls = materialize(pages.select("noteid", "fetched_at", "items").dropna())
    emoji = F.col("item.type")
    sort_key = F.struct(
        "fetched_at", emoji.isNull().alias("bare"), emoji.alias("emoji")
    )
    first_observations = (
        polls.select("noteid", "fetched_at", F.explode("items").alias("item"))
        .groupBy("noteid", F.col("item.user.id").alias("userid"))
        .agg(F.min(sort_key).alias("first"))
        .select(*REACTION_KEY, "first.*")
        .dropna(subset="userid")
    )
    untruncated_at = F.max(
        F.when(F.array_size("items") < page_size, F.col("fetched_at"))
    )
    poll_times = polls.groupBy("noteid", "fetched_at").agg(
        untruncated_at.alias("whole_at")
    )
    blocks = assign_range_blocks(poll_times, "noteid", "fetched_at")
    last_absent_times = with_earlier_max(
        blocks, "noteid", "fetched_at", "whole_at", "absent_at"
    )
    created_at = F.when(F.col("timestamp") < F.col("fetched_at"), F.col("timestamp"))
    lower_bounds = split_join(
        last_absent_times, note_times(notes), "noteid", "left"
    ).select(
        "noteid", "fetched_at", F.greatest("absent_at", created_at).alias("made_after")
    )
    return first_observations.join(lower_bounds, ["noteid", "fetched_at"]).select(
        *REACTION_KEY, "emoji", "made_after", F.col("fetched_at").alias("first_seen_at")
    )


def _page_coverage_start() -> Column:
    """Return the start of the time range a page covers, or null if no item has a timestamp.

    Coverage extends to the last item in the page's newest-first order, regardless of posting gaps.
    Out-of-order notes are ignored: late-published notes among newer ones, and future-dated notes
    among older ones. The last note is also ignored if it is more than twice as old as the previous
    in-order note, since it cannot be distinguished from a late-published note.
    """

    def extract_id_and_age(item: Column) -> Column:
        age = F.unix_micros("fetched_at") - F.unix_micros(
            parse_instant(item["createdAt"])
        )
        return F.struct(item["id"].alias("id"), age.alias("age"))

    def filter_older_half(ages: Column) -> Column:
        median = F.get(F.sort_array(ages), F.floor((F.size(ages) - 1) / 2).cast("int"))
        return _evaluate_once(
            median, lambda median: F.filter(ages, lambda age: age >= median)
        )

    def get_last_valid_age(ages: Column) -> Column:
        last = F.try_element_at(ages, F.lit(-1))
        previous = F.try_element_at(F.filter(ages, lambda age: age <= last), F.lit(-2))
        return F.when(last > 2 * previous, previous).otherwise(last)

    ages = F.array_compact(
        F.array_distinct(F.transform("items", extract_id_and_age))["age"]
    )
    coverage_age = _evaluate_once(
        _evaluate_once(ages, filter_older_half), get_last_valid_age
    )
    return F.timestamp_micros(F.unix_micros("fetched_at") - coverage_age)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def deleted_notes(responses: DataFrame, notes: DataFrame, page_size: int) -> DataFrame:
    """Find stored notes that are expected in their account's latest valid poll but are missing.

    Pages list notes newest first. A partial page should contain every note older than the poll;
    a full page should contain every note dated between its coverage start and the poll.
    """
    page = F.struct(
        F.col("fetched_at").alias("checked_at"),
        F.col("items.id").alias("shown"),
        _page_coverage_start().alias("reach"),
    )
    is_covered = (F.array_size("shown") < page_size) | (
        F.col("reach") < F.col("timestamp")
    )
    latest_polls = (
        parse_note_pages(responses)
        .dropna(subset="items")
        .groupBy(F.col("request_key").alias("accountid"))
        .agg(F.max(page).alias("page"))
        .select("accountid", "page.*")
    )
    return (
        split_join(
            latest_timestamp_per_key(notes, "accountid", "noteid"),
            latest_polls,
            "accountid",
        )
        .filter(is_covered & (F.col("timestamp") < F.col("checked_at")))
        .filter(F.array_position("shown", F.col("noteid")) == 0)
        .select("accountid", "noteid", "timestamp", "checked_at")
    )


def poll_coverage(
    responses: DataFrame, accounts: DataFrame, page_size: int
) -> DataFrame:
    """Count the polls that may have missed notes, per polled account.

    Reports both `failed` polls and `gaps`. A gap is a full page with no overlap with the previous
    valid poll, so notes posted in between may never have been fetched.
    """
    polls = (
        parse_note_pages(responses)
        .select(*RESPONSE_KEY, F.col("items.id").alias("ids"))
        .distinct()
    )
    polls = assign_range_blocks(polls, *RESPONSE_KEY)
    is_valid = F.col("ids").isNotNull()
    lagged = with_previous(polls.filter(is_valid), *RESPONSE_KEY, "ids", "previous_ids")
    is_full_page = F.array_size("ids") >= page_size
    is_disjoint = (
        F.array_size(F.array_intersect(F.array_compact("ids"), "previous_ids")) == 0
    )
    poll_stats = (
        lagged.unionByName(polls.filter(~is_valid), allowMissingColumns=True)
        .groupBy(F.col("request_key").alias("accountid"))
        .agg(
            F.count("*").alias("polls"),
            F.count_if(~is_valid).alias("failed"),
            F.max(F.when(is_valid, F.col("fetched_at"))).alias("last_usable_at"),
            F.count_if(is_full_page).alias("full_pages"),
            F.count_if(is_full_page & is_disjoint).alias("gaps"),
        )
    )
    return accounts.select("accountid").join(poll_stats, "accountid", "left").fillna(0)


def repoll_yield(responses: DataFrame, notes: DataFrame) -> DataFrame:
    """Count the new reactions found by repeat polls, grouped by note age in days.

    Each reaction is attributed to the earliest poll that contains it, which avoids comparing polls.
    """
    polls = _parse_valid_polls(responses)
    first_observations = (
        polls.select("noteid", "fetched_at", F.explode("userids").alias("userid"))
        .groupBy(REACTION_KEY)
        .agg(F.min("fetched_at").alias("fetched_at"))
    )
    per_poll = (
        first_observations.unionByName(polls.drop("userids"), allowMissingColumns=True)
        .groupBy("noteid", "fetched_at")
        .agg(F.count("userid").alias("finds"))
    )
    first_polls = polls.groupBy("noteid").agg(F.min("fetched_at").alias("first_poll"))
    return (
        split_join(per_poll, first_polls.join(note_times(notes), "noteid"), "noteid")
        .filter(F.col("fetched_at") > F.col("first_poll"))
        .groupBy(elapsed_days("timestamp", "fetched_at").alias("age_days"))
        .agg(
            F.count("*").alias("repolls"),
            F.count_if(F.col("finds") > 0).alias("fruitful"),
            F.sum("finds").alias("new_reactions"),
        )
    )


def repoll_queue(responses: DataFrame, page_size: int) -> DataFrame:
    """Return notes whose latest reaction poll failed or may be truncated.

    `cause` is `failed` if the poll should be retried, and `full_page` if there may be more pages.
    """
    item_count = F.array_size("items")
    latest_polls = (
        parse_reaction_pages(responses)
        .groupBy(F.col("request_key").alias("noteid"))
        .agg(
            F.max_by(item_count, "fetched_at").alias("size"),
            F.max("fetched_at").alias("last_polled_at"),
            F.max(F.when(item_count.isNotNull(), F.col("fetched_at"))).alias(
                "last_usable_at"
            ),
        )
    )
    cause = F.when(F.col("size").isNull(), "failed").when(
        F.col("size") >= page_size, "full_page"
    )
    queue = latest_polls.select(
        "noteid", cause.alias("cause"), "last_polled_at", "last_usable_at"
    )
    return queue.dropna(subset=["noteid", "cause"])
