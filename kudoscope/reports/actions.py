"""What became of the requests that were sent, and what to send next."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kudoscope.operators.joins import prefilter, split_join
from kudoscope.plans.facts import dated_reactions, count_daily_user_reactions
from kudoscope.plans.requests import explode_by_instance
from kudoscope.settings import Settings
from kudoscope.sources.instances import Instance
from kudoscope.sources.outbox import FOLLOW, LIST_ADD

REQUEST_KEY = ["action", "instance", "userid", "list_id"]

# Spark SQL for `Warehouse.sql`: where a run's requests stand, and what lies in the quarantine.
RUN_STATUS_SQL = """
    SELECT 'outbox' AS area, o.action AS subject,
           CASE WHEN l.successes > 0 THEN 'done' WHEN l.attempts > 0 THEN 'tried' ELSE 'new' END
               AS state,
           count(*) AS num
    FROM outbox AS o
    LEFT JOIN action_ledger AS l
        ON l.action = o.action AND l.instance = o.instance AND l.userid = o.userid
        AND l.list_id <=> o.list_id
    WHERE o.as_of = :as_of
    GROUP BY ALL
    UNION ALL
    SELECT 'quarantine', source, coalesce(CAST(status AS STRING), 'none'), count(*)
    FROM rejected_responses
    GROUP BY ALL
"""


def is_successful() -> Column:
    """A follow succeeded only with status 200; any other request with any 2xx status."""
    status = F.col("status")
    return F.when(F.col("action") == FOLLOW, status == 200).otherwise(
        status.between(200, 299)
    )


def action_ledger(results: DataFrame) -> DataFrame:
    """One row per request, with its attempts and successes. `results` may be a stream."""
    return results.groupBy(REQUEST_KEY).agg(
        F.count("*").alias("attempts"),
        F.count_if(is_successful()).alias("successes"),
        F.min(F.when(is_successful(), F.col("as_of"))).alias("first_success"),
        F.max("as_of").alias("last_as_of"),
    )


def _filter_follow_results(results: DataFrame) -> DataFrame:
    return results.filter(F.col("action") == FOLLOW)


def _get_first_follow_dates(results: DataFrame) -> DataFrame:
    successes = _filter_follow_results(results).filter(is_successful())
    return successes.groupBy("userid").agg(F.min("as_of").alias("followed_on"))


def follow_success_tally(results: DataFrame) -> DataFrame:
    """Per run, the follow requests sent and those that succeeded, over all instances."""
    runs = _filter_follow_results(results).groupBy("as_of")
    return runs.agg(
        F.count("*").alias("requests"), F.count_if(is_successful()).alias("followed")
    )


def pending_follows(
    candidates: DataFrame, instances: Sequence[Instance], results: DataFrame
) -> DataFrame:
    """The follow requests for `(userid, num)` candidates that have never succeeded before."""
    history = (
        _filter_follow_results(results)
        .groupBy("instance", "userid")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_successful()).alias("successes"),
            F.max("as_of").alias("last_as_of"),
        )
    )
    return (
        explode_by_instance(candidates, instances)
        .join(history, ["instance", "userid"], "left")
        .fillna({"attempts": 0, "successes": 0})
        .filter(F.col("successes") == 0)
        .select("instance", "userid", "num", "attempts", "last_as_of")
    )


def action_retry_queue(results: DataFrame) -> DataFrame:
    """The requests never accepted whose latest runs all failed for passing reasons.

    No answer, a rate limit and a server error are passing reasons. Any other answer settles its
    run, and `failed_runs` counts only the runs after that.
    """
    status = F.col("status")
    passing = status.isNull() | (status == 429) | (status >= 500)
    runs = results.groupBy(*REQUEST_KEY, "as_of").agg(
        F.bool_or(~passing).alias("settled"),
        F.count_if(status.between(200, 299)).alias("accepted"),
    )
    request = Window.partitionBy(REQUEST_KEY)
    settled_since = F.bool_or("settled").over(request.orderBy(F.desc("as_of")))
    return (
        runs.withColumn("open", ~settled_since & (F.sum("accepted").over(request) == 0))
        .filter(F.col("open"))
        .groupBy(REQUEST_KEY)
        .agg(
            F.max("as_of").alias("last_as_of"),
            F.count("*").alias("failed_runs"),
            F.min("as_of").alias("failing_since"),
        )
    )


def follow_effect(
    results: DataFrame,
    notes: DataFrame,
    reactions: DataFrame,
    zone: str,
    span_days: int = 14,
) -> DataFrame:
    """By the day of their first follow, users' reactions in the spans before and from that day.

    `lapsed` counts the users who reacted before and not after.
    """
    followed = _get_first_follow_dates(results)
    days = count_daily_user_reactions(
        notes, prefilter(reactions, followed, "userid"), zone
    )
    offset = F.datediff("day", "followed_on")

    def reactions_within(first: int, last: int) -> Column:
        return F.sum(
            F.when(offset.between(first, last), F.col("reactions")).otherwise(0)
        )

    per_user = (
        followed.join(days, "userid", "left")
        .groupBy("userid", "followed_on")
        .agg(
            reactions_within(-span_days, -1).alias("before"),
            reactions_within(0, span_days - 1).alias("after"),
        )
    )
    return per_user.groupBy("followed_on").agg(
        F.count("*").alias("users"),
        F.sum("before").alias("reactions_before"),
        F.sum("after").alias("reactions_after"),
        F.count_if((F.col("before") > 0) & (F.col("after") == 0)).alias("lapsed"),
    )


def unfollow_candidates(
    results: DataFrame,
    notes: DataFrame,
    reactions: DataFrame,
    settings: Settings,
    quiet_days: int = 28,
) -> DataFrame:
    """The follows that are at least `quiet_days` old and have drawn no reaction for as long.

    A follow is as old as its latest success, since a user who was followed again has earned it
    again. The follow rule only ever adds, so without this the timeline fills with past visitors.
    """
    successes = _filter_follow_results(results).filter(is_successful())
    followed = successes.groupBy("instance", "userid").agg(
        F.max("as_of").alias("followed_on")
    )
    dated = dated_reactions(
        notes, prefilter(reactions, followed, "userid"), settings.zone
    )
    activity = dated.groupBy("userid").agg(F.max("day").alias("last_reacted_on"))
    quiet = F.datediff(
        F.lit(settings.as_of), F.greatest("followed_on", "last_reacted_on")
    )
    return (
        followed.join(activity, "userid", "left")
        .filter(quiet >= quiet_days)
        .select(
            "instance",
            "userid",
            "followed_on",
            "last_reacted_on",
            quiet.alias("quiet_days"),
        )
    )


def list_departures(
    results: DataFrame,
    accounts: DataFrame,
    account_members: DataFrame,
    instances: Sequence[Instance],
    home_members: DataFrame,
) -> DataFrame:
    """The users once added to a managed list whom no rule would add to it now.

    A polled account's list is filled with its `account_members`. The home list is also filled with
    the `home_members`, who qualify over the whole store, so either rule keeps a user on it.
    """
    home_ids = sorted({each.list_id for each in instances if each.is_home} - {None})
    home_lists = F.lit(home_ids).cast("array<string>")
    managed = (
        accounts.select(F.col("target_list_id").alias("list_id"))
        .union(accounts.sparkSession.tvf.explode(home_lists))
        .distinct()
    )
    members = account_members.select("list_id", "userid").union(
        home_members.select(F.explode(home_lists), "userid")
    )
    added = (
        results.filter((F.col("action") == LIST_ADD) & is_successful())
        .groupBy("instance", "list_id", "userid")
        .agg(F.min("as_of").alias("added_on"))
    )
    return (
        split_join(added, managed, "list_id", "left_semi")
        .join(members, ["list_id", "userid"], "left_anti")
        .select("instance", "list_id", "userid", "added_on")
    )
