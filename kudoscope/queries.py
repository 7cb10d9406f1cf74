"""Entry points for all read-only queries on the tables in a warehouse folder.

Each function loads its tables and delegates to a DataFrame transformation. Call the transformation
directly to use tables stored elsewhere or to override its other parameters.
"""

from pyspark.sql import DataFrame, SparkSession

from kudoscope import catalog
from kudoscope.jobs.maintenance import reactions_since
from kudoscope.models import (
    automation,
    note_appeal,
    recommendations,
    returning,
    segments,
)
from kudoscope.network import circles, lookalikes
from kudoscope.operators.ranking import sort_by_count_desc
from kudoscope.plans import follows, leaderboard, lists, polling, responses
from kudoscope.reports import (
    actions,
    activity,
    audience,
    audit,
    content,
    estimates,
    names,
    polls,
    tuning,
)
from kudoscope.scratch import materialize
from kudoscope.settings import DEFAULTS, Settings
from kudoscope.sources.instances import get_home_account_ids
from kudoscope.sources.warehouse import Warehouse


def follow_candidates(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the users to follow back, sorted by recent reaction count descending."""
    store = Warehouse(spark, folder)
    recent = reactions_since(store, settings.cutoff)
    return sort_by_count_desc(
        follows.follow_candidates(store.notes(), recent, settings)
    )


def recent_user_counts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's recent reaction count, before the threshold is applied."""
    store = Warehouse(spark, folder)
    recent = reactions_since(store, settings.cutoff)
    return sort_by_count_desc(
        follows.recent_user_counts(store.notes(), recent, settings.cutoff)
    )


def recent_reactions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return reactions to recent notes with each note's timestamp and text, oldest note first."""
    store = Warehouse(spark, folder)
    return follows.recent_reactions(store.notes(), store.reactions(), settings.cutoff)


def list_candidates(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return candidates for the regulars list, sorted by reaction count descending."""
    store = Warehouse(spark, folder)
    counts = materialize(lists.count_by_name(store.reactions()))
    return sort_by_count_desc(
        lists.list_candidates(counts, store.excluded(), settings.min_share)
    )


def reaction_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of all reactions per user and username, before the minimum is applied."""
    store = Warehouse(spark, folder)
    counts = materialize(lists.count_by_name(store.reactions()))
    return sort_by_count_desc(lists.reaction_shares(counts, store.excluded()))


def reaction_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's all-time count under every username they have used, highest first."""
    store = Warehouse(spark, folder)
    counts = leaderboard.reaction_leaderboard(store.reactions(), store.excluded())
    return sort_by_count_desc(counts.select("username", "userid", "num")).drop("userid")


def latest_notes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest stored notes, to be polled for reactions next."""
    store = Warehouse(spark, folder)
    return polling.latest_notes(store.notes(), settings.newest_notes)


def reaction_feed(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one flattened row per reaction observed in each poll."""
    store = Warehouse(spark, folder)
    return responses.build_reaction_feed(
        store.responses(catalog.REACTION_RESPONSES), settings.home_host
    )


def notes_local_time(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stored notes with their local time in the configured time zone."""
    store = Warehouse(spark, folder)
    return content.notes_local_time(store.notes(), settings.zone)


def local_reactions_per_account(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the reactions each account received from home server users, using Spark SQL."""
    store = Warehouse(spark, folder)
    return store.sql(
        audience.REACTIONS_PER_ACCOUNT_FROM_HOST_SQL, {"host": settings.home_host}
    )


def account_poll_plan(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each polled account's latest notes, to be polled for reactions next."""
    store = Warehouse(spark, folder)
    return polling.account_poll_plan(
        store.notes(), store.accounts(), settings.newest_notes
    )


def account_follow_candidates(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the users each polled account should follow back."""
    store = Warehouse(spark, folder)
    recent = reactions_since(store, settings.cutoff)
    return follows.account_follow_candidates(
        store.notes(), recent, store.accounts(), settings
    )


def account_list_members(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the users who qualify for each polled account's list."""
    store = Warehouse(spark, folder)
    return lists.account_list_members(
        store.notes(),
        store.reactions(),
        store.accounts(),
        store.excluded(),
        settings.min_share,
    )


def account_top_reactors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's top ten users by number of notes reacted to."""
    store = Warehouse(spark, folder)
    return audience.account_top_reactors(
        store.notes(), store.reactions(), store.excluded()
    )


def follow_backtest(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the users each Saturday run in the stored history would have followed."""
    store = Warehouse(spark, folder)
    return tuning.follow_backtest(store.notes(), store.reactions(), settings)


def follow_threshold_sweep(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the users selected by each combination of lookback and threshold."""
    store = Warehouse(spark, folder)
    return tuning.follow_threshold_sweep(store.notes(), store.reactions(), settings)


def follow_success_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and successful follow requests per run."""
    store = Warehouse(spark, folder)
    return actions.follow_success_tally(store.results())


def pending_follows(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return this run's follow requests that have not previously succeeded."""
    store = Warehouse(spark, folder)
    recent = reactions_since(store, settings.cutoff)
    candidates = follows.follow_candidates(store.notes(), recent, settings)
    return actions.pending_follows(candidates, store.instances(), store.results())


def action_retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests that are eligible for retry."""
    store = Warehouse(spark, folder)
    return actions.action_retry_queue(store.results())


def follow_effect(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare users' reactions in the two weeks before and after they were first followed."""
    store = Warehouse(spark, folder)
    return actions.follow_effect(
        store.results(), store.notes(), store.reactions(), settings.zone
    )


def unfollow_candidates(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return followed users who have not reacted for four weeks."""
    store = Warehouse(spark, folder)
    return actions.unfollow_candidates(
        store.results(), store.notes(), store.reactions(), settings
    )


def list_departures(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return members of the home list or an account's list who no longer qualify for it."""
    store = Warehouse(spark, folder)
    return actions.list_departures(
        store.results(),
        store.accounts(),
        account_list_members(spark, folder, settings),
        store.instances(),
        list_candidates(spark, folder, settings),
    )


def store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit notes and reactions for missing values, duplicate keys and orphaned reactions."""
    store = Warehouse(spark, folder)
    return audit.store_audit(store.notes(), store.reactions())


def user_name_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's username and host history with validity periods."""
    store = Warehouse(spark, folder)
    return names.user_name_history(
        store.responses(catalog.REACTION_RESPONSES), settings.home_host
    )


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return histogram bars that combine multiple users, or multiple usernames of one user."""
    store = Warehouse(spark, folder)
    return names.name_collisions(store.reactions(), store.excluded())


def withdrawn_reactions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return stored reactions that no longer appear in their note's latest poll."""
    store = Warehouse(spark, folder)
    reaction_responses = store.responses(catalog.REACTION_RESPONSES)
    return polls.withdrawn_reactions(
        reaction_responses, store.reactions(), settings.page_size
    )


def reaction_timeline(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each polled reaction's emoji and the time interval in which it was created."""
    store = Warehouse(spark, folder)
    reaction_responses = store.responses(catalog.REACTION_RESPONSES)
    return polls.reaction_timeline(
        reaction_responses, store.notes(), settings.page_size
    )


def deleted_notes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return stored notes that no longer appear in their account's latest page."""
    store = Warehouse(spark, folder)
    note_responses = store.responses(catalog.NOTE_RESPONSES)
    return polls.deleted_notes(note_responses, store.notes(), settings.page_size)


def poll_coverage(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each account's failed polls and coverage gaps where notes may have been missed."""
    store = Warehouse(spark, folder)
    note_responses = store.responses(catalog.NOTE_RESPONSES)
    return polls.poll_coverage(note_responses, store.accounts(), settings.page_size)


def repoll_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many new reactions repolling finds, by note age."""
    store = Warehouse(spark, folder)
    return polls.repoll_yield(
        store.responses(catalog.REACTION_RESPONSES), store.notes()
    )


def repoll_queue(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return notes whose latest reaction poll failed or returned a full page."""
    store = Warehouse(spark, folder)
    return polls.repoll_queue(
        store.responses(catalog.REACTION_RESPONSES), settings.page_size
    )


def top_notes_per_week(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top three notes by reaction count per account and week."""
    store = Warehouse(spark, folder)
    return content.top_notes_per_week(store.notes(), store.reactions(), settings.zone)


def posting_hour_profile(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate reactions by the weekday and hour each note was posted."""
    store = Warehouse(spark, folder)
    return content.posting_hour_profile(store.notes(), store.reactions(), settings.zone)


def hashtag_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Count reactions and reacting users per hashtag."""
    store = Warehouse(spark, folder)
    return content.hashtag_engagement(store.notes(), store.reactions())


def daily_engagement(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count notes, reactions and reacting users per day, with a rolling seven-day audience."""
    store = Warehouse(spark, folder)
    return activity.daily_engagement(store.notes(), store.reactions(), settings.zone)


def reactor_retention(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute retention for weekly cohorts of first-time reactors."""
    store = Warehouse(spark, folder)
    return activity.reactor_retention(store.notes(), store.reactions(), settings.zone)


def reactor_streaks(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's active days and longest streak of consecutive active days."""
    store = Warehouse(spark, folder)
    return activity.reactor_streaks(store.notes(), store.reactions(), settings.zone)


def host_breakdown(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate reactions by source host, with subtotals and a grand total."""
    store = Warehouse(spark, folder)
    return audience.host_breakdown(
        store.reactions(), store.excluded(), settings.home_host
    )


def reactor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all users by reaction count, with share and cumulative share."""
    store = Warehouse(spark, folder)
    return audience.reactor_ranking(store.reactions(), store.excluded())


def approx_heavy_reactors(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find users who meet the list's minimum share (heavy hitters), using bounded memory."""
    store = Warehouse(spark, folder)
    return estimates.heavy_reactors(
        store.reactions(), store.excluded(), settings.min_share
    )


def approx_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the reaction counts per user and per note."""
    store = Warehouse(spark, folder)
    return estimates.estimate_count_quantiles(store.reactions())


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of accounts with high audience overlap."""
    store = Warehouse(spark, folder)
    return lookalikes.audience_overlap(store.notes(), store.reactions())


def similar_reactors(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return pairs of users who reacted to nearly identical sets of notes.

    The number of shared notes must exceed the follow threshold.
    """
    store = Warehouse(spark, folder)
    return lookalikes.similar_reactors(
        store.reactions(), min_shared=settings.follow_threshold + 1
    )


def handle_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return clusters of user IDs connected by shared handles."""
    store = Warehouse(spark, folder)
    return lookalikes.handle_clusters(store.reactions())


def mutual_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of accounts that react to each other."""
    store = Warehouse(spark, folder)
    return circles.mutual_accounts(store.notes(), store.reactions())


def account_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank for every node in the reaction graph."""
    store = Warehouse(spark, folder)
    return circles.account_influence(store.notes(), store.reactions())


def core_audience(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the users in the densely connected core of the audience."""
    store = Warehouse(spark, folder)
    return circles.core_audience(
        store.reactions(), store.excluded(), settings.follow_threshold
    )


def audience_hops(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return users transitively reachable from the home account through regular reactors."""
    store = Warehouse(spark, folder)
    home_account_ids = get_home_account_ids(store.instances())
    return circles.audience_hops(
        store.notes(), store.reactions(), home_account_ids, settings.follow_threshold
    )


def reactor_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of users who react to the same accounts."""
    store = Warehouse(spark, folder)
    return circles.reactor_communities(store.notes(), store.reactions())


def predict_returning_reactors(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each user's probability of reacting within two weeks of the forecast start."""
    store = Warehouse(spark, folder)
    return returning.predict_returning_reactors(
        store.notes(), store.reactions(), settings.zone, settings.forecast_from
    )


def predict_note_reactions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the reaction count for each note from the forecast start onward."""
    store = Warehouse(spark, folder)
    return note_appeal.predict_note_reactions(
        store.notes(), store.reactions(), settings.zone, settings.forecast_start
    )


def recommend_accounts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend five new accounts per user, training on data before the forecast start."""
    store = Warehouse(spark, folder)
    return recommendations.recommend_accounts(
        store.notes(), store.reactions(), settings.forecast_start
    )


def reactor_segments(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group users into five segments by reaction volume, consistency and recency."""
    store = Warehouse(spark, folder)
    return segments.reactor_segments(store.notes(), store.reactions(), settings)


def automated_reactor_scores(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each user for bot-like reactions and suggest additions to the exclusion list."""
    store = Warehouse(spark, folder)
    return automation.automated_reactor_scores(
        store.notes(), store.reactions(), store.excluded(), settings.zone
    )
