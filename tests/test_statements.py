"""Test that every query with an exact result matches its reference SQL statement."""

import pytest

from kudoscope import dry_runs, queries
from kudoscope.cli import public_functions

STATEMENTS = {
    dry_runs.account_cycle: "account_outbox_after_cycle",
    dry_runs.account_note_feed: "home_note_feed",
    dry_runs.backfill_reactions: "reactions_after_load",
    dry_runs.classify_responses: "response_classes",
    dry_runs.compact_reactions: "compacted_reactions",
    dry_runs.erase_users: "erasure_counts",
    dry_runs.follow_outbox: "follow_requests",
    dry_runs.ingest_notes: "new_notes",
    dry_runs.ingest_reactions: "new_reactions_to_latest_notes",
    dry_runs.list_outbox: "list_requests",
    dry_runs.reaction_histogram: "reaction_histogram",
    dry_runs.run_status: "run_status",
    dry_runs.store_write_modes: "write_mode_states",
    dry_runs.stream_action_ledger: "action_ledger",
    dry_runs.stream_follow_alerts: "follow_alerts",
    dry_runs.stream_ingest_notes: "notes_after_load",
    dry_runs.stream_ingest_reactions: "new_reactions",
    dry_runs.stream_poll_health: "poll_health",
    dry_runs.stream_poll_outages: "poll_outages",
    dry_runs.stream_reactor_totals: "reactor_totals",
    dry_runs.stream_refresh_outbox: "outbox_after_load",
    dry_runs.upsert_note_edits: "current_notes",
    dry_runs.upsert_user_directory: "user_directory",
    dry_runs.weekly_cycle: "outbox_after_cycle",
    queries.account_follow_candidates: "account_follow_candidates",
    queries.account_influence: "account_influence",
    queries.account_list_members: "account_list_members",
    queries.account_poll_plan: "account_poll_plan",
    queries.account_top_reactors: "account_top_reactors",
    queries.action_retry_queue: "action_retry_queue",
    queries.approx_heavy_reactors: "heavy_reactors",
    queries.audience_hops: "audience_hops",
    queries.core_audience: "core_audience",
    queries.daily_engagement: "daily_engagement",
    queries.deleted_notes: "deleted_notes",
    queries.follow_backtest: "follow_backtest",
    queries.follow_candidates: "follow_candidates",
    queries.follow_effect: "follow_effect",
    queries.follow_success_tally: "follow_success_tally",
    queries.follow_threshold_sweep: "follow_threshold_sweep",
    queries.handle_clusters: "handle_clusters",
    queries.hashtag_engagement: "hashtag_engagement",
    queries.host_breakdown: "host_breakdown",
    queries.latest_notes: "latest_notes",
    queries.list_candidates: "list_candidates",
    queries.list_departures: "list_departures",
    queries.local_reactions_per_account: "reactions_per_account_from_home",
    queries.mutual_accounts: "mutual_accounts",
    queries.name_collisions: "name_collisions",
    queries.notes_local_time: "notes_local_time",
    queries.pending_follows: "pending_follows",
    queries.poll_coverage: "poll_coverage",
    queries.posting_hour_profile: "posting_hour_profile",
    queries.reaction_feed: "reaction_sightings",
    queries.reaction_leaderboard: "reaction_leaderboard",
    queries.reaction_shares: "reaction_shares",
    queries.reaction_timeline: "reaction_timeline",
    queries.reactor_ranking: "reactor_ranking",
    queries.reactor_retention: "reactor_retention",
    queries.reactor_streaks: "reactor_streaks",
    queries.recent_reactions: "recent_reactions",
    queries.recent_user_counts: "recent_user_counts",
    queries.repoll_queue: "repoll_queue",
    queries.repoll_yield: "repoll_yield",
    queries.similar_reactors: "similar_reactors",
    queries.store_audit: "store_audit",
    queries.top_notes_per_week: "top_notes_per_week",
    queries.unfollow_candidates: "unfollow_candidates",
    queries.user_name_history: "user_name_history",
    queries.withdrawn_reactions: "withdrawn_reactions",
}
FOLDERS = ("sample_folder", "messy_folder", "empty_folder")
QUERIES_WITHOUT_SQL = [
    query
    for query in (public_functions(queries) | public_functions(dry_runs)).values()
    # Skip incremental_cycle: its run log has a row for every run and is covered by the job tests.
    if query not in STATEMENTS and query is not dry_runs.incremental_cycle
]


@pytest.fixture(scope="module")
def results(request, spark, pool):
    """Submit each selected test's query to the pool and return futures keyed by (query, folder)."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]

    def run_query(query, folder):
        return query(spark, folder).toArrow()

    return {
        (case["query"], case["folder"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("folder", ["empty_folder"])
def test_estimates_and_models_return_no_rows_for_empty_input(results, query, folder):
    assert results[query, folder].result().num_rows == 0
