"""Tests that models outperform simple baselines on held-out data without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from kudoscope import Settings, Warehouse, catalog, queries
from kudoscope.models.returning import predict_returning_reactors
from tests.samples import generate_messy_tables
from tests.support import (
    collect_multiset,
    create_df,
    collect_rows,
    run_statement,
    utc,
    write_source_tables,
)

SETTINGS = Settings()
START = SETTINGS.forecast_start
HOME = "home.example"


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def mean_squared_error(errors):
    return float(np.mean(np.square(errors)))


def test_return_probabilities_beat_count_baseline(spark, sample_folder):
    reactions = run_statement("dated_reactions", sample_folder).to_pandas()
    first_day = SETTINGS.forecast_from
    last_day = SETTINGS.forecast_from + timedelta(days=13)
    past_counts = Counter(reactions.userid[reactions.day < first_day])
    returning_users = set(reactions.userid[reactions.day.between(first_day, last_day)])

    predictions = queries.predict_returning_reactors(spark, sample_folder).toArrow()
    assert collect_multiset(
        predictions, "userid", "past_reactions", "returned"
    ) == Counter(
        (userid, count, userid in returning_users)
        for userid, count in past_counts.items()
    )
    assert_beats_count_baseline(predictions.to_pandas())


@pytest.mark.parametrize(("day", "crowd"), [(21, 1_200), (7, 1_200), (21, 10_000)])
def test_return_probabilities_are_robust_to_viral_notes(
    spark, sample_folder, day, crowd
):
    store = Warehouse(spark, sample_folder)
    viral_notes = [("", "viral", utc(f"2023-12-{day:02}T03:00:00"), "me")]
    one_time_reactions = [("viral", f"passer {i}", None, HOME) for i in range(crowd)]
    notes = store.notes().union(create_df(spark, catalog.NOTES.schema, viral_notes))
    reactions = store.reactions().union(
        create_df(spark, catalog.REACTIONS.schema, one_time_reactions)
    )

    predictions = predict_returning_reactors(
        notes, reactions, SETTINGS.zone, SETTINGS.forecast_from
    )
    assert_beats_count_baseline(predictions.toPandas())


def assert_beats_count_baseline(users):
    assert users.probability.between(0, 1).all()
    baseline_auc = area_under_curve(users.past_reactions, users.returned)
    assert area_under_curve(users.probability, users.returned) >= baseline_auc + 0.03
    assert mean_squared_error(users.probability - users.returned) < users.returned.var(
        ddof=0
    )


def test_note_predictions_beat_mean_baseline(spark, sample_folder):
    scores = run_statement("note_scores", sample_folder).to_pandas()
    training = scores[scores.timestamp < START]
    held_out = scores[scores.timestamp >= START]

    notes = queries.predict_note_reactions(spark, sample_folder).toPandas()
    true_counts = sorted(zip(held_out.noteid, held_out.score))
    assert sorted(zip(notes.noteid, notes.reactions)) == true_counts
    labels = np.log1p(notes.reactions)
    training_mean = np.log1p(training.score).mean()
    assert mean_squared_error(
        labels - notes.predicted_log
    ) <= 0.96**2 * mean_squared_error(labels - training_mean)


def get_past_and_future_contacts(spark, folder):
    """Return the accounts each user reacted to, split by note timestamp at the forecast start."""
    store = Warehouse(spark, folder)
    pairs = store.reactions().join(store.notes(), "noteid").where("userid <> accountid")
    pairs = pairs.select("userid", "accountid", "timestamp").dropna()
    past_contacts = defaultdict(set)
    future_contacts = defaultdict(set)
    for userid, accountid, timestamp in collect_rows(pairs):
        (past_contacts if timestamp < START else future_contacts)[userid].add(accountid)
    return past_contacts, future_contacts


@pytest.mark.parametrize("folder", ["sample_folder", "messy_folder"])
def test_recommendations_are_complete_and_beat_popularity_baseline(
    request, spark, folder
):
    past_contacts, future_contacts = get_past_and_future_contacts(
        spark, request.getfixturevalue(folder)
    )
    popularity = Counter(
        account for accounts in past_contacts.values() for account in accounts
    )
    by_popularity = sorted(
        popularity, key=lambda account: (-popularity[account], account)
    )
    recommendations = defaultdict(list)
    result = queries.recommend_accounts(spark, request.getfixturevalue(folder))
    for userid, position, accountid in sorted(collect_rows(result)):
        recommendations[userid].append(accountid)
        assert position == len(recommendations[userid])

    assert recommendations.keys() <= past_contacts.keys()
    hits = baseline_hits = 0
    for userid, seen_accounts in past_contacts.items():
        candidates = [
            account
            for account in by_popularity
            if account not in seen_accounts | {userid}
        ]
        assert len(set(recommendations[userid]) & set(candidates)) == min(
            5, len(candidates)
        )
        assert len(recommendations[userid]) == min(5, len(candidates))
        hits += bool(future_contacts[userid].intersection(recommendations[userid]))
        baseline_hits += bool(future_contacts[userid].intersection(candidates[:5]))
    assert hits >= (1.1 if len(popularity) >= 50 else 1) * baseline_hits


def test_candidate_pruning_matches_exhaustive_scoring(spark, tmp_path):
    rng = random.Random(9)
    accounts = [f"a{i:02}" for i in range(30)]
    users = [*accounts[:5], *[f"u{i}" for i in range(40)]]
    contacts = {
        user: set(rng.sample(accounts, rng.choice([1, 2, 3, 9, 27]))) for user in users
    }
    contacts["hermit"] = {"obscure"}
    accounts.append("obscure")
    reactions = [
        (account, user, None, HOME) for user in contacts for account in contacts[user]
    ]
    # Self-reactions are stored but do not count as contacts.
    contacts = {
        user: authors - {user}
        for user, authors in contacts.items()
        if authors != {user}
    }

    folder = write_source_tables(
        tmp_path,
        notelist=[
            ("", account, START - timedelta(days=1), account) for account in accounts
        ],
        reactionlist=reactions,
    )
    community_by_user = dict(
        collect_rows(
            queries.reactor_communities(spark, folder), "userid", "community_id"
        )
    )

    def get_top_five_accounts(user):
        peers = [
            other
            for other in contacts
            if community_by_user[other] == community_by_user[user]
        ]
        community_counts, global_counts = (
            Counter(account for member in cohort for account in contacts[member])
            for cohort in (peers, contacts)
        )
        candidates = sorted(global_counts.keys() - contacts[user] - {user})
        return sorted(
            candidates,
            key=lambda account: -community_counts[account]
            or 1 / global_counts[account],
        )[:5]

    assert len(set(community_by_user.values())) > 1
    assert collect_multiset(queries.recommend_accounts(spark, folder)) == Counter(
        (user, *ranked_account)
        for user in contacts
        for ranked_account in enumerate(get_top_five_accounts(user), start=1)
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.predict_returning_reactors, ("userid", "probability")),
        (queries.predict_note_reactions, ("noteid", "predicted_log")),
        (queries.recommend_accounts, ()),
    ],
)
def test_future_reactions_do_not_leak_into_predictions(
    spark, pool, messy_folder, tmp_path, query, columns
):
    tables = generate_messy_tables()
    training_noteids = {
        noteid for _, noteid, time, _ in tables["notelist"] if time and time < START
    }
    tables["reactionlist"] = [
        row for row in tables["reactionlist"] if row[0] in training_noteids
    ]
    folders = [messy_folder, write_source_tables(tmp_path, **tables)]

    full_result, truncated_result = pool.map(
        lambda folder: sorted(collect_rows(query(spark, folder), *columns)), folders
    )
    assert full_result and full_result == truncated_result


def test_segments_explain_most_of_the_variance(spark, sample_folder):
    days_by_user = (
        run_statement("dated_reactions", sample_folder)
        .to_pandas()
        .groupby("userid")
        .day
    )
    feature_cols = ["reactions", "active_days", "idle_days"]

    result = queries.reactor_segments(spark, sample_folder).toArrow()
    assert collect_multiset(result, "userid", *feature_cols) == Counter(
        (
            userid,
            len(user_days),
            user_days.nunique(),
            max((SETTINGS.as_of - user_days.max()).days, 0),
        )
        for userid, user_days in days_by_user
    )
    users = result.to_pandas()
    features = np.log1p(users[feature_cols])
    features = (features - features.mean()) / features.std(ddof=0)
    assert set(users.segment) == set(range(5))
    assert (users.groupby(feature_cols).segment.nunique() == 1).all()
    assert features.groupby(users.segment).reactions.mean().is_monotonic_increasing
    assert (
        mean_squared_error(features - features.groupby(users.segment).transform("mean"))
        <= 0.25
    )


@pytest.mark.parametrize("reacted", [["a"], ["a", "b", "c"], ["a", "a", "b"]], ids=str)
def test_models_handle_tiny_datasets(spark, pool, tmp_path, reacted):
    training_notes = [
        ("", f"n{n}", utc("2023-12-01T00:00:00"), "me") for n in range(len(reacted))
    ]
    folder = write_source_tables(
        tmp_path,
        notelist=[*training_notes, ("", "new", utc("2024-01-01T00:00:00"), "newcomer")],
        reactionlist=[
            (f"n{n}", userid, None, HOME) for n, userid in enumerate(reacted)
        ],
    )
    user_count = len(set(reacted))
    expected_counts = {
        queries.reactor_segments: user_count,
        queries.reactor_communities: user_count,
        queries.predict_returning_reactors: user_count,
        queries.automated_reactor_scores: user_count,
        queries.predict_note_reactions: 1,
        queries.recommend_accounts: 0,
    }

    results = list(
        pool.map(lambda query: query(spark, folder).toPandas(), expected_counts)
    )
    assert [len(result) for result in results] == list(expected_counts.values())
    assert all(
        np.isfinite(result.select_dtypes("number")).all(axis=None) for result in results
    )


def test_perfectly_separable_training_data_gives_valid_probabilities(spark, tmp_path):
    notes = [
        ("", f"n{age}", START - timedelta(days=age), "me") for age in (40, 20, 16, 5)
    ]
    reactions = [
        ("n40", "gone", None, HOME),
        *[(note[1], "loyal", None, HOME) for note in notes],
    ]
    folder = write_source_tables(tmp_path, notelist=notes, reactionlist=reactions)

    result = queries.predict_returning_reactors(spark, folder)
    probabilities = dict(collect_rows(result, "userid", "probability"))
    assert 0 <= probabilities["gone"] < probabilities["loyal"] <= 1


def test_communities_have_high_modularity(spark, sample_folder):
    edges = (
        run_statement("audiences", sample_folder)
        .to_pandas()
        .query("userid != accountid")
    )

    members = queries.reactor_communities(spark, sample_folder).toPandas()
    assert sorted(members.userid) == sorted(set(edges.userid))
    sizes = members.groupby("community_id").userid.transform("size")
    assert (sizes == members.community_size).all()
    shares = edges.merge(members).pivot_table(
        "num", "accountid", "community_id", "sum", 0
    )
    shares /= edges.num.sum()
    modularity_terms = shares - np.outer(shares.sum(axis=1), shares.sum(axis=0))
    assert modularity_terms.max(axis=1).sum() > 0.35


def test_bot_detection_flags_bots_but_not_humans(spark, tmp_path):
    rng = random.Random(8)
    notes = [
        (
            "",
            f"a{account}-{day}-{slot}",
            START + timedelta(days=day, hours=slot),
            f"a{account}",
        )
        for account in range(12)
        for day in range(40)
        for slot in range(3)
    ]
    noteids = [note[1] for note in notes]
    noteids_by_user = {
        "likes one account": [noteid for noteid in noteids if noteid.startswith("a1-")],
        "likes everything": rng.sample(noteids, 700),
        "known script": rng.sample(noteids, 700),
        "one a day": [f"a{rng.randrange(12)}-{day}-0" for day in range(40)],
        "only unknown notes": ["unknown"],
    }
    daily_rates = [rng.choice([0, 0, 0.1, 0.3, 0.9]) for _ in range(40)]
    noteids_by_user["busy person"] = [
        n for n in noteids if rng.random() < daily_rates[int(n.split("-")[1])]
    ]
    for i in range(200):
        account_prefixes = tuple(
            f"a{account}-" for account in rng.sample(range(12), rng.randint(2, 5))
        )
        user_noteids = [
            noteid for noteid in noteids if noteid.startswith(account_prefixes)
        ]
        noteids_by_user[f"person{i}"] = rng.sample(
            user_noteids, rng.choice([1, 2, 4, 6, 8, 12, 25])
        )
    reactions = [
        (noteid, userid, None, HOME)
        for userid, user_noteids in noteids_by_user.items()
        for noteid in user_noteids
    ]
    folder = write_source_tables(
        tmp_path,
        notelist=notes,
        reactionlist=reactions,
        excluded_users=[("known script",)],
    )

    users = (
        queries.automated_reactor_scores(spark, folder).toPandas().set_index("userid")
    )
    assert len(users) == len(noteids_by_user) and users.score.between(0, 1).all()
    assert users.reactions["busy person"] > 2 * users.reactions["likes one account"]
    flagged_users = set(users.index[users.proposed])
    assert flagged_users == {"likes one account", "likes everything", "one a day"}
    assert users.excluded["known script"] and users.score["known script"] > 0.5
    assert users.main_signal["likes one account"] == "coverage"
