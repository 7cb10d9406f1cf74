"""Small tables of edge-case rows. All IDs, names, texts and malformed bodies are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from tests.support import notes_body, reactions_body, utc

CUTOFF = utc("2024-01-22T15:00:00")

BAD_BODIES = [None, "", " ", "{}", '{"error":{"code":"X"}}', "<html>", "null"]
BAD_BODIES += ["[1]", "[null]", "[{"]

_NAMES = ["ann", "Ann", "ann ", "café", "café", "～", "\U0001f600", "", None]
_HOSTS = ["home.example", "Home.example", "far.example"]
_TEXTS = ["", " ", "#Tag #tag\n#タグ", "a#b　#c_1!", "##x #É #é", "ü" * 4000 + " #last"]
_EDGE_TIMES = [
    CUTOFF,
    CUTOFF - timedelta(milliseconds=1),
    utc("2024-01-19T15:00:00"),
    utc("2024-01-20T03:59:59.999"),
    utc("2024-01-20T04:00:00"),
    utc("2023-11-05T04:00:00"),
    utc("2024-02-05T00:00:00"),
    None,
]
_USERS = [
    "a0",
    "a1",
    "a2",
    "a3",
    "",
    "n1",
    "～",
    "\U0001f600",
    *[f"u{n}" for n in range(25)],
]
_ACCOUNTS = _USERS[:4]
_NOTES = ["", *[f"n{i}" for i in range(130)]]


def generate_messy_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every source table, with many nulls, duplicates, ties and key collisions."""
    rng = random.Random(seed)
    notes = [
        _random_stored_note(rng, noteid)
        for noteid in _NOTES[:115] + rng.sample(_NOTES, 30) + [None]
    ]
    reactions = [
        (_skewed_choice(rng, [*_NOTES, None]), userid, username, host or "home.example")
        for userid, username, host in (_random_user(rng) for _ in range(1300))
    ]
    reactions += [
        (noteid, "twin", None, host)
        for noteid, userid, _, host in reactions
        if userid == "u0"
    ]
    reactions.append((None, "noteless", "zero", "far.example"))
    return {
        "notelist": _with_copies(rng, notes),
        "reactionlist": _with_copies(rng, reactions),
        "note_responses": _random_responses(
            rng, [*_ACCOUNTS, "stranger"], 50, _random_notes_page
        ),
        "reaction_responses": _random_responses(
            rng, _NOTES, 260, _random_reactions_page
        ),
        "action_results": _with_copies(
            rng, [_random_action_result(rng) for _ in range(300)]
        ),
        "polled_accounts": [("a0", "l0"), ("a1", None), ("a2", "l2"), ("silent", "l9")],
        "excluded_users": [("a0",), ("u3",)],
        "instance_config": [
            ("home.example", "https://home.example/api/", True, "a0", "l0"),
            ("second.example", "https://second.example/api/", True, None, None),
            ("mirror.example", "https://mirror.example/api/", False, "a1", None),
        ],
    }


def _skewed_choice(rng: random.Random, values: list):
    return values[int(len(values) * rng.random() ** 2)]


def _with_copies(rng: random.Random, records: list[tuple]) -> list[tuple]:
    records = records + rng.choices(records, k=len(records) // 10)
    rng.shuffle(records)
    return records


def _random_note_time(rng: random.Random) -> datetime | None:
    if rng.random() < 0.3:
        return rng.choice(_EDGE_TIMES)
    return utc("2024-01-30T00:00:00") - timedelta(hours=int(1500 * rng.random() ** 2))


def _random_stored_note(rng: random.Random, noteid: str | None) -> tuple:
    return (
        rng.choice(_TEXTS),
        noteid,
        _random_note_time(rng),
        _skewed_choice(rng, _ACCOUNTS),
    )


def _random_user(rng: random.Random) -> tuple:
    userid = _skewed_choice(rng, [*_USERS, None])
    if rng.random() < 0.97:
        return userid, f"name of {userid}", None
    return userid, rng.choice(_NAMES), rng.choice(_HOSTS)


def _random_created_at(rng: random.Random) -> str | None:
    timestamp = _random_note_time(rng)
    if timestamp is None:
        return "yesterday" if rng.random() < 0.15 else None
    variants = [
        timestamp,
        timestamp.replace(tzinfo=None),
        timestamp.astimezone(ZoneInfo("Asia/Tokyo")),
    ]
    return (
        rng.choice(variants).isoformat(timespec="milliseconds").replace("+00:00", "Z")
    )


def _random_notes_page(rng: random.Random) -> str:
    if rng.random() < 0.15:
        noteids = [None, *[f"burst{rng.randrange(10**6)}" for _ in range(99)]]
    else:
        noteids = rng.choices([*_NOTES, None], k=rng.randrange(15))
    return notes_body(
        *[
            (noteid, rng.choice([*_TEXTS, None]), _random_created_at(rng))
            for noteid in noteids
        ]
    )


def _random_reactions_page(rng: random.Random) -> str:
    if rng.random() < 0.05:
        return json.dumps([{}, {"user": None}, {"user": "gone"}], indent=1)
    return reactions_body(
        *[_random_user(rng) for _ in range(rng.choice([0, 1, 3, 8, 8, 20, 99, 100]))]
    )


def _random_responses(
    rng: random.Random, keys: list[str], count: int, generate_page
) -> list[tuple]:
    responses = {}
    for _ in range(count):
        start = rng.choice([utc("2024-01-20T03:58:00"), utc("2024-01-27T03:55:00")])
        delay = timedelta(seconds=30 * rng.randrange(24), microseconds=rng.randrange(2))
        fetched_at = start + delay
        is_failure = rng.random() < (0.7 if fetched_at.minute in (59, 0, 1, 3) else 0.1)
        key = _skewed_choice(rng, keys)
        status = rng.choice([200, 200, 429, None])
        body = rng.choice(BAD_BODIES) if is_failure else generate_page(rng)
        responses[key, fetched_at] = (key, status, body, fetched_at)
    return _with_copies(rng, list(responses.values()))


def _random_action_result(rng: random.Random) -> tuple:
    action, endpoint, list_id = rng.choice(
        [
            ("follow", "following/create", None),
            ("list_add", "users/lists/push", rng.choice(["l0", "l2", None])),
        ]
    )
    instance = rng.choice(["home.example", "mirror.example"])
    status = rng.choice([200, 204, 400, 404, 429, 429, 500, 503, None, None])
    as_of = date(2024, 1, 27) - timedelta(weeks=rng.randrange(8))
    return (
        action,
        instance,
        endpoint,
        rng.choice([*_USERS[:12], "ghost"]),
        list_id,
        status,
        as_of,
    )
