"""Tests for column expressions using hand-picked inputs."""

import json
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from kudoscope import Settings, catalog
from kudoscope.functions import times
from kudoscope.functions.bodies import parse_objects
from kudoscope.functions.text import hashtags
from tests.samples import BAD_BODIES, CUTOFF
from tests.support import configured, create_df, collect_rows, reactions_body, utc

SESSION_ZONES = ["UTC", "Asia/Tokyo", "America/New_York", "Asia/Kathmandu"]


def evaluate(spark, data_type, values, expression):
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        collect_rows(
            input_df.select("value", expression(F.col("value")).alias("result"))
        )
    )


def page_length(body):
    return F.array_size(parse_objects(body, catalog.REACTION_ELEMENT))


def test_parse_objects_accepts_only_arrays_of_objects(spark):
    # Synthetic response bodies that a lenient parser would accept.
    invalid_bodies = [
        "[] x",
        "[]]",
        "[],[]",
        "[{},]",
        "[{'a':1}]",
        '[{"a":NaN}]',
        '["{}"]',
        "[[{}]]",
    ]
    expected = dict.fromkeys(
        [*BAD_BODIES, *invalid_bodies, '[],"x":1', "[{},null]", "[{},2]"]
    )
    expected |= {"[]": 0, " [ ]\n": 0, "[{}]": 1, '[{"user":5},{"user":[1]}]': 2}

    assert evaluate(spark, "STRING", expected, page_length) == expected


def test_parse_objects_rejects_json_injection(spark):
    # Synthetic response bodies crafted to close the JSON wrapper used for parsing.
    payloads = [
        '[{}]],"x":[1',
        '[]],"x":[',
        '[{"user":{"id":"u"}}]],"closed":true} junk',
        '[{}],[{"seal":true}]],"x":[1',
        '[1]],"values":[[{}]',
    ]
    assert evaluate(spark, "STRING", payloads, page_length) == dict.fromkeys(payloads)


def test_parse_objects_matches_stdlib_json_on_corrupted_bodies(spark):
    def get_expected_length(body):
        try:
            value = json.loads(body)
        except ValueError:
            return None
        is_object_array = isinstance(value, list) and all(
            isinstance(item, dict) for item in value
        )
        return len(value) if is_object_array else None

    # Corrupt a synthetic response body with truncations and random edits.
    valid_body = reactions_body(("u1", "ann", None), ("u2", "bö", "far.example"))
    rng = random.Random(1)
    bodies = {valid_body[:end] for end in range(len(valid_body) + 1)}
    for _ in range(4000):
        offset = rng.randrange(len(valid_body))
        inserted = rng.choice(["", *'[]{},:"\\ \t1'])
        num_removed = rng.randrange(3)
        bodies.add(valid_body[:offset] + inserted + valid_body[offset + num_removed :])

    expected = {body: get_expected_length(body) for body in bodies}
    assert evaluate(spark, "STRING", bodies, page_length) == expected


@pytest.mark.parametrize("session_zone", SESSION_ZONES)
def test_parse_instant_is_independent_of_session_time_zone(spark, session_zone):
    equivalent_inputs = [
        "2024-01-22T15:00:00.000Z",
        "2024-01-23T00:00:00.000+09:00",
        "2024-01-22T15:00:00.000",
        "2024-01-22 15:00:00",
        "2024-01-22T15:00Z",
        "2024-01-22T10:00:00-05",
        "20240123T000000+0900",
    ]
    unparsable = [
        "",
        "now",
        "2024",
        "15:00",
        "2024-02-30T00:00:00Z",
        "2024-13-41T25:61:00.000Z",
    ]
    expected = dict.fromkeys(equivalent_inputs, CUTOFF) | dict.fromkeys(
        [*unparsable, None]
    )
    expected["2024-01-22"] = utc("2024-01-22T00:00:00")
    expected["2024-03-10T02:30:00,123456789"] = utc("2024-03-10T02:30:00.123456")

    with configured(spark, {"spark.sql.session.timeZone": session_zone}):
        assert evaluate(spark, "STRING", expected, times.parse_instant) == expected


@pytest.mark.parametrize("session_zone", SESSION_ZONES)
def test_local_times_are_independent_of_session_time_zone(spark, session_zone):
    expected = {
        CUTOFF: datetime(2024, 1, 23),
        CUTOFF - timedelta(microseconds=1): datetime(2024, 1, 22, 23, 59, 59, 999999),
        # Both instants are 01:30 in New York because of the DST transition.
        utc("2023-11-05T05:30:00"): datetime(2023, 11, 5, 14, 30),
        utc("2023-11-05T06:30:00"): datetime(2023, 11, 5, 15, 30),
    }
    with configured(spark, {"spark.sql.session.timeZone": session_zone}):
        local_times = evaluate(
            spark,
            "TIMESTAMP",
            expected,
            lambda t: times.to_local_timestamp(t, "Asia/Tokyo"),
        )
        local_dates = evaluate(
            spark, "TIMESTAMP", expected, lambda t: times.local_date(t, "Asia/Tokyo")
        )

    assert local_times == expected
    assert local_dates == {
        instant: local_time.date() for instant, local_time in expected.items()
    }


def test_elapsed_days_floors_positive_and_negative_intervals(spark):
    microsecond = timedelta(microseconds=1)
    day = timedelta(days=1)
    days_by_offset = {
        0 * day: 0,
        -microsecond: -1,
        -day: -1,
        day - microsecond: 0,
        day: 1,
    }
    expected = {CUTOFF + offset: days for offset, days in days_by_offset.items()}
    start = F.lit(CUTOFF)

    actual = evaluate(
        spark, "TIMESTAMP", expected, lambda end: times.elapsed_days(start, end)
    )
    assert actual == expected


def test_hashtags(spark):
    expected = {
        "#One #one\t#TWO_2!": ["one", "two_2"],
        "a#b ##c # (#d)": [],
        "#a#b": ["a"],
        "x　#タグ、\r#É #é": ["タグ", "É", "é"],
        "word " * 5000 + "#end": ["end"],
    }
    assert evaluate(spark, "STRING", expected, hashtags) == expected


def test_lookback_window_starts_at_local_midnight():
    assert Settings().cutoff == CUTOFF
    dst_settings = Settings(as_of=date(2024, 3, 12), zone="America/New_York")
    assert dst_settings.cutoff == utc("2024-03-05T05:00:00")


@pytest.mark.parametrize(
    "wrong", [{"zone": "Mars/Base"}, {"min_share": 2}, {"lookback_days": -1}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
