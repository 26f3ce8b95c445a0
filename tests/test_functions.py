from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, format_string, lit

from playmart.functions.dice import DeterministicRandom
from playmart.functions.json_values import json_integer, json_string, with_json_object
from playmart.functions.times import (
    date_key,
    date_from_key,
    on_days,
    parse_iso_time,
    parse_run_date,
    utc_date,
)
from playmart.session import ALLOW_DUPLICATE_JSON_KEYS_SETTING, session_settings
from tests.support import at, make_df_from_columns, collect_tuples

ISO_TIMES = {
    "2024-02-29": "2024-02-29",
    "2024-12-31 10:00": "10:00",
    "2024-12-31T10:00Z": "10:00",
    "2024-12-31T10:00:05.1234569": "10:00:05.123456",
    "2024-12-31T10:00:05.12345678901234567890Z": "10:00:05.123456",
    "2024-12-31T10:00-00:30": "10:30",
    "2025-01-01T01:30:00+23:59": "01:31",
    "2023-02-29": None,
    "2024-12-31T24:00": None,
    "2024-12-31T10:00:60": None,
    "2024-12-31T10:00:00.": None,
    "2024-12-31T10:00+0100": None,
    "2024-12-31t10:00": None,
    "2024-12-31\n": None,
    "2024-1-5": None,
    "0000-01-01": None,
    "２０２４-12-31": None,
    "10:00": None,
    "": None,
    None: None,
}

# Synthetic inputs, most deliberately invalid, mapped to (is a single JSON object, string value of "a").
JSON_TEXTS = {
    ' {"a": "x"}\n': (True, "x"),
    '{"a": "\\u00e9\\n"}': (True, "é\n"),
    '{"a": "x", "a": "y"}': (True, "y"),
    '{"a": 5}': (True, None),
    '{"A": "x", "b": {"a": "x"}}': (True, None),
    '{"a": "x"} and more': (False, None),
    '{"a": "x"}, 1': (False, None),
    '{"a": "x"}]': (False, None),
    '{"a": ["x"': (False, None),
    '[{"a": "x"}]': (False, None),
    "{'a': 'x'}": (False, None),
    '{"a": NaN}': (False, None),
    "": (False, None),
    None: (False, None),
}


def test_iso_timestamps_are_parsed_strictly(spark):
    parsed_df = make_df_from_columns(spark, text=list(ISO_TIMES)).select(
        "text", parse_iso_time("text")
    )
    assert dict(collect_tuples(parsed_df)) == {
        text: timestamp and at(timestamp) for text, timestamp in ISO_TIMES.items()
    }


def test_dates_and_date_keys_use_utc_regardless_of_session_time_zone(spark):
    timestamps_df = make_df_from_columns(
        spark, ts=[at("00:00"), at("23:59:59.999999"), at("1969-12-31T23:59:59.5")]
    )
    day = utc_date("ts")
    actual_df = timestamps_df.select(
        day,
        date_key(day),
        date_from_key(date_key(day)),
        on_days("ts", [date(2024, 12, 31)]),
    )
    assert collect_tuples(actual_df) == [
        (date(2024, 12, 31), 20241231, date(2024, 12, 31), True),
        (date(2024, 12, 31), 20241231, date(2024, 12, 31), True),
        (date(1969, 12, 31), 19691231, date(1969, 12, 31), False),
    ]


def test_json_parsing_requires_single_well_formed_object(spark):
    parsed_df = with_json_object(
        make_df_from_columns(spark, text=list(JSON_TEXTS)), "text", "object"
    )
    actual_df = parsed_df.select(
        "text", col("object").isNotNull(), json_string("object", "$.a")
    )
    assert {text: tuple(rest) for text, *rest in actual_df.collect()} == JSON_TEXTS


def test_json_integer_accepts_only_whole_numbers(spark):
    expected = {
        "7": 7,
        "-7": -7,
        "7.0": 7,
        "7.5": None,
        '"7"': None,
        "true": None,
        str(2**63): None,
    }
    json_df = make_df_from_columns(spark, value=list(expected)).withColumn(
        "text", format_string('{"n": %s}', "value")
    )
    actual_df = with_json_object(json_df, "text", "object").select(
        "value", json_integer("object", "$.n")
    )
    assert dict(collect_tuples(actual_df)) == expected


def test_random_draws_are_uniform_and_independent(spark):
    rng = DeterministicRandom(1, "id")
    draw_counts = (
        spark.range(60_000)
        .groupBy(rng.between("face", 1, 6), rng.chance("coin", 0.5))
        .count()
        .collect()
    )
    assert {(value, flag) for value, flag, _ in draw_counts} == {
        (value, flag) for value in range(1, 7) for flag in (True, False)
    }
    assert all(abs(count - 5000) < 350 for *_, count in draw_counts)


def test_chance_rejects_invalid_probability(spark):
    with pytest.raises(ValueError):
        DeterministicRandom(1, "id").chance("coin", 1.5)


@pytest.mark.parametrize(
    "text",
    ["2024-12-31", "2024-12-31T00:00:00", "2024-12-31 23:59", "2025-01-01T01:00+02:00"],
)
def test_parse_run_date_accepts_dates_and_datetimes(text):
    assert parse_run_date(text) == date(2024, 12, 31)


def test_json_parsing_reports_required_config_instead_of_setting_it(spark):
    with session_settings(
        spark, {ALLOW_DUPLICATE_JSON_KEYS_SETTING: "false"}
    ), pytest.raises(RuntimeError, match="DuplicateKeys"):
        with_json_object(make_df_from_columns(spark, text=["{}"]), "text", "parsed")


def test_spread_sample_is_uniform_without_replacement(spark):
    sample_size = col("id") % 2 * 6 + 3
    samples_df = spark.range(7000).select(
        DeterministicRandom(1, "id").spread_sample(
            "test", lit(list(range(7))), sample_size
        )
    )
    samples = [sample for (sample,) in collect_tuples(samples_df)]
    assert (
        Counter(len(set(sample)) for sample in samples)
        == Counter(map(len, samples))
        == {3: 3500, 7: 3500}
    )
    item_counts = Counter(item for sample in samples for item in sample)
    assert item_counts == pytest.approx(dict.fromkeys(range(7), 5000), abs=130)
