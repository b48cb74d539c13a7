"""Tests for parsing values from JSON and text."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matchmart.functions import paths, times
from matchmart.functions.sql import literal_sql
from matchmart.functions.values import (
    json_field,
    parse_json_variant,
    split_count_and_percent,
    split_score,
)
from tests.comparing import to_tuples

NOON = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)
NON_NUMERIC_STRINGS = (
    "n/a",
    "1,200",
    "12 (54%)",
    "NaN",
    "Infinity",
    "0x10",
    "1_0",
    "1d",
    "",
)
INVALID_NUMBERS = (*(f'"{text}"' for text in NON_NUMERIC_STRINGS), "true", "[1]")
INVALID_TIMESTAMPS = (
    '"TBC"',
    '"Fri, Mar 1, 2024, 12:00 UTC"',
    '"2024-02-30T12:00:00Z"',
    '"2024"',
    '"now"',
    "1709294400",
)

PARSE_CASES = {
    "int": {
        "7": 7,
        '"07"': 7,
        '" 6.9 "': 7,
        "2.5": 3,
        '"-2.5"': -3,
        '"1e2"': 100,
        "2147483648": None,
        "null": None,
    }
    | dict.fromkeys(INVALID_NUMBERS),
    "bigint": {
        "9223372036854775807": 2**63 - 1,
        '"9007199254740993"': 2**53 + 1,
        "9223372036854775808": None,
    },
    "double": {"7": 7.0, '" 6.9 "': 6.9, '".5"': 0.5, "1e-3": 0.001, '"1e999"': None}
    | dict.fromkeys(INVALID_NUMBERS),
    "boolean": {
        "true": True,
        '"false"': False,
        '"True"': None,
        "1": None,
        '"yes"': None,
    },
    "string": {
        '" Ünï "': " Ünï ",
        "59": "59",
        "103.4": "103.4",
        "2.0": "2.0",
        "false": "false",
        '"[1]"': "[1]",
    }
    | dict.fromkeys(("[1]", "{}", "null")),
    "timestamp": dict.fromkeys(
        (
            '"2024-03-01T12:00:00.000Z"',
            '"2024-03-01T12:00:00"',
            '"2024-03-01 12:00"',
            '"2024-03-01T14:00+02:00"',
        ),
        NOON,
    )
    | {'"2024-03-01"': NOON.replace(hour=0)}
    | dict.fromkeys(INVALID_TIMESTAMPS),
}


def evaluate(spark, texts, *columns):
    df = spark.createDataFrame([(text,) for text in texts], "text string").withColumn(
        "value", parse_json_variant("text")
    )
    results = to_tuples(df.select("text", *columns))
    return {
        text: values[0] if len(values) == 1 else tuple(values)
        for text, *values in results
    }


@pytest.mark.parametrize("data_type", PARSE_CASES)
def test_parses_values_leniently_in_any_time_zone(strained, data_type):
    assert (
        evaluate(strained, PARSE_CASES[data_type], json_field("value", "$", data_type))
        == PARSE_CASES[data_type]
    )


def test_strict_mode_raises_only_on_unparseable_values(spark):
    strict_col = json_field("value", "$.a", "int", strict=True)
    assert list(
        evaluate(spark, ['{"a": "3"}', '{"a": null}', "{}"], strict_col).values()
    ) == [3, None, None]
    with pytest.raises(PySparkException, match="not a readable int"):
        spark.sql("""SELECT parse_json('{"a": "n/a"}') AS value""").select(
            strict_col
        ).collect()


def test_json_with_trailing_content_is_malformed(spark):
    parsed = evaluate(
        spark, ["[1]", " [1]\n", "[1] x", "[1],[2]", "[1", "", None], F.to_json("value")
    )
    assert [text for text, value in parsed.items() if value] == ["[1]", " [1]\n"]


def test_splits_scores_and_counts(spark):
    scores = {
        "2 - 1": (2, 1),
        "02-10": (2, 10),
        " 2-1": (None, None),
        "2-1\n": (None, None),
        "Awarded": (None, None),
    }
    assert evaluate(spark, scores, *split_score(F.col("text"))) == scores
    counts = {"412 (86%)": (412, 86), "1.5": (1.5, None), "412(86%)": (None, None)}
    assert evaluate(spark, counts, *split_count_and_percent("text")) == counts


def test_extracts_ids_from_file_names(spark):
    expected_ids = {
        "teams/12_a7.json": (12, 7),
        "12_a.json": (12, None),
        "teams/12.json": (None, 12),
        "teams/old/12_a.json.bak": (None, None),
        "a/99999999999999999999.json": (None, None),
    }
    assert (
        evaluate(
            spark, expected_ids, paths.leading_id("text"), paths.trailing_id("text")
        )
        == expected_ids
    )


def test_time_arithmetic_is_in_utc_and_rounds_down(strained):
    late_june = times.timestamp_literal("2024-06-30T23:59:59.5")
    earlier = times.timestamp_literal("2024-06-30T23:59:59")
    columns = (
        times.season_start_year(late_june),
        times.utc_midnight(late_june),
        times.seconds_between(late_june, earlier),
    )
    assert to_tuples(strained.range(1).select(*columns)) == [
        (2023, datetime(2024, 6, 30, tzinfo=timezone.utc), -1)
    ]


def test_sql_literal_round_trips_special_characters(spark):
    text = r"it's \ ${spark.app.name} %_"
    assert spark.sql(f"SELECT {literal_sql(text)}").first()[0] == text
