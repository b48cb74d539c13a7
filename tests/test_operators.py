"""Tests for the skew-safe operators against standard Spark window functions and joins."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchmart.operators import checks
from matchmart.operators.latest import get_latest_per_key
from matchmart.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    dimension_join,
    fits_broadcast,
    hot_key_join,
)
from matchmart.operators.timeline import Timeline
from matchmart.session import materialize
from tests.comparing import assert_same_rows, to_tuples

NUM_ROWS = 300


def skewed_timeline(spark):
    """Build a DataFrame with about half the rows on key 0. Values are mostly null, so some blocks are all null."""
    rng = Random(3)
    rows = [
        (
            rng.choice([0, rng.randrange(40)]),
            rng.randrange(5),
            number,
            rng.choice("aaaaaaab"),
        )
        + (number if rng.random() < 0.1 else None,)
        for number in range(NUM_ROWS)
    ]
    return spark.createDataFrame(
        rows, "key int, time int, number int, kind string, value int"
    )


@pytest.fixture(scope="module", params=["spark", "strained"])
def timeline(request):
    result = Timeline.of(
        skewed_timeline(request.getfixturevalue(request.param)),
        ["key"],
        ["time", "number"],
    )
    assert result.split == (request.param == "strained")
    return result


def make_ordered_window(*partition_cols):
    return Window.partitionBy("key", *partition_cols).orderBy("time", "number")


def assert_matches_window(timeline, result, expected):
    assert_same_rows(
        result.rows.select("number", "result"),
        to_tuples(timeline.rows.select("number", expected)),
    )


def test_previous_and_following_values(timeline):
    preceding = make_ordered_window().rowsBetween(-NUM_ROWS, -1)
    following = make_ordered_window().rowsBetween(1, NUM_ROWS)
    assert_matches_window(
        timeline,
        timeline.previous(result=F.col("value")),
        F.last("value", True).over(preceding),
    )
    assert_matches_window(
        timeline,
        timeline.following(result=F.col("value")),
        F.first("value", True).over(following),
    )


def test_running_totals(timeline):
    expected = F.coalesce(
        F.sum("value").over(make_ordered_window().rowsBetween(-NUM_ROWS, -1)), F.lit(0)
    )
    assert_matches_window(timeline, timeline.totals(result=F.col("value")), expected)


@pytest.mark.parametrize(("size", "within"), [(1, []), (50, []), (4, ["kind"])])
def test_trailing_frames_span_block_boundaries(timeline, size, within):
    expected = F.sum("number").over(make_ordered_window(*within).rowsBetween(-size, -1))
    assert_matches_window(
        timeline,
        timeline.trailing(size, {"result": F.sum("number")}, within=within),
        expected,
    )


@pytest.mark.parametrize("size", [1, 3])
def test_trailing_frames_skip_filtered_rows(timeline, size):
    preceding_values = F.collect_list("value").over(
        make_ordered_window().rowsBetween(-NUM_ROWS, -1)
    )
    expected = F.when(
        F.size(preceding_values) > 0,
        F.reverse(F.slice(F.reverse(preceding_values), 1, size)),
    )
    result = timeline.trailing(
        size, {"result": F.collect_list("number")}, where=F.isnotnull("value")
    )
    assert_matches_window(timeline, result, expected)


def test_across_keys_includes_both_hot_and_non_hot_rows(timeline):
    pair_total = F.sum("number").over(Window.partitionBy(F.expr("number div 2")))
    result = timeline.across_keys(pair=pair_total).previous(result=F.col("pair"))
    expected_df = timeline.rows.withColumn("pair", pair_total).select(
        "number", F.lag("pair").over(make_ordered_window())
    )
    assert_same_rows(result.rows.select("number", "result"), to_tuples(expected_df))


def test_only_hot_keys_are_materialized_between_windows(strained, monkeypatch):
    timeline = Timeline.of(skewed_timeline(strained), ["key"], ["time", "number"])
    materialized_keys = set()

    def spy_materialize(df):
        materialized_keys.update(to_tuples(df.select("key")))
        return materialize(df)

    monkeypatch.setattr("matchmart.operators.timeline.materialize", spy_materialize)
    timeline.totals(total=F.col("value")).previous(before=F.col("total")).trailing(
        2, {"result": F.sum("before")}
    )
    assert materialized_keys == {(0,)}


@pytest.mark.parametrize("join", [hot_key_join, dimension_join])
@pytest.mark.parametrize("how", ["left", "semi"])
def test_salted_join_matches_standard_join(strained, join, how):
    df = skewed_timeline(strained)
    lookup_df = strained.createDataFrame(
        [(0, "x"), (0, "y"), (1, "z"), (None, "n")], "key int, tag string"
    )
    assert_same_rows(
        join(df, lookup_df, ["key"], ["number"], how),
        to_tuples(df.join(lookup_df, "key", how)),
    )


def test_only_hot_keys_are_salted(strained):
    df = skewed_timeline(strained)
    salt_counts_df = (
        HotKeys.find(df, ["key"])
        .scatter(df, ["number"])
        .groupBy("key")
        .agg(F.count_distinct(SALT_COLUMN))
    )
    assert {key: count for key, count in to_tuples(salt_counts_df) if count > 1} == {
        0: 8
    }


def test_fits_broadcast_respects_size_threshold(spark, strained):
    assert fits_broadcast(skewed_timeline(spark))
    assert not fits_broadcast(skewed_timeline(strained))


def test_latest_per_key_returns_all_columns_from_same_row(spark):
    versions = [(1, None, "c"), (1, 1, "a"), (1, 2, None), (2, None, "b")]
    df = spark.createDataFrame(versions, "key int, time int, tag string")
    assert_same_rows(
        get_latest_per_key(df, ["key"], ["time"], seen=F.count("*")),
        [(1, 2, None, 3), (2, None, "b", 1)],
    )


def test_checks_return_violations_and_only_not_null_flags_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id bigint")
    assert checks.not_null(df, "id").count() == 2
    assert to_tuples(checks.unique(df, "id")) == [(1, 2)]
    assert to_tuples(checks.accepted_values(df, "id", [1])) == [(2, 1)]
    assert to_tuples(
        checks.relationships(df, "id", df.filter("id IS DISTINCT FROM 1"), "id")
    ) == [(1, 2)]
    assert to_tuples(checks.expression_is_true(df, "id < 2")) == [(2,)]
