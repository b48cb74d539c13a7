"""Tests for versioned tables, keyed object storage and plain-file sources."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchmart.extraction.queries import extraction_plan
from matchmart.plans.queries import land_finished_matches
from matchmart.quality.queries import document_quarantine
from matchmart.sources.feed import FILE_SOURCES, landings, register_source_views
from matchmart.sources.keyed import IDS_PER_RANGE, KeyedTable
from matchmart.sources.objects import with_object_content, writing_objects
from matchmart.sources.tables import Table
from matchmart.warehouse.queries import (
    load_country_reference,
    load_raw_matches,
    team_file_record_counts,
)
from tests.comparing import assert_same_rows, to_tuples
from tests.feeds import SEASON, document, write_feed


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).select(
                F.expr("if(id < 8, id, raise_error('stopped')) AS id")
            )
        )
    assert table.read().count() == 3
    table.replace(table.read().filter("id > 0"))
    assert_same_rows(table.read(), [(1,), (2,)])
    assert table.superseded()[0] == f"{tmp_path}/v00000001"


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "season string, number int")

    table = Table(spark, str(tmp_path), partition_by=["season"])
    table.replace(
        make_df(("a/b", 1), ("007", 2), (None, 3), ("2024–25 %", 4), ("gone", 5))
    )
    table.replace_where("season = 'a/b'", make_df(("a/b", 6), ("007", 7)))
    table.replace_where("season = 'a/b'", make_df(("a/b", 8)))
    table.replace_where("season = 'gone'", make_df())
    assert_same_rows(
        table.read(), [("a/b", 8), ("007", 2), (None, 3), ("2024–25 %", 4)]
    )
    assert table.superseded() == [f"{tmp_path}/v00000002"]


def test_out_of_order_upserts_keep_latest_row_across_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], ["time"], keep_least=["first"], compact_after=2
    )
    for row in [
        (1, 5, "b", 2),
        (1, 9, None, 3),
        (2, 1, "x", 4),
        (1, 2, "late", 1),
        (1, 9, "repeat", 5),
    ]:
        table.upsert(
            spark.createDataFrame([row], "key int, time int, tag string, first int")
        )
    assert_same_rows(table.read(), [(1, 9, None, 1), (2, 1, "x", 4)])


def test_only_frequently_upserted_partition_is_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    for rows in ([(1, "a"), (IDS_PER_RANGE, "far")], [(1, "b")], [(2, "c")]):
        table.upsert(spark.createDataFrame(rows, "key int, tag string"))
    assert_same_rows(table.read(), [(1, "b"), (2, "c"), (IDS_PER_RANGE, "far")])
    assert [path.parent.name for path in tmp_path.glob("*/part=1")] == ["v00000001"]
    assert table.superseded() == [f"{tmp_path}/v00000002"]


def test_recomputing_groups_removes_their_stale_rows(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "team int, number int, tag string")

    table = KeyedTable(spark, str(tmp_path), ["team", "number"])
    table.replace(make_df((1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (3, 1, "d")))
    table.recompute(
        lambda _: make_df((1, 2, "new")), make_df((1, 0, ""), (2, 0, "")), ["team"]
    )
    assert_same_rows(table.read(), [(1, 2, "new"), (3, 1, "d")])


def test_objects_round_trip_without_escaping_root(spark, tmp_path):
    content_by_key = {
        "a/1.json": "Ünï\r\n",
        "a b/é.json": "",
        "../../up.json": "{}",
        "a//1.json": "2",
        "a/%2F/1.json.gz": "3",
    }
    df = spark.createDataFrame(list(content_by_key.items()), "key string, text string")
    root = tmp_path / "inner" / "root"
    sizes_df = writing_objects(df, str(root), "key", "text")
    assert dict(to_tuples(sizes_df["key", "size"])) == {
        key: len(text.encode()) for key, text in content_by_key.items()
    }
    assert (
        dict(to_tuples(with_object_content(df.select("key"), str(root), "key", "text")))
        == content_by_key
    )
    assert [
        path.is_relative_to(root) for path in tmp_path.rglob("*") if path.is_file()
    ] == [True] * len(content_by_key)


def test_jobs_run_on_plain_file_sources(spark, tmp_path):
    fixture_entry = {
        "id": 11,
        "home": {"id": "1"},
        "away": {"id": 2},
        "status": {"finished": True},
    }
    files = {
        "raw/json/some team/2024_2025/11.json": json.dumps(document(11), indent=2),
        "raw/json/broken.json": "{",
        "config/teams/one.json": json.dumps(
            {"team_id": 1, "team_name": "one", "league_id": "7", "seasons": [SEASON]}
        ),
        "fixtures/7/2024_2025/today.json": json.dumps(
            {"fixtures": {"allMatches": [fixture_entry]}}
        ),
        "teams/1_one.json": "[{}, null]",
        "seeds/countries.csv": "country_code,country_name,confederation,member_since\r\nXA,Aland,North,1901\r\n",
    }
    for name, text in files.items():
        Path(tmp_path, name).parent.mkdir(parents=True, exist_ok=True)
        Path(tmp_path, name).write_text(text)
    data_dir = str(tmp_path)
    assert to_tuples(
        load_raw_matches(spark, data_dir).select("source_file", "match_id")
    ) == [(next(iter(files)), 11)]
    assert to_tuples(
        extraction_plan(spark, data_dir).select("task_id", "league_id")
    ) == [("extract_one_2024_2025", 7)]
    assert to_tuples(
        land_finished_matches(spark, data_dir).select("match_id", "outcome")
    ) == [(11, "landed")]
    assert to_tuples(team_file_record_counts(spark, data_dir)) == [
        ("teams/1_one.json", 1, 2)
    ]
    assert to_tuples(load_country_reference(spark, data_dir)) == [
        (2, "XA", "Aland", "North", 1901)
    ]
    session = spark.newSession()
    register_source_views(session, data_dir)
    assert {view for _, view, _ in session.sql("SHOW VIEWS").collect()} == set(
        FILE_SOURCES
    )


def test_hidden_and_empty_files_are_not_skipped(spark, tmp_path):
    files = {
        "a/empty.json": "",
        "_b/2024_2025/3.json": json.dumps(document(3)),
        "a/.4.json": json.dumps(document(4, leagueId=8)),
    }
    for name, text in files.items():
        Path(tmp_path, "raw/json", name).parent.mkdir(parents=True, exist_ok=True)
        Path(tmp_path, "raw/json", name).write_text(text)
    assert_same_rows(
        load_raw_matches(spark, str(tmp_path)).select("match_id"), [(3,), (4,)]
    )
    quarantined_df = document_quarantine(spark, str(tmp_path)).select(
        "source_file", "reason"
    )
    assert to_tuples(quarantined_df) == [("raw/json/a/empty.json", "empty")]
    assert_same_rows(
        landings(spark, str(tmp_path)).select("source_league_id"), [(0,), (7,), (8,)]
    )


def test_injected_end_sentinel_does_not_mask_trailing_text(spark, tmp_path):
    malformed_file = {
        "file_name": "teams/1_a.json",
        "content": '[{}],{"_end":true}] junk',
    }
    assert (
        to_tuples(
            team_file_record_counts(
                spark, write_feed(tmp_path, {"team_files": [malformed_file]})
            )
        )
        == []
    )
