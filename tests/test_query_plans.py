"""Tests for the physical plan properties that keep jobs fast on large feeds."""

from __future__ import annotations

import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchmart.catalog import get_jobs
from matchmart.plans.build import Warehouse, select_models
from matchmart.plans.incremental import filter_by_load_time
from matchmart.plans.landing import land_finished_matches
from matchmart.session import materialize
from matchmart.sources import feed
from matchmart.sources.bodies import with_bodies
from matchmart.warehouse import marts, staging
from tests.comparing import assert_same_rows, to_tuples
from tests.feeds import config, document, entry, landing, table, write_feed


@pytest.fixture
def executed_plan(capsys):
    def explain(df, mode="simple"):
        df.collect()
        df.explain(mode)
        plan = capsys.readouterr().out
        return plan.partition("== Initial Plan ==")[0] if mode == "simple" else plan

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("source_path_audit", 0),
        ("dim_players", 1),
        ("team_stats_by_period", 1),
        ("expression_checks", 1),
        ("match_xg", 1),
        ("accepted_value_checks", 2),
        ("round_matches_discovered", 2),
    ],
)
def test_bodies_are_parsed_once_in_the_jvm_and_never_shuffled(
    strained, sample_dir, executed_plan, name, shuffles
):
    df = get_jobs()[name](strained, sample_dir)
    plan = executed_plan(df)
    assert plan.count("FileScan") == plan.count("from_json(") == 1
    assert plan.count("- Exchange") == shuffles
    assert "Python" not in plan
    shuffled_columns = " ".join(
        re.findall(r"Exchange\nInput (.*)", executed_plan(df, "formatted"))
    )
    assert ("match_id#" in shuffled_columns) == (shuffles > 0)
    assert "body#" not in shuffled_columns


@pytest.mark.parametrize("as_table", [True, False])
def test_selected_bodies_are_fetched_without_shuffle_or_broadcast(
    strained, tmp_path, executed_plan, as_table
):
    feed_dir = tmp_path / "a+b 100%"
    bodies = [
        json.dumps(document(match_id, matchName="Ünï"), ensure_ascii=False)
        for match_id in range(40)
    ]
    if as_table:
        write_feed(
            feed_dir,
            {"match_documents": [landing(*pair) for pair in enumerate(bodies)]},
        )
        (file,) = feed_dir.glob("match_documents.parquet/*")
        pq.write_table(pq.read_table(file), file, row_group_size=7)
    else:
        (feed_dir / "raw/json").mkdir(parents=True)
        for match_id, body in enumerate(bodies):
            (feed_dir / f"raw/json/{match_id}.json").write_text(body)
    landings = feed.read_landings_with_origin(strained, str(feed_dir))
    selected_df = landings.filter("source_file RLIKE '[37].json'")
    fetched_df = with_bodies(materialize(selected_df.drop("body")), landings).select(
        "landing_id", "body"
    )
    assert_same_rows(fetched_df, to_tuples(selected_df.select("landing_id", "body")))
    plan = executed_plan(fetched_df, "formatted")
    assert "Broadcast" not in plan
    assert "body#" not in " ".join(re.findall(r"Exchange\nInput (.*)", plan))


@pytest.mark.parametrize("as_table", [True, False])
def test_landing_fetches_and_writes_bodies_in_one_python_worker(
    strained, tmp_path, monkeypatch, capsys, as_table
):
    def capture_plan_and_materialize(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return materialize(df)

    feed_dir = tmp_path / "feed"
    root = tmp_path / "out"
    plans = []
    bodies = {
        match_id: json.dumps(document(match_id, matchName="Ünï"), ensure_ascii=False)
        for match_id in range(1, 151)
    }
    tables = {
        "team_configs": [config(1, "one"), config(2, "two")],
        "fixture_entries": [
            entry(match_id, match_id, finished=True) for match_id in bodies
        ],
    }
    if as_table:
        write_feed(
            feed_dir, {"match_documents": [landing(*pair) for pair in bodies.items()]}
        )
        (file,) = feed_dir.glob("match_documents.parquet/*")
        pq.write_table(pq.read_table(file), file, row_group_size=7)
    else:
        (feed_dir / "raw/json").mkdir(parents=True)
        for match_id, body in bodies.items():
            (feed_dir / f"raw/json/{match_id}.json").write_text(body)
    source_df = feed.read_landings_with_origin(strained, str(feed_dir))
    monkeypatch.setattr(
        "matchmart.plans.landing.materialize", capture_plan_and_materialize
    )
    land_finished_matches(
        *(table(strained, *pair) for pair in tables.items()), source_df, str(root)
    )

    landed_bodies = {
        (path.parts[-3], int(path.stem)): path.read_text()
        for path in root.glob("raw/json/*/*/*.json")
    }
    assert landed_bodies == {
        (team, match_id): body
        for team in ("one", "two")
        for match_id, body in bodies.items()
    }
    (write_plan,) = (plan for plan in plans if "modified_ns" in plan)
    python_operators = re.findall("MapInArrow.*", write_plan)
    assert len(python_operators) == 1
    assert "body#" not in python_operators[0]


def test_arrow_batches_of_bodies_stay_under_five_megabytes(spark, tmp_path):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        )

    body = json.dumps(document(1)).ljust(250_000)
    feed_dir = write_feed(
        tmp_path,
        {"match_documents": [landing(landing_id, body) for landing_id in range(80)]},
    )
    batch_sizes_df = feed.landings(spark.newSession(), feed_dir).mapInArrow(
        get_batch_sizes, "rows bigint, bytes bigint"
    )
    row_count, max_batch_bytes = batch_sizes_df.selectExpr(
        "sum(rows)", "max(bytes)"
    ).first()
    assert row_count == 80
    assert max_batch_bytes < 5_000_000


def test_small_league_dimension_is_broadcast_to_avoid_shuffling_lineups(
    spark, sample_dir, executed_plan
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = executed_plan(
        marts.PLAYER_PERFORMANCE.from_landings(feed.landings(session, sample_dir))
    )
    assert "BroadcastHashJoin" in plan
    assert "- Exchange" not in plan


def test_report_avoids_reparsing_and_shuffles_only_to_join_and_sort(
    strained, sample_dir, executed_plan
):
    plan = executed_plan(get_jobs()["report_match_results"](strained, sample_dir))
    assert "FileScan" not in plan
    assert plan.count("- Exchange") == 3


def test_model_prunes_unused_columns_from_shared_records(
    spark, sample_dir, tmp_path, executed_plan
):
    _, matches = Warehouse._parse(
        feed.landings(spark, sample_dir), select_models(), str(tmp_path)
    )
    read_schema = " ".join(
        re.findall(
            "ReadSchema.*", executed_plan(staging.dim_leagues(matches), "formatted")
        )
    )
    assert "league_name" in read_schema
    assert "lineup" not in read_schema


def test_freshness_check_prunes_body_column(spark, sample_dir, executed_plan):
    assert "body" not in executed_plan(
        get_jobs()["source_freshness"](spark, sample_dir)
    )


def test_incremental_run_pushes_down_load_time_filter(spark, sample_dir, executed_plan):
    recent_df = filter_by_load_time(
        feed.landings(spark, sample_dir), since="2025-01-01"
    ).select("landing_id")
    assert "GreaterThanOrEqual(loaded_at" in executed_plan(recent_df)
