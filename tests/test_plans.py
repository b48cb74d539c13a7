"""Tests for pipelines that persist their output: reruns, partial runs and recovery after an interruption."""

from __future__ import annotations

import json

import pytest

from matchmart.plans import queries, zones
from matchmart.plans.build import SOURCE_VIEW, Warehouse, select_models
from matchmart.plans.daily import DailyRun
from matchmart.plans.incremental import MergedMatchFacts, ReprocessedMatchFacts
from matchmart.quality.model_tests import CONTENT_TESTS
from matchmart.sources import feed
from matchmart.sources.tables import Table
from tests.comparing import assert_same_rows, to_tuples
from tests.feeds import (
    SEASON,
    config,
    day,
    document,
    entry,
    landed,
    landing,
    starters,
    write_feed,
)

MATCH_JSON = json.dumps(
    document(11, content=starters({"id": 5, "name": "Ünï"})),
    indent=1,
    ensure_ascii=False,
)


@pytest.fixture
def two_teams(tmp_path):
    tables = {
        "team_configs": [config(1, "one", SEASON, "2023/2024"), config(2, "two")],
        "fixture_entries": [
            entry(1, 11, finished=True),
            entry(2, 12, (1, 3), finished=True),
            entry(3, 13),
        ],
        "match_documents": [
            landing(1, document(11, status="started")),
            landing(2, MATCH_JSON),
            landing(3, document(13)),
        ],
    }
    return write_feed(tmp_path / "feed", tables)


def read_landed_files(root):
    return {
        str(path.relative_to(root)): path.read_text()
        for path in root.glob("raw/json/**/*")
        if path.is_file()
    }


def test_single_task_and_full_landings_overwrite_only_their_own_keys(
    spark, two_teams, tmp_path
):
    root = tmp_path / "out"
    team_two_key = "raw/json/two/2024_2025/11.json"
    queries.land_finished_matches(
        spark, two_teams, str(root), config_file="config/two.json", season=SEASON
    )
    assert read_landed_files(root) == {team_two_key: MATCH_JSON}

    (root / team_two_key).write_text("outdated")
    (root / "raw/json/other.json").write_text("kept")
    manifest = queries.land_finished_matches(spark, two_teams, str(root))
    assert read_landed_files(root) == {
        "raw/json/one/2024_2025/11.json": MATCH_JSON,
        team_two_key: MATCH_JSON,
        "raw/json/other.json": "kept",
    }
    assert to_tuples(
        manifest.filter("outcome = 'no_details'").select("team_name", "match_id")
    ) == [("one", 12)]


def test_interrupted_daily_run_resumes_after_last_recorded_stage(
    spark, two_teams, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    sources = [
        read(spark, two_teams)
        for read in (feed.team_configs, feed.fixture_entries, feed.landings)
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "sizes", interrupt)
        DailyRun(spark, str(tmp_path), "monday").run(*sources)

    run = DailyRun(spark, str(tmp_path), "monday")
    counts = run.run(*(source.limit(0) for source in sources))
    assert counts["land"] == {"landed": 2, "no_details": 1}
    assert (
        counts["build"]["dim_teams"],
        counts["build"]["mart_player_performance"],
    ) == (2, 1)
    assert list(counts["test"].values()) == [0] * 4
    assert to_tuples(run.landed_matches()) == [
        (11, 2, day(0), "finished", 1, 0, "home_win", 1, 0)
    ]


def test_daily_run_ignores_other_landings_and_skips_unchanged_objects(
    spark, two_teams, tmp_path
):
    def get_file_stats():
        return {
            path: (path.stat().st_ino, path.stat().st_mtime_ns)
            for path in root.glob("raw/json/**/*.json")
        }

    root = tmp_path / "out"
    initial_rows = to_tuples(
        queries.daily_refresh(spark, two_teams, str(root), "monday")
    )
    initial_stats = get_file_stats()
    queries.land_finished_matches(
        spark, two_teams, str(root), config_file="config/two.json"
    )
    for run_id in ("monday", "tuesday"):
        assert (
            to_tuples(queries.daily_refresh(spark, two_teams, str(root), run_id))
            == initial_rows
        )
    assert get_file_stats() == initial_stats

    write_feed(tmp_path / "feed", {"match_documents": [landing(4, MATCH_JSON + " ")]})
    queries.land_finished_matches(spark, two_teams, str(root))
    assert list(read_landed_files(root).values()) == [MATCH_JSON + " "] * 2


def test_published_marts_are_queryable_by_name_and_reflect_latest_publish(
    spark, tmp_path
):
    def publish(name, *documents, **options):
        feed_dir = write_feed(
            tmp_path / name,
            {"match_documents": [landing(*pair) for pair in enumerate(documents)]},
        )
        return to_tuples(
            queries.publish_marts_catalog(
                spark, feed_dir, f"{tmp_path}/my out", **options
            )
        )

    assert publish("first", document(1), schema="gold") == [
        ("gold.mart_match_details", 7, 1, 1, day(0), day(0))
    ]
    spark.range(2).write.saveAsTable("gold.other")
    publish("second", document(2), schema="gold")
    publish("unread", schema="again", as_stored=True)
    for session in (spark, spark.newSession()):
        for schema in ("gold", "again"):
            assert to_tuples(
                session.sql(f"SELECT match_id FROM {schema}.mart_match_details")
            ) == [(2,)]
    assert (
        spark.table("gold.other").count(),
        spark.table("gold.mart_team_statistics").count(),
    ) == (2, 0)


def test_models_are_selected_by_layer_or_name():
    assert [model.name for model in select_models(["dim_teams", "marts"])] == [
        "dim_teams",
        "mart_match_details",
        "mart_player_performance",
        "mart_team_statistics",
    ]
    with pytest.raises(ValueError, match="No such model or layer: gold"):
        select_models(["gold"])


def test_warehouse_build_validation_and_partial_rebuild(spark, tmp_path):
    invalid_lineup = {
        "lineup": {
            "homeTeam": {"id": 99, "starters": [{"performance": {"rating": 11}}]}
        }
    }
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.build(
        landed(
            spark, document(1, content=invalid_lineup), document(2, leagueName="New")
        ),
        run_at=day(1),
    )
    assert spark.table(SOURCE_VIEW).count() == spark.table("raw_matches").count() == 2

    default_results = warehouse.test()
    assert not default_results.passed()
    assert_same_rows(
        default_results.failures,
        [("mart_match_details", "unique", "match_id", key) for key in "12"],
    )
    content_results = warehouse.test(CONTENT_TESTS)
    assert content_results.summary.count() == len(CONTENT_TESTS)
    assert_same_rows(
        content_results.failures.select("column_name", "value"),
        [("team_id", "99"), ("rating", "11.0")],
    )
    assert Table(spark, f"{tmp_path}/tests/failures").read().count() == 4
    assert Table(spark, f"{tmp_path}/tests/summary").read().count() == 4 + len(
        CONTENT_TESTS
    )

    warehouse.build(landed(spark, document(1)), ["mart_match_details"], run_at=day(2))
    assert to_tuples(
        warehouse.read("mart_match_details").select("match_id", "updated_at")
    ) == [(1, day(2))]
    assert (
        to_tuples(warehouse.read("fact_matches").select("inserted_at"))
        == [(day(1),)] * 2
    )
    assert warehouse.test().passed()
    assert Table(spark, f"{tmp_path}/tests/failures").read().count() == 2

    new_session = spark.newSession()
    Warehouse(new_session, str(tmp_path)).publish()
    assert to_tuples(new_session.sql("SELECT result FROM mart_match_details")) == [
        ("home_win",)
    ]


def test_reexporting_season_overwrites_only_that_season(spark, tmp_path):
    def make_match(match_id, season):
        return document(
            match_id, parentLeagueSeason=season, content=starters({"id": 5})
        )

    zones.export_zones(
        landed(spark, make_match(1, "a/b"), make_match(2, "c"), make_match(3, "")),
        str(tmp_path),
    )
    zones.export_zones(
        landed(spark, document(4, parentLeagueSeason="c"), make_match(5, "a/b")),
        str(tmp_path),
        ["c"],
    )
    zone_dfs = {
        zone: zones.get_zone_table(spark, str(tmp_path), zone).read()[
            "match_id", "season"
        ]
        for zone in zones.ZONES
    }
    assert_same_rows(zone_dfs["matches"], [(1, "a/b"), (4, "c"), (3, None)])
    assert_same_rows(zone_dfs["players"], [(1, "a/b"), (3, None)])


def test_merge_is_idempotent_and_full_refresh_rebuilds_table(spark, tmp_path):
    facts = MergedMatchFacts(spark, str(tmp_path))
    landings = landed(spark, document(1), document(2), document(1, score=(None, 4)))
    landings_by_run = {
        1: landings.filter("landing_id < 3"),
        2: landings.filter("landing_id = 3"),
    }
    for run_no in (1, 2, 1, 2):
        facts.merge(landings_by_run[run_no], run_no)
    columns = ("match_id", "home_score", "inserted_run", "updated_run")
    assert_same_rows(facts.read().select(*columns), [(1, None, 1, 2), (2, 1, 1, 1)])
    facts.full_refresh(landings_by_run[2], 3)
    assert to_tuples(facts.read().select(*columns)) == [(1, None, 3, 3)]


def test_reprocessing_updates_matches_rescheduled_into_or_out_of_window(
    spark, tmp_path
):
    initial_docs = [
        document(1, on_day=0),
        document(2, on_day=20),
        document(3, on_day=0),
    ]
    new_docs = [
        document(1, on_day=20),
        document(2, on_day=0),
        document(3, on_day=1),
        document(4),
        document(5, on_day=10),
    ]
    facts = ReprocessedMatchFacts(spark, str(tmp_path))
    facts.build(landed(spark, *initial_docs))
    for _ in range(2):
        facts.reprocess(landed(spark, *initial_docs, *new_docs), day(10))
        assert_same_rows(
            facts.read().select("match_id", "kickoff", "reprocessed"),
            [
                (1, day(20), True),
                (2, day(0), True),
                (3, day(0), False),
                (5, day(10), True),
            ],
        )
