"""Tests for warehouse models on handcrafted documents, and for their storage guarantees."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq

from matchmart.quality.intake import quarantine
from matchmart.sources import feed
from matchmart.sources.tables import Table
from matchmart.warehouse import marts, queries, raw, seeds, staging
from matchmart.warehouse.history import FixtureHistory
from matchmart.warehouse.team_files import parse_metadata_records
from tests.awkward import generate_edge_case_feed
from tests.comparing import assert_matches_sql, assert_same_rows, to_dicts, to_tuples
from tests.feeds import day, document, landed, starters, table


def stats(*items, period="All"):
    return {
        "stats": {
            "Periods": {period: {"stats": [{"title": "Top", "stats": list(items)}]}}
        }
    }


def test_parses_attendance_and_stadium_as_scalar_or_object(spark):
    info_boxes = [
        {"Attendance": 81000, "Stadium": {"name": "Arena", "city": "Town"}},
        {"Attendance": {"number": 81000}, "Stadium": "Ground"},
        {"Attendance": "n/a", "Stadium": 5},
    ]
    landings_df = landed(
        spark,
        *(
            document(i, content={"matchFacts": {"infoBox": box}})
            for i, box in enumerate(info_boxes)
        ),
    )
    home_teams_df = staging.DIM_TEAMS.from_landings(landings_df).filter(
        "team_side = 'home'"
    )
    assert_same_rows(
        home_teams_df.select("stadium_capacity", "stadium_name", "stadium_city"),
        [(81000, "Arena", "Town"), (81000, "Ground", None), (None, None, None)],
    )


def test_missing_score_handling_differs_by_mart(spark):
    landings_df = landed(
        spark,
        document(1, score=[3], content=starters({"id": 5}) | stats({"stats": [1, 1]})),
    )
    assert marts.MATCH_DETAILS.from_landings(landings_df).first()["result"] is None
    assert (
        marts.PLAYER_PERFORMANCE.from_landings(landings_df).first()["match_result"]
        == "loss"
    )
    assert (
        marts.TEAM_STATISTICS.from_landings(landings_df).first()["match_result"]
        == "draw"
    )


def test_rating_categories_include_their_lower_bounds(spark):
    categories = {
        None: "poor",
        7.5: "excellent",
        7.49: "good",
        6.5: "good",
        5.5: "average",
        5.49: "poor",
    }
    landings_df = landed(
        spark,
        document(
            1, content=starters(*({"performance": {"rating": r}} for r in categories))
        ),
    )
    ratings_df = marts.PLAYER_PERFORMANCE.from_landings(landings_df).select(
        "rating", "performance_category"
    )
    assert dict(to_tuples(ratings_df)) == categories


def test_skips_headings_and_marks_unparseable_stats_as_tied(spark):
    content = stats(
        {"key": "heading", "type": "title", "stats": [2, 1]},
        {"key": "untyped", "stats": [3.1, 2]},
        {"key": "text", "type": "text", "stats": ["12 (54%)", "9 (40%)"]},
        {"key": "short", "stats": [1]},
    )
    stats_df = marts.TEAM_STATISTICS.from_landings(
        landed(spark, document(1, content=content))
    )
    assert dict(to_tuples(stats_df.select("stat_key", "stat_advantage"))) == {
        "untyped": "home_advantage",
        "text": "tied",
        "short": "tied",
    }


def test_substitution_time_uses_first_event_matching_role(spark):
    events = [
        {"type": "subOut", "time": 70},
        {"type": "subIn", "time": 46},
        {"type": "subOut", "time": 60},
    ]
    player = {"performance": {"substitutionEvents": events}}
    content = {
        "lineup": {
            "awayTeam": {
                "starters": [player],
                "subs": [player],
                "unavailable": [player],
            }
        }
    }
    players_df = staging.DIM_PLAYERS.from_landings(
        landed(spark, document(1, content=content))
    )
    assert_same_rows(
        players_df.select("role", "sub_in_time", "sub_out_time"),
        [("starter", None, 70), ("sub", 46, None), ("unavailable", None, None)],
    )


def test_renamed_league_duplicates_matches_in_mart(spark):
    landings_df = landed(
        spark,
        document(1),
        document(2, on_day=1, leagueName="New"),
        document(3, leagueId=None),
    )
    assert_same_rows(
        marts.MATCH_DETAILS.from_landings(landings_df).select(
            "match_id", "league_name"
        ),
        [(1, "Test League"), (1, "New"), (2, "Test League"), (2, "New"), (3, None)],
    )
    assert to_tuples(
        staging.latest_league_names(landings_df).select("league_name", "versions")
    ) == [("New", 2)]


def test_fact_stats_supports_custom_period(spark):
    landings_df = landed(
        spark, document(1, content=stats({"stats": [59, "1.50"]}, period="1st. half"))
    )
    stats_df = staging.build_fact_stats_model("1st. half").from_landings(landings_df)
    assert to_tuples(stats_df.select("period", "home_value", "away_value")) == [
        ("1st. half", "59", "1.50")
    ]


def test_staging_model_registers_view_with_audit_columns(spark, awkward_dir):
    result_df = queries.fact_matches(spark, awkward_dir)
    assert spark.table("fact_matches").columns == [
        *result_df.columns,
        "inserted_at",
        "updated_at",
    ]


def test_mart_is_sorted_timestamped_and_overwritten_on_rerun(
    spark, awkward_dir, tmp_path
):
    model = marts.PLAYER_PERFORMANCE
    mart_df = model.from_landings(feed.landings(spark, awkward_dir))
    model.store(mart_df, str(tmp_path), day(1))
    assert to_tuples(
        model.store(mart_df, str(tmp_path), day(2)).groupBy("inserted_at").count()
    ) == [(day(2), mart_df.count())]
    stored_rows = [
        row
        for file in sorted(tmp_path.glob("v00000002/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    sort_keys = [
        (
            row["player_id"] is None,
            row["player_id"],
            -row["match_date"].timestamp() if row["match_date"] else 0,
        )
        for row in stored_rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_reports_are_sorted_descending_with_nulls_last(spark, awkward_dir):
    sort_columns = {
        queries.report_match_results: "match_datetime",
        queries.report_player_ratings: "avg_rating",
    }
    for report, column in sort_columns.items():
        values = [row[column] for row in report(spark, awkward_dir).collect()]
        non_null_values = sorted(
            (value for value in values if value is not None), reverse=True
        )
        assert values == non_null_values + [None] * values.count(None)


def test_raw_documents_are_stored_unchanged_in_exactly_one_output(
    spark, awkward_dir, tmp_path
):
    landings_df = feed.landings(spark, awkward_dir)
    source_rows = to_tuples(landings_df.select("landing_id", "body"))
    for job in (raw.load_raw_matches, quarantine):
        job(landings_df, str(tmp_path))
        accepted, rejected = (
            to_tuples(df.select("landing_id", "body"))
            for df in job(landings_df, str(tmp_path))
        )
        assert accepted and rejected
        assert_same_rows(accepted + rejected, source_rows)
    current_ids = {
        row["landing_id"]
        for row in to_dicts(raw.store_current_documents(landings_df, str(tmp_path)))
    }
    stored_df = Table(spark, str(tmp_path)).read().select("landing_id", "body")
    assert_same_rows(stored_df, [row for row in source_rows if row[0] in current_ids])


def test_typed_document_nulls_only_unparseable_fields(spark, tmp_path):
    shots = {
        "shotmap": {"shots": [{"x": "1.5", "min": "n/a", "situation": 3, "new": 1}, 4]}
    }
    typed_df, rejected_df = raw.store_typed_documents(
        landed(spark, document(1, content=shots), "<html>"), str(tmp_path)
    )
    shots_df = typed_df.select(
        *(
            f"document.content.shotmap.shots.{name}"
            for name in ("x", "min", "situation")
        )
    )
    assert to_tuples(shots_df) == [([1.5, None], [None, None], ["3", None])]
    assert to_tuples(rejected_df.select("landing_id", "body")) == [(2, "<html>")]


def test_fixture_history_handles_out_of_order_and_overlapping_batches(
    spark, awkward_dir, tmp_path
):
    entries = generate_edge_case_feed()["fixture_entries"]
    history = FixtureHistory(spark, str(tmp_path))
    Random(1).shuffle(entries)
    for batch in (entries[:100], entries[100:], entries[50:150]):
        history.apply(table(spark, "fixture_entries", batch))
    assert_matches_sql(history.read(), queries.fixture_snapshot_history, awkward_dir)


def test_quarantines_malformed_csv_lines(spark, awkward_dir, tmp_path):
    _, rejected_df = seeds.load_seed(
        feed.country_lines(spark, awkward_dir), seeds.COUNTRY_COLUMNS, str(tmp_path)
    )
    assert sorted(line[:2] for _, line in to_tuples(rejected_df)) == ["XC", "XD", "XE"]


def test_extracts_arbitrary_json_path_from_team_file(spark):
    files_df = table(
        spark,
        "team_files",
        [{"file_name": "a.json", "content": '[1, {"kit": [{}, {"since": "1902"}]}]'}],
    )
    assert to_tuples(
        parse_metadata_records(files_df, {"since": ("$.kit[1].since", "int")})
    ) == [("a.json", 2, 1902)]
