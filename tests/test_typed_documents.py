"""Tests that jobs return the same rows from stored typed documents as from raw JSON, and prune unused columns."""

from __future__ import annotations

import pytest

from matchmart.catalog import get_jobs
from matchmart.sources.feed import TYPED_DOCUMENTS_SETTING
from matchmart.sources.tables import read_split_outputs
from matchmart.warehouse.queries import (
    dim_leagues,
    fact_match_info,
    typed_document_read,
)
from tests.awkward import generate_edge_case_feed
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples
from tests.feeds import document, landing, starters, write_feed

# Together, these jobs cover every section of a document.
JOBS = (
    "dim_teams",
    "dim_players",
    "fact_matches",
    "fact_match_info",
    "fact_shots",
    "fact_player_stats",
    "fact_match_events",
    "goal_and_red_card_events",
    "team_form_entries",
    "head_to_head_entries",
    "round_matches_discovered",
    "team_stats_by_period",
    "mart_team_statistics",
    "section_completeness",
)


@pytest.fixture(scope="module")
def from_typed(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("typed")
    session = spark.newSession()
    typed_document_read(spark, awkward_dir, str(output_dir))
    session.conf.set(TYPED_DOCUMENTS_SETTING, f"{output_dir}/raw/typed")
    return session


@pytest.fixture(scope="module")
def bodiless_dir(tmp_path_factory):
    landings = [
        row | {"body": None} for row in generate_edge_case_feed()["match_documents"]
    ]
    return write_feed(
        tmp_path_factory.mktemp("bodiless"), {"match_documents": landings}
    )


def test_rejects_stale_typed_documents(from_typed, tmp_path):
    first, *rest = generate_edge_case_feed()["match_documents"]
    with pytest.raises(ValueError, match="run typed_document_read again"):
        dim_leagues(
            from_typed,
            write_feed(
                tmp_path, {"match_documents": [first | {"landing_id": -1}, *rest]}
            ),
        )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_using_only_typed_documents(
    from_typed, awkward_dir, bodiless_dir, name
):
    job = get_jobs()[name]
    assert_matches_sql(job(from_typed, bodiless_dir), job, awkward_dir)


def test_scan_prunes_unused_columns(from_typed, bodiless_dir, capsys):
    dim_leagues(from_typed, bodiless_dir).explain("formatted")
    (read_schema,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    )
    assert "leagueName" in read_schema
    assert not any(column in read_schema for column in ("matchName", "content", "body"))


def test_preserves_officials_awarded_results_and_optional_fields(spark, tmp_path):
    events = [
        {"type": "Goal"},
        {"type": "Half", "halfStrShort": "HT"},
        {"type": "Goal", "goalDescription": "Header"},
    ]
    facts = {
        "infoBox": {"Referee": {"name": "R"}, "Stadium": {"country": "C"}},
        "events": {"events": events},
    }
    content = starters({"isCaptain": "true"}) | {
        "matchFacts": facts,
        "shotmap": {"shots": [{"goalCrossedZ": 1.5}]},
    }
    awarded_match = document(1, content=content)
    awarded_match["header"]["status"]["awarded"] = True
    data_dir = write_feed(
        tmp_path,
        {"match_documents": [landing(1, awarded_match), landing(2, document(2))]},
    )
    assert_same_rows(
        fact_match_info(spark, data_dir).drop(
            "match_status", "home_score", "away_score"
        ),
        [(1, True, "R", "C", [None, "Header"], ["HT"]), (2, None, None, None, [], [])],
    )

    typed_document_read(spark, data_dir, f"{tmp_path}/out")
    typed_df = (
        read_split_outputs(spark, f"{tmp_path}/out/raw/typed")
        .accepted.filter("match_id = 1")
        .select("document.content.*")
    )
    details_df = typed_df.select(
        "lineup.homeTeam.starters.isCaptain", "shotmap.shots.goalCrossedZ"
    )
    assert to_tuples(details_df) == [([True], [1.5])]
