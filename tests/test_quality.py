"""Tests for data quality jobs on handwritten input. The invalid documents here are synthetic."""

from __future__ import annotations

import json
from datetime import timedelta

from matchmart.quality import intake, lateness, rules
from tests.comparing import assert_same_rows, to_tuples
from tests.feeds import day, document, entry, landed, landing, table


def test_landing_is_quarantined_with_first_matching_reason(spark, tmp_path):
    bodies_by_reason = {
        "empty": " \r\n",
        "malformed": '{"general": {}} and more',
        "not_object": "[]",
        "no_general": '{"general": []}',
        "no_match_id": document("pending"),
        "no_kickoff": document(1, (1, 1), matchTimeUTCDate="TBC"),
        "bad_teams": document(1, (1, None), score=()),
        "bad_score": document(1, score=(1, -1)),
    }
    unfinished_match = document(1, score=(), status="started", unknown="extra")
    valid_df, quarantined_df = intake.quarantine(
        landed(spark, *bodies_by_reason.values(), unfinished_match), str(tmp_path)
    )
    assert_same_rows(
        quarantined_df.select("landing_id", "reason"), enumerate(bodies_by_reason, 1)
    )
    assert to_tuples(valid_df.select("body")) == [(json.dumps(unfinished_match),)]


def test_expression_checks_accept_custom_rules(spark):
    landings = landed(spark, document(1, score=(31, 40)), document(2, score=(None, 3)))
    custom_rules = {"plausible_score": ("array(home_score, away_score)", "it < 30")}
    assert to_tuples(rules.expression_checks(landings, custom_rules)) == [
        ("plausible_score", 1, 2)
    ]


def test_freshness_warns_or_errors_only_above_thresholds(spark):
    checked_at = day(9)
    age_seconds_by_league = {
        1: 12 * 3600,
        2: 12 * 3600 + 1,
        3: 24 * 3600,
        4: 24 * 3600 + 1,
        5: -1,
    }
    rows = [
        landing(
            league_id,
            None,
            source_league_id=league_id,
            loaded_at=checked_at - timedelta(seconds=age),
        )
        for league_id, age in age_seconds_by_league.items()
    ]
    sources = table(spark, "match_documents", rows), table(
        spark, "fixture_entries", [entry(9, "pending")]
    )
    freshness_df = lateness.source_freshness(*sources, checked_at).select(
        "league_id", "freshness"
    )
    assert dict(to_tuples(freshness_df)) == {
        1: "pass",
        2: "warn",
        3: "warn",
        4: "error",
        7: "pass",
    }


def test_reprocessing_window_coverage_uses_last_result_change(spark):
    scores_by_day = {0.5: (1, 0), 1.5: (2, 0), 3: (1, 0), 20: (1, 0)}
    rows = [
        landing(i, document(1, score=score), load_day)
        for i, (load_day, score) in enumerate(scores_by_day.items())
    ]
    coverage = lateness.reprocessing_window_coverage(
        table(spark, "match_documents", rows), [1, 2, 3]
    )
    assert dict(to_tuples(coverage.select("window_days", "settled"))) == {
        1: 0,
        2: 0,
        3: 1,
    }
