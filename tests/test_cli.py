"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from matchmart.catalog import get_jobs
from matchmart.cli import main
from matchmart.sources.tables import Table
from tests.feeds import document, landing, write_feed


@pytest.fixture
def renamed_league(tmp_path):
    matches = [
        document(1),
        document(2, on_day=1),
        document(3, on_day=2, leagueName="New"),
    ]
    return write_feed(
        tmp_path / "feed",
        {
            "match_documents": [
                landing(*indexed_match) for indexed_match in enumerate(matches)
            ]
        },
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_output(
    spark, renamed_league, tmp_path, capsys
):
    output_path = str(tmp_path / "form")
    assert (
        main(
            [
                "rolling_team_form",
                renamed_league,
                "--games",
                "1",
                "--save-to",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert "6 rows" in capsys.readouterr().out
    assert (
        Table(spark, output_path).read().selectExpr("max(prior_games)").first()[0] == 1
    )


def test_failed_key_check_returns_nonzero_exit_code(spark, renamed_league):
    assert (
        main(["warehouse_key_tests", renamed_league, "--select", "fact_matches"], spark)
        == 0
    )
    assert main(["warehouse_key_tests", renamed_league], spark) == 1
