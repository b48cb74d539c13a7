"""Test that streaming results match batch results after out-of-order input, mid-batch failures and restarts."""

from __future__ import annotations

import json
import os
import time

import pytest

from matchmart.sources.folders import VersionedFolder
from matchmart.sources.keyed import IDS_PER_RANGE, KeyedTable
from matchmart.streaming import queries
from matchmart.warehouse.history import FixtureHistory
from tests.awkward import generate_edge_case_feed
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples
from tests.feeds import (
    document,
    entry,
    make_forecast,
    landing,
    starters,
    table,
    write_feed,
)

NUM_BATCHES = 3

UPSERT_JOBS = (
    queries.stream_upsert_match_facts,
    queries.stream_replace_lineups,
    queries.stream_daily_match_counts,
    queries.stream_fixture_completions,
    queries.stream_team_form,
    queries.stream_forecast_outcomes,
)


def write_batch(folder, batch_index):
    """Append one batch of the feed, with file timestamps a month earlier than those of the previous batch."""
    existing_files = set(folder.glob("*.parquet/*"))
    write_feed(
        folder,
        {
            name: rows[batch_index::NUM_BATCHES]
            for name, rows in generate_edge_case_feed().items()
        },
    )
    for path in set(folder.glob("*.parquet/*")) - existing_files:
        os.utime(path, (time.time() - batch_index * 30 * 86_400,) * 2)
    return str(folder)


@pytest.fixture
def run_after(spark, tmp_path):
    """Return a function that writes landings to one new file, then runs a job on the accumulated feed."""

    def run(job, *landings):
        return job(
            spark,
            write_feed(tmp_path / "feed", {"match_documents": landings}),
            str(tmp_path / "out"),
        )

    return run


@pytest.mark.parametrize("job", UPSERT_JOBS)
def test_restart_after_mid_batch_failure_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, job
):
    original_commit = VersionedFolder.commit
    output_dir = str(tmp_path / "out")

    def commit_then_fail(versioned_folder, version, **metadata):
        original_commit(versioned_folder, version, **metadata)
        raise InterruptedError("stopped after writing")

    job(spark, write_batch(tmp_path, 0), output_dir)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after writing"
    ):
        patch.setattr(VersionedFolder, "commit", commit_then_fail)
        job(spark, write_batch(tmp_path, 1), output_dir)
    assert_matches_sql(
        job(spark, write_batch(tmp_path, 2), output_dir), job, str(tmp_path)
    )


def test_appends_each_landing_exactly_once_across_runs(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for batch_index in range(NUM_BATCHES):
        queries.stream_raw_matches(
            spark, write_batch(tmp_path, batch_index), output_dir
        )
    assert_matches_sql(
        queries.stream_raw_matches(spark, str(tmp_path), output_dir),
        queries.stream_raw_matches,
        str(tmp_path),
    )


def test_streams_raw_json_files(spark, tmp_path):
    folder = tmp_path / "my feed" / "raw" / "json" / "a team"
    folder.mkdir(parents=True)
    for name, text in {"1.json": json.dumps(document(1)), "2.json": "<html>"}.items():
        (folder / name).write_text(text)
        raw_df = queries.stream_raw_matches(
            spark, str(tmp_path / "my feed"), str(tmp_path / "out")
        )
    assert_same_rows(
        raw_df.select("source_file", "destination"),
        [("raw/json/a team/1.json", "raw"), ("raw/json/a team/2.json", "quarantine")],
    )


def test_overwritten_json_file_is_ingested_as_correction(spark, tmp_path):
    file = tmp_path / "raw" / "json" / "1.json"
    file.parent.mkdir(parents=True)
    for goals in (1, 5):
        file.write_text(json.dumps(document(1, score=(goals, 0))))
        facts_df = queries.stream_upsert_match_facts(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert to_tuples(facts_df.select("match_id", "home_score")) == [(1, goals)]
    assert (
        queries.stream_raw_matches(spark, str(tmp_path), str(tmp_path / "out")).count()
        == 2
    )


@pytest.fixture
def partitions_read(monkeypatch):
    """Return a function that starts recording the partitions scanned by each keyed table read."""

    def start_recording():
        original_scan, reads = KeyedTable._scan, []
        monkeypatch.setattr(
            KeyedTable,
            "_scan",
            lambda table, writes: reads.append(set(writes))
            or original_scan(table, writes),
        )
        return reads

    return start_recording


@pytest.mark.parametrize(
    ("job", "result_reads"),
    [
        (queries.stream_daily_match_counts, 1),
        (queries.stream_team_form, 1),
        (queries.stream_forecast_outcomes, 1),
        (queries.stream_watermark_cutoff, 4),
    ],
)
def test_single_match_batch_reads_only_affected_partitions(
    spark, tmp_path, partitions_read, job, result_reads
):
    def run(*range_indexes, later=0):
        match_ids = [
            range_index * IDS_PER_RANGE + later for range_index in range_indexes
        ]
        days = [range_index * 200 + later for range_index in range_indexes]
        landings = [
            landing(
                match_id,
                document(match_id, (match_id, match_id + 1), on_day=day),
                day + 1,
            )
            for match_id, day in zip(match_ids, days)
        ]
        forecasts = [
            make_forecast(match_id, match_id, 0.5, 0.3, 0.2) for match_id in match_ids
        ]
        job(
            spark,
            write_feed(
                tmp_path, {"match_documents": landings, "forecast_log": forecasts}
            ),
            f"{tmp_path}/out",
        )

    run(0, 1, 2)
    reads = partitions_read()
    run(2, later=5)
    assert max(map(len, reads[:-result_reads])) == 1
    assert max(map(len, reads)) == 3


def test_single_fixture_fetch_reads_only_affected_partition(
    spark, tmp_path, partitions_read
):
    history = FixtureHistory(spark, str(tmp_path))
    history.apply(
        table(
            spark,
            "fixture_entries",
            [
                entry(range_index, range_index * IDS_PER_RANGE)
                for range_index in range(3)
            ],
        )
    )
    reads = partitions_read()
    history.apply(table(spark, "fixture_entries", [entry(5, 0, finished=True)]))
    assert set().union(*reads) == {0}
    assert history.read().count() == 4


def test_stale_document_does_not_restore_deleted_lineup(run_after):
    with_lineup = document(1, content=starters({"id": 5}))
    assert (
        run_after(queries.stream_replace_lineups, landing(2, with_lineup)).count() == 1
    )
    assert (
        run_after(queries.stream_replace_lineups, landing(3, document(1))).count() == 0
    )
    assert (
        run_after(queries.stream_replace_lineups, landing(1, with_lineup)).count() == 0
    )


def test_team_form_reflects_retracted_results_and_team_corrections(run_after):
    def run_team_form(*landings):
        return dict(
            to_tuples(
                run_after(queries.stream_team_form, *landings).select("team_id", "form")
            )
        )

    wins = [
        landing(match_id, document(match_id, on_day=match_id))
        for match_id in range(2, 7)
    ]
    assert run_team_form(landing(1, document(1, (1, 3), (0, 0))), *wins) == {
        1: "WWWWW",
        2: "LLLLL",
        3: "D",
    }
    assert run_team_form(landing(7, document(6, status="started"))) == {
        1: "DWWWW",
        2: "LLLL",
        3: "D",
    }
    assert run_team_form(landing(8, document(1, (4, 2)))) == {
        1: "WWWW",
        2: "LLLLL",
        4: "W",
    }


def test_publishes_each_day_once_and_queues_late_documents(run_after):
    def run_batch(*landings):
        result_df = run_after(queries.stream_watermark_cutoff, *landings)
        return result_df.selectExpr("landing_id", "coalesce(reason, disposition)")

    first_day_landings = landing(1, document(1), on_day=1), landing(
        2, document(1, score=(2, 0)), on_day=2
    )
    assert_same_rows(run_batch(*first_day_landings), [(2, "open")])

    next_landings = landing(3, document(2, on_day=4), on_day=5), landing(
        4, document(3, on_day=900), on_day=5
    )
    expected_rows = [(2, "published"), (3, "open"), (4, "dated_ahead")]
    assert_same_rows(run_batch(*next_landings), expected_rows)

    late_landings = (
        landing(5, document(1), on_day=4),
        landing(6, document(1), on_day=3),
        landing(7, document(4), on_day=1),
    )
    queued_rows = [(5, "landed_late"), (6, "behind_watermark"), (7, "behind_watermark")]
    assert_same_rows(run_batch(*late_landings), expected_rows + queued_rows)
    assert_same_rows(run_batch(), expected_rows + queued_rows)


def test_reschedules_and_cancellations_are_applied_before_cutoff_and_queued_after(
    run_after, monkeypatch
):
    def run_batch(*landings):
        result_df = run_after(queries.stream_watermark_cutoff, *landings)
        return result_df.selectExpr("landing_id", "coalesce(reason, disposition)")

    def fail_on_watermark_commit(
        versioned_folder, version, original_commit=VersionedFolder.commit, **metadata
    ):
        if "day" in metadata:
            raise InterruptedError("stopped before the watermark moved")
        original_commit(versioned_folder, version, **metadata)

    result_landings = [
        landing(match_id, document(match_id), on_day=1) for match_id in (1, 2, 3, 4)
    ]
    assert_same_rows(
        run_batch(*result_landings), [(match_id, "open") for match_id in (1, 2, 3, 4)]
    )

    on_time_landings = landing(11, document(1, status="cancelled"), on_day=2), landing(
        12, document(2, on_day=10), on_day=11
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(VersionedFolder, "commit", fail_on_watermark_commit)
        run_batch(*on_time_landings)

    late_landings = landing(13, document(3, status="cancelled"), on_day=3), landing(
        14, document(4, on_day=10), on_day=11
    )
    published_rows = [(3, "published"), (4, "published"), (12, "published")]
    queued_rows = [(13, "already_published"), (14, "already_published")]
    watermark_landing = landing(15, document(5, on_day=20), on_day=21)
    assert_same_rows(
        run_batch(*late_landings, watermark_landing),
        [*published_rows, *queued_rows, (15, "open")],
    )


def test_sample_matches_are_published_at_most_once(spark, large_dir):
    result_df = queries.stream_watermark_cutoff(spark, large_dir).filter(
        "disposition != 'queued'"
    )
    row_count, match_count = result_df.selectExpr(
        "count(*)", "count(DISTINCT match_id)"
    ).first()
    assert row_count == match_count > 0
