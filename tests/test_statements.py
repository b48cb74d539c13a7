"""Run the jobs on sample, corrupted and empty feeds, comparing their output with the expected SQL where defined."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from matchmart.catalog import get_expected_sql, get_jobs
from tests.comparing import assert_matches_sql, to_tuples

JOBS = get_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_expected_sql(job)]

# Maps each feed to the pytest fixtures that provide its Spark session and data directory.
FEED_FIXTURES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("strained", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since one job can't saturate the cores on such small feeds."""

    def compare(name, session, data_dir):
        df = JOBS[name](session, data_dir)
        return (
            assert_matches_sql(df, JOBS[name], data_dir)
            if name in JOBS_WITH_SQL
            else to_tuples(df)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["feed"], case["name"]): pool.submit(
                compare,
                case["name"],
                *map(request.getfixturevalue, FEED_FIXTURES[case["feed"]]),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("feed", FEED_FIXTURES)
def test_job_output_matches_expected_sql(comparisons, feed, name):
    comparisons[feed, name].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
@pytest.mark.parametrize("feed", ["awkward", "empty"])
def test_job_without_expected_sql_runs_successfully(comparisons, feed, name):
    assert comparisons[feed, name].result() or feed == "empty"


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.offset(1),
        lambda df: df.union(df.limit(1)),
        lambda df: df.withColumn("xg_for", df["xg_for"] + 1e-6),
        lambda df: df.fillna(0, ["shots"]),
    ],
    ids=["missing row", "repeated row", "small error", "zero for null"],
)
def test_sql_comparison_detects_incorrect_output(spark, awkward_dir, spoil):
    job = JOBS["match_xg"]
    with pytest.raises(AssertionError):
        assert_matches_sql(spoil(job(spark, awkward_dir)), job, awkward_dir)
