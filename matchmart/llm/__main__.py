"""CLI entry point for the corpus jobs: `python -m matchmart.llm <job> <data folder> [options]`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from matchmart.cli import build_job_parser, run_job
from matchmart.llm import queries

JOBS = (
    queries.quality_scores,
    queries.document_languages,
    queries.toxicity_scores,
    queries.near_duplicate_components,
    queries.benchmark_contamination,
    queries.secret_spans,
    queries.embedding_neighbours,
    queries.token_file_contents,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one corpus job and show its first rows."""
    parser = build_job_parser(
        "python -m matchmart.llm", "Prepare text corpora for training on Spark.", JOBS
    )
    return run_job(parser.parse_args(argv), spark)


if __name__ == "__main__":
    raise SystemExit(main())
