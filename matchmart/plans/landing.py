"""Daily extraction: write each finished fixture's document to the folder of every team configured to receive it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.documents.records import LANDING_ORDER, read_latest_matches
from matchmart.extraction.tasks import get_required_documents
from matchmart.session import materialize
from matchmart.sources.bodies import ORIGIN_COLUMNS, get_origin_columns, with_bodies
from matchmart.sources.keyed import KeyedTable
from matchmart.sources.objects import (
    filter_unchanged_objects,
    with_object_content,
    writing_objects,
)
from matchmart.sources.tables import store

_OBJECT_KEY_COLUMNS = ["match_id", "object_key"]


def land_finished_matches(
    configs: DataFrame,
    entries: DataFrame,
    source: DataFrame,
    root: str,
    manifest_path: str | None = None,
) -> DataFrame:
    """Write each required match's latest document in `source`, unchanged, to `root/<object_key>`.

    Returns this run's manifest, stored at `manifest_path` (default `root/raw/manifest`), with a "landed" or
    "no_details" outcome per team, season and match. The log `root/raw/landed` tracks the objects written by all runs,
    so only new, changed or missing objects are written. An interrupted run is safe to rerun.
    """
    landing_log = KeyedTable(
        source.sparkSession, f"{root}/raw/landed", _OBJECT_KEY_COLUMNS
    )
    hashed_df = source.withColumn("body_hash", F.xxhash64("body"))
    documents = read_latest_matches(hashed_df, "body_hash", *get_origin_columns(source))
    required_df = materialize(
        get_required_documents(configs, entries).join(documents, "match_id", "left")
    )
    pending_df = required_df.filter("landing_id IS NOT NULL")
    skipped_df = required_df.filter("landing_id IS NULL")
    if landing_log.exists():
        logged_df = pending_df.join(
            landing_log.read().drop(*LANDING_ORDER), [*_OBJECT_KEY_COLUMNS, "body_hash"]
        )
        unchanged_df = materialize(
            filter_unchanged_objects(logged_df, root, "object_key")
        )
        pending_df = materialize(
            pending_df.join(unchanged_df, _OBJECT_KEY_COLUMNS, "anti")
        )
        skipped_df = unchanged_df.unionByName(skipped_df, allowMissingColumns=True)

    object_writer = partial(writing_objects, root=root, key="object_key", text="body")
    written_df = materialize(with_bodies(pending_df, source, into=object_writer))
    landing_log.upsert(
        written_df.select(
            *_OBJECT_KEY_COLUMNS, *LANDING_ORDER, "body_hash", "size", "modified_ns"
        )
    )
    manifest = written_df.unionByName(
        skipped_df.drop(*ORIGIN_COLUMNS), allowMissingColumns=True
    ).selectExpr(
        *("team_name", "season", *_OBJECT_KEY_COLUMNS),
        "nvl2(landing_id, 'landed', 'no_details') AS outcome",
        "landing_id",
        "size AS body_bytes",
        "loaded_at",
    )
    return store(manifest, manifest_path or f"{root}/raw/manifest")


def read_landed_documents(manifest: DataFrame, root: str) -> DataFrame:
    """Read the landed files as landings, deduplicating copies of a match stored under several teams."""
    files = (
        manifest.filter("outcome = 'landed'")
        .groupBy(*LANDING_ORDER)
        .agg(F.min("object_key").alias("source_file"))
    )
    return with_object_content(files, root, "source_file", "body")
