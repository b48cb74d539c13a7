"""Tests for Spark session settings and the shared directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from matchmart.session import (
    DEFAULT_SETTINGS,
    SHARED_DIR_SETTING,
    materialize,
    resolve_output_root,
    apply_default_settings,
    get_shared_dir,
)


def test_defaults_do_not_override_existing_session_settings(spark):
    session = spark.newSession()
    overrides = {"spark.sql.parquet.columnarReaderBatchSize": "64"}
    session.conf.set(*overrides, *overrides.values())
    apply_default_settings(session)
    assert {
        key: session.conf.get(key) for key in DEFAULT_SETTINGS
    } == DEFAULT_SETTINGS | overrides


def test_outputs_and_checkpoints_use_shared_dir(spark):
    shared_dir = spark.conf.get(SHARED_DIR_SETTING)
    assert resolve_output_root(spark).startswith(shared_dir)
    assert resolve_output_root(spark) != resolve_output_root(spark)
    materialized_df = materialize(spark.range(3))
    assert any(Path(shared_dir).glob("*/rdd-*"))
    assert materialized_df.count() == 3


def test_cluster_requires_shared_dir_setting():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(cluster_session)
