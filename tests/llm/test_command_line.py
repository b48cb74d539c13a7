"""Tests for the corpus jobs CLI."""

from __future__ import annotations

import pytest

from matchmart.llm.__main__ import JOBS, main
from matchmart.sources.tables import Table
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_output(spark, tmp_path):
    documents(spark, [(2, generate_text(2)), (1, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    options = ["--root", f"{tmp_path}/out", "--save-to", f"{tmp_path}/places"]
    assert main(["token_file_contents", str(tmp_path), *options], spark) == 0
    assert (tmp_path / "out" / "tokens" / "ranks.bin").is_file()
    assert_same_rows(
        Table(spark, f"{tmp_path}/places").read().select("doc_id", "start"),
        [(1, 0), (2, 1)],
    )
