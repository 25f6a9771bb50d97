"""The command-line runner: list jobs, run one into a new folder, refuse to replace output."""

from __future__ import annotations

import pytest

from vaglio.__main__ import main
from vaglio.jobs import JOBS


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_runs_a_job_and_never_replaces_its_output(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "rates")
    assert main(["artist_collab_rate", "--source", tiny_dir, "--output", out]) == 0
    saved = spark.read.parquet(out)
    assert saved.columns == ["row_id", "id_author", "n_collab_tracks", "n_total_tracks", "artist_collab_rate"]
    assert saved.count() == spark.read.parquet(f"{tiny_dir}/artists.parquet").count()
    with pytest.raises(Exception):
        main(["artist_collab_rate", "--source", tiny_dir, "--output", out])


def test_rejects_an_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "--source", "x", "--output", "y"])
