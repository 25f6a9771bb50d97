"""Where jobs write their own files."""

from __future__ import annotations

from vaglio.session import run_dir, shared_dir


def test_run_folders_sit_below_the_configured_checkpoint_folder_and_never_repeat(spark):
    base = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert shared_dir(spark) == base
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(f"{base}/vaglio/job-") and second.startswith(f"{base}/vaglio/job-")
    assert first != second
