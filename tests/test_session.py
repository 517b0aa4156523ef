"""Work folders live under the session's checkpoint folder and never repeat."""

from __future__ import annotations

from xmlzones.session import checkpoint_root, new_work_dir


def test_work_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/xmlzones/job-") and second.startswith(f"{root}/xmlzones/job-")
