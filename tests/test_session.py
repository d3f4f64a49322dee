"""The shared scratch folder comes from the session's checkpoint setting."""

from __future__ import annotations

from quarry.session import checkpoint_root, new_output_dir


def test_output_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = new_output_dir(spark, "job"), new_output_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/job-")
