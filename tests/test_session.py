"""Jobs write under the session's checkpoint folder, in a new folder per run."""

from __future__ import annotations

from textpulse.session import checkpoint_root, job_folder


def test_job_folders_live_under_the_checkpoint_dir(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    root = checkpoint_root(spark)
    assert configured.rstrip("/").split("/")[-1] in root
    first, second = job_folder(spark, "example"), job_folder(spark, "example")
    assert first != second
    assert first.startswith(root.rstrip("/") + "/textpulse/example/")
