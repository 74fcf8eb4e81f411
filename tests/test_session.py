"""The shared checkpoint folder comes from the session's settings."""

from __future__ import annotations

from termweave.session import checkpoint_dir


def test_checkpoint_folder_is_read_from_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    # Spark keeps each application's checkpoints in a subfolder of the setting.
    assert configured.split("/")[-1] in checkpoint_dir(spark).split("/")
