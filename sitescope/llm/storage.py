"""The shared folder for rows that operators store on the way."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sitescope.session import ensure_checkpoint_dir, warehouse_dir


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; if it has none, one in its warehouse is set."""
    return ensure_checkpoint_dir(spark, f"{warehouse_dir(spark)}/checkpoints")
