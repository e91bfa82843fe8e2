"""Recommended session settings for the jobs.

The jobs do not set session options themselves; a deployment passes
these (or its own) when it builds the session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # join partitions, switch to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Dates and timestamps are compared in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (gold totals per group) can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Checkpointed frames (upserts, published results) are removed from the
    # shared folder once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def builder(
    app_name: str = "boletim",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession.Builder:
    """A session builder with the recommended settings. Size
    ``shuffle_partitions`` for the largest shuffle (partial rows of the
    biggest fact table / ~256 MB); ``checkpoint_dir`` must be a folder
    every executor can reach."""
    b = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED.items():
        b = b.config(key, value)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        b = b.config(key, value)
    return b
