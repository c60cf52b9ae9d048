"""A Spark session configured for the workforce jobs."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target size of one task's input or shuffle partition.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, partition_bytes: int = PARTITION_BYTES,
                   min_partitions: int = 200, max_partitions: int = 200_000) -> dict[str, str]:
    """Session settings sized to the data: about ``partition_bytes`` per task.

    Scans split files to that size, shuffles start with enough partitions for
    the input (adaptive execution then coalesces small ones and splits skewed
    ones), and a partition is treated as skewed above five times the median.
    For 100 TB of input this gives the 200,000-partition ceiling.
    """
    partitions = max(min_partitions, min(max_partitions, math.ceil(input_bytes / partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.adaptive.rebalancePartitionsSmallPartitionFactor": "0.2",
    }


def build_session(master: str | None = None, app_name: str = "hrlake", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Session with UTC time, adaptive execution and skew handling switched on.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (AQE coalesces small partitions and splits skewed ones at run time).
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Let Spark remove the checkpoint files this application wrote once unused.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()
