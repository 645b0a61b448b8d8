"""Partitioning before costly per-row work."""

from __future__ import annotations

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """A table scan in at least as many partitions as the cluster has task slots, for per-row Python work.

    A small table stored as one file is read as one partition, so its SHA3
    digests would run in one task. Such scans are spread round-robin; large
    inputs already arrive in many file splits and are returned unchanged,
    without a shuffle. Use it on a scan (as read), not on a frame that has
    been shuffled: finding the partition count of a shuffled frame runs its
    shuffle stages.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):  # Spark Connect has no RDDs; the scan stays as it is
        return df
    if current >= target:
        return df
    return df.repartition(target)
