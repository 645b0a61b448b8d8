"""Running per-set 256-bit CID sums kept up to date from a stream of set-object events.

Events are de-duplicated by id (an event delivered twice counts once) with
streaming state; there is no watermark, because late events with old
timestamps must still count. The aggregate keeps 16 limb sums per set, which
are algebraic, and renders the carried sum in update mode. Each micro-batch
writes the sets it changed; the current table is the latest row per set.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stampbook.functions import uint256
from stampbook.operators.ordering import pick_by
from stampbook.sources import schemas
from stampbook.streaming.sinks import read_batches, read_stream, write_batch

SUMS = StructType(
    [
        StructField("user", StringType()),
        StructField("set_cid", StringType()),
        StructField("n_objects", LongType()),
        StructField("cid_sum", StringType()),
        StructField("first_ts", LongType()),
        StructField("last_ts", LongType()),
    ]
)


def running_set_sums(events: DataFrame) -> DataFrame:
    """Streaming (or batch) per-set count, 256-bit sum, first and last time, each event id once."""
    unique = events.dropDuplicates(["id"])
    agg = unique.groupBy(F.lower("user").alias("user"), F.lower("set_cid").alias("set_cid")).agg(
        F.count(F.lit(1)).alias("n_objects"),
        *uint256.limb_sums(F.col("object_cid"), "_l"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return agg.select("user", "set_cid", "n_objects", uint256.render_named("_l").alias("cid_sum"), "first_ts", "last_ts")


def start_set_sums(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the running-sums stream over set-object event files in ``source``."""
    sums = running_set_sums(read_stream(spark, source, schemas.EVENT_ADD_SET_OBJECT, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    writer = sums.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_set_sums(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current sums: for each set, the row written by the latest micro-batch that changed it."""
    rows = read_batches(spark, out_dir, SUMS)
    latest = pick_by(rows, ["user", "set_cid"], ["batch_id"], ["n_objects", "cid_sum", "first_ts", "last_ts"],
                     largest=True)
    return latest.select(*SUMS.fieldNames())
