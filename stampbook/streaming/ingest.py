"""Continuous ingest of chain receipts into the ledger event tables.

Receipts arrive as files (read with the fixed receipt schema); each log is
normalised exactly as in batch ingest. Every event is kept once across
micro-batches, in any arrival order, without streaming state: a micro-batch
collapses its own copies, then drops the events that earlier batches already
wrote to the event log. The event log is partitioned by batch and by block
day, and a receipt's copies share its block, so only the earlier batches'
folders of the days present in the micro-batch are read. Each micro-batch
writes its new events to the event log and the three event tables, its new
unparsable receipts to a quarantine table, and the newest block time to the
index heartbeat, all into folders of its own batch id. A ledger read through
the stream's folder shows its events and heartbeat like those of batch jobs. The checkpoint holds
the source offsets; a replayed batch reads only earlier batches and
overwrites its own folders, so a restart neither loses nor repeats events.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from stampbook.functions.timestamps import chain_number
from stampbook.sources import receipts, schemas
from stampbook.sources.tables import HEARTBEAT_TABLE, table_path
from stampbook.streaming.sinks import BATCH_COLUMN, earlier_batches, read_batches, read_stream, write_batch

DAY_MS = 86_400_000
EVENT_KEY = ["chain_id", "transaction_hash", "log_index"]

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

EVENT_LOG = StructType(
    [
        StructField("id", StringType()),
        StructField("event", StringType()),
        StructField("user", StringType()),
        StructField("set_cid", StringType()),
        StructField("object_cid", StringType()),
        StructField("chain_id", IntegerType()),
        StructField("transaction_hash", StringType()),
        StructField("log_index", IntegerType()),
        StructField("block_number", LongType()),
        StructField("timestamp", LongType()),
    ]
)

# The event log as stored: partitioned by block day (epoch days of the block time).
EVENT_LOG_STORED = StructType([*EVENT_LOG.fields, StructField("block_day", LongType())])

QUARANTINE = StructType(
    [
        StructField("transaction_hash", StringType()),
        StructField("chain_id", IntegerType()),
        StructField("block_number", LongType()),
        StructField("block_timestamp", StringType()),
        StructField("reason", StringType()),
    ]
)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed), so large dedupe state does not live on the heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def receipt_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, source, schemas.CHAIN_RECEIPTS, max_files_per_trigger)


def _tagged(stream: DataFrame) -> DataFrame:
    events = receipts.normalized_logs(stream).withColumn("_kind", F.lit("event"))
    bad = receipts.quarantined(stream).select(
        F.lit("quarantine").alias("_kind"), "transaction_hash", "chain_id", "block_number", "block_timestamp", "reason",
        F.lit(-1).alias("log_index"),
    )
    # Every successful receipt moves the heartbeat, also one without ledger events.
    good, _ = receipts.split_parsable(stream)
    blocks = good.select(
        F.lit("block").alias("_kind"), (chain_number(F.col("block_timestamp")) * F.lit(1000)).alias("block_time_ms")
    )
    return events.unionByName(bad, allowMissingColumns=True).unionByName(blocks, allowMissingColumns=True)


def _new_events(spark: SparkSession, logs: DataFrame, ledger_dir: str, batch_id: int) -> DataFrame:
    """Events of this micro-batch (copies collapsed) that no earlier batch wrote, with ``block_day``."""
    events = receipts.distinct_events(logs.select(*EVENT_LOG.fieldNames(), "block_time_ms"))
    events = events.withColumn("block_day", F.floor(F.col("block_time_ms") / F.lit(DAY_MS)))
    # The days of one micro-batch are few (bounded by the calendar), so they prune folders by value.
    days = [r[0] for r in events.select("block_day").distinct().collect()]
    seen = earlier_batches(spark, os.path.join(ledger_dir, "event_log"), EVENT_LOG_STORED, batch_id)
    if seen is None or not days:
        return events
    seen = seen.where(F.col("block_day").isin(days)).select(*EVENT_KEY, "block_day")
    return events.join(seen, [*EVENT_KEY, "block_day"], "left_anti")


def _new_quarantine(spark: SparkSession, bad: DataFrame, ledger_dir: str, batch_id: int) -> DataFrame:
    """Unparsable receipts of this micro-batch not quarantined by an earlier batch (the table is small)."""
    rows = bad.select(*QUARANTINE.fieldNames()).dropDuplicates(["chain_id", "transaction_hash"])
    seen = earlier_batches(spark, os.path.join(ledger_dir, "receipt_quarantine"), QUARANTINE, batch_id)
    if seen is None:
        return rows
    return rows.join(seen.select("chain_id", "transaction_hash"), ["chain_id", "transaction_hash"], "left_anti")


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, ledger_dir: str, index_id: str) -> None:
    """Write one micro-batch of tagged receipt rows into ``ledger_dir`` (idempotent for a replayed batch id)."""
    batch = batch.persist()
    logs = batch.where(F.col("_kind") == "event")
    events = _new_events(spark, logs, ledger_dir, batch_id).persist()
    events.select(*EVENT_LOG.fieldNames(), "block_day").write.mode("overwrite").partitionBy("block_day").parquet(
        os.path.join(ledger_dir, "event_log", f"{BATCH_COLUMN}={batch_id}")
    )
    for table, rows in receipts.events_to_tables(events).items():
        write_batch(rows, table_path(ledger_dir, table), batch_id)
    bad = batch.where(F.col("_kind") == "quarantine")
    write_batch(_new_quarantine(spark, bad, ledger_dir, batch_id), os.path.join(ledger_dir, "receipt_quarantine"),
                batch_id)
    beat = batch.agg(F.max("block_time_ms").alias("timestamp")).where(F.col("timestamp").isNotNull())
    write_batch(beat.select(F.lit(index_id).alias("id"), "timestamp"), table_path(ledger_dir, HEARTBEAT_TABLE), batch_id)
    events.unpersist()
    batch.unpersist()


def tagged_receipts(receipts_df: DataFrame) -> DataFrame:
    """Receipt rows as the ingest writes them: normalised event logs and quarantine rows, tagged by ``_kind``."""
    return _tagged(receipts_df)


def start_ingest(
    spark: SparkSession,
    source: str,
    ledger_dir: str,
    checkpoint: str,
    index_id: str = "index-main",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the receipt ingest stream from ``source`` into ``ledger_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, ledger_dir, index_id)

    writer = _tagged(receipt_stream(spark, source, max_files_per_trigger)).writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_event_log(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Events appended by the stream so far."""
    rows = read_batches(spark, os.path.join(ledger_dir, "event_log"), EVENT_LOG_STORED)
    return rows.drop(BATCH_COLUMN, "block_day")


def read_heartbeat(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Current heartbeat of the ingest index: the newest block time over all batches."""
    beats = read_batches(spark, table_path(ledger_dir, HEARTBEAT_TABLE), schemas.HEARTBEAT)
    return beats.groupBy("id").agg(F.max("timestamp").alias("timestamp"))
