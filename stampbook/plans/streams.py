"""Streaming jobs run to completion over the tables present now (available-now trigger)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stampbook.sources.tables import table_path
from stampbook.sources.workspace import new_run_dir
from stampbook.streaming import ingest, set_sums


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def _state_on_disk(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already names a provider.

    The running sums de-duplicate event ids in state, which grows with the
    number of distinct events; RocksDB keeps it off the executor heap and
    checkpoints it incrementally.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        ingest.use_rocksdb_state(spark)


def stream_ingest_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the chain receipts as a stream into a new ledger folder and return the events appended."""
    run = new_run_dir(spark, "receipt-ingest")
    query = ingest.start_ingest(spark, table_path(base, "chain_receipts"), os.path.join(run, "ledger"),
                                os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return ingest.read_event_log(spark, os.path.join(run, "ledger"))


def stream_set_object_sums(spark: SparkSession, base: str) -> DataFrame:
    """Keep running per-set CID sums over the set-object events read as a stream; return the current sums."""
    _state_on_disk(spark)
    run = new_run_dir(spark, "set-sums")
    query = set_sums.start_set_sums(spark, table_path(base, "event_add_set_object"), os.path.join(run, "sums"),
                                    os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return set_sums.read_set_sums(spark, os.path.join(run, "sums"))
