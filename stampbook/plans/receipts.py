"""Chain receipts to ledger events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions import jsonnumbers
from stampbook.operators.appends import append_to_ledger
from stampbook.sources import receipts, schemas
from stampbook.sources.outputs import save_table, saved
from stampbook.sources.tables import HEARTBEAT_TABLE, Ledger, table_path
from stampbook.sources.workspace import new_run_dir

# Window of recent blocks per chain for the recent-receipts report.
N_LAST_BLOCKS = 100_000
# Heartbeat id of the index that chain receipts are ingested into.
MAIN_INDEX = "index-main"


def ingest_chain_receipts(spark: SparkSession, base: str, ledger_dir: str | None = None) -> DataFrame:
    """Ingest the chain receipts into the ledger and return every distinct normalised event.

    New events are appended to the three event tables under ``ledger_dir``
    (by default a new folder that extends the ledger in ``base``); events the
    ledger already holds (same id) are skipped, so a rerun or a restart after
    a stop appends nothing twice. Unparsable successful receipts are written
    to a quarantine table, and the main index heartbeat moves to the newest
    time of a successful block, also when its receipts hold no ledger events.
    """
    run = new_run_dir(spark, "receipt-ingest")
    ledger_dir = ledger_dir or os.path.join(run, "ledger")
    led = Ledger(spark, base, appended=ledger_dir)
    chain = led.chain_receipts
    events = saved(spark, receipts.normalize(chain), os.path.join(run, "events"))
    append_to_ledger(spark, ledger_dir, receipts.events_to_tables(events), current=led)
    save_table(receipts.quarantined(chain), os.path.join(run, "receipt_quarantine"))
    newest = receipts.newest_block_ms(chain)
    beats = receipts.newest_heartbeats(led.last_batch_processing_time, MAIN_INDEX, newest)
    save_table(spark.createDataFrame(beats, schemas.HEARTBEAT), table_path(ledger_dir, HEARTBEAT_TABLE))
    return events


def receipt_consistency_violations(spark: SparkSession, base: str) -> DataFrame:
    """AddSet logs naming a user other than the transaction sender."""
    return receipts.sender_violations(Ledger(spark, base).chain_receipts)


def recent_block_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Normalised events from the last blocks of each chain."""
    return receipts.recent_blocks(Ledger(spark, base).chain_receipts, N_LAST_BLOCKS)


def backdated_commits(spark: SparkSession, base: str) -> DataFrame:
    """Commitments that claim an earlier time than their block's."""
    return receipts.backdated_events(Ledger(spark, base).chain_receipts)


def convert_json_big_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Each raw receipt as a JSON document whose big numbers, such as "123n", are JSON numbers."""
    rows = Ledger(spark, base).chain_receipts
    document = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    return rows.select("chain_id", "transaction_hash", document.alias("raw")).select(
        "chain_id", "transaction_hash", jsonnumbers.count_big_numbers(F.col("raw")).alias("n_converted"),
        jsonnumbers.convert_big_numbers(F.col("raw")).alias("document"),
    )
