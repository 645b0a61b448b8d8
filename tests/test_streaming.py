"""Streams end with the same rows as the batch jobs, across restarts and repeated deliveries."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from stampbook.sources import receipts
from stampbook.sources.tables import read_table, table_path
from stampbook.streaming import ingest
from tests.compare import diff_rows, spark_rows
from tests.conftest import data_root


def split_table(src, folder, parts, repeat_first=True):
    """Write a table as several files; the first file's rows are delivered again in the last file."""
    t = pq.read_table(src)
    n = t.num_rows
    files = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        if repeat_first and i == parts - 1:
            chunk = pa.concat_tables([chunk, t.slice(0, n // parts)])
        path = os.path.join(folder, f"part-{i}.parquet")
        files.append((path, chunk))
    return files


def test_replayed_batch_and_later_copies_write_each_event_once(spark, scratch):
    base = os.path.join(data_root(), "sf0.01")
    chain = read_table(spark, base, "chain_receipts")
    first, second = chain.randomSplit([0.5, 0.5], seed=7)
    ledger_dir = os.path.join(scratch, "ledger")
    ingest.ingest_batch(spark, ingest.tagged_receipts(first), 0, ledger_dir, "index-main")
    # A replay of batch 0 after a failure must overwrite, not drop, its own events.
    ingest.ingest_batch(spark, ingest.tagged_receipts(first), 0, ledger_dir, "index-main")
    # Batch 1 delivers the rest together with copies of everything already ingested.
    ingest.ingest_batch(spark, ingest.tagged_receipts(second.unionByName(chain)), 1, ledger_dir, "index-main")
    got = ingest.read_event_log(spark, ledger_dir)
    want = receipts.normalize(chain)
    assert diff_rows(spark_rows(got), spark_rows(want)) == ""
    objects = spark.read.parquet(table_path(ledger_dir, "event_add_object"))
    assert objects.count() == objects.select("id").distinct().count() == want.where("event = 'AddObject'").count()
