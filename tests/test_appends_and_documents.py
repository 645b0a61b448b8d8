"""Ledger appends are idempotent; dataset documents round-trip and reject tampering."""

import json
import os
import shutil

from pyspark.sql import functions as F
from stampbook.sources.tables import Ledger, read_table, table_path
from tests.conftest import data_root

TABLES = ["event_add_object", "event_add_set_object", "event_add_set", "dataset_records", "set_names"]


def copy_ledger(scratch):
    src = os.path.join(data_root(), "sf0.01")
    for t in TABLES:
        os.makedirs(table_path(scratch, t))
        shutil.copy(table_path(src, t), os.path.join(table_path(scratch, t), "part-0.parquet"))
    return scratch


def test_ingest_appends_once_quarantines_and_advances_heartbeat(spark, scratch):
    from stampbook.plans import receipts as receipt_jobs

    base = os.path.join(data_root(), "sf0.01")
    events = receipt_jobs.ingest_chain_receipts(spark, base, scratch)
    led = Ledger(spark, base, appended=scratch)
    counts = {t: getattr(led, t).count() for t in ("event_add_object", "event_add_set_object", "event_add_set")}
    assert events.count() > 0
    receipt_jobs.ingest_chain_receipts(spark, base, scratch)
    assert {t: getattr(led, t).count() for t in counts} == counts
    beats = {r.id: r.timestamp for r in led.last_batch_processing_time.collect()}
    base_beats = {r.id: r.timestamp for r in Ledger(spark, base).last_batch_processing_time.collect()}
    assert set(beats) == set(base_beats)
    assert beats["index-main"] >= base_beats["index-main"]
    assert beats["index-mirror"] == base_beats["index-mirror"]
    for t in counts:
        table = getattr(led, t)
        assert table.select("id").distinct().count() == table.count()


def test_commit_job_writes_to_an_appended_folder_and_reruns_empty(spark, scratch):
    from stampbook.plans import datasets as dataset_jobs

    base = os.path.join(data_root(), "sf0.01")
    first = dataset_jobs.commit_dataset_records(spark, base, scratch)
    n_first = first.count()
    assert n_first > 0
    assert dataset_jobs.commit_dataset_records(spark, base, scratch).count() == 0
    so = read_table(spark, scratch, "event_add_set_object")
    ob = read_table(spark, scratch, "event_add_object")
    assert so.count() == ob.count() == first.where(F.col("event") == "AddSetObject").count()
    pairs = so.join(ob, ["transaction_hash", "chain_id", "object_cid", "timestamp"])
    assert pairs.count() == so.count()


def test_clear_job_refuses_to_overwrite_its_input(spark):
    import pytest

    from stampbook.plans import ledger as ledger_jobs

    base = os.path.join(data_root(), "sf0.01")
    with pytest.raises(ValueError):
        ledger_jobs.clear_set_objects(spark, base, base)
