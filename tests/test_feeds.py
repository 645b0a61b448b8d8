"""Feeds are appended once, also after a stop or with later items; differences and copies are found."""

import datetime as dt
import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stampbook.operators import datasets
from stampbook.plans import datasets as dataset_jobs
from stampbook.plans import ledger as ledger_jobs
from stampbook.sources import schemas
from stampbook.sources.tables import read_table
from tests.conftest import data_root

EVENT_TABLES = ("event_add_object", "event_add_set_object", "event_add_set")


def _sha3(text):
    return "0x" + hashlib.sha3_256(text.encode()).hexdigest()


def _base(spark, folder, **tables):
    """A folder of made-up tables; those not given are empty."""
    for name in ("events", "conversations", "dataset_records", *EVENT_TABLES):
        spark.createDataFrame(tables.get(name, []), schemas.TABLES[name]).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def _counts(spark, ledger):
    return [read_table(spark, ledger, t).select("id").distinct().count() for t in EVENT_TABLES]


def test_event_feed_continues_the_numbering(spark, scratch):
    day = dt.datetime(2024, 1, 2, 3, 4, 5)
    record = tuple({"dataset": "click", "owner": "o", "record_type": "int", "seq": 6, "int_value": 1}.get(n)
                   for n in schemas.DATASET_RECORDS.fieldNames())
    first = [(2, day, 1, "click", 1.5, None), (1, day, 1, "click", 1.5, None), (1, day, 9, "click", 1.5, "copy"),
             (3, day.replace(microsecond=5000), 1, "view", -2.0, None), (4, None, 1, "view", 1.0, None),
             (5, day, 1, None, 1.0, None), (6, day, 1, "view", float("nan"), None), (7, day, 1, "view", None, None)]
    ledger = os.path.join(scratch, "ledger")
    base = _base(spark, os.path.join(scratch, "a"), events=first, dataset_records=[record])
    got = sorted(tuple(r)[:5] for r in dataset_jobs.append_event_records(spark, base, ledger).collect())
    assert got == [("click", 7, 1, 1.5, "2024-01-02 03:04:05+00:00"), ("click", 8, 2, 1.5, "2024-01-02 03:04:05+00:00"),
                   ("view", 0, 3, -2.0, "2024-01-02 03:04:05.005000+00:00")]
    assert _counts(spark, ledger) == [3, 3, 2]
    assert dataset_jobs.append_event_records(spark, base, ledger).count() == 0
    older = [(8, day.replace(year=2023), 1, "view", 4.0, None)]
    later = _base(spark, os.path.join(scratch, "b"), events=first + older, dataset_records=[record])
    assert [(r.dataset, r.seq) for r in dataset_jobs.append_event_records(spark, later, ledger).collect()] == [("view", 1)]
    assert _counts(spark, ledger) == [4, 4, 2]


def test_conversation_batches_share_a_transaction(spark, scratch):
    # Made-up chat turns.
    chat = [(1, 0, "user", "hi"), (1, 1, "assistant", ""), (1, 2, "user", "hi"), (1, 2, "user", "hi"),
            (1, None, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "user", None)]
    ledger = os.path.join(scratch, "ledger")
    base = _base(spark, os.path.join(scratch, "a"), conversations=chat)
    got = ledger_jobs.commit_conversation_batches(spark, base, ledger).collect()
    assert Counter((r.conv_id, r.turn, r.object_cid) for r in got) == Counter(
        {(c, t, _sha3(x)) for c, t, _, x in chat if x is not None})
    assert {r.set_cid for r in got} == {_sha3("conversation-1"), _sha3("conversation-2")}
    assert len({(r.conv_id, r.transaction_hash) for r in got}) == len({r.transaction_hash for r in got}) == 2
    assert _counts(spark, ledger) == [5, 5, 2]
    assert ledger_jobs.commit_conversation_batches(spark, base, ledger).count() == 0
    later = _base(spark, os.path.join(scratch, "b"), conversations=chat + [(1, 3, "user", "bye")])
    new = ledger_jobs.commit_conversation_batches(spark, later, ledger).collect()
    assert len(new) == 1 and new[0].transaction_hash not in {r.transaction_hash for r in got}
    assert _counts(spark, ledger) == [6, 6, 2]


def test_ledger_diff_counts_both_sides(spark):
    def record(seq, text):
        return tuple({"dataset": "d", "owner": "0xA", "record_type": "string", "seq": seq, "str_value": text}.get(n)
                     for n in schemas.DATASET_RECORDS.fieldNames())

    def commit(n, text):
        return (f"0x{n}-0", "0xa", _sha3("d"), _sha3(text).upper().replace("0X", "0x"), 1, f"0x{n}", n)

    records = [record(0, "same"), record(0, "same"), record(1, "twice"), record(2, "twice"), record(3, "new"),
               record(4, None)]
    commits = [commit(1, "same"), commit(2, "twice"), commit(3, "gone"), commit(4, "gone")]
    got = datasets.ledger_diff(spark.createDataFrame(records, schemas.DATASET_RECORDS),
                               spark.createDataFrame(commits, schemas.EVENT_ADD_SET_OBJECT)).collect()
    assert {tuple(r) for r in got} == {
        ("d", "0xa", _sha3("twice"), 2, 1, 1, 2), ("d", "0xa", _sha3("new"), 1, 0, 3, None),
        ("d", "0xa", _sha3("gone"), 0, 2, None, 3)}
