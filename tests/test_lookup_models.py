"""Ledger lookups and combined indexes against plain Python over the same rows, and receipt checks on made-up receipts."""

import os
from collections import defaultdict

import pytest
from stampbook.sources import receipts, schemas
from stampbook.sources.tables import Ledger
from tests.conftest import data_root


@pytest.fixture(scope="module")
def led(spark):
    return Ledger(spark, os.path.join(data_root(), "sf0.001"))


@pytest.fixture(scope="module")
def objects(led):
    return in_order(led.event_add_object)


@pytest.fixture(scope="module")
def set_objects(led):
    return in_order(led.event_add_set_object)


def in_order(df):
    return sorted((r.asDict() for r in df.collect()), key=lambda r: (r["timestamp"], r["id"]))


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def sets_of_receipts(set_objects):
    """The set of the earliest event of each object, transaction and chain."""
    return {k: own[0]["set_cid"] for k, own in grouped(set_objects, receipt_key).items()}


def receipt_key(row):
    return row["object_cid"], row["transaction_hash"], row["chain_id"]


def object_cid(row):
    return row["object_cid"].lower()


def set_key(row):
    return row["user"].lower(), row["set_cid"]


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_receipt_checks(spark):
    """Made-up receipts: a foreign user, a failed receipt, a receipt fetched twice, and old blocks of two chains."""
    def receipt(tx, chain, block, sender, user, status=1, event="AddSet"):
        return (tx, chain, block, "1700000000n", status, sender, [(0, event, user, "0xAA", "0xBB", "1700000000")])

    chain = spark.createDataFrame([
        receipt("0x1", 1, 100, "0xA", "0xa"),
        receipt("0x2", 1, 90, "0xA", "0xB"),
        receipt("0x2", 1, 90, "0xA", "0xB"),
        receipt("0x3", 1, 89, "0xA", "0xB", status=0),
        receipt("0x4", 1, 89, "0xA", "0xC"),
        receipt("0x5", 1, 95, "0xA", "0xC", event="AddObject"),
        receipt("0x6", 2, 20, "0xA", "0xA"),
        receipt("0x7", 2, 9, "0xA", "0xA"),
    ], schemas.CHAIN_RECEIPTS)
    out = receipts.sender_violations(chain)
    assert rows_of(out, "transaction_hash", "sender", "event_user") == [("0x2", "0xa", "0xb"), ("0x4", "0xa", "0xc")]
    recent = receipts.recent_blocks(chain, 10)
    assert rows_of(recent, "transaction_hash", "chain_id") == [("0x1", 1), ("0x2", 1), ("0x5", 1), ("0x6", 2)]
