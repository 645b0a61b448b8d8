"""Writes to the ledger lose no event, and claims, backtests and documents hold on hand-worked rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stampbook.functions import timestamps
from stampbook.operators import matching
from stampbook.plans import ledger
from stampbook.plans import receipts as receipt_jobs
from stampbook.sources import receipts
from stampbook.sources.tables import Ledger, read_table
from tests.conftest import data_root

EVENTS = {"event_add_object": "AddObject", "event_add_set_object": "AddSetObject", "event_add_set": "AddSet"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_appends_every_event(spark, scratch, folder):
    base = os.path.join(data_root(), folder)
    events = receipt_jobs.ingest_chain_receipts(spark, base, ledger_dir=scratch)
    for table, event in EVENTS.items():
        base_ids = read_table(spark, base, table).select("chain_id", "id").distinct()
        want = events.where(F.col("event") == event).join(base_ids, ["chain_id", "id"], "left_anti").count()
        assert read_table(spark, scratch, table).count() == want
    beats = {r.id: r.timestamp for r in Ledger(spark, base, appended=scratch).last_batch_processing_time.collect()}
    assert beats["index-main"] == receipts.newest_block_ms(read_table(spark, base, "chain_receipts"))


def test_head_match_of_all_sets_is_not_cut(spark):
    # Made-up sets: seven begin with the list's two objects, the last by address being the closest in time.
    sets = [(f"{u}-{i}", f"u{u}", "s", cid, 1, "t", 1000 * i + (0 if u == 6 else 10 + u))
            for u in range(7) for i, cid in enumerate(["a", "b", "c"][: 2 + u % 2])]
    lists = [(1, 1, "b", 1000), (1, 0, "a", 0), (2, 0, "b", 0)]
    out = matching.head_matches_of_all_sets(
        spark.createDataFrame(lists, "criteria_id bigint, pos int, object_cid string, timestamp bigint"),
        spark.createDataFrame(sets, "id string, user string, set_cid string, object_cid string, chain_id int, "
                                    "transaction_hash string, timestamp bigint"),
    ).orderBy("match_pos").collect()
    assert [(r.criteria_id, r.user, r.match_pos) for r in out] == [
        (1, u, i + 1) for i, u in enumerate(["u6", "u0", "u1", "u2", "u3", "u4", "u5"])]
    assert out[0]["rank"] == 1.0 and out[-1]["rank"] == 0.0
    assert [r.is_full_match for r in out] == [True, True, False, True, False, True, False]


def test_claimed_seconds_by_offset_and_fraction(spark):
    texts = ["2024-03-01 12:00:00.9999999+00:00", "2024-03-01 14:00:00+02:00", "2024-03-01T12:00:00Z", "2024-03-01 12:00:00", "no time"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r[0] for r in df.select(timestamps.epoch_s(timestamps.parse_any_ts(F.col("t")))).collect()]
    assert out == [1709294400] * 4 + [None]
    led = Ledger(spark, os.path.join(data_root(), "sf0.01"))
    assert ledger.user_object_receipts_by_second(spark, os.path.join(data_root(), "sf0.01")).count() == led.object_claims.count()
