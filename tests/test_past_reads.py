"""Reads of the past against plain Python: records at any time, periods of claims, and backtests with memory."""

import datetime as dt
import math
import random
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F
from stampbook.plans import datasets, ledger
from tests.compare import duck_rows
from tests.models import cid, record_cid

UTC = dt.timezone.utc


def instants(base):
    """dataset -> (time, seq, cid, owner) of its records, each once."""
    _, rows = duck_rows(base, "select distinct on (dataset, seq) dataset, seq, ts, owner, record_type, int_value, float_value, str_value, salt, portfolio, bin_value from dataset_records")
    out = defaultdict(list)
    for dataset, seq, ts, owner, *payload in rows:
        out[dataset].append((dt.datetime.fromisoformat(ts) if ts else None, seq, record_cid(*payload), owner.lower()))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_at_commits(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    records = instants(base)
    sets = {(own[0][3], cid(name.encode())): name for name, own in records.items()}
    want = {}
    for i, user, set_cid, object_cid, ms in duck_rows(base, 'select id, "user", set_cid, object_cid, timestamp from event_add_set_object')[1]:
        name = sets.get((user.lower(), set_cid.lower()))
        at = dt.datetime.fromtimestamp(ms / 1000, UTC)
        seen = [(seq, ts, own) for ts, seq, own, _ in records.get(name, []) if ts and ts <= at]
        if seen:
            seq, ts, own = max(seen, key=lambda r: r[0])
            want[i] = (name, ms, seq, ts.replace(tzinfo=None), own, own == object_cid.lower())
    got = datasets.pit_records_at_commits(spark, base).collect()
    assert {r.id: tuple(r)[1:] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_failed_claims_are_explained(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    objects, sets = defaultdict(set), defaultdict(list)
    for user, object_cid in duck_rows(base, 'select "user", object_cid from event_add_object')[1]:
        objects[user.lower()].add(int(object_cid, 16))
    for user, set_cid, object_cid in duck_rows(base, 'select "user", set_cid, object_cid from event_add_set_object')[1]:
        sets[user.lower(), set_cid.lower()].append(int(object_cid, 16))
    want = []
    for user, set_cid, claim in spark.read.parquet(f"{base}/set_claims.parquet").where("set_cid is not null").select("user", "set_cid", "cid_sum").collect():
        user, set_cid = user.lower(), set_cid.lower()
        number = int(claim, 16) if claim.lower().removeprefix("0x").strip("0123456789abcdef") == "" else None
        lacks = None if number is None else (number - sum(sets[user, set_cid])) % 2**256
        if lacks == 0:
            continue
        if lacks in objects[user]:
            cause, found = "missing", lacks
        elif lacks is not None and 2**256 - lacks in sets[user, set_cid]:
            cause, found = "extra", 2**256 - lacks
        else:
            cause, found = "unknown", None
        want.append((user, set_cid, claim, cause, None if found is None else f"0x{found:064x}"))
    got = [tuple(r) for r in ledger.explain_failed_set_claims(spark, base).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want)) and len({r[3] for r in want}) == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_turnover(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = duck_rows(base, "select distinct on (dataset, seq) dataset, seq, ts, portfolio from dataset_records where record_type = 'portfolio'")[1]
    want = {}
    for name in {r[0] for r in rows}:
        held, total, in_force = {}, 0.0, -1
        for day in pd.date_range("2024-01-01", "2025-07-01", tz="UTC"):
            shown = [(seq, p) for d, seq, ts, p in rows if d == name and ts and pd.Timestamp(ts) <= day and p is not None
                     and all(e["id"] is not None and e["weight"] is not None and math.isfinite(e["weight"]) for e in p)]
            seq, portfolio = max(shown, key=lambda r: r[0], default=(-1, []))
            if seq > in_force:
                new = defaultdict(float)
                for e in portfolio:
                    new[e["id"]] += e["weight"]
                change = sum(abs(new.get(s, 0) - held.get(s, 0)) for s in {*new, *held})
                held, total, in_force = new, total + change, seq
                want[day.tz_localize(None).to_pydatetime(), name] = (seq, round(change, 6), round(total, 6))
    got = datasets.pit_stateful_backtest(spark, base).collect()
    assert {(r.sim_t, r.dataset): (r.seq, round(r.turnover, 6), round(r.total_turnover, 6)) for r in got} == want and want
