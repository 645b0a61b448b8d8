"""Dataset and ledger jobs that depend on SHA3 or 256-bit sums, against brute-force Python."""

import datetime as dt
import json
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from stampbook.plans import datasets, ledger
from tests import models
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def parse_ts(s):
    if s is None:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S%z", "%Y-%m-%d %H:%M:%S.%f%z"):
        try:
            return dt.datetime.strptime(s, fmt)
        except ValueError:
            pass
    return None


def stamped(rec):
    return models.record_cid(rec["record_type"], rec["int_value"], rec["float_value"], rec["str_value"], rec["salt"],
                             rec["portfolio"], rec["bin_value"])


def unique_records(base):
    out = {}
    for r in table(base, "dataset_records"):
        out.setdefault((r["dataset"], r["seq"]), r)
    return out


@pytest.fixture(scope="module", params=FOLDERS)
def base(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def test_stamp_matches_model(spark, base):
    want = [(r["dataset"], r["seq"], stamped(r)) for r in table(base, "dataset_records")]
    got = [(r.dataset, r.seq, r.cid) for r in datasets.stamp_dataset_records(spark, base).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_set_object_sums_match_model(spark, base):
    groups = defaultdict(list)
    for r in table(base, "event_add_set_object"):
        groups[(r["user"].lower(), r["set_cid"].lower())].append(r)
    got = {(r.user, r.set_cid): r for r in ledger.set_object_cid_sums(spark, base).collect()}
    assert set(got) == set(groups)
    for k, rows in groups.items():
        g = got[k]
        assert g.cid_sum == models.sum_hex([x["object_cid"] for x in rows])
        assert (g.n_objects, g.first_ts, g.last_ts) == (len(rows), min(x["timestamp"] for x in rows),
                                                        max(x["timestamp"] for x in rows))


def test_user_set_sums_match_model(spark, base):
    sets = defaultdict(set)
    for r in table(base, "event_add_set"):
        sets[r["user"].lower()].add(r["set_cid"].lower())
    got = {r.user: (r.n_sets, r.cid_sum) for r in ledger.user_set_cid_sums(spark, base).collect()}
    assert got == {u: (len(s), models.sum_hex(s)) for u, s in sets.items()}


def test_running_sum_matches_model(spark, base):
    by_ds = defaultdict(list)
    for (ds, seq), r in unique_records(base).items():
        c = stamped(r)
        if c is not None:
            by_ds[ds].append((seq, c))
    want = {}
    for ds, items in by_ds.items():
        acc = 0
        for i, (seq, c) in enumerate(sorted(items)):
            acc = (acc + int(c, 16)) % 2**256
            want[(ds, seq)] = (i + 1, hex(acc))
    got = {(r.dataset, r.seq): (r.n, r.running_sum) for r in datasets.dataset_running_cid_sum(spark, base).collect()}
    assert got == want


def test_verify_record_commitments_matches_model(spark, base):
    keys = {(r["user"].lower(), r["object_cid"].lower(), r["timestamp"] // 1000) for r in table(base, "event_add_object")}
    want = []
    for r in table(base, "dataset_records"):
        c, t = stamped(r), parse_ts(r["ts"])
        ok = c is not None and t is not None and (r["owner"].lower(), c, math.floor(t.timestamp())) in keys
        want.append((r["dataset"], r["seq"], ok))
    got = [(r.dataset, r.seq, r.verified) for r in datasets.verify_record_commitments(spark, base).collect()]
    assert sorted(got) == sorted(want)
    assert any(v for *_, v in got)


def test_restore_timestamps_matches_model(spark, base):
    first = {}
    for r in table(base, "event_add_set_object"):
        k = (r["user"].lower(), r["set_cid"].lower(), r["object_cid"].lower())
        if k not in first or (r["timestamp"], r["id"]) < first[k]:
            first[k] = (r["timestamp"], r["id"])
    want = []
    for r in table(base, "dataset_records"):
        c = stamped(r)
        k = (r["owner"].lower(), models.cid(r["dataset"].encode()), c)
        if c is not None and k in first:
            want.append((r["dataset"], r["seq"], first[k][0], True))
        else:
            t = parse_ts(r["ts"])
            want.append((r["dataset"], r["seq"], None if t is None else int(t.timestamp() * 1000), False))
    got = [(r.dataset, r.seq, r.restored_ts, r.restored) for r in datasets.restore_dataset_timestamps(spark, base).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_audit_matches_model(spark, base):
    ledger_rows = table(base, "event_add_set_object")
    keys = {(r["user"].lower(), r["set_cid"].lower(), r["object_cid"].lower(), r["timestamp"] // 1000) for r in ledger_rows}
    set_sums = defaultdict(int)
    for r in ledger_rows:
        set_sums[(r["user"].lower(), r["set_cid"].lower())] += int(r["object_cid"], 16)
    want, recs = set(), defaultdict(list)
    for (ds, seq), r in unique_records(base).items():
        recs[(ds, r["owner"].lower())].append(r)
    for (ds, owner), rs in recs.items():
        scid = models.cid(ds.encode())
        failed, total = False, 0
        for r in rs:
            c, t = stamped(r), parse_ts(r["ts"])
            if c is not None:
                total += int(c, 16)
            if c is None or t is None or (owner, scid, c, math.floor(t.timestamp())) not in keys:
                want.add((ds, r["seq"], "record", False))
                failed = True
        if total % 2**256 != set_sums[(owner, scid)] % 2**256:
            want.add((ds, None, "sum", False))
            failed = True
        want.add((ds, None, "summary", not failed))
    got = [(r.dataset, r.seq, r.code, r.ok) for r in datasets.audit_datasets(spark, base).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_named_sets_match_model(spark, base):
    claims = {(r["owner"].lower(), r["name"]) for r in table(base, "set_names")}
    ledger_sets = {(r["user"].lower(), r["set_cid"].lower()) for r in table(base, "event_add_set")}
    exists = {(o, n): (o, models.cid(n.encode())) in ledger_sets for o, n in claims}
    got = {(r.owner, r.name): r.exists for r in ledger.named_set_exists(spark, base).collect()}
    assert got == exists
    new = {(o, n, models.cid(n.encode())) for (o, n), e in exists.items() if not e}
    assert {(r.user, r.name, r.set_cid) for r in ledger.append_new_sets(spark, base).collect()} == new
    owners = {o for o, _ in claims}
    want = {}
    for o in owners:
        claimed = models.sum_hex({models.cid(n.encode()) for oo, n in claims if oo == o})
        mine = models.sum_hex({s for u, s in ledger_sets if u == o})
        want[o] = (claimed, mine, claimed == mine)
    got = {r.user: (r.claimed_sum, r.ledger_sum, r.verified) for r in ledger.verify_named_sets(spark, base).collect()}
    assert got == want


def test_name_cids_and_symbol_ids(spark, base):
    names = {r["name"] for r in table(base, "set_names")} | {r["dataset"] for r in table(base, "dataset_records")}
    got = {r.name: r.cid for r in datasets.set_name_cids(spark, base).collect()}
    assert got == {n: models.cid(n.encode()) for n in names}
    uses = defaultdict(int)
    for r in table(base, "dataset_records"):
        for e in r["portfolio"] or []:
            if e["id"] is not None:
                uses[e["id"]] += 1
    got = {r.symbol: (r.u64_id, r.n_uses) for r in datasets.portfolio_symbol_ids(spark, base).collect()}
    import hashlib
    assert got == {s: (str(int(hashlib.sha3_256(s.encode()).hexdigest(), 16) % 2**64), n) for s, n in uses.items()}


def test_json_fields_match_python_json(spark, base):
    want = []
    for (ds, seq), r in unique_records(base).items():
        if r["record_type"] != "json":
            continue
        try:
            obj = json.loads(r["str_value"]) if r["str_value"] is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            want.append((ds, seq, None, None, False))
            continue
        for k, v in obj.items():
            num = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
            want.append((ds, seq, k, num, True))
    got = [(r.dataset, r.seq, r.key, r.value, r.parsed) for r in datasets.json_record_fields(spark, base).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_float_codec_law(spark, base):
    for r in datasets.float_field_codec(spark, base).collect():
        if r.valid:
            assert int(r.field) == models.field(r.float_value)
            assert r.decoded == round(r.decoded, 3)
            assert abs(r.decoded - r.float_value) <= 0.0005 + 1e-9 * abs(r.float_value)
        else:
            assert r.field is None and not math.isfinite(r.float_value)


def test_dataset_receipts_match_model(spark, base):
    owners = {(r["dataset"], r["owner"].lower()) for r in table(base, "dataset_records")}
    sets = defaultdict(list)
    for d, o in owners:
        sets[(o, models.cid(d.encode("utf-8")))].append(d)
    per_dataset = defaultdict(list)
    for e in table(base, "event_add_set_object"):
        for d in sets.get((e["user"].lower(), e["set_cid"].lower()), []):
            per_dataset[d].append((e["timestamp"], e["id"], e["object_cid"], e["set_cid"]))
    want = set()
    for d, rows in per_dataset.items():
        for seq, (ts, i, o, s) in enumerate(sorted(rows), 1):
            want.add((d, i, o, s, ts, seq))
    got = {(r.dataset, r.id, r.object_cid, r.set_cid, r.timestamp, r.seq)
           for r in datasets.dataset_receipts(spark, base).collect()}
    assert got == want


def test_commit_dataset_records_match_model(spark, base):
    recs = unique_records(base)
    have_sets = {(e["user"].lower(), e["set_cid"].lower()) for e in table(base, "event_add_set")}
    present = {(e["user"].lower(), e["set_cid"].lower(), e["object_cid"].lower(), e["timestamp"])
               for e in table(base, "event_add_set_object")}
    want = []
    sets = {(r["dataset"], r["owner"].lower()) for r in table(base, "dataset_records")}
    for d, o in sets:
        s = models.cid(d.encode("utf-8"))
        if (o, s) not in have_sets:
            want.append(("AddSet", o, s, None, None, d, None))
    for (d, seq), r in recs.items():
        c, ts = stamped(r), parse_ts(r["ts"])
        if c is None or ts is None:
            continue
        o, s = r["owner"].lower(), models.cid(d.encode("utf-8"))
        ms = int(ts.timestamp() * 1_000_000) // 1000
        if (o, s, c, ms) in present:
            continue
        want.append(("AddSetObject", o, s, c, ms, d, seq))
        want.append(("AddObject", o, None, c, ms, d, seq))
    got = [tuple(r) for r in datasets.commit_dataset_records(spark, base).select(
        "event", "user", "set_cid", "object_cid", "timestamp", "dataset", "seq").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
