"""Ledger search, JSON datasets as tables, big numbers in JSON, and record types of one's own."""

import hashlib
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stampbook.functions import jsonnumbers
from stampbook.operators import publishing, search
from stampbook.plans import datasets, ledger, receipts
from stampbook.sources.tables import Ledger
from tests.compare import duck_rows
from tests.models import field

EVENTS = {"event_add_set": "AddSet", "event_add_set_object": "AddSetObject", "event_add_object": "AddObject"}
COLUMNS = ["user", "set_cid", "object_cid", "chain_id", "transaction_hash", "timestamp"]


def whole_ledger(base):
    """Every event with its identifiers in lower case."""
    for table, event in EVENTS.items():
        names, rows = duck_rows(base, f"select * from {table}")
        for row in (dict(zip(names, r)) for r in rows):
            yield (event, row["id"], *(v.lower() if isinstance(v := row.get(c), str) else v for c in COLUMNS))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_finds_what_a_full_read_finds(spark, data_dir, scratch, folder):
    base = f"{data_dir}/{folder}"
    events = list(whole_ledger(base))
    wanted = [ledger.EMPTY_CID, events[0][2].upper().replace("0X", "0x"), events[5][3], events[-1][6], "0x12", ""]
    for identifier in wanted:
        got = [tuple(r) for r in ledger.ledger_search(spark, base, identifier, scratch).collect()]
        assert sorted(map(str, got)) == sorted(str(e) for e in events if identifier.lower() in (e[2], e[3], e[4], e[6]))
    assert search.update_search_table(Ledger(spark, base), scratch) == 0


def test_search_reads_one_folder_and_finds_appended_events(spark, data_dir, scratch):
    base, more = f"{data_dir}/sf0.001", os.path.join(scratch, "more")
    folder = os.path.join(scratch, "search")
    ledger.ledger_search(spark, base, "0xnew", folder, more)
    # A made-up event.
    new = spark.createDataFrame([("t-0", "0xNEW", "0xt", 1, "0xc", 5)], "id string, user string, transaction_hash string, chain_id int, object_cid string, timestamp long")
    new.write.parquet(os.path.join(more, "event_add_object.parquet"))
    found = ledger.ledger_search(spark, base, "0xnew", folder, more)
    assert [(r.event, r.id, r.user) for r in found.collect()] == [("AddObject", "t-0", "0xnew")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard" in plan and "EqualTo(key,0xnew)" in plan


def json_model(records):
    """dataset -> seq -> object, and the rejected (dataset, seq)."""
    objects, rejected = defaultdict(dict), set()
    for dataset, seq, text in records:
        try:
            value = json.loads(text or "")
        except ValueError:
            value = None
        if isinstance(value, dict):
            objects[dataset][seq] = value
        else:
            rejected.add((dataset, seq))
    return objects, rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_datasets_become_tables(spark, data_dir, scratch, folder):
    base, out = f"{data_dir}/{folder}", os.path.join(scratch, "out")
    objects, rejected = json_model(duck_rows(base, "select distinct dataset, seq, str_value from dataset_records where record_type = 'json'")[1])
    got = {(r.dataset, r.key): (r.type, r.n_values) for r in datasets.publish_json_datasets(spark, base, out).collect()}
    held = defaultdict(list)
    for dataset, rows in objects.items():
        for value in rows.values():
            for key, v in value.items():
                held[dataset, key].append(v)
    assert got == {k: ("double", len(v)) for k, v in held.items()}
    assert {tuple(r) for r in spark.read.parquet(f"{out}/rejected").collect()} == rejected
    places = {r.dataset: r.folder for r in spark.read.parquet(f"{out}/places").collect()}
    assert places.keys() == objects.keys()
    for dataset, rows in objects.items():
        table = spark.read.parquet(f"{out}/{places[dataset]}").where(F.col("dataset") == dataset)
        assert {r.seq: {k: v for k, v in r.asDict().items() if k not in ("seq", "ts", "dataset") and v is not None} for r in table.collect()} == rows


def test_types_and_names_of_json_keys(spark, scratch):
    # Made-up records.
    texts = ['{"a": 1, "A": 1.5, "b c": true, "seq": "x", "n": null, "m": 1, "big": 9223372036854775807, "o": {"k": [1, 2.50]}}',
             '{"a": 2, "A": 1, "b c": false, "m": "two", "m": "é", "big": 9223372036854775808, "o": "plain", "": 1}',
             "[1]", "NaN", '{"a": NaN}', "{}", None, "{"]
    records = spark.createDataFrame([("d", i, "json", t, None) for i, t in enumerate(texts)], "dataset string, seq int, record_type string, str_value string, ts string")
    got = {r.key: (r.type, r.n_values) for r in publishing.publish(records, scratch + "/out").collect()}
    assert got == {"a": ("bigint", 2), "A": ("double", 2), "b c": ("boolean", 2), "seq": ("string", 1), "n": ("string", 0), "m": ("string", 2),
                   "big": ("double", 2), "o": ("string", 2), "": ("bigint", 1)}
    assert sorted(r.seq for r in spark.read.parquet(scratch + "/out/rejected").collect()) == [2, 3, 4, 6, 7]
    with publishing.exact_names(spark):
        rows = {r["seq"]: r.asDict() for r in spark.read.parquet(scratch + "/out/tables/0").collect()}
    assert len(rows) == 3 and all(v is None for k, v in rows[5].items() if k not in ("seq", "dataset"))
    assert (rows[0]["a"], rows[0]["A"], rows[0]["_seq"], rows[0]["m"], rows[0]["o"]) == (1, 1.5, "x", "1", '{"k":[1,2.5]}')
    assert (rows[1]["m"], rows[1]["o"], rows[1]["_"]) == ("é", "plain", 1)


def test_many_json_datasets_are_published_by_few_jobs(spark, scratch):
    last_job = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(), default=0)
    jobs = []
    for n in (2, 60):
        # Made-up datasets, each with a key of its own, whose records lie in several files.
        rows = [(f"d{d}", seq, "json", f'{{"k{d}": {seq}}}', None) for d in range(n) for seq in (0, 7, publishing.RECORDS_AT_ONCE + d)]
        records = spark.createDataFrame(rows, "dataset string, seq int, record_type string, str_value string, ts string")
        out, before = f"{scratch}/{n}", last_job()
        publishing.publish(records, out)
        jobs.append(last_job() - before)
        places = {r.dataset: r.folder for r in spark.read.parquet(f"{out}/places").collect()}
        assert len(places) == len(set(places.values())) == n
        for d in (0, n - 1):
            table = spark.read.parquet(f"{out}/{places[f'd{d}']}")
            assert table.columns == ["seq", "ts", f"k{d}", "dataset"]
            assert sorted(r[f"k{d}"] for r in table.collect()) == [0, 7, publishing.RECORDS_AT_ONCE + d]
    assert jobs[1] < jobs[0] + 20


def converted(value):
    """The value with its big numbers as integers, and how many there were."""
    if isinstance(value, dict):
        own = {k: converted(v) for k, v in value.items()}
        return {k: v for k, (v, _) in own.items()}, sum(n for _, n in own.values())
    if isinstance(value, list):
        own = [converted(v) for v in value]
        return [v for v, _ in own], sum(n for _, n in own)
    digits = value[:-1].strip() if isinstance(value, str) and value.endswith("n") else ""
    if digits.lstrip("+-").isascii() and digits.lstrip("+-").isdigit() and len(digits) - len(digits.lstrip("+-")) < 2:
        return int(digits), 1
    return value, 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_big_numbers_of_receipts(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    names, rows = duck_rows(base, "select * from chain_receipts")
    want = []
    for row in rows:
        document, n = converted(dict(zip(names, row)))
        want.append((row[names.index("chain_id")], row[names.index("transaction_hash")], n, json.dumps(document, separators=(",", ":"), ensure_ascii=False)))
    got = [tuple(r) for r in receipts.convert_json_big_numbers(spark, base).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want)) and sum(w[2] for w in want) > 0


def test_big_numbers_in_any_document(spark):
    documents = [
        '["12n","-12n","+007n"," 5 n","-0n","000n","12n ","1_0n","n","-n","+-1n","1.5n","12","an",""]', '"9' + "9" * 80 + 'n"',
        '{"12n":"12n","k" : {"12n" :["3n", {"x":"4n"}]},"say \\"12n":"\\"12n","t":"\\t8\\u0020n","b":"\\\\12n","c":1.50,"e":"é12n"}', "12", '"' + "long \\\" text " * 20000 + '"',
    ]
    df = spark.createDataFrame([(d,) for d in documents], "d string")
    once = df.select("d", jsonnumbers.convert_big_numbers(F.col("d")).alias("c"), jsonnumbers.count_big_numbers(F.col("d")).alias("n"))
    for r in once.select("*", jsonnumbers.convert_big_numbers(F.col("c")).alias("again")).collect():
        want, n = converted(json.loads(r.d))
        assert (json.loads(r.c), r.n, r.again) == (want, n, r.c)
    assert '"c":1.50' in once.collect()[2].c
