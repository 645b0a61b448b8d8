"""Candidate search for lists of CIDs that very many sets hold."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stampbook.operators import matching

N_SETS, N_COMMON = 300, 8


@pytest.fixture(scope="module")
def ledger(spark):
    """Made-up sets of common CIDs, a few of them large, and lists of such CIDs."""
    rng = random.Random(5)
    rows = []
    for s in range(N_SETS):
        size = 60 if s % 60 == 7 else rng.randint(1, 4)
        rows += [(f"u{s % 7}", f"s{s:03}", f"c{min(rng.randrange(N_COMMON), rng.randrange(N_COMMON))}") for _ in range(size)]
    lists = [(k, pos, f"c{cid}", pos) for k in range(60) for pos, cid in enumerate(rng.choices(range(N_COMMON + 1), k=rng.randint(1, 6)))]
    return rows, lists, spark.createDataFrame(rows, "user string, set_cid string, object_cid string").cache(), spark.createDataFrame(
        lists, "criteria_id long, pos int, object_cid string, timestamp long").cache()


def held_by_set(rows):
    held = defaultdict(Counter)
    for user, set_cid, cid in rows:
        held[user, set_cid][cid] += 1
    return held


@pytest.mark.parametrize("common_sets", [0, 40, 1000])
def test_candidates_of_common_cids_are_exact(ledger, common_sets):
    rows, lists, sets, criteria = ledger
    held, wanted = held_by_set(rows), defaultdict(list)
    for k, _, cid, _ in lists:
        wanted[k].append(cid)
    fuzzy, head = set(), set()
    for k, cids in wanted.items():
        need = len(cids) if len(cids) < 5 else -(-len(cids) * 8 // 10)
        counts = sorted((-sum(h[c] for c in set(cids)), key) for key, h in held.items())[:5]
        fuzzy |= {(k, *key, -n, i) for i, (n, key) in enumerate(counts, 1) if -n >= need}
        full = sorted(key for key, h in held.items() if all(h[c] for c in cids))[:5]
        head |= {(k, *key, i) for i, key in enumerate(full, 1)}
    assert {tuple(r) for r in matching.fuzzy_candidates(criteria, sets, common_sets=common_sets).collect()} == fuzzy
    assert {tuple(r) for r in matching.head_candidates(criteria, sets, first_sets=common_sets + 1).collect()} == head


def test_few_sets_contend_for_a_group_of_common_cids(ledger, spark):
    rows, _, sets, _ = ledger
    index = sets.groupBy("object_cid", "user", "set_cid").agg(F.count("*").alias("_rows"))
    index = index.withColumn("_all", F.lit(1))
    groups = spark.createDataFrame([(f"{a}{b}", f"c{x}") for a in range(4) for b in range(a) for x in (a, b)], "_group string, object_cid string")
    pairs = matching.contenders(groups, index, 5)
    assert 6 * 5 <= pairs.count() < 6 * N_SETS / 10
