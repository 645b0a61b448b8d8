"""Set matching on small made-up ledgers with known answers, and laws on the test tables."""

import os

import pytest
from pyspark.sql import functions as F

from stampbook.operators import matching
from stampbook.plans import matching as match_jobs
from stampbook.sources import schemas
from tests.conftest import data_root

FRESH = 1_700_000_000_000


def set_events(spark, sets):
    """Made-up set-object rows: {(user, set_cid): [(object_cid, ts), ...]} with chains alternating."""
    rows = []
    for (user, set_cid), items in sets.items():
        for i, (cid, ts) in enumerate(items):
            tx = f"0x{user}{set_cid}{i:04d}"
            rows.append((f"{tx}-0", user, set_cid, cid, 1 + i % 2, tx, ts))
    return spark.createDataFrame(rows, schemas.EVENT_ADD_SET_OBJECT)


def criteria(spark, lists):
    rows = [(cid, pos, obj, ts) for cid, items in lists.items() for pos, (obj, ts) in enumerate(items)]
    return spark.createDataFrame(rows, schemas.MATCH_CRITERIA)


def seq(n, start=1, step=1000, shift=0):
    return [(f"obj-{i}", i * step + shift) for i in range(start, start + n)]


def test_head_exact_prefix(spark):
    ev = set_events(spark, {("u1", "s1"): seq(3)})
    out = matching.head_matches(criteria(spark, {0: seq(2)}), ev, FRESH).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.rank, r.last_matching_element_timestamp, r.is_full_match, r.data_freshness_timestamp) == (
        1.0, 2000, False, FRESH)


def test_head_shifted_times_rank_zero_for_lone_match(spark):
    ev = set_events(spark, {("u1", "s1"): seq(3)})
    out = matching.head_matches(criteria(spark, {0: seq(3, shift=500)}), ev, FRESH).collect()
    assert [(r.rank, r.is_full_match) for r in out] == [(0.0, True)]


def test_head_order_swapped_no_match(spark):
    ev = set_events(spark, {("u1", "s1"): seq(3)})
    lst = [("obj-2", 1000), ("obj-1", 2000)]
    assert matching.head_matches(criteria(spark, {0: lst}), ev, FRESH).count() == 0


def test_head_ranks_by_distance(spark):
    ev = set_events(spark, {("u1", "s1"): seq(3), ("u2", "s1"): seq(3, shift=100), ("u3", "s9"): seq(4, shift=300)})
    out = {r.user: r.rank for r in matching.head_matches(criteria(spark, {0: seq(3)}), ev, FRESH).collect()}
    assert out == {"u1": 1.0, "u2": 1 - 300 / 900, "u3": 0.0}


def test_head_sets_merge_chains_and_users_are_exact(spark):
    ev = set_events(spark, {("u1", "s1"): seq(4)})
    upper = criteria(spark, {0: [(c.upper(), t) for c, t in seq(2)]})
    assert matching.head_candidates(upper, ev).count() == 0
    assert matching.head_candidates(criteria(spark, {0: seq(2)}), ev).count() == 1


def test_fuzzy_one_substitution_in_six_matches(spark):
    items = seq(6)
    ev = set_events(spark, {("u1", "s1"): items})
    one = list(items)
    one[3] = ("other", one[3][1])
    out = matching.fuzzy_matches(criteria(spark, {0: one}), ev, FRESH).collect()
    assert [round(r.rank, 9) for r in out] == [round(1 - 1 / 6, 9)]
    two = list(one)
    two[4] = ("other2", two[4][1])
    assert matching.fuzzy_matches(criteria(spark, {0: two}), ev, FRESH).count() == 0


def test_fuzzy_missing_first_of_eight(spark):
    items = seq(8)
    ev = set_events(spark, {("u1", "s1"): items[1:]})
    out = matching.fuzzy_matches(criteria(spark, {0: items}), ev, FRESH).collect()
    assert [(r.rank, r.last_matching_element_timestamp, r.is_full_match) for r in out] == [(0.875, 8000, False)]


def test_fuzzy_substitution_of_five(spark):
    items = seq(5)
    ev = set_events(spark, {("u1", "s1"): items})
    crit = list(items)
    crit[2] = ("zzz", crit[2][1])
    scripts = matching.edit_scripts(criteria(spark, {0: crit}), ev).collect()
    assert [(s.substitutions, s.distance) for s in scripts] == [(1, 1)]
    out = matching.fuzzy_matches(criteria(spark, {0: crit}), ev, FRESH).collect()
    assert [r.rank for r in out] == [0.8]


def test_fuzzy_head_insertion(spark):
    items = seq(5)
    ev = set_events(spark, {("u1", "s1"): [("extra", 500)] + items})
    out = matching.fuzzy_matches(criteria(spark, {0: items}), ev, FRESH).collect()
    assert [(r.rank, r.last_matching_element_timestamp) for r in out] == [(0.8, 5000)]


def test_fuzzy_short_lists_need_exact_counts(spark):
    ev = set_events(spark, {("u1", "s1"): seq(3)})
    crit = criteria(spark, {0: [("obj-1", 1000), ("obj-2", 2000), ("nope", 3000)]})
    assert matching.fuzzy_candidates(crit, ev).count() == 0


def test_match_sets_prefers_head(spark):
    ev = set_events(spark, {("u1", "s1"): seq(6), ("u2", "s2"): [("x", 1)] + seq(6)})
    crit = criteria(spark, {0: seq(6), 1: [("x", 1)] + seq(5)[1:]})
    out = matching.match_sets(crit, ev, FRESH).collect()
    by = {}
    for r in out:
        by.setdefault(r.criteria_id, set()).add(r.strategy)
    assert by[0] == {"head"}
    assert by[1] == {"fuzzy"}


def test_candidate_laws_on_tables(spark):
    base = os.path.join(data_root(), "sf0.01")
    head = match_jobs.head_match_sets(spark, base)
    assert head.where((F.col("rank") < 0) | (F.col("rank") > 1)).count() == 0
    per = match_jobs.match_sets(spark, base).groupBy("criteria_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("strategy").alias("k"))
    assert per.where((F.col("n") > 5) | (F.col("k") != 1)).count() == 0


def test_fuzzy_candidates_same_when_every_cid_is_common(spark):
    from stampbook.sources.tables import Ledger
    from tests.conftest import data_root

    for folder in ("sf0.01", "odd"):
        led = Ledger(spark, os.path.join(data_root(), folder))
        crit, rows = led.match_criteria, led.event_add_set_object
        plain = matching.fuzzy_candidates(crit, rows, 0.2)
        for threshold in (0, 1, 3):
            split = matching.fuzzy_candidates(crit, rows, 0.2, common_sets=threshold)
            assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect())), (folder, threshold)
