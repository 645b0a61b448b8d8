"""Matching over all sets, and chains of strategies, against every list compared with every set."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stampbook.functions.editscript import edit_scripts
from stampbook.operators import matching
from stampbook.operators.ordering import position_in_group
from stampbook.plans import matching as jobs


def near_sets(lists, sets, tolerance=0.2):
    """criteria_id, set -> rank, last time, full match; ``lists`` and ``sets`` hold (time, tie-break, cid) in order."""
    pairs = []
    for crit, items in lists.items():
        n = len(items)
        need = math.ceil(n * (1.0 - (tolerance if n >= 5 else 0.0)))
        cids = {c for _, _, c in items}
        pairs += [(crit, key, n - need) for key, seq in sets.items() if sum(c in cids for _, _, c in seq) >= max(1, need)]
    heads = [[c for _, _, c in sets[key]][: len(lists[crit]) + m] for crit, key, m in pairs]
    scripts = edit_scripts([[c for _, _, c in lists[crit]] for crit, _, _ in pairs], heads)
    out = {}
    for (crit, key, m), ops, distance in zip(pairs, scripts["operations"], scripts["distance"], strict=True):
        n, seq = len(lists[crit]), sets[key]
        p = n - 1
        for o in ops:
            p += {"D": -1, "I": 1}.get(o["op"], 0) if o["pos"] <= p else 0
        edits = sum(o["pos"] <= p for o in ops)
        if edits <= m:
            out[crit, key] = (round(1 - edits / n, 9), seq[min(p, len(seq) - 1)][0], len(seq) == n and distance == 0)
    return out


def made_up_ledger():
    """Made-up lists, and sets that begin like them but for some edits."""
    rng = random.Random(11)
    name = lambda: f"c{min(int(rng.paretovariate(0.7)), 60)}"
    lists = {i: [(t, t, name()) for t in range(rng.randint(1, 13))] for i in range(90)}
    sets = {}
    for i, items in lists.items():
        for k in range(4):
            cids = [c for _, _, c in items]
            for _ in range(rng.randint(0, 4)):
                at = rng.randrange(len(cids) + 1)
                cids[at : at + rng.randint(0, 1)] = [name() for _ in range(rng.randint(0, 1))]
            cids += [name() for _ in range(rng.choice([0, 0, 3, 20]))]
            if cids:
                sets[f"u{k}", f"s{i}"] = [(10 * t, f"{t:03}", c) for t, c in enumerate(cids)]
    return lists, sets


def test_no_near_set_is_missed(spark):
    lists, sets = made_up_ledger()
    criteria = spark.createDataFrame([(i, pos, c, t) for i, own in lists.items() for t, pos, c in own], "criteria_id long, pos int, object_cid string, timestamp long")
    events = spark.createDataFrame([(i, *key, c, t) for key, own in sets.items() for t, i, c in own], "id string, user string, set_cid string, object_cid string, timestamp long")
    got = matching.fuzzy_matches_of_all_sets(criteria, events).collect()
    want = near_sets(lists, sets)
    assert {(r.criteria_id, (r.user, r.set_cid)): (round(r.rank, 9), r.last_matching_element_timestamp, r.is_full_match) for r in got} == want
    ranks = defaultdict(list)
    for (crit, key), (rank, _, _) in want.items():
        ranks[crit].append((-rank, key))
    places = {(crit, key): place for crit, own in ranks.items() for place, (_, key) in enumerate(sorted(own), 1)}
    assert {(r.criteria_id, (r.user, r.set_cid)): r.match_pos for r in got} == places
    assert max(places.values()) > 5
    assert matching.fuzzy_matches_of_all_sets(criteria.limit(0), events).count() == 0
    with pytest.raises(ValueError):
        matching.fuzzy_matches_of_all_sets(criteria, events, 0.5)


def test_limited_matches_are_among_all(spark, data_dir):
    columns = ["criteria_id", "user", "set_cid", "rank", "last_matching_element_timestamp", "is_full_match", "data_freshness_timestamp"]
    few = jobs.fuzzy_match_sets(spark, f"{data_dir}/sf0.01").select(*columns).collect()
    every = jobs.fuzzy_match_all_sets(spark, f"{data_dir}/sf0.01").select(*columns).collect()
    assert few and set(few) <= set(every)


def test_strategies_in_order(spark):
    """Lists go to the first strategy that finds a set; a strategy of one's own can stand anywhere."""
    # Made-up lists: 1 begins a set, 2 is a set in another order, 3 is near a set, 4 is nowhere.
    lists = {1: "ab", 2: "dca", 3: "klmnx", 4: "zz"}
    sets = {"one": "abc", "two": "acd", "three": "klmno"}
    criteria = spark.createDataFrame([(i, p, c, p) for i, own in lists.items() for p, c in enumerate(own)], "criteria_id long, pos int, object_cid string, timestamp long")
    events = spark.createDataFrame([(f"{s}{t}", "u", s, c, t) for s, own in sets.items() for t, c in enumerate(own)], "id string, user string, set_cid string, object_cid string, timestamp long")
    seen = []

    def last_resort(rest, set_objects):
        seen.extend(r.criteria_id for r in rest.select("criteria_id").distinct().collect())
        return rest.select("criteria_id", F.lit("u").alias("user"), F.lit("any").alias("set_cid"), F.lit(0.0).alias("rank"), F.lit(0).cast("long").alias("last_matching_element_timestamp"), F.lit(False).alias("is_full_match")).distinct()

    def found(strategies):
        return {(r.criteria_id, r.strategy, r.set_cid) for r in matching.match_by_strategies(criteria, events, strategies).collect()}

    chain = [*jobs.STRATEGIES, ("any", last_resort)]
    assert found(chain) == {(1, "head", "one"), (2, "unordered", "two"), (3, "fuzzy", "three"), (4, "any", "any")}
    assert seen == [4]
    assert found([s for s in chain if s[0] != "unordered"]) == {(1, "head", "one"), (2, "any", "any"), (3, "fuzzy", "three"), (4, "any", "any")}


def test_unordered_sets_hold_the_same_cids_as_often(spark, data_dir):
    base = f"{data_dir}/odd"
    criteria, events = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("match_criteria", "event_add_set_object"))
    lists, sets = defaultdict(Counter), defaultdict(Counter)
    for r in criteria.dropDuplicates(["criteria_id", "pos"]).collect():
        lists[r.criteria_id][r.object_cid] += 1
    for r in events.collect():
        sets[r.user, r.set_cid][r.object_cid] += 1
    want = {(i, *key) for i, own in lists.items() for key, held in sets.items() if own == held}
    assert {(r.criteria_id, r.user, r.set_cid) for r in jobs.unordered_matches(criteria, events).collect()} == want and want


def test_lists_of_common_cids_meet_few_sets(spark):
    """Made-up sets that all begin with one CID: only those that go on like a list are compared with it."""
    events = [(f"{s}-{t}", "u", f"s{s}", c, t) for s in range(200) for t, c in enumerate(["hot", f"a{s}", f"b{s}", f"c{s}", "hot", "hot", "hot"])]
    lists = [(s, t, c, t) for s in range(200) for t, c in enumerate(["hot", f"a{s}", f"b{s}", f"c{s}", "hot"][: 5 - s % 2 * 3])]
    sets = spark.createDataFrame(events, "id string, user string, set_cid string, object_cid string, timestamp long")
    criteria = spark.createDataFrame(lists, "criteria_id long, pos int, object_cid string, timestamp long")
    index = matching.criteria_index(criteria, sets)
    assert {(r.criteria_id, r.set_cid) for r in matching.near_head_candidates(criteria, sets, 0.2, index).collect()} == {(s, f"s{s}") for s in range(200)}


def test_lists_alike_in_their_cids_are_searched_for_once(spark):
    lists = [(k, pos, f"c{pos + k % 2}", 10 * k + pos) for k in range(6) for pos in range(3)]
    criteria = spark.createDataFrame(lists, "criteria_id long, pos int, object_cid string, timestamp long")
    assert {tuple(r) for r in matching.alike_lists(criteria).collect()} == {(k, k % 2) for k in range(6)}


def test_positions_come_with_the_largest_value_of_the_group(spark):
    rows = spark.createDataFrame([(k, v) for k in (1, 2) for v in range(0, 50 * k, 7)], "k int, v int")
    got = position_in_group(rows, ["k"], ["v"], F.floor(F.col("v") / 10), "place", {"most": F.col("v")}).collect()
    assert sorted((r.k, r.v, r.place, r.most) for r in got) == [
        (k, v, i, most) for k, most in ((1, 49), (2, 98)) for i, v in enumerate(range(0, 50 * k, 7), 1)]
