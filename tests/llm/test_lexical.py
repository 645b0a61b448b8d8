"""Ranked lexical search against brute force."""

import math
import random
import re
from collections import Counter

import pytest

from stampbook.llm import lexical

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(A_TO_Z))


def brute_force(docs, items, k):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None and terms(text)]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = []
    for item in {i for i, _ in items if i is not None}:
        wanted = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for doc_id, c in held:
            m = 10 + 90 * c.total() * n_docs // n_terms
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in wanted if t in c}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items()), doc_id))
        out += [(item, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize(("block_docs", "query_terms", "bits"), [(2048, 50_000, 12), (8, 60, 12), (64, 50_000, 1)])
def test_search_equals_brute_force(spark, monkeypatch, block_docs, query_terms, bits):
    """Also with small blocks, several groups of queries, and signatures so small that they tell little."""
    monkeypatch.setattr(lexical, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(lexical, "QUERY_TERMS", query_terms)
    monkeypatch.setattr(lexical, "BITS_PER_ENTRY", bits)
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéß1", k=rng.randint(1, 5))) for _ in range(400)]
    common = lambda: vocabulary[min(int(rng.paretovariate(0.6)) - 1, 399)]  # some words are in most texts
    docs = [(i, rng.choice(" ,-\n").join(common() for _ in range(rng.choice([3, 40, 40, 900])))) for i in range(300)]
    docs += [(300 + i, docs[5][1]) for i in range(30)] + [(400, None), (401, ""), (402, "?! ._"), (None, docs[5][1]), (5, "ÉÉ a1 A1"), (403, "x" * 5000)]
    items = [(i, " ".join(common() for _ in range(12))) for i in range(12)] + [(20, docs[5][1]), (21, None), (22, "??"), (None, "a"), (1, "x" * 5000), (23, "nowhere")]
    got = lexical.search(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int").repartition(4),
        spark.createDataFrame([(*i, 2) for i in items], "item_id long, text string, doc_id int"),
    )
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items, 10)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.search(docs.limit(0), items).count() == lexical.search(docs, items.limit(0)).count() == 0


def test_ids_of_text(spark):
    docs = spark.createDataFrame([("d1", "a b"), ("d2", "b")], "doc_id string, text string")
    items = spark.createDataFrame([("i", "b")], "item_id string, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in lexical.search(docs, items).collect()] == [("i", 1, "d2"), ("i", 2, "d1")]
