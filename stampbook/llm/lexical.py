"""Ranked lexical search with bit-sliced Bloom signatures.

The index holds documents in blocks. A document's signature is a Bloom filter
of its terms, with one more entry for each level that the number of
occurrences reaches. A block stores signatures by *slice*: one bitmap over its
documents for each bit. The slices of a term, combined with AND, mark every
document that may hold the term, and how often at most; so the summed weights
of a query's terms are an upper bound of each document's score.

1. One pass over the texts writes the index and counts, for the terms of the
   queries, how many documents hold them.
2. The documents with the highest bounds are scored exactly. The score of the
   last one needed for a full result is the cut-off.
3. Every document whose bound reaches the cut-off is scored exactly. All others
   are proven to be no result.

Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.llm.words import IN_TERM, chunks, hash_words, mix
from stampbook.operators.ordering import top_n_per_group
from stampbook.sources.outputs import saved
from stampbook.sources.workspace import checkpointed, new_run_dir

BITS_PER_ENTRY, PROBES = 12, 4
# A signature has an entry for each of these numbers of occurrences that a term reaches.
LEVELS = (1, 2, 3, 5, 9, 17, 33)
# Bits of the slices of a block, and its most documents.
BLOCK_BITS, BLOCK_DOCS = 1 << 24, 2048
# Terms of the queries that are answered together.
QUERY_TERMS = 50_000
# Documents scored for the cut-off, for each one wanted.
SEEDS = 5
# Pairs of query and document whose documents are broadcast to the texts (16 bytes each).
BROADCAST_PAIRS = 500_000

_LEVEL_SEEDS = mix(np.arange(1, len(LEVELS) + 1, dtype=np.uint64))


def entries(terms: np.ndarray, level: int) -> np.ndarray:
    """The signature entries of terms at a level of occurrences."""
    return mix(terms ^ _LEVEL_SEEDS[level])


def slices_of(entry: np.ndarray, bits: int) -> np.ndarray:
    """The PROBES slices of each entry: PROBES x entries."""
    step = entry >> np.uint64(32) | np.uint64(1)
    return np.array([(entry + np.uint64(k) * step) % np.uint64(bits) for k in range(PROBES)]).astype(np.int64)


@dataclass(frozen=True)
class Queries:
    """Queries answered together: sorted distinct terms, and each query's terms by their place among them."""

    ids: list
    terms: np.ndarray
    of_query: list[np.ndarray]


@dataclass(frozen=True)
class Scoring:
    """Term weights, and the numbers of documents and terms that a document's length is compared with."""

    weights: np.ndarray
    n_docs: int
    n_terms: int

    def gain(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What an occurring term adds for each unit of its weight; it grows with the number of occurrences."""
        norm = 10 + 90 * length * self.n_docs // self.n_terms
        return 1_000_000_000 * times // (1000 * times + 8 * norm)


def query_groups(items: DataFrame, key: str) -> Iterator[Queries]:
    """The queries (``key``, text) in groups of about QUERY_TERMS terms; those without terms are left out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = hash_words(batch["text"].tolist(), IN_TERM)
            terms = [np.unique(words.of(i)).view(np.int64) for i in range(len(batch))]
            yield pd.DataFrame({key: batch[key], "terms": terms})

    kind = items.schema[key].dataType.simpleString()
    found = checkpointed(items.where(F.col(key).isNotNull()).select(key, "text").mapInPandas(run, f"`{key}` {kind}, terms array<long>"))
    total = found.agg(F.sum(F.size("terms"))).first()[0] or 0
    n_groups = math.ceil(total / QUERY_TERMS)
    for group in range(n_groups):
        own: dict = {}
        for row in found.where(F.pmod(F.xxhash64(key), F.lit(n_groups)) == group).collect():
            own.setdefault(row[0], set()).update(row[1])
        own = {item: np.array(sorted(terms), np.int64).view(np.uint64) for item, terms in own.items() if terms}
        if own:
            terms = np.unique(np.concatenate(list(own.values())))
            yield Queries(list(own), terms, [np.searchsorted(terms, t) for t in own.values()])


def build_index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """One row per block: bits, doc_ids, lengths, slices, and how many of its documents hold each of ``terms``."""
    wanted = entries(terms, 0)
    order = np.argsort(wanted)
    wanted = wanted[order]

    def block(bits: int, own: list[tuple]) -> pd.DataFrame:
        set_bits = np.zeros((bits, -(-len(own) // 8) * 8), dtype=bool)
        for i, (_, _, keys, _) in enumerate(own):
            set_bits[slices_of(keys, bits), i] = True
        held = np.concatenate([keys[:n] for _, _, keys, n in own])
        place = np.minimum(np.searchsorted(wanted, held), len(wanted) - 1)
        found = np.bincount(order[place[wanted[place] == held]], minlength=len(wanted))
        some = np.flatnonzero(found)
        return pd.DataFrame({
            "bits": [bits], "doc_ids": [[d[0] for d in own]], "lengths": [[d[1] for d in own]],
            "slices": [np.packbits(set_bits, axis=1).tobytes()], "terms": [some], "holders": [found[some]],
        })

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_: dict[int, list[tuple]] = {}  # documents with about as many entries share a block
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].tolist()
            for part in chunks(texts):
                words = hash_words(texts[part], IN_TERM)
                for i, doc_id in enumerate(ids[part]):
                    distinct, times = np.unique(words.of(i), return_counts=True)
                    if not len(distinct):
                        continue
                    keys = np.concatenate([entries(distinct[times >= least], k) for k, least in enumerate(LEVELS)])
                    bits = BITS_PER_ENTRY << max(5, (len(keys) - 1).bit_length())
                    own = open_.setdefault(bits, [])
                    own.append((doc_id, int(times.sum()), keys, len(distinct)))
                    if len(own) >= min(BLOCK_DOCS, max(8, BLOCK_BITS // bits)):
                        yield block(bits, open_.pop(bits))
        for bits, own in open_.items():
            yield block(bits, own)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"bits int, doc_ids array<{kind}>, lengths array<long>, slices binary, terms array<int>, holders array<long>"
    index = docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(run, schema)
    return saved(docs.sparkSession, index, new_run_dir(docs.sparkSession, "signatures"))


def learn_scoring(index: DataFrame, terms: np.ndarray) -> Scoring:
    """The weights of the query terms, and the size of the collection."""
    size = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    n_docs, n_terms = size[0] or 0, size[1] or 0
    holders = np.zeros(len(terms), dtype=np.int64)
    held = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy("t.terms").agg(F.sum("t.holders"))
    for term, count in held.collect():
        holders[term] = count
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()]
    return Scoring(np.array(weights, dtype=np.int64), n_docs, n_terms)


def score_bounds(bits: int, lengths: np.ndarray, slices: bytes, queries: Queries, scoring: Scoring) -> Iterator[np.ndarray]:
    """For each query an upper bound of the score of every document of a block."""
    rows = np.frombuffer(slices, dtype=np.uint8).reshape(bits, -1)
    held, levels, live = np.arange(len(queries.terms)), None, None
    for k in range(len(LEVELS)):
        terms = queries.terms[held if live is None else held[live]]
        marks = np.bitwise_and.reduce(rows[slices_of(entries(terms, k), bits)], axis=0)
        some = np.flatnonzero(marks.any(axis=1))
        here = np.unpackbits(marks[some], axis=1, count=len(lengths))
        if live is None:
            held, levels, live = held[some], here, np.arange(len(some))
        else:
            live = live[some]
            levels[live] += here & (levels[live] == k)
    most = [np.full(len(lengths), after - 1) for after in LEVELS[1:]] + [lengths]
    gains = np.array([np.zeros(len(lengths), dtype=np.int64)] + [scoring.gain(np.minimum(m, lengths), lengths) for m in most])
    place = np.full(len(queries.terms), -1)
    place[held] = np.arange(len(held))
    for terms in queries.of_query:
        own = place[terms]
        own = own[own >= 0]
        yield scoring.weights[held[own]] @ np.take_along_axis(gains, levels[own].astype(np.int64), axis=0)


def best_bounds(index: DataFrame, queries: Queries, scoring: Scoring, most: int) -> DataFrame:
    """The documents with the highest bounds of each query, ``most`` of them: query (its place), doc_id."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, object))] * len(queries.ids)
        for batch in batches:
            for bits, ids, lengths, slices in zip(batch["bits"], batch["doc_ids"], batch["lengths"], batch["slices"], strict=True):
                for q, bounds in enumerate(score_bounds(bits, lengths, slices, queries, scoring)):
                    top = np.argsort(-bounds, kind="stable")[:most]
                    both = np.concatenate([best[q][0], bounds[top]]), np.concatenate([best[q][1], np.asarray(ids)[top]])
                    top = np.argsort(-both[0], kind="stable")[:most]
                    best[q] = both[0][top], both[1][top]
        for q, (bounds, ids) in enumerate(best):
            if len(ids):
                yield pd.DataFrame({"query": q, "doc_id": pd.Series(ids, dtype=object), "bound": bounds})

    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    found = index.select("bits", "doc_ids", "lengths", "slices").mapInPandas(run, f"query int, doc_id {kind}, bound long")
    return top_n_per_group(found.where("bound > 0"), ["query"], [F.col("bound").desc(), "doc_id"], most).select("query", "doc_id")


def not_excluded(index: DataFrame, queries: Queries, scoring: Scoring, cut_off: np.ndarray) -> DataFrame:
    """Every pair of query and document whose bound reaches the query's cut-off: query (its place), doc_id."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bits, ids, lengths, slices in zip(batch["bits"], batch["doc_ids"], batch["lengths"], batch["slices"], strict=True):
                for q, bounds in enumerate(score_bounds(bits, lengths, slices, queries, scoring)):
                    reached = np.flatnonzero(bounds >= cut_off[q])
                    if len(reached):
                        yield pd.DataFrame({"query": q, "doc_id": pd.Series(np.asarray(ids)[reached], dtype=object)})

    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    return index.select("bits", "doc_ids", "lengths", "slices").mapInPandas(run, f"query int, doc_id {kind}")


def exact_scores(docs: DataFrame, pairs: DataFrame, queries: Queries, scoring: Scoring) -> DataFrame:
    """The scores above 0 of some pairs of query and document: query, doc_id, score."""
    pairs = checkpointed(pairs.distinct())
    wanted = pairs.groupBy("doc_id").agg(F.collect_list("query").alias("queries"))
    if pairs.count() <= BROADCAST_PAIRS:
        wanted = F.broadcast(wanted)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, rows = batch["text"].tolist(), []
            for part in chunks(texts):
                words = hash_words(texts[part], IN_TERM)
                for i, (doc_id, own) in enumerate(zip(batch["doc_id"].iloc[part], batch["queries"].iloc[part], strict=True)):
                    terms = words.of(i)
                    place = np.minimum(np.searchsorted(queries.terms, terms), len(queries.terms) - 1)
                    times = np.bincount(place[queries.terms[place] == terms], minlength=len(queries.terms))
                    gains = scoring.weights * scoring.gain(times, np.int64(len(terms)))
                    rows += [(q, doc_id, gains[queries.of_query[q]].sum()) for q in own]
            yield pd.DataFrame(rows, columns=["query", "doc_id", "score"], dtype=object)

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").join(wanted, "doc_id")
    return texts.mapInPandas(run, f"query int, doc_id {kind}, score long").where("score > 0")


def search(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "item_id") -> DataFrame:
    """The ``k`` documents (doc_id, text) with the highest scores for each item (``key``, text): key, rank, doc_id, score.

    Equal scores rank by doc_id. An item or document without terms (null or
    empty text, or no letter and digit) finds nothing and isn't found. Rows of a
    repeated item are one item with the terms of all. Rows of a repeated doc_id
    are documents of their own. Rows without doc_id or ``key`` take no part.
    """
    spark = docs.sparkSession
    kind = items.schema[key].dataType.simpleString()
    out = spark.createDataFrame([], f"`{key}` {kind}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    for queries in query_groups(items, key):
        index = build_index(docs, queries.terms)
        scoring = learn_scoring(index, queries.terms)
        if not scoring.n_docs:
            return out
        order = [F.col("score").desc(), "doc_id"]
        seeds = exact_scores(docs, best_bounds(index, queries, scoring, SEEDS * k), queries, scoring)
        cut_off = np.ones(len(queries.ids), dtype=np.int64)
        for q, score in top_n_per_group(seeds, ["query"], order, k).where(F.col("rank") == k).select("query", "score").collect():
            cut_off[q] = score
        scores = exact_scores(docs, not_excluded(index, queries, scoring, cut_off), queries, scoring)
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query int, `{key}` {kind}")
        best = top_n_per_group(scores, ["query"], order, k).join(F.broadcast(names), "query")
        out = out.unionByName(best.select(key, F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
    return out
