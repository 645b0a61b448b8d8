"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its distinct runs of ``width`` words. Two documents
are linked when the Jaccard similarity of their sets reaches the threshold.

1. Each set gets SAMPLES min-hash values; BANDS bands of ROWS values each form
   keys. A pair at similarity 0.8 shares no key with a probability of 6e-5.
2. Documents with equal sets share one representative. Representatives that
   share a key, directly or through others, form a candidate group.
3. The min-hash values of each set are folded into an *odd sketch*: a bitmap in
   which each value flips one bit. The bits in which two sketches differ
   estimate how many values differ, so pairs are screened by XOR and population
   count. Pairs that may reach the threshold are compared on their full sets,
   unless both ends are connected already.
4. A group is first compared within blocks of bounded size, each with the
   group's first document, which connects most near copies. Only where a group
   of several blocks still falls into parts do blocks meet in pairs, and never
   two blocks of the same part. So a group of copies of one text takes time in
   proportion to its size.
5. A block returns links that connect its members, never all pairs, and the
   components of those links are the classes of near-duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.llm.components import connected_components
from stampbook.llm.words import chunks, hash_words, mix, shingles
from stampbook.sources.workspace import checkpointed

BANDS, ROWS = 32, 6
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
# Sketches screen pairs this many standard errors below the threshold.
SLACK = 5.0
# Documents of a block that is compared by itself, and of one that meets others; word runs of either.
LOCAL_DOCS, BLOCK_DOCS, BLOCK_SHINGLES = 512, 4096, 1_500_000
# Name of the pile of all small parts of a group; a large part has a pile of its own.
SMALL_PARTS = ""


@lru_cache
def _seeds() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return seeds[:SAMPLES] | np.uint64(1), seeds[SAMPLES:]


def minhashes(items: np.ndarray) -> np.ndarray:
    """SAMPLES min-hash values of a non-empty set of 64-bit hashes."""
    factor, offset = _seeds()
    low = np.full(SAMPLES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(items), 512):
        np.minimum(low, (items[start : start + 512, None] * factor + offset).min(axis=0), out=low)
    return low


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The parity bitmap of the numbered samples: a bit is set when an odd number of samples fall on it."""
    place = mix(samples + np.arange(len(samples), dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    odd = np.bincount(place.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def most_differing_bits(similarity: float) -> int:
    """How many bits two sketches may differ in when their sets reach ``similarity``, with SLACK to spare."""
    worst = (1 - similarity) + SLACK * (similarity * (1 - similarity) / SAMPLES) ** 0.5
    flips = 2 * min(1.0, worst) * SAMPLES
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)) + 1


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id, n_shingles, and of a set that isn't empty its digest, band keys and odd sketch."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts):
                words, rows = hash_words(texts[part]), []
                for i in range(len(words.first) - 1):
                    items = shingles(words.of(i), width)
                    if not len(items):
                        rows.append((0, None, None, None))
                        continue
                    samples = minhashes(items)
                    bands = samples.reshape(BANDS, ROWS)
                    keys = np.arange(BANDS, dtype=np.uint64)
                    for k in range(ROWS):
                        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
                    digest = hashlib.blake2b(items.tobytes(), digest_size=16).digest()
                    rows.append((len(items), digest, keys.view(np.int64), odd_sketch(samples).tobytes()))
                out = pd.DataFrame(rows, columns=["n_shingles", "digest", "bands", "sketch"])
                out.insert(0, "doc_id", batch["doc_id"].iloc[part].to_numpy())
                yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, digest binary, bands array<long>, sketch binary"
    return docs.select("doc_id", "text").mapInPandas(sign, schema)


def candidate_groups(signed: DataFrame) -> DataFrame:
    """Representatives that share a band key with another, directly or through others: (node, component).

    A key stands for the first document that holds it. A document is linked to
    the smallest of its keys' first documents, and so are the others among
    them, which many documents have in common. So a large group needs about
    one link for each document.
    """
    sets = signed.where("digest is not null").groupBy("digest", "bands").agg(F.min("doc_id").alias("doc_id"))
    keyed = checkpointed(sets.select("doc_id", F.explode("bands").alias("band")))
    shared = keyed.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = keyed.join(shared.select("band", "first"), "band").groupBy("doc_id").agg(F.collect_set("first").alias("firsts"))
    ends = F.explode(F.array_union("firsts", F.array("doc_id"))).alias("node")
    links = firsts.select(ends, F.array_min("firsts").alias("first")).where("node <> first").distinct()
    return connected_components(links)


def link_members(rows: pd.DataFrame, width: int, similarity: float) -> pd.DataFrame:
    """Links (part, first) between the parts of some documents (doc_id, text, sketch, part).

    Documents of the same part are known to be connected. Parts that similar
    pairs connect, directly or through others, are all linked to one of them:
    the part of their smallest doc_id.
    """
    rows = rows.sort_values("doc_id", ignore_index=True)
    texts, sets = rows["text"].tolist(), []
    for piece in chunks(texts):
        words = hash_words(texts[piece])
        sets += [shingles(words.of(i), width) for i in range(len(words.first) - 1)]
    sketches = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint64).reshape(len(sets), -1)
    sizes = np.array([len(s) for s in sets])
    _, heads, part = np.unique(rows["part"].to_numpy(), return_index=True, return_inverse=True)
    group = heads[part]
    most = most_differing_bits(similarity)

    def linked(i: int, j: int) -> bool:
        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        return both >= similarity * (sizes[i] + sizes[j] - both) - 1e-9

    def connect(i: int, others: np.ndarray, tries: int | None) -> None:
        rest = others[group[others] != group[i]]
        alike = np.minimum(sizes[rest], sizes[i]) >= similarity * np.maximum(sizes[rest], sizes[i]) - 1e-9
        rest = rest[alike]
        differ = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(axis=1)
        near = np.flatnonzero(differ <= most)
        for j in rest[near[np.argsort(differ[near], kind="stable")]][:tries]:
            if group[i] != group[j] and linked(i, j):
                low, high = sorted((group[i], group[j]))
                group[group == high] = low

    everyone = np.arange(len(sets))
    for i in everyone:  # the closest few connect most of a group, so that few pairs are left to compare
        connect(i, everyone, 3)
    for i in everyone:
        connect(i, everyone[i + 1 :], None)
    moved = heads[group[heads] != heads]
    parts = rows["part"].to_numpy()
    return pd.DataFrame({"part": parts[moved], "first": parts[group[moved]]})


def blocks_needed(docs_each: int) -> Column:
    """How many blocks the rows of an aggregate fill."""
    return F.greatest(F.ceil(F.count("*") / docs_each), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def block_of_doc() -> Column:
    """The block of a document among ``blocks``."""
    return F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)")


def links_within_blocks(texts: DataFrame, members: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links among the members (doc_id, component, blocks) of each block and the first document of their group.

    Blocks of a group share that document only, and it is the smallest in each,
    so no two links follow each other: ``first`` names the part of a document.
    """
    places = F.when(F.col("doc_id") == F.col("component"), F.expr("sequence(0, blocks - 1)")).otherwise(F.array(block_of_doc()))
    dealt = texts.join(members.select("doc_id", "component", F.explode(places).alias("block")), "doc_id")
    kind = members.schema["doc_id"].dataType.simpleString()
    return dealt.withColumn("part", F.col("doc_id")).groupBy("component", "block").applyInPandas(
        lambda rows: link_members(rows, width, similarity), f"part {kind}, first {kind}"
    )


def links_between_blocks(texts: DataFrame, members: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links between the parts of groups, whose members are (doc_id, component, n_shingles, part).

    Each large part is a pile of blocks, and so are all small parts together.
    Blocks meet in pairs, except those of one large part.
    """
    sizes = members.groupBy("component", "part").agg(F.count("*").alias("n"))
    large = F.concat(F.lit("part "), F.col("part").cast("string"))
    pile = F.when(F.col("n") >= BLOCK_DOCS / 2, large).otherwise(F.lit(SMALL_PARTS)).alias("pile")
    piled = members.join(sizes.select("component", "part", pile), ["component", "part"])
    piles = checkpointed(piled.groupBy("component", "pile").agg(blocks_needed(BLOCK_DOCS).alias("blocks")))
    left = piles.select("component", F.col("pile").alias("a"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("i"))
    right = piles.select("component", F.col("pile").alias("b"), F.col("blocks").alias("b_blocks"))
    meetings = (
        left.join(right, "component")
        .where((F.col("a") < F.col("b")) | ((F.col("a") == SMALL_PARTS) & (F.col("b") == SMALL_PARTS)))
        .withColumn("j", F.explode(F.expr("sequence(0, b_blocks - 1)")))
        .where((F.col("a") < F.col("b")) | (F.col("i") <= F.col("j")))
    )
    both = F.expr("array_distinct(array(struct(a as pile, i as block), struct(b as pile, j as block)))")
    sides = meetings.select("component", "a", "i", "b", "j", F.explode(both).alias("side")).select(
        "component", "a", "i", "b", "j", "side.*"
    )
    placed = piled.join(piles, ["component", "pile"]).select("doc_id", "component", "part", "pile", block_of_doc().alias("block"))
    met = texts.join(placed.join(sides, ["component", "pile", "block"]).drop("pile", "block"), "doc_id")
    kind = members.schema["doc_id"].dataType.simpleString()
    return met.groupBy("component", "a", "i", "b", "j").applyInPandas(
        lambda rows: link_members(rows, width, similarity), f"part {kind}, first {kind}"
    )


def similar_classes(docs: DataFrame, signed: DataFrame, groups: DataFrame, width: int, similarity: float) -> DataFrame:
    """The classes (node, component) that links make of the members of candidate groups."""
    members = groups.withColumnRenamed("node", "doc_id").join(signed.select("doc_id", "n_shingles", "sketch"), "doc_id")
    members = checkpointed(members)
    blocks = members.groupBy("component").agg(blocks_needed(LOCAL_DOCS).alias("blocks"))
    dealt = members.join(blocks, "component").drop("sketch")
    texts = docs.select("doc_id", "text").join(members.select("doc_id", "sketch"), "doc_id")
    parts = links_within_blocks(texts, dealt, width, similarity).toDF("doc_id", "part")
    part = F.coalesce("part", "doc_id").alias("part")
    parted = checkpointed(dealt.join(parts, "doc_id", "left").select("doc_id", "component", "n_shingles", "blocks", part))

    several = parted.where("blocks > 1").drop("blocks")
    apart = several.groupBy("component").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
    links = links_between_blocks(texts, several.join(apart, "component", "left_semi"), width, similarity)
    merged = connected_components(links).toDF("part", "merged")
    return parted.select("doc_id", "part").join(merged, "part", "left").select(
        F.col("doc_id").alias("node"), F.coalesce("merged", "part").alias("component")
    )


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id reachable by links), kept.

    ``docs`` needs a unique doc_id and text. A document with fewer than
    ``width`` words is one run of all its words. A null text or one without
    words has an empty set and is linked with nothing. Rows without doc_id
    cannot be named and are kept with a null component.
    """
    named = docs.where("doc_id is not null")
    signed = checkpointed(signatures(named, width))
    classes = similar_classes(named, signed, candidate_groups(signed), width, similarity)
    heads = signed.groupBy("digest").agg(F.min("doc_id").alias("node")).where("digest is not null")
    heads = heads.join(classes, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    out = signed.join(heads, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    nameless = docs.where("doc_id is null").select("doc_id")
    rest = nameless.select("doc_id", F.lit(None).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return out.unionByName(rest).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document, the one with the smallest doc_id, of each class of near-duplicates."""
    dropped = near_duplicates(docs, width, similarity).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
