"""Text quality by votes of the nearest labelled documents in a latent semantic space.

A text is described by its words and by its *shape*: short runs of character
classes, in which letters only count as small or capital, while digits, spaces
and every mark are told apart. So tables, shouting, leftovers of markup and
prose differ in any language. Latent semantic analysis of a sample of the
labelled documents finds the directions in which these descriptions vary
together.

The vectors of the labelled documents are broadcast (VOTERS of DIRECTIONS
numbers at most). Each document is compared with all of them by cosine, block by
block, and the labels of its NEIGHBOURS nearest ones count by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.llm.words import chunks, hash_words, mix

# Labelled documents that vote, and those whose variation gives the directions; both chosen by a hash of doc_id.
VOTERS, ANALYSED = 8000, 1500
DIRECTIONS, NEIGHBOURS = 64, 15
WORD_BUCKETS, SHAPE_BUCKETS = 1024, 3072
BUCKETS = WORD_BUCKETS + SHAPE_BUCKETS
# Longest run of character classes; repeated classes count twice at most.
RUN = 4
# Texts described at once, and their characters.
BLOCK_DOCS, BLOCK_CHARS = 1000, 2_000_000

_SMALL, _CAPITAL, _DIGIT = (ord(c) for c in "aA0")
CLASSES = np.arange(256, dtype=np.uint8)
for _first, _last, _class in ((b"a", b"z", _SMALL), (b"A", b"Z", _CAPITAL), (b"0", b"9", _DIGIT), (b"\x80", b"\xff", _SMALL)):
    CLASSES[_first[0] : _last[0] + 1] = _class


def describe(texts: list[str | None]) -> np.ndarray:
    """How often each word and shape bucket occurs in each text, on a logarithmic scale; 0 for texts without any."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    owner = np.repeat(np.arange(len(parts)), [len(p) + RUN for p in parts])
    data = CLASSES[np.frombuffer(b"".join(p + b"\0" * RUN for p in parts), dtype=np.uint8)]
    if not len(data):
        return np.zeros((len(parts), BUCKETS), dtype=np.float32)
    again = np.zeros(len(data), dtype=bool)
    again[2:] = (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & (data[2:] > 0)
    data, owner = data[~again].astype(np.uint64), owner[~again]
    counts = np.zeros(len(parts) * BUCKETS)
    run = np.zeros(len(data), dtype=np.uint64)
    for k in range(RUN):
        run = run << np.uint64(8)
        run[k:] |= data[: len(data) - k]
        own = np.flatnonzero(data > 0)  # every character ends a run of each length; zeros stand before a text
        place = mix(run[own] + np.uint64(k << 40)) % np.uint64(SHAPE_BUCKETS)
        counts += np.bincount(owner[own] * BUCKETS + WORD_BUCKETS + place.astype(np.int64), minlength=len(counts))
    words = hash_words(texts)
    place = (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    counts += np.bincount(np.repeat(np.arange(len(parts)), np.diff(words.first)) * BUCKETS + place, minlength=len(counts))
    return np.log1p(counts).astype(np.float32).reshape(len(parts), BUCKETS)


@dataclass(frozen=True)
class Space:
    """The latent space: how much each bucket counts, and the directions."""

    scale: np.ndarray
    directions: np.ndarray  # BUCKETS x DIRECTIONS

    def place(self, described: np.ndarray) -> np.ndarray:
        """The unit vector of each description; 0 for an empty one."""
        return unit(unit(described * self.scale) @ self.directions)


@dataclass(frozen=True)
class Voters:
    space: Space
    vectors: np.ndarray
    labels: np.ndarray

    def vote(self, described: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest voters, by similarity; among all voters for an empty text."""
        alike = self.space.place(described) @ self.vectors.T
        most = min(NEIGHBOURS, alike.shape[1])
        near = np.argpartition(-alike, most - 1, axis=1)[:, :most]
        weight = np.maximum(np.take_along_axis(alike, near, axis=1), 0)
        total = weight.sum(axis=1)
        share = (weight * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-9)
        return np.where(total > 1e-6, np.clip(share, 0, 1), self.labels.mean())


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def find_space(described: np.ndarray) -> Space:
    """Latent semantic analysis: the right singular vectors of the weighted descriptions."""
    held = (described > 0).sum(axis=0)
    scale = np.log((1 + len(described)) / (1 + held)).astype(np.float32) + np.float32(0.1)
    rows = unit(described * scale).astype(np.float64)
    power, left = np.linalg.eigh(rows @ rows.T)
    top = np.argsort(-power)[:DIRECTIONS]
    top = top[power[top] > 1e-9]
    return Space(scale, (rows.T @ (left[:, top] / np.sqrt(power[top]))).astype(np.float32))


def blocks(texts: list[str | None]) -> Iterator[slice]:
    """Slices of a list of texts that are described at once."""
    for part in chunks(texts, BLOCK_CHARS):
        for start in range(part.start, part.stop, BLOCK_DOCS):
            yield slice(start, min(start + BLOCK_DOCS, part.stop))


def learn_voters(docs: DataFrame, labels: DataFrame) -> Voters | None:
    """Voters from ``labels`` (doc_id, label 0 or 1) and the texts of ``docs``; None without labelled documents."""
    known = labels.where("doc_id is not null and label in (0, 1)").dropDuplicates(["doc_id"])
    known = known.select("doc_id", F.col("label").cast("double").alias("label"), F.xxhash64("doc_id").alias("draw"))
    known = known.join(docs.where("text is not null").select("doc_id"), "doc_id", "left_semi").orderBy("draw", "doc_id").limit(VOTERS)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def packed(space: Space | None):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts = batch["text"].tolist()
                for part in blocks(texts):
                    rows = describe(texts[part])
                    rows = rows if space is None else space.place(rows)
                    yield batch[["draw", "label"]].iloc[part].assign(packed=[r.tobytes() for r in rows])

        return run

    def collect(rows: DataFrame, space: Space | None) -> tuple[np.ndarray, np.ndarray]:
        found = rows.mapInPandas(packed(space), "draw long, label double, packed binary").toPandas().sort_values(["draw", "label"])
        width = BUCKETS if space is None else space.directions.shape[1]
        return np.frombuffer(b"".join(found["packed"]), dtype=np.float32).reshape(-1, width), found["label"].to_numpy()

    analysed = known.orderBy("draw", "doc_id").limit(ANALYSED).select("doc_id")
    described, _ = collect(sample.join(F.broadcast(analysed), "doc_id", "left_semi"), None)
    if not len(described) or not described.any():
        return None
    space = find_space(described)
    return Voters(space, *collect(sample, space))


def score_quality(docs: DataFrame, voters: Voters | None) -> DataFrame:
    """Per row of ``docs``: doc_id and score (0 to 1, the nearest voters' share of label 1).

    A null or empty text has no neighbours and gets the share of all voters;
    without voters every score is 0.5. Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in blocks(texts):
                score = shared.value.vote(describe(texts[part])) if shared.value else 0.5
                yield batch[["doc_id"]].iloc[part].assign(score=score)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, score double")
