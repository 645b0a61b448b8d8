"""Language identification with a linear-chain conditional random field over words.

Documents switch languages, so words are labelled, not documents. A word's
features are its letter pairs and triples (word ends included), its first and
last letters, and the word itself (a learned lexicon), each hashed to a weight
per language. Learned transitions tie neighbouring words together. The
forward-backward algorithm gives each word a probability per language, and a
document's language is the one with the greatest share of letters.

Labels are known for documents only. So the field is fitted twice: first with
each document's label on all of its words, then with the labels that this first
field gives the words, from which the transitions learn how languages switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stampbook.llm.words import chunks, mix

# Labelled documents of each language that the field is fitted on, chosen by a hash of doc_id. Those of more than
# FIT_CHARS characters are taken only where a language has too few others.
FIT_DOCS, FIT_CHARS = 150, 8_000
# Characters of the texts that each step of the fit looks at.
STEP_CHARS = 400_000
BUCKETS = 1 << 17
CHUNK_CHARS = 1_000_000
EPOCHS, RATE, RIDGE = 12, 0.5, 1e-4
# How likely neighbouring words share a language before switches are learned.
STAY = 0.95


@dataclass(frozen=True)
class Field:
    languages: tuple[str, ...]
    weights: np.ndarray  # BUCKETS x languages
    switches: np.ndarray  # log weights, from language x to language


@lru_cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


@dataclass
class Batch:
    """The words of some texts: feature buckets, the word of each feature, letters, and each text's first word."""

    features: np.ndarray
    owner: np.ndarray
    letters: np.ndarray
    first: np.ndarray


def find_words(texts: list[str]) -> Batch:
    """Words (runs of letters, in lower case) with their features."""
    lower = [t.lower() for t in texts]
    chars = np.frombuffer((" " + " ".join(lower) + "  ").encode("utf-32-le", "replace"), dtype="<u4")
    inside = _letters()[chars]
    edges = np.diff(inside.astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
    length = ends - starts
    chars = np.where(inside, chars, 0).astype(np.uint64)
    word_at = np.cumsum(np.concatenate([[0], edges == 1])) - 1  # the word at, or last before, a position

    pairs = chars[:-1] << np.uint64(21) | chars[1:]
    at2 = np.flatnonzero(inside[:-1] | inside[1:])
    triples = pairs[:-1] << np.uint64(21) | chars[2:]
    at3 = np.flatnonzero(inside[1:-1])  # every letter with its neighbours
    place = np.arange(len(chars)) - np.concatenate([[0], starts])[word_at + 1]
    own = np.flatnonzero(inside)
    whole = np.add.reduceat(mix(chars[own] + (place[own].astype(np.uint64) << np.uint64(21))), np.cumsum(length) - length) if len(starts) else np.zeros(0, np.uint64)
    head = triples[starts] if len(starts) else whole
    tail = triples[np.maximum(ends - 3, 0)] if len(starts) else whole
    every = np.arange(len(starts))
    kinds = [
        (pairs[at2], word_at[at2 + 1]),
        (triples[at3], word_at[at3 + 1]),
        (head, every), (tail, every), (whole, every),
    ]
    hashed = [(mix(h + np.uint64((k + 1) << 60)) % np.uint64(BUCKETS)).astype(np.int64) for k, (h, _) in enumerate(kinds)]
    text_starts = np.cumsum([1] + [len(t) + 1 for t in lower])
    return Batch(np.concatenate(hashed), np.concatenate([o for _, o in kinds]), length, np.searchsorted(starts, text_starts))


def emissions(batch: Batch, weights: np.ndarray) -> np.ndarray:
    """The log weight of each word for each language."""
    n = len(batch.letters)
    return np.stack([np.bincount(batch.owner, weights[batch.features, k], minlength=n) for k in range(weights.shape[1])], axis=1)


def forward_backward(scores: np.ndarray, first: np.ndarray, switches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability per language, and the expected number of switches between languages.

    Word i of all texts is handled at once; texts end one after the other.
    """
    order = np.argsort(-np.diff(first), kind="stable")
    begin, length = first[:-1][order], np.diff(first)[order]
    move = np.exp(switches)
    local = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    ahead, behind = np.zeros_like(local), np.ones_like(local)
    longest = int(length.max(initial=0))
    live = np.searchsorted(-length, -np.arange(longest), "left")  # texts with more than i words
    for i in range(longest):
        at = begin[: live[i]] + i
        now = local[at] if i == 0 else (ahead[at - 1] @ move) * local[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for i in range(longest - 2, -1, -1):
        at = begin[: live[i + 1]] + i
        now = (local[at + 1] * behind[at + 1]) @ move.T
        behind[at] = now / now.sum(axis=1, keepdims=True)
    share = ahead * behind
    share /= share.sum(axis=1, keepdims=True)
    later = np.ones(len(scores), dtype=bool)
    later[begin[length > 0]] = False
    at = np.flatnonzero(later)
    before, after = ahead[at - 1], local[at] * behind[at]
    total = ((before @ move) * after).sum(axis=1, keepdims=True)
    return share, move * ((before / total).T @ after)


def fit_field(texts: list[str], labels: list[str]) -> Field:
    """A field fitted to labelled texts by gradient ascent with a step size per weight.

    Each step looks at STEP_CHARS characters of the texts, so the memory needed
    doesn't grow with their number, and only in proportion to the languages.
    """
    languages = tuple(sorted(set(labels)))
    size = len(languages)
    sticky = np.log(np.where(np.eye(size, dtype=bool), STAY, (1 - STAY) / max(1, size - 1)))
    weights, switches = np.zeros((BUCKETS, size)), np.zeros((size, size))
    parts = []
    for part in chunks(texts, STEP_CHARS):
        batch = find_words(texts[part])
        parts.append((part, np.repeat([languages.index(x) for x in labels[part]], np.diff(batch.first))))
    for learn_switches in (False, True):
        seen, seen_switches = np.full_like(weights, 1e-8), np.full_like(switches, 1e-8)
        if learn_switches:
            for k, (part, _) in enumerate(parts):
                batch = find_words(texts[part])
                share, _ = forward_backward(emissions(batch, weights), batch.first, sticky)
                parts[k] = part, share.argmax(axis=1)
            switches = sticky.copy()
        for _ in range(EPOCHS):
            for part, truth in parts:
                batch = find_words(texts[part])
                share, expected = forward_backward(emissions(batch, weights), batch.first, switches)
                for k in range(size):
                    slope = np.bincount(batch.features, ((truth == k) - share[:, k])[batch.owner], minlength=BUCKETS)
                    slope -= RIDGE * len(truth) / BUCKETS * weights[:, k]
                    seen[:, k] += slope**2
                    weights[:, k] += RATE * slope / np.sqrt(seen[:, k])
                if learn_switches:
                    later = np.ones(len(truth) + 1, dtype=bool)
                    later[batch.first] = False
                    at = np.flatnonzero(later[:-1])
                    pairs = np.bincount(truth[at - 1] * size + truth[at], minlength=size * size).reshape(size, size)
                    slope = pairs - expected
                    seen_switches += slope**2
                    switches += 0.1 * slope / np.sqrt(seen_switches)
    return Field(languages, weights.astype(np.float32), switches)


def learn_field(labelled: DataFrame) -> Field | None:
    """A field learned from a bounded sample of ``labelled`` (doc_id, text, lang); None without labelled text."""
    fit = labelled.where("lang is not null and text rlike '[^\\\\s]'").select("doc_id", "lang", (F.length("text") > FIT_CHARS).alias("long"))
    order = Window.partitionBy("lang").orderBy("long", F.xxhash64("doc_id"), "doc_id")
    ids = fit.withColumn("place", F.row_number().over(order)).where(F.col("place") <= FIT_DOCS)
    rows = labelled.select("doc_id", "text").join(F.broadcast(ids.drop("place", "long")), "doc_id").orderBy("doc_id").collect()
    return fit_field([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def identify_languages(docs: DataFrame, field: Field | None) -> DataFrame:
    """Per document: doc_id, lang_pred, score (that language's share of the letters), n_words.

    A text that is null or has no letter is ``und`` with a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for part in chunks(texts, CHUNK_CHARS):
                out = pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].to_numpy(), "lang_pred": "und", "score": 0.0})
                words = find_words(texts[part])
                count = np.diff(words.first)
                out["n_words"] = count
                if known and len(words.letters):
                    share, _ = forward_backward(emissions(words, known.weights), words.first, known.switches)
                    total = np.vstack([np.zeros(share.shape[1]), np.cumsum(share * words.letters[:, None], axis=0)])
                    held = np.diff(total[words.first], axis=0)
                    some = count > 0
                    out.loc[some, "lang_pred"] = np.array(known.languages, dtype=object)[held.argmax(axis=1)][some]
                    out.loc[some, "score"] = np.clip(held.max(axis=1)[some] / held.sum(axis=1)[some], 0, 1)
                yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, lang_pred string, score double, n_words long")
