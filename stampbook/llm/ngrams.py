"""Scores of texts under a word language model, as a weighted backoff automaton.

The states of the automaton are the start and the words of the corpus. Every
word pair of the corpus is an arc from its first word. Each state also has a
failure arc to the start, whose arcs hold the probabilities of single words. It
carries a share of the state's probability that falls with the state's count,
and the pairs' arcs share the rest by their counts, so the probabilities after
each state add up to 1. A text is read once from left to right: a word's
probability is what its arc and the way over the failure arc give together.

Each known word gives a part of one occurrence away. As many words are taken to
be missing from the corpus as it holds, so each of them gets one such part. All
texts are scored by the same counts.

The model grows with the corpus, so no task holds all of it. Documents are
dealt to blocks. A block sends its own distinct words and pairs, as sorted
hashes with counts, to the owners of ranges of hashes. An owner adds up what
all blocks counted and answers each block with the totals, in the order asked.
The block then builds the part of the automaton that its texts can reach.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.llm.words import Words, chunks, hash_words, mix
from stampbook.sources.workspace import checkpointed

# Characters of text in a block, and characters of the corpus for each range of hashes.
BLOCK_CHARS, RANGE_CHARS = 12_000_000, 24_000_000
# The failure arc of a state that occurs c times carries (1 + c) ** -FAILURE: the rarer a word, the less its pairs tell.
FAILURE = 0.3
# The part of one occurrence that a known word gives to a missing one.
GIVEN = 0.3
END = np.uint64(0x9E3779B97F4A7C15)


def _with_ends(words: Words) -> Words:
    """The words of each text followed by the end symbol."""
    first = words.first + np.arange(len(words.first))
    hashes = np.empty(first[-1], dtype=np.uint64)
    is_end = np.zeros(first[-1], dtype=bool)
    is_end[first[1:] - 1] = True
    hashes[is_end], hashes[~is_end] = END, words.hashes
    return Words(hashes, first)


def _keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The key of each word (even) and of its pair with the word before it in the text (odd; 0 for a first word)."""
    single = words.hashes & ~np.uint64(1)
    pair = np.zeros(len(single), dtype=np.uint64)
    pair[1:] = mix(words.hashes[:-1] * np.uint64(0x100000001B3) + words.hashes[1:]) | np.uint64(1)
    pair[words.first[:-1]] = 0
    return single, pair


def _pack(numbers: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers with their first bytes together, then their second bytes and so on, to compress well."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _block_keys(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys of a block's texts and their counts in its training texts."""
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0)]
    texts = rows["text"].tolist()
    for part in chunks(texts):
        words = _with_ends(hash_words(texts[part]))
        learn = np.repeat(rows["learn"].to_numpy()[part], np.diff(words.first))
        for of_kind in _keys(words):
            distinct, place = np.unique(of_kind, return_inverse=True)
            keys.append(distinct)
            counts.append(np.bincount(place, learn, minlength=len(distinct)))
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts), minlength=len(distinct))


def _ask(rows: pd.DataFrame, n_ranges: int) -> pd.DataFrame:
    """What a block sends to the owner of each range: its keys there, as steps from one to the next, and their counts."""
    keys, counts = _block_keys(rows)
    limits = np.array([(2**64 * i) // n_ranges for i in range(1, n_ranges)], dtype=np.uint64)
    cuts = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
    out = [(i, rows["block"].iloc[0], _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(counts[a:b]))
           for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
    return pd.DataFrame(out, columns=["part", "block", "steps", "counts"])


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """The totals over all blocks of the keys that each block asked for, and how many different words are in the range."""
    keys = [np.cumsum(_unpack(steps), dtype=np.uint64) for steps in asked["steps"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, np.concatenate([_unpack(c) for c in asked["counts"]]))
    cuts = np.cumsum([0] + [len(k) for k in keys])
    out = asked[["part", "block"]].assign(totals=[_pack(total[place[a:b]]) for a, b in zip(cuts, cuts[1:], strict=False)])
    words = int(((total > 0) & (distinct & np.uint64(1) == 0) & (distinct != 0)).sum())
    return out.assign(new_words=[words] + [0] * (len(out) - 1))


def probabilities(of_word: np.ndarray, of_pair: np.ndarray, of_state: np.ndarray, tokens: int) -> np.ndarray:
    """The probability of words by their own count, that of their pair and that of the state before (0: the start)."""
    single = np.where(of_word > 0, of_word - GIVEN, GIVEN) / max(tokens, 1)
    fails = (1.0 + of_state) ** -FAILURE
    return (1 - fails) * of_pair / np.maximum(of_state, 1) + fails * single


def _score_block(rows: pd.DataFrame, answers: pd.DataFrame, tokens: int) -> pd.DataFrame:
    """The scores of a block's texts; ``base`` lacks what the number of different words decides."""
    keys, _ = _block_keys(rows)
    n = np.concatenate([_unpack(t) for t in answers.sort_values("part")["totals"]]).astype(np.int64)
    texts, out = rows["text"].tolist(), []
    for part in chunks(texts):
        found = _with_ends(hash_words(texts[part]))
        of_word, of_pair = (n[np.searchsorted(keys, wanted)] for wanted in _keys(found))
        of_state = np.concatenate([[0], of_word[:-1]])
        starts = found.first[:-1]
        of_state[starts] = of_pair[starts] = 0
        base = np.log10(of_word + 0.5)
        score = np.log10(probabilities(of_word, of_pair, of_state, tokens))
        # Summed text by text, so that equal texts get equal scores wherever they stand.
        out.append(pd.DataFrame({
            "n_tokens": np.diff(found.first), "n_known": np.add.reduceat((of_word > 0).astype(np.int64), starts),
            "base": [base[a:b].sum() for a, b in zip(starts, found.first[1:], strict=True)],
            "score": [score[a:b].sum() for a, b in zip(starts, found.first[1:], strict=True)],
        }))
    result = pd.concat(out, ignore_index=True)
    result.insert(0, "learn", rows["learn"].to_numpy())
    result.insert(0, "doc_id", rows["doc_id"].to_numpy())
    return result.assign(new_words=[int(answers["new_words"].sum())] + [0] * (len(result) - 1))


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of texts under a model learned from those marked ``learn``.

    ``docs`` has a unique doc_id, text (null is empty) and the boolean learn.
    Words are runs of characters other than white space, A-Z in lower case;
    each text ends with an end symbol. Returns doc_id, learn, n_tokens,
    n_known, train_tokens, base_score (single words with half a count added)
    and score (the automaton). Equal texts score equally.
    """
    tokens = F.when(F.col("learn"), F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1)
    corpus = docs.agg(F.sum(F.length("text")), F.sum(tokens)).first()
    size, tokens = corpus[0] or 0, corpus[1] or 0
    n_blocks = max(1, math.ceil(size / BLOCK_CHARS))
    kind = docs.schema["doc_id"].dataType.simpleString()
    place = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(n_blocks)).cast("int")
    dealt = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"), place.alias("block"))

    n_ranges = max(1, math.ceil(size / RANGE_CHARS))
    asked = dealt.groupBy("block").applyInPandas(
        lambda rows: _ask(rows, n_ranges), "part int, block int, steps binary, counts binary"
    )
    answers = asked.groupBy("part").applyInPandas(_answer, "part int, block int, totals binary, new_words long")
    scored = checkpointed(dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        lambda rows, own: _score_block(rows, own, tokens),
        f"doc_id {kind}, learn boolean, n_tokens long, n_known long, base double, score double, new_words long",
    ))
    words = scored.agg(F.sum("new_words")).first()[0] or 0
    base = F.col("base") - F.col("n_tokens") * F.lit(math.log10(tokens + 0.5 * (words + 1)))
    return scored.select("doc_id", "learn", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
