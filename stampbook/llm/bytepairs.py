"""Byte-level BPE encoding and decoding with a public rank file.

A text is split by the vocabulary's pattern and every piece is encoded by
itself: the adjacent pair of tokens whose joined bytes have the lowest rank is
merged first, the leftmost of equals, until no pair has a rank. Short pieces,
which nearly all are, are merged side by side in arrays, one pair of each piece
at a time. The pairs of longer pieces wait in a queue of buckets, one for each
rank. A two-level bitmap marks the buckets that hold something, so the next rank
is its first set bit; an entry whose pair has changed since is skipped. A piece
of n bytes takes about n log n steps, which holds for pieces of millions of
bytes too.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.llm.words import chunks

# White space is spelled out, because the pattern's dialect has fewer characters in \s than Python.
_SPACE = r"\t-\r\x20\x85\xa0  -     　"
SPLIT = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
RANK_FILE = "byte_bpe_50k.tiktoken"
# Ranks that one word of the lower bitmap covers.
SPAN = 256
# Words whose token ids a worker remembers (about 200 bytes each), besides those of the texts at hand.
MEMORY = 500_000
# Characters of text encoded at once; a longer text is encoded alone.
CHUNK_CHARS = 500_000
# Bytes of the pieces that share a queue; a longer piece has its own.
GROUP_BYTES = 200_000
# Bytes of the longest piece that is merged side by side with others, and how many are at once.
SHORT_BYTES = 32
SIDE_BY_SIDE = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file with one base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def merge_pieces(pieces: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """The token ids of each piece. All pieces share one queue; no pair crosses the start of a piece."""
    rank_of, raw = ranks.get, b"".join(pieces)
    n = len(raw)
    starts = bytearray(n + 1)
    starts[n] = 1
    at = 0
    for piece in pieces:
        starts[at] = 1
        at += len(piece)
    # Tokens are a linked list over their first bytes; pair[at] is the rank of the token at ``at`` with the next.
    after, before, pair = list(range(1, n + 2)), list(range(-1, n)), [-1] * (n + 1)
    # The queue: positions by rank, a bitmap of the ranks in use by SPAN, and a bitmap of the spans in use.
    buckets: dict[int, list[int]] = {}
    spans = [0] * (max(ranks.values(), default=0) // SPAN + 1)
    top = 0

    def open_bucket(rank: int, waiting: list[int]) -> None:
        nonlocal top
        buckets[rank] = waiting
        spans[rank // SPAN] |= 1 << rank % SPAN
        top |= 1 << rank // SPAN

    def offer(at: int, end: int) -> int | None:
        """Queue the pair that starts at ``at`` and ends before ``end``, if its bytes have a rank."""
        rank = rank_of(raw[at:end])
        if rank is None:
            pair[at] = -1
            return None
        pair[at] = rank
        if rank in buckets:
            buckets[rank].append(at)
        else:
            open_bucket(rank, [at])
        return rank

    for at in range(n - 1):
        if not starts[at + 1]:
            offer(at, at + 2)
    while top:
        span = (top & -top).bit_length() - 1
        bits = spans[span]
        rank = span * SPAN + (bits & -bits).bit_length() - 1
        spans[span] = bits & (bits - 1)
        if not spans[span]:
            top &= top - 1
        waiting = buckets.pop(rank)
        waiting.sort()
        for done, at in enumerate(waiting, 1):
            if pair[at] != rank:
                continue
            gone = after[at]
            pair[gone] = pair[at] = -1
            end = after[at] = after[gone]
            before[end] = at
            right = None if starts[end] else offer(at, after[end])
            left = None if starts[at] else offer(before[at], end)
            if (right is not None and right < rank) or (left is not None and left < rank):
                if done < len(waiting):  # a lower rank goes first
                    open_bucket(rank, waiting[done:])
                break
    ids, at = [], 0
    for piece in pieces:
        end, own = at + len(piece), []
        while at < end:
            own.append(ranks[raw[at : after[at]]])
            at = after[at]
        ids.append(own)
    return ids


class ShortPieces:
    """Merges many short pieces at once, with the rank of every pair of tokens in a sorted array.

    Every single byte needs a rank, so that pieces consist of tokens at any time.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1  # no token
        self.first = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = {
            ranks[token[:cut]] * (self.none + 1) + ranks[token[cut:]]: rank
            for token, rank in ranks.items() for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.ranks = np.array([*(pairs[pair] for pair in self.pairs[:-1].tolist()), self.none])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * (self.none + 1) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], self.none)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The packed token ids of each piece."""
        n, sizes = len(pieces), np.array([len(piece) for piece in pieces])
        width = int(sizes.max())
        raw = np.frombuffer(b"".join([piece.ljust(width) for piece in pieces]), dtype=np.uint8).reshape(n, width)
        # One column for each piece and a last row without tokens, which comes after the end and before the start.
        ids = np.full((width + 1, n), self.none)
        ids[:-1] = np.where(np.arange(width)[:, None] < sizes, self.first[raw.T], self.none)
        # The rank of each token with the next one, and its row to tell the leftmost of equals.
        pair = np.full((width + 1, n), self.none * (width + 1))
        pair[:-1] = self._rank(ids[:-1], ids[1:]) * (width + 1) + np.arange(width)[:, None]
        after = np.arange(n, (width + 2) * n)
        before = np.arange(-n, width * n)
        by_row, ids, pair = pair, ids.ravel(), pair.ravel()
        while True:
            lowest = by_row.min(axis=0)
            column = np.flatnonzero(lowest < self.none * (width + 1))
            if not len(column):
                break
            rank, row = np.divmod(lowest[column], width + 1)
            at = row * n + column
            gone = after[at]
            end, left = after[gone], before[at]
            ids[at], ids[gone], pair[gone] = rank, self.none, self.none * (width + 1)
            after[at], before[end] = end, at
            pair[at] = self._rank(rank, ids[end]) * (width + 1) + row
            pair[left] = self._rank(ids[left], rank) * (width + 1) + left // n % (width + 1)
        tokens = ids.reshape(width + 1, n).T
        held = tokens != self.none
        packed = tokens[held].astype("<u4").tobytes()
        ends = (4 * np.cumsum(held.sum(axis=1))).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Encodes texts to token ids (little-endian unsigned 32-bit integers).

    No piece crosses the start of a single space between two other characters,
    so texts are cut there first, and each distinct word is split into pieces
    and merged once, as long as it is remembered. Remembered words are in two
    halves: when the newer one is full, it replaces the older one, from which
    only the words that were used meanwhile have moved on.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.words, self.older = ranks, {}, {}
        self.short = ShortPieces(ranks) if all(bytes([byte]) in ranks for byte in range(256)) else None
        self.pieces, self.cut = regex.compile(SPLIT).findall, re.compile(r"(?<=\S) (?=\S)").split

    def _encode_parts(self, parts: list[str]) -> dict[str, bytes]:
        """The packed ids of distinct parts of texts; long pieces are merged in groups of about GROUP_BYTES."""
        pieces = [[p.encode("utf-8", "replace") for p in self.pieces(part)] for part in parts]
        ids: dict[bytes, bytes] = {}
        distinct = sorted({p for own in pieces for p in own}, key=len)
        n_short = bisect_right(distinct, SHORT_BYTES, key=len) if self.short else 0
        for start in range(0, n_short, SIDE_BY_SIDE):
            side = distinct[start : min(start + SIDE_BY_SIDE, n_short)]
            ids.update(zip(side, self.short.merge(side), strict=True))
        group, size = [], 0
        for count, piece in enumerate(distinct[n_short:], n_short + 1):
            group.append(piece)
            size += len(piece)
            if size >= GROUP_BYTES or count == len(distinct):
                merged = merge_pieces(group, self.ranks)
                ids.update((p, array("I", own).tobytes()) for p, own in zip(group, merged, strict=True))
                group, size = [], 0
        return {part: b"".join([ids[p] for p in own]) for part, own in zip(parts, pieces, strict=True)}

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.words) > MEMORY // 2:
            self.words, self.older = {}, self.words
        cuts = [self.cut(text) for text in texts]
        firsts = self._encode_parts(list({first for first, *_ in cuts}))
        new = {word for _, *rest in cuts for word in rest if word not in self.words}
        used = new & self.older.keys()
        self.words.update((word, self.older.pop(word)) for word in used)
        new = list(new - used)
        known = self._encode_parts([" " + word for word in new])
        self.words.update((word, known[" " + word]) for word in new)
        recall = self.words.__getitem__
        return [np.frombuffer(firsts[first] + b"".join(map(recall, rest)), dtype="<u4") for first, *rest in cuts]


def decoder(ranks: dict[bytes, int]) -> Callable[[np.ndarray], bytes]:
    """A function that gives the bytes of token ids."""
    tokens = {rank: token for token, rank in ranks.items()}
    return lambda ids: b"".join(map(tokens.__getitem__, ids.tolist()))


_ENCODERS: dict[int, Encoder] = {}


def worker_encoder(ranks: dict[bytes, int]) -> Encoder:
    """The encoder of these ranks that this Python worker keeps from task to task, with the words it remembers."""
    key = hash(frozenset(ranks.items()))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(ranks)
    return _ENCODERS[key]


def encoded(batches: Iterator[pd.DataFrame], ranks: dict[bytes, int]) -> Iterator[tuple[pd.Series, list[str], list[np.ndarray]]]:
    """The doc_ids, texts and token ids of frames with doc_id and text, some texts at a time; null is empty."""
    encode = worker_encoder(ranks)
    for batch in batches:
        texts = [text or "" for text in batch["text"]]
        for part in chunks(texts, CHUNK_CHARS):
            yield batch["doc_id"].iloc[part], texts[part], encode(texts[part])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` (doc_id, text) with their token ids: doc_id, n_tokens, token_ids (little-endian unsigned 32-bit).

    A null text is an empty text and has no tokens. One row in gives one row out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for doc_ids, _, ids in encoded(batches, shared.value):
            yield pd.DataFrame({"doc_id": doc_ids.to_numpy(), "n_tokens": [len(x) for x in ids],
                                "token_ids": [x.tobytes() for x in ids]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, n_tokens long, token_ids binary")


def round_trip_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its token ids and of the bytes they decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = decoder(shared.value)
        for doc_ids, _, ids in encoded(batches, shared.value):
            yield pd.DataFrame({"doc_id": doc_ids.to_numpy(), "n_tokens": [len(x) for x in ids],
                                "ids_sha256": [sha256(x.tobytes()).hexdigest() for x in ids],
                                "decoded_sha256": [sha256(decode(x)).hexdigest() for x in ids]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (with token_ids) and the decoded bytes of each row as ``decoded``; null ids decode to nothing."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decoded(column: pd.Series) -> pd.Series:
        decode = decoder(shared.value)
        return column.map(lambda ids: decode(np.frombuffer(ids or b"", dtype="<u4")))

    return encoded.withColumn("decoded", decoded("token_ids"))
