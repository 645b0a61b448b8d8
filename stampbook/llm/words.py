"""Words of many texts as NumPy arrays, found and hashed in one pass over their UTF-8 bytes.

A word is a run of characters other than the space and the control characters
tab to carriage return, a term one of letters and digits (every character
beyond ASCII counts as a letter); A-Z are lower-cased first. Hashes are 64-bit
and the same on every machine.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 4_000_000
# Longer words are hashed one by one.
LONG_WORD = 48

_BYTES = np.arange(256)
IN_WORD = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
IN_TERM = (_BYTES >= 0x80) | np.isin(_BYTES, np.frombuffer((string.ascii_letters + string.digits).encode(), np.uint8))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of the public splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Word hashes of consecutive texts: those of text i are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def hash_words(texts: list[str | None], inside_word: np.ndarray = IN_WORD) -> Words:
    """The hashed words of each text; null is empty. ``inside_word`` tells which bytes words are made of."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = LOWER[np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)]
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[1:] = inside_word[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    lengths = ends - starts
    hashes = lengths.astype(np.uint64)
    live = np.flatnonzero(lengths <= LONG_WORD)
    left, at = lengths[live], starts[live]
    step = 0
    while len(live):
        hashes[live] = hashes[live] * np.uint64(0x100000001B3) + mix(data[at + step].astype(np.uint64) + np.uint64(step << 8))
        step += 1
        keep = left > step
        live, left, at = live[keep], left[keep], at[keep]
    raw = data.tobytes() if (lengths > LONG_WORD).any() else b""
    for i in np.flatnonzero(lengths > LONG_WORD):
        hashes[i] = int.from_bytes(hashlib.blake2b(raw[starts[i] : ends[i]], digest_size=8).digest(), "little")
    text_ends = np.cumsum([len(p) + 1 for p in parts]) if parts else np.zeros(0, dtype=np.int64)
    return Words(mix(hashes), np.concatenate([[0], np.searchsorted(starts, text_ends)]).astype(np.int64))


def chunks(texts: Iterable[str | None], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of a list of texts that hold about ``limit`` characters each."""
    start = size = 0
    at = -1
    for at, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= limit:
            yield slice(start, at + 1)
            start, size = at + 1, 0
    if start <= at:
        yield slice(start, at + 1)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``width`` words; of the whole sequence if it is shorter."""
    if len(words) == 0:
        return words
    runs = max(1, len(words) - width + 1)
    total = np.full(runs, min(width, len(words)), dtype=np.uint64)
    for k in range(min(width, len(words))):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + runs])
    return np.unique(total)
