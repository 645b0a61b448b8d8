"""Token counts of the sections of documents, from one encoding of the whole text.

Encoding sections by themselves gives other tokens than the document has, and
more of them. Here a document is encoded once, its tokens get their character
spans, and an interval join assigns each token to a section. A token that
crosses a boundary belongs to the section that holds its middle byte (the
earlier of the two middle ones), so the counts add up to the document's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from stampbook.llm.bytepairs import encoded


def line_starts(text: str) -> np.ndarray:
    """Where the lines of a text start, in characters; a line break belongs to the line that it ends."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    breaks = np.flatnonzero(chars == 10) + 1
    return np.concatenate([[0], breaks[breaks < len(chars)]])


def count_by_section(text: str, ids: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them cross a boundary.

    ``lengths`` has the bytes of each token id. Sections follow each other and
    start at the characters ``starts``, the first at 0.
    """
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    char_at = np.cumsum((raw & 0xC0) != 0x80) - 1
    size = lengths[ids]
    first = np.cumsum(size) - size
    owner = np.searchsorted(starts, char_at[first + (size - 1) // 2], "right") - 1
    left = np.searchsorted(starts, char_at[first], "right")
    right = np.searchsorted(starts, char_at[first + size - 1], "right")
    return np.bincount(owner, minlength=len(starts)), np.bincount(owner[left != right], minlength=len(starts))


def count_line_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per line of each document: doc_id, section (from 0), start_char, n_chars, n_tokens, n_crossing.

    ``docs`` needs doc_id and text. A null or empty text has one empty section
    without tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths = np.zeros(max(shared.value.values()) + 1, dtype=np.int64)
        for token, rank in shared.value.items():
            lengths[rank] = len(token)
        for doc_ids, texts, ids in encoded(batches, shared.value):
            starts = [line_starts(text) for text in texts]
            counts = [count_by_section(*each, lengths, at) for *each, at in zip(texts, ids, starts, strict=True)]
            lines = [len(at) for at in starts]
            yield pd.DataFrame({
                "doc_id": np.repeat(doc_ids.to_numpy(), lines),
                "section": np.concatenate([np.arange(n) for n in lines]),
                "start_char": np.concatenate(starts),
                "n_chars": np.concatenate([np.diff(at, append=len(text)) for at, text in zip(starts, texts, strict=True)]),
                "n_tokens": np.concatenate([tokens for tokens, _ in counts]),
                "n_crossing": np.concatenate([crossing for _, crossing in counts]),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, section int, start_char long, n_chars long, n_tokens long, n_crossing long"
    return docs.select("doc_id", "text").mapInPandas(run, schema)
