"""Edit distances and edit scripts between many pairs of sequences at once.

Spark's ``levenshtein`` works on strings only; here the elements are whole
CIDs. All pairs of an Arrow batch are handled together: NumPy fills one row of
every pair's distances at a time, and then all pairs step back from their ends
together, each by the first that fits of: equal elements, a substitution, an
insertion, a deletion. Positions of substitutions and deletions are in the
first sequence, of insertions in the second.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

OPERATION_TYPE = StructType([StructField("op", StringType()), StructField("pos", IntegerType())])
EDIT_SCRIPT_TYPE = StructType([
    *[StructField(name, IntegerType()) for name in ("insertions", "deletions", "substitutions", "distance")],
    StructField("operations", ArrayType(OPERATION_TYPE)),
])
# Pairs whose distances are held in memory together.
PAIRS_AT_ONCE = 2048
NAMES = np.array(["", "S", "I", "D"], dtype=object)


def _coded(sequences: list[list]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of numbers as one padded array, and their lengths."""
    lengths = np.array([len(s) for s in sequences], dtype=int)
    out = np.full((len(sequences), max(1, lengths.max(initial=0))), -1, dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = [x for s in sequences for x in s]
    return out, lengths


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair the distance between every beginning of one sequence and every beginning of the other."""
    along = np.arange(b.shape[1] + 1)
    table = np.empty((len(a), a.shape[1] + 1, len(along)), dtype=np.int32)
    table[:, 0] = along
    for i in range(a.shape[1]):
        reached = table[:, i] + 1
        np.minimum(reached[:, 1:], table[:, i, :-1] + (a[:, i : i + 1] != b), out=reached[:, 1:])
        # Insertions carry a distance along the row at one per element.
        table[:, i + 1] = np.minimum.accumulate(reached - along, axis=1) + along
    return table


def edit_scripts(first: list[list], second: list[list]) -> pd.DataFrame:
    """One row per pair: insertions, deletions, substitutions, distance and the operations in forward order."""
    frames = [_scripts(first[k : k + PAIRS_AT_ONCE], second[k : k + PAIRS_AT_ONCE])
              for k in range(0, max(1, len(first)), PAIRS_AT_ONCE)]
    return pd.concat(frames, ignore_index=True)


def _scripts(first: list[list], second: list[list]) -> pd.DataFrame:
    numbers: dict = {}
    a, i = _coded([[numbers.setdefault(x, len(numbers)) for x in s] for s in first])
    b, j = _coded([[numbers.setdefault(x, len(numbers)) for x in s] for s in second])
    table, pair = _distances(a, b), np.arange(len(a))
    kinds, places = [], []
    while (i + j).any():
        here = table[pair, i, j]
        both = (i > 0) & (j > 0)
        same = both & (a[pair, i - 1] == b[pair, j - 1])
        swap = both & ~same & (table[pair, i - 1, j - 1] + 1 == here)
        insert = ~same & ~swap & (j > 0) & ((i == 0) | (table[pair, i, j - 1] + 1 == here))
        delete = ~same & ~swap & ~insert & (i > 0)
        kinds.append(swap * 1 + insert * 2 + delete * 3)
        places.append(np.where(insert, j, i) - 1)
        i, j = i - (same | swap | delete), j - (same | swap | insert)
    kind = np.array(kinds[::-1], dtype=int).reshape(-1, len(a)).T
    place = np.array(places[::-1], dtype=int).reshape(-1, len(a)).T
    operations = [[{"op": op, "pos": int(at)} for op, at in zip(NAMES[k[k > 0]], p[k > 0], strict=True)]
                  for k, p in zip(kind, place, strict=True)]
    counts = {name: (kind == code).sum(axis=1) for name, code in (("insertions", 2), ("deletions", 3), ("substitutions", 1))}
    return pd.DataFrame({**counts, "distance": (kind > 0).sum(axis=1), "operations": operations})


@pandas_udf(EDIT_SCRIPT_TYPE)
def _edit_scripts(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    return edit_scripts([[] if x is None else list(x) for x in a], [[] if x is None else list(x) for x in b])


def edit_script_column(a: Column, b: Column) -> Column:
    """Struct of insertions, deletions, substitutions, distance and operations from array ``a`` to ``b``."""
    return _edit_scripts(a, b)
