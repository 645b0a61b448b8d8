"""Exact top-k search by inner product with a uniform threshold in three phases.

The dimensions are divided into LISTS groups; each gives every (query, vector)
pair a partial score, and the inner product is the sum of the partial scores.

1. Each task sums the best few of every partial list over its part of the
   vectors. The k-th best sum over all tasks is a safe cutoff: k vectors reach it.
2. The cutoffs go back to the tasks. A vector whose sum reaches the cutoff
   has at least one partial score of cutoff / LISTS or more, so only such
   entries are collected.
3. Their sums are resolved exactly and the best k stay.

The vectors stay where they are: bounded groups of queries are sent to them,
and only scores are shuffled, at most k for each query and task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampbook.sources.workspace import checkpointed, new_run_dir

LISTS = 4
# Queries that are sent to the vectors at a time: 25 MB at 768 dimensions.
QUERY_GROUP = 4096
# Queries and vectors that a task multiplies at a time.
QUERY_BLOCK, VECTOR_BLOCK = 512, 2048
LONGEST = 2**63 - 1
SCORES = "query_id long, vec_id long, score long"


def scaled(vectors: DataFrame, factor: int = 256) -> DataFrame:
    """(vec_id, dims, x): each component as floor(factor * component). Vectors that are null, or hold null or
    non-finite components, or have no vec_id, are left out."""
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(v))
    good = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    # The floor stays a double, which is exact, because a large component doesn't fit into a long.
    x = F.transform("embedding", lambda v: v.cast("double") * factor)
    return good.select("vec_id", F.size("embedding").alias("dims"), x.alias("x"))


def _partial_scores(q: np.ndarray, x: np.ndarray) -> list[np.ndarray]:
    """The partial scores of each group of dimensions; exact integers, as Python numbers where doubles can't hold them."""
    if len(q) and len(x) and np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * q.shape[1] >= 2**53:
        whole = np.frompyfunc(int, 1, 1)
        q, x = whole(q), whole(x)
    parts = [p for p in np.array_split(np.arange(q.shape[1]), LISTS) if len(p)]
    return [q[:, p] @ x[:, p].T for p in parts] or [np.zeros((len(q), len(x)))]


def _best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The k best entries of each query among (query_id, vec_id, score) arrays; ties go to the smaller vec_id."""
    query_id, vec_id, score = found
    order = np.lexsort((vec_id, -score, query_id))
    starts = np.flatnonzero(np.diff(query_id[order], prepend=query_id[order][:1] - 1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return [column[order[rank < k]] for column in found]


def _entries(query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, cutoffs: np.ndarray | None, k: int) -> list[np.ndarray]:
    """(query_id, vec_id, score) of the pairs that reach the cutoffs or, without any, lead one of the partial lists."""
    parts = _partial_scores(q, x)
    total = sum(parts)
    wanted = np.zeros(total.shape, dtype=bool)
    if cutoffs is not None:  # as exact as the scores: doubles, or Python numbers for large ones
        least = cutoffs.astype(total.dtype)[:, None]
    for part in parts:
        if cutoffs is None:
            few = min(k + 1, len(ids))  # one more, as a query may meet itself
            np.put_along_axis(wanted, np.argpartition(-part, few - 1, axis=1)[:, :few], True, axis=1)
        else:
            wanted |= part * len(parts) >= least
    if cutoffs is not None:
        wanted &= total >= least
    i, j = np.nonzero(wanted & (query_ids[:, None] != ids[None, :]))
    score = np.array([max(-LONGEST, min(LONGEST, int(s))) for s in total[i, j]], dtype=np.int64)
    return [query_ids[i], ids[j], score]


def _search(vectors: DataFrame, queries: dict[int, tuple], k: int) -> DataFrame:
    """The best k entries of each query in each task's part of the vectors.

    ``queries`` has, for each number of dimensions, the ids, the components and
    the cutoffs (or None) of the queries.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[int, int], list[np.ndarray]] = {}
        for batch in batches:
            for dims, rows in batch.groupby("dims"):
                query_ids, q, cutoffs = sent.value.get(dims, (np.zeros(0), None, None))
                for first in range(0, len(rows), VECTOR_BLOCK):
                    block = rows.iloc[first : first + VECTOR_BLOCK]
                    ids, x = block["vec_id"].to_numpy(dtype=np.int64), _components(block)
                    for start in range(0, len(query_ids), QUERY_BLOCK):
                        own = slice(start, start + QUERY_BLOCK)
                        found = _entries(query_ids[own], q[own], ids, x, None if cutoffs is None else cutoffs[own], k)
                        if (dims, start) in held:
                            found = [np.concatenate(both) for both in zip(held[dims, start], found)]
                        held[dims, start] = _best(found, k)
        for query_id, vec_id, score in held.values():
            yield pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = vectors.mapInPandas(run, SCORES).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= k)


def _components(rows: pd.DataFrame) -> np.ndarray:
    """The whole components of vectors of equal length, one row each."""
    return np.floor(np.stack(rows["x"].to_list()).astype(float)).reshape(len(rows), -1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, factor: int = 256) -> DataFrame:
    """The k vectors with the highest scores for each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has a unique integer vec_id and an embedding array; ``is_query``
    selects the queries. A query isn't its own result, ties go to the smaller
    vec_id, and only vectors of the same length are compared. Scores beyond 64
    bits count as the largest 64-bit number. The results of each group of
    queries are stored in the shared folder before the next group starts.
    """
    spark = vectors.sparkSession
    rows = checkpointed(scaled(vectors, factor))
    waiting = checkpointed(rows.where(is_query))
    path = new_run_dir(spark, "top-k")
    columns = ["query_id", "rank", "vec_id", "score"]
    spark.createDataFrame([], "query_id long, rank int, vec_id long, score long").write.parquet(path)
    while len(group := waiting.orderBy("vec_id").limit(QUERY_GROUP).toArrow().to_pandas()):
        queries = {dims: (own["vec_id"].to_numpy(dtype=np.int64), _components(own), None) for dims, own in group.groupby("dims")}
        leading = _search(rows, queries, k).where(F.col("rank") == k).select("query_id", "score").toArrow().to_pydict()
        # A query that met fewer than k vectors has no cutoff, nor has one whose k-th score is beyond 64 bits.
        cutoff = {i: score for i, score in zip(leading["query_id"], leading["score"]) if score > -LONGEST}
        told = {
            dims: (ids, q, np.array([cutoff.get(i, -np.inf) for i in ids.tolist()], dtype=object))
            for dims, (ids, q, _) in queries.items()
        }
        _search(rows, told, k).select(columns).write.mode("append").parquet(path)
        waiting = waiting.where(F.col("vec_id") > int(group["vec_id"].max()))
    return spark.read.parquet(path)
