"""Combining several indexes of the same ledger, and index freshness.

Sources are given in priority order (1 = preferred). Every combination is an
aggregate keyed by the de-duplication key, taking ``min``/``max`` of a struct
led by the priority, so it partially aggregates and never gathers a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.operators.ordering import pick_by

SET_OBJECT_COLUMNS = ["id", "user", "set_cid", "object_cid", "chain_id", "transaction_hash", "timestamp"]


def tag_sources(sources: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Union the sources with ``source`` (name) and ``priority`` (1-based, in the given order)."""
    frames = [
        df.select(*SET_OBJECT_COLUMNS).withColumn("source", F.lit(name)).withColumn("priority", F.lit(i + 1))
        for i, (name, df) in enumerate(sources)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("user", F.lower("user"))


def combine_dedup(sources: Sequence[tuple[str, DataFrame]], by_hash_only: bool = False) -> DataFrame:
    """Each receipt once across sources: from the preferred source, then the smallest id.

    The key is (chain_id, lower(transaction_hash), lower(set_cid),
    lower(object_cid)); with ``by_hash_only`` it is lower(transaction_hash)
    alone, which collapses all events of one batch transaction to one row.
    """
    rows = tag_sources(sources)
    if by_hash_only:
        keys = {"_k_tx": F.lower("transaction_hash")}
    else:
        keys = {
            "_k_chain": F.col("chain_id"),
            "_k_tx": F.lower("transaction_hash"),
            "_k_set": F.lower("set_cid"),
            "_k_obj": F.lower("object_cid"),
        }
    for n, c in keys.items():
        rows = rows.withColumn(n, c)
    out = pick_by(rows, list(keys), ["priority", "id"], [*SET_OBJECT_COLUMNS, "source"], largest=False)
    return out.drop(*keys)


def latest_across(sources: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Latest set object of every (lower(user), set_cid) over all sources; equal times go to the preferred source."""
    rows = tag_sources(sources).withColumn("_neg_priority", -F.col("priority"))
    out = pick_by(
        rows,
        ["user", "set_cid"],
        ["timestamp", "_neg_priority", "id"],
        ["object_cid", "chain_id", "transaction_hash", "timestamp", "id", "source"],
        largest=True,
    )
    return out.select("user", "set_cid", "object_cid", "chain_id", "transaction_hash", "timestamp", "id", "source")


def first_nonempty(sources: Sequence[tuple[str, DataFrame]], wanted: DataFrame) -> DataFrame:
    """For each wanted CID (lower case), all rows of the highest-priority source that holds it."""
    rows = tag_sources(sources).withColumn("_cid", F.lower("object_cid"))
    rows = rows.join(wanted.select(F.col("object_cid").alias("_cid")), "_cid", "left_semi")
    best = rows.groupBy("_cid").agg(F.min("priority").alias("priority"))
    out = rows.join(best, ["_cid", "priority"], "left_semi")
    return out.select(
        F.col("_cid").alias("object_cid"), "source", "id", "user", "set_cid", "chain_id", "transaction_hash",
        "timestamp",
    )


def freshness(heartbeats: DataFrame, now_ms: int, threshold_s: float) -> DataFrame:
    """Age (seconds) and staleness of each index heartbeat at ``now_ms``."""
    age = (F.lit(now_ms) - F.col("timestamp")).cast("double") / F.lit(1000.0)
    return heartbeats.select(
        "id",
        F.col("timestamp").alias("last_batch"),
        age.alias("age_seconds"),
        (age > F.lit(float(threshold_s))).alias("is_stale"),
    )


def choose_fresh_source(
    heartbeats: DataFrame, candidates: Sequence[tuple[str, str]], now_ms: int, threshold_s: float
) -> str:
    """Name of the first candidate (source name, heartbeat id), in priority order, whose heartbeat is fresh.

    The heartbeat table holds one row per index, so only those rows reach the
    driver. Raises when no candidate is fresh (a missing heartbeat is stale).
    """
    ids = [hb for _, hb in candidates]
    rows = freshness(heartbeats.where(F.col("id").isin(ids)), now_ms, threshold_s).collect()
    fresh = {r["id"] for r in rows if r["is_stale"] is False}
    for name, hb in candidates:
        if hb in fresh:
            return name
    raise RuntimeError(f"no fresh index among {ids} at {now_ms} (threshold {threshold_s} s)")


def data_freshness_timestamp(heartbeats: DataFrame) -> int:
    """Largest heartbeat timestamp (ms) over all indexes; raises when there is none."""
    value = heartbeats.agg(F.max("timestamp").alias("m")).first()["m"]
    if value is None:
        raise RuntimeError("the heartbeat table is empty: index freshness is unknown")
    return int(value)
