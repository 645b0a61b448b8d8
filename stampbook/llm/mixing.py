"""Mixing sources to target weights by Poisson replication.

Every document of a source is repeated on average ``rate`` times, where the
rate brings the source to its target share of the mixed corpus. A document's
count is drawn from the Poisson distribution with that mean, by inverting its
cumulative distribution at a number that a hash of (seed, doc_id) fixes: a
rerun, a lost executor or another partitioning gives the same copies. A large
mean is split into equal parts, whose counts are drawn one by one and add up to
a Poisson count again, so that the tables of probabilities stay small. Copies
are then dealt out and ordered by a hash of (seed, doc_id, copy), which
shuffles the corpus globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.sources.workspace import checkpointed

# The largest mean that is drawn at once.
PART_RATE = 32.0
# Copies of a document that are numbered in one array.
COPIES_AT_ONCE = 10_000
# How far the table of cumulative probabilities reaches beyond the mean; what lies beyond is below 2**-53.
TAIL_SIGMAS = 12
# Sources (about 1 kB each with their table of probabilities) that are broadcast; more are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) fixed by the hash of the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def source_rates(docs: DataFrame, exponent: float = 0.5, weights: DataFrame | None = None) -> DataFrame:
    """Mean repetition of each source: source, chars, share, target, rate.

    ``weights`` (source, weight) sets the target shares; a source it does not
    name gets none. Without it the target weight of a source is
    ``chars ** exponent``, which lifts small sources and thins out large ones.
    The total size of the mix stays that of the input. Documents without a source form a source of their own.
    """
    sizes = checkpointed(docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("chars")))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow(F.col("chars"), F.lit(exponent)))
    else:
        named = weights.select(F.col("source").alias("_source"), "weight")
        sizes = sizes.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
        sizes = sizes.fillna(0.0, ["weight"])
    totals = sizes.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    share = F.col("chars") / F.lit(float(totals["chars"] or 1))
    target = F.col("weight") / F.lit(float(totals["weight"] or 1))
    rate = F.when(F.col("chars") == 0, F.lit(1.0)).otherwise(target / share)
    return sizes.select("source", "chars", share.alias("share"), target.alias("target"), rate.alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson probabilities P(count <= 0), P(count <= 1), ... of a mean, as an array."""
    last = F.ceil(rate + TAIL_SIGMAS * F.sqrt(rate) + TAIL_SIGMAS).cast("int")
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("steps"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(acc["steps"], F.array(F.element_at(acc["steps"], -1) + p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["steps"])


def mix_sources(docs: DataFrame, seed: int = 1, exponent: float = 0.5, weights: DataFrame | None = None, number: str | None = "copy") -> DataFrame:
    """The mixed corpus: every document repeated by its count, all columns kept, plus ``number``, the copy's number from 0.

    ``docs`` needs doc_id, text and source; a column of the name ``number`` in
    any case is replaced. With None copies aren't numbered and all columns stay. A document without doc_id draws by its text. Rows arrive in a
    random order that is the same on every run.
    """
    rates = source_rates(docs, exponent, weights)
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / PART_RATE)).cast("int")
    steps = rates.select(F.col("source").alias("rated"), parts.alias("parts"), poisson_steps(F.col("rate") / parts).alias("steps"))
    if rates.count() <= BROADCAST_SOURCES:
        steps = F.broadcast(steps)
    rows = docs.select(
        F.struct([F.col(c) for c in docs.columns if c.lower() != (number or "").lower()]).alias("row"),
        F.col("source").alias("drawn_from"),
        F.coalesce(F.col("doc_id").cast("string"), F.col("text"), F.lit("")).alias("key"),
    )

    def drawn(*part: Column) -> Column:
        at = uniform(F.lit(seed), F.col("key"), *part)
        return F.size(F.filter("steps", lambda p: p <= at))

    more = F.aggregate(F.sequence(F.lit(1), F.col("parts") - 1), F.lit(0), lambda total, part: total + drawn(part))
    count = drawn() + F.when(F.col("parts") > 1, more).otherwise(0)
    counted = rows.join(steps, F.col("drawn_from").eqNullSafe(F.col("rated"))).select("row", "key", count.alias("count"))
    runs = counted.where("count > 0").select("row", "key", "count", F.explode(F.expr(f"sequence(0, count - 1, {COPIES_AT_ONCE})")).alias("first"))
    last = f"least(count - 1, first + {COPIES_AT_ONCE - 1})"
    copies = runs.select("row", "key", F.explode(F.expr(f"sequence(first, {last})")).alias("copy"))
    placed = copies.select("row", "copy", F.xxhash64(F.lit(seed), F.lit("place"), "key", "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*", *([F.col("copy").alias(number)] if number else []))
