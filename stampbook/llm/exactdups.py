"""Exact de-duplication with an extendible-hash index kept on shared files.

Two texts are copies when they are equal after lower-casing A-Z. Every text
has a 64-bit *slot* (its hash).

1. Texts with the same slot are compared byte by byte. Copies are combined in
   each task before anything is shuffled, so a text that fills a third of the
   table reaches its comparison as a few rows.
2. Each distinct text becomes one entry of the index: slot, digest, number of
   copies and the row that stays. Entries lie in bucket files. A bucket is a
   prefix of the slot bits, and the directory doubles (one more bit) wherever
   a bucket would hold more than ``BUCKET_ENTRIES`` entries.
3. Every row is looked up in the index: the directory names the bucket of its
   slot, and the task that owns the bucket walks the entries chained at the
   slot to the one with the row's digest. Entries of very frequent texts are
   sent to the rows instead.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.operators.joins import keep_small
from stampbook.sources.workspace import checkpointed, new_run_dir

# Index entries (distinct texts) that one bucket file holds before it is split.
BUCKET_ENTRIES = 200_000
# Bits the directory looks beyond an even split, to find prefixes that are fuller than others.
SPARE_BITS = 4
# An entry is frequent if it stands for more than this share of all rows; there are fewer than 10,000 such entries.
FREQUENT_SHARE = 1 / 10_000


def folded(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def directory(entries: DataFrame, n_entries: int, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The index directory: for each prefix of the slot bits, the bucket that owns it.

    The deepest level has about ``2**SPARE_BITS`` prefixes per expected
    bucket. A prefix belongs to the shallowest level at which its bucket holds
    at most ``bucket_entries`` entries; a level deeper is one directory doubling.
    """
    depth = max(1, math.ceil(math.log2(max(1, n_entries / bucket_entries)))) + SPARE_BITS
    cells = entries.groupBy(F.shiftrightunsigned("slot", 64 - depth).alias("cell")).agg(F.count("*").alias("n"))
    levels = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level")).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(cell, {depth} - level)")
    )
    held = levels.groupBy("level", "prefix").agg(F.sum("n").alias("held"), F.collect_list("cell").alias("cells"))
    fits = held.where((F.col("held") <= bucket_entries) | (F.col("level") == depth))
    return (
        fits.select(F.explode("cells").alias("cell"), "level", "prefix")
        .groupBy("cell")
        .agg(F.min(F.struct("level", "prefix")).alias("bucket"))
        .select(F.lit(depth).alias("depth"), "cell", "bucket")
    )


def bucket_of(rows: DataFrame, owners: DataFrame) -> DataFrame:
    """``rows`` (with a slot) dealt to the tasks that own their buckets, by the directory ``owners``."""
    depth = owners.first()
    bits = depth["depth"] if depth else 1
    cells = rows.withColumn("cell", F.shiftrightunsigned("slot", 64 - bits))
    return cells.join(owners.drop("depth"), "cell").drop("cell").repartition("bucket")


def write_index(entries: DataFrame, owners: DataFrame) -> DataFrame:
    """The entries in bucket files of the shared folder, read back from there."""
    spark = entries.sparkSession
    path = new_run_dir(spark, "text-index")
    bucket_of(entries, owners).sortWithinPartitions("bucket", "slot").write.parquet(path)
    return spark.read.parquet(path)


def find_copies(
    docs: DataFrame, slot_of=F.xxhash64, bucket_entries: int = BUCKET_ENTRIES
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its group of equal texts and the row that stays.

    Returns doc_id, keep_id (largest doc_id among equal texts), group_size,
    kept, and text_sha256 of the normalised text. A null text is an empty
    text. A row without doc_id counts in its group and is never dropped.
    ``slot_of`` is the hash behind the index; slots shared by different texts
    are told apart by their bytes.
    """
    texts = docs.select("doc_id", folded(F.col("text")).alias("body")).withColumn("slot", slot_of("body"))
    sha = F.sha2("body", 256).alias("sha")
    equal = texts.groupBy("slot", "body").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
    entries = checkpointed(equal.select("slot", sha, "group_size", "keep_id"))
    size = entries.agg(F.count("*").alias("entries"), F.coalesce(F.sum("group_size"), F.lit(0)).alias("rows")).first()
    owners, _ = keep_small(directory(entries, size["entries"], bucket_entries))
    index = write_index(entries, owners)

    rows = checkpointed(texts.select("doc_id", "slot", sha))
    is_frequent = F.col("group_size") > size["rows"] * FREQUENT_SHARE
    frequent = F.broadcast(index.where(is_frequent & (F.col("group_size") > 1)).drop("bucket"))
    repeated = index.where(~is_frequent & (F.col("group_size") > 1)).repartition("bucket")
    others = bucket_of(rows.join(frequent, ["slot", "sha"], "left_anti"), owners)
    found = others.join(repeated, ["bucket", "slot", "sha"], "left").drop("bucket")
    return found.unionByName(rows.join(frequent, ["slot", "sha"])).select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest doc_id; all columns stay.

    A doc_id that stands for several texts loses only those that are repeated.
    Of rows equal in both doc_id and text, or of copies without doc_id, any one stays.
    """
    found = checkpointed(find_copies(docs).where("group_size > 1"))
    dropped = found.where(~F.col("kept") | (F.col("doc_id").isNull() & F.col("keep_id").isNotNull())).select(
        F.col("doc_id").alias("id"), F.col("text_sha256").alias("sha")
    ).distinct()
    digest = F.sha2(folded(docs["text"]), 256)
    left = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["id"]) & (digest == dropped["sha"]), "left_anti")
    stays = found.where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    again = stays.groupBy(F.col("text_sha256").alias("sha")).count().where("count > 1").select("sha")
    if again.isEmpty():
        return left
    name = "_".join(["digest", *docs.columns])  # longer than any column's name
    keyed = left.withColumn(name, F.sha2(folded(F.col("text")), 256))
    again = again.withColumnRenamed("sha", name)
    repeated = keyed.join(again, name, "left_semi").dropDuplicates([name])
    return keyed.join(again, name, "left_anti").unionByName(repeated).select(*docs.columns)
