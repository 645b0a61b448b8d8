"""Lookups, source combination, freshness and completeness sums over the ledger."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions import timestamps
from stampbook.operators import appends, combine, feeds, lookups, search, verify
from stampbook.operators.partitioning import spread
from stampbook.sources.outputs import save_table, saved
from stampbook.sources.tables import Ledger, read_table, table_path, try_read_table
from stampbook.sources.workspace import checkpointed, new_run_dir

# Fixed evaluation time and staleness threshold of the freshness reports.
REPORT_NOW_MS = 1750118430000
STALENESS_THRESHOLD_S = 60
# Chain and time (epoch ms) of AddSet events created for claimed named sets.
NEW_SET_CHAIN = 1
NEW_SET_MS = 1_751_328_000_000
# CID of the empty string.
EMPTY_CID = "0xa7ffc6f8bf1ed76651c14756a061d662f580ff4de43b49fa82d80a4b80f8434a"
# User who commits conversations.
CONVERSATION_USER = "0x" + "2".zfill(40)


def _sources(led: Ledger) -> list[tuple[str, DataFrame]]:
    return [("main", led.event_add_set_object), ("mirror", led.mirror_add_set_object)]


def user_sets(spark: SparkSession, base: str) -> DataFrame:
    """Set receipts of every user who claims a set name, with each receipt's position per user."""
    led = Ledger(spark, base)
    return lookups.user_sets(led.event_add_set, led.set_names.select(F.col("owner").alias("user")))


def user_objects_with_sets(spark: SparkSession, base: str) -> DataFrame:
    """Every object receipt with its set (if any) and its position per user."""
    led = Ledger(spark, base)
    return lookups.user_objects_with_sets(led.event_add_object, led.event_add_set_object)


def user_set_objects(spark: SparkSession, base: str) -> DataFrame:
    """Objects of each claimed named set in commit order across chains."""
    led = Ledger(spark, base)
    claims = verify.claimed_names(led.set_names).withColumnRenamed("owner", "user")
    rows = lookups.set_objects_of(led.event_add_set_object, claims)
    out = lookups.with_user_seq(rows, ["user", "set_cid"])
    return out.select(
        F.col("user").alias("owner"), "name", "set_cid", "object_cid", "chain_id", "transaction_hash", "timestamp",
        "id", "seq",
    )


def last_user_set_object(spark: SparkSession, base: str) -> DataFrame:
    """Latest object of every set, with the set's row count."""
    return lookups.last_set_object(Ledger(spark, base).event_add_set_object)


def objects_by_cid(spark: SparkSession, base: str) -> DataFrame:
    """Every receipt of the object CIDs named in the criteria lists, with its set."""
    led = Ledger(spark, base)
    return lookups.objects_by_cid(led.event_add_object, led.event_add_set_object, lookups.lookup_cids(led.match_criteria))


def last_object_by_cid(spark: SparkSession, base: str) -> DataFrame:
    """Latest receipt of each object CID named in the criteria lists."""
    led = Ledger(spark, base)
    return lookups.last_object_by_cid(
        led.event_add_object, led.event_add_set_object, lookups.lookup_cids(led.match_criteria)
    )


def first_commit_by_cid(spark: SparkSession, base: str) -> DataFrame:
    """Earliest commitment of every object CID: who, when, on which chain, into which set."""
    led = Ledger(spark, base)
    return lookups.first_commit_by_cid(led.event_add_object, led.event_add_set_object)


def set_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Each set as its ordered object CIDs and timestamps, chains merged."""
    return lookups.set_sequences(Ledger(spark, base).event_add_set_object)


def object_set_index(spark: SparkSession, base: str) -> DataFrame:
    """Inverted index from object CID to the sets holding it."""
    return lookups.object_set_index(Ledger(spark, base).event_add_set_object)


def index_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Age and staleness of every index heartbeat at the report time."""
    return combine.freshness(Ledger(spark, base).last_batch_processing_time, REPORT_NOW_MS, STALENESS_THRESHOLD_S)


def match_data_freshness(spark: SparkSession, base: str) -> DataFrame:
    """The freshness timestamp carried by match results; fails on an empty heartbeat table."""
    value = combine.data_freshness_timestamp(Ledger(spark, base).last_batch_processing_time)
    return spark.range(1).select(F.lit(value).cast("bigint").alias("data_freshness_timestamp"))


def combine_sources_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Set-object receipts of the main and mirror indexes, each event once, main preferred."""
    return combine.combine_dedup(_sources(Ledger(spark, base)))


def combine_sources_by_tx_hash(spark: SparkSession, base: str) -> DataFrame:
    """One receipt per transaction hash across main and mirror indexes (batch events collapse)."""
    out = combine.combine_dedup(_sources(Ledger(spark, base)), by_hash_only=True)
    return out.select("transaction_hash", "id", "user", "set_cid", "object_cid", "chain_id", "timestamp", "source")


def latest_across_sources(spark: SparkSession, base: str) -> DataFrame:
    """Latest object of every set across main and mirror indexes; ties go to main."""
    return combine.latest_across(_sources(Ledger(spark, base)))


def first_nonempty_source(spark: SparkSession, base: str) -> DataFrame:
    """Receipts of each criteria CID from the first index, in priority order, that holds it."""
    led = Ledger(spark, base)
    return combine.first_nonempty(_sources(led), lookups.lookup_cids(led.match_criteria))


def failover_fresh_source(
    spark: SparkSession, base: str, now_ms: int = REPORT_NOW_MS, threshold_s: float = STALENESS_THRESHOLD_S
) -> DataFrame:
    """Last object of every set, read from the highest-priority index whose heartbeat is fresh."""
    led = Ledger(spark, base)
    frames = dict(_sources(led))
    chosen = combine.choose_fresh_source(
        led.last_batch_processing_time, [("main", "index-main"), ("mirror", "index-mirror")], now_ms, threshold_s
    )
    return lookups.last_set_object(frames[chosen]).drop("n_objects").withColumn("source", F.lit(chosen))


def set_object_cid_sums(spark: SparkSession, base: str) -> DataFrame:
    """Per set: row count, 256-bit object CID sum (repeats counted), first and last time."""
    return verify.set_object_sums(Ledger(spark, base).event_add_set_object)


def user_set_cid_sums(spark: SparkSession, base: str) -> DataFrame:
    """Per user: distinct set count and 256-bit sum of set CIDs."""
    return verify.user_set_sums(Ledger(spark, base).event_add_set)


def named_set_exists(spark: SparkSession, base: str) -> DataFrame:
    """Whether each claimed set name has been committed by its claimant."""
    led = Ledger(spark, base)
    return verify.named_set_exists(led.set_names, led.event_add_set)


def verify_named_sets(spark: SparkSession, base: str) -> DataFrame:
    """Per claimant, whether the claimed names are exactly the committed sets, by 256-bit sums."""
    led = Ledger(spark, base)
    return verify.verify_named_sets(led.set_names, led.event_add_set)


def append_new_sets(
    spark: SparkSession, base: str, ledger_dir: str | None = None, chain_id: int = NEW_SET_CHAIN,
    commit_ms: int = NEW_SET_MS,
) -> DataFrame:
    """Add every claimed named set its claimant has not added yet; return the requests appended.

    AddSet events go to ``event_add_set`` under ``ledger_dir`` (by default a
    new folder that extends the ledger in ``base``) with ids and transaction
    hashes derived from (user, set_cid, chain), so a rerun adds nothing.
    """
    run = new_run_dir(spark, "new-sets")
    ledger_dir = ledger_dir or os.path.join(run, "ledger")
    led = Ledger(spark, base, appended=ledger_dir)
    stored = saved(spark, appends.new_named_sets(led.set_names, led.event_add_set), os.path.join(run, "new_sets"))
    appends.append_to_ledger(
        spark, ledger_dir, {"event_add_set": appends.set_events(stored, chain_id, commit_ms)}, current=led
    )
    return stored


def clear_set_objects(spark: SparkSession, base: str, ledger_dir: str | None = None) -> DataFrame:
    """Rewrite the set-object table without every claimed named set; return the kept rows as stored.

    The kept rows are written as ``event_add_set_object`` under ``ledger_dir``
    (by default a new folder); the table read comes from ``base``, so the
    rewrite never overwrites the folder it reads.
    """
    ledger_dir = ledger_dir or os.path.join(new_run_dir(spark, "cleared"), "ledger")
    if os.path.normpath(ledger_dir) == os.path.normpath(base):
        raise ValueError("write the cleared table to a new ledger folder, not over the one being read")
    led = Ledger(spark, base)
    kept = appends.clear_named_set_objects(led.event_add_set_object, led.set_names)
    return saved(spark, kept, table_path(ledger_dir, "event_add_set_object"))


def verify_set_object_claims(spark: SparkSession, base: str) -> DataFrame:
    """Whether each claimed sum of a set's objects is what the ledger holds for that user and set."""
    led = Ledger(spark, base)
    claims = led.set_claims.where(F.col("set_cid").isNotNull()).select(
        F.lower("user").alias("user"), F.lower("set_cid").alias("set_cid"), "cid_sum"
    )
    return verify.verify_set_object_claims(claims, led.event_add_set_object)


def set_claim_periods(spark: SparkSession, base: str) -> DataFrame:
    """For which past times each claimed sum of a set's objects was true."""
    led = Ledger(spark, base)
    return verify.set_claim_periods(led.set_claims, led.event_add_set_object)


def explain_failed_set_claims(spark: SparkSession, base: str) -> DataFrame:
    """For each failed claim that a set is complete, the one object that the ledger lacks or holds too often."""
    led = Ledger(spark, base)
    claims = led.set_claims.where(F.col("set_cid").isNotNull()).select(
        F.lower("user").alias("user"), F.lower("set_cid").alias("set_cid"), "cid_sum"
    )
    return verify.explain_failed_claims(claims, led.event_add_set_object, led.event_add_object)


def verify_user_set_claims(spark: SparkSession, base: str) -> DataFrame:
    """Whether each claimed sum of a user's sets is what the ledger holds for that user."""
    led = Ledger(spark, base)
    claims = led.set_claims.where(F.col("set_cid").isNull()).select(F.lower("user").alias("user"), "cid_sum")
    return verify.verify_user_set_claims(claims, led.event_add_set)


def user_object_receipts_by_second(spark: SparkSession, base: str) -> DataFrame:
    """The receipts that prove each claim of a user to have committed an object at a given second."""
    led = Ledger(spark, base)
    claims = led.object_claims.select(
        F.lower("user").alias("user"), F.lower("object_cid").alias("object_cid"), "ts",
        timestamps.epoch_s(timestamps.parse_any_ts(F.col("ts"))).alias("second"),
    )
    return verify.receipts_at_second(claims, led.event_add_object).drop("second")


def copied_sets(spark: SparkSession, base: str) -> DataFrame:
    """Sets whose whole content another user had committed before, with the original."""
    return lookups.copied_sets(Ledger(spark, base).event_add_set_object)


def commit_conversation_batches(
    spark: SparkSession, base: str, ledger_dir: str | None = None, user: str = CONVERSATION_USER,
    chain_id: int = NEW_SET_CHAIN, commit_ms: int = NEW_SET_MS,
) -> DataFrame:
    """Commit every message into its conversation's own set, one transaction for each conversation.

    The batches are stored first and their events appended after, both under
    ``ledger_dir`` (by default a new folder that extends the ledger in
    ``base``), so a rerun completes a stopped run and commits nothing twice.
    Returns the messages committed by this run.
    """
    run = new_run_dir(spark, "conversations")
    ledger_dir = ledger_dir or os.path.join(run, "ledger")
    led = Ledger(spark, base, appended=ledger_dir)
    messages = checkpointed(feeds.conversation_messages(spread(led.conversations)))
    earlier = try_read_table(spark, ledger_dir, "message_batches")
    new = saved(spark, feeds.batch_messages(messages, earlier, user, chain_id, commit_ms), os.path.join(run, "new"))
    save_table(new, table_path(ledger_dir, "message_batches"), "append")
    stored = read_table(spark, ledger_dir, "message_batches")
    events = feeds.message_events(messages, stored, led.event_add_set, chain_id, commit_ms)
    appends.append_to_ledger(spark, ledger_dir, events, current=led)
    return new.select("conv_id", "turn", "set_cid", "object_cid", "transaction_hash")


def ledger_search(spark: SparkSession, base: str, identifier: str = EMPTY_CID, folder: str | None = None, appended: str | None = None) -> DataFrame:
    """Every event that holds one identifier: a user, set, object or transaction.

    The search table is kept under ``folder``; give the same one to later
    searches, which then only add what was appended to the ledger since.
    """
    return search.search(Ledger(spark, base, appended), folder or new_run_dir(spark, "search"), identifier)
