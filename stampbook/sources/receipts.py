"""Raw chain transaction receipts -> normalised ledger events.

A receipt holds the transaction's logs. Only successful receipts count, and
only AddObject, AddSetObject and AddSet logs are ledger events. Hashes and
CIDs are lower-cased with a '0x' prefix; users are lower-cased; chain numbers
may carry a trailing 'n'. AddSet logs take their time from the block, the
others from the log. A receipt fetched twice yields each event once: the
event identity is (chain_id, transaction_hash, log_index).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.functions.hashing import normalize_hex
from stampbook.functions.timestamps import chain_number
from stampbook.operators.ordering import pick_by

# Log event names that are ledger events.
LEDGER_EVENTS = ("AddObject", "AddSetObject", "AddSet")

EVENT_COLUMNS = [
    "id", "event", "user", "set_cid", "object_cid", "chain_id", "transaction_hash", "log_index", "block_number",
    "timestamp",
]


def _log_time_ok(log: Column) -> Column:
    timed = log["event"].isin("AddObject", "AddSetObject")
    return ~timed | chain_number(log["timestamp"]).isNotNull()


def split_parsable(receipts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(successful receipts whose numbers parse, receipts to quarantine with a reason)."""
    ok = receipts.where(F.col("status") == 1)
    block_ok = chain_number(F.col("block_timestamp")).isNotNull()
    logs_ok = F.coalesce(F.forall(F.col("logs"), _log_time_ok), F.lit(True))
    good = ok.where(block_ok & logs_ok)
    bad = ok.where(~(block_ok & logs_ok)).withColumn(
        "reason", F.when(~block_ok, F.lit("bad_block_timestamp")).otherwise(F.lit("bad_log_timestamp"))
    )
    return good, bad


def _explode_events(receipts: DataFrame) -> DataFrame:
    logs = receipts.select(
        "chain_id", "block_number", "block_timestamp", "sender",
        normalize_hex(F.col("transaction_hash")).alias("transaction_hash"),
        F.explode("logs").alias("log"),
    )
    return logs.where(F.col("log.event").isin(*LEDGER_EVENTS))


def normalized_logs(receipts: DataFrame) -> DataFrame:
    """Normalised ledger events of successful, parsable receipts, one row per log (copies not removed).

    Stateless, so it works on batch and streaming frames alike; also carries
    ``block_time_ms`` for advancing the index heartbeat.
    """
    good, _ = split_parsable(receipts)
    logs = _explode_events(good)
    is_set = F.col("log.event") == "AddSet"
    seconds = F.when(is_set, chain_number(F.col("block_timestamp"))).otherwise(chain_number(F.col("log.timestamp")))
    events = logs.select(
        F.concat("transaction_hash", F.lit("-"), F.col("log.log_index").cast("string")).alias("id"),
        F.col("log.event").alias("event"),
        F.lower("log.user").alias("user"),
        F.when(F.col("log.event") != "AddObject", normalize_hex(F.col("log.set_cid"))).alias("set_cid"),
        F.when(~is_set, normalize_hex(F.col("log.object_cid"))).alias("object_cid"),
        "chain_id",
        "transaction_hash",
        F.col("log.log_index").alias("log_index"),
        "block_number",
        (seconds * F.lit(1000)).alias("timestamp"),
        (chain_number(F.col("block_timestamp")) * F.lit(1000)).alias("block_time_ms"),
    )
    return events


EVENT_KEY = ["chain_id", "transaction_hash", "log_index"]


def distinct_events(logs: DataFrame) -> DataFrame:
    """One row per event identity from rows of ``normalized_logs`` (copies of a receipt collapse).

    Copies normalise to equal rows; the smallest is kept so the choice is
    deterministic. A min-of-struct aggregate, combined on the map side.
    """
    rest = [c for c in logs.columns if c not in EVENT_KEY]
    out = pick_by(logs, EVENT_KEY, [F.col(c) for c in rest], rest, largest=False)
    return out.select(*[c for c in logs.columns])


def normalize(receipts: DataFrame) -> DataFrame:
    """Distinct normalised ledger events of successful, parsable receipts."""
    return distinct_events(normalized_logs(receipts).drop("block_time_ms")).select(*EVENT_COLUMNS)


def recent_blocks(receipts: DataFrame, n_last_blocks: int) -> DataFrame:
    """Events of receipts within ``n_last_blocks`` of the newest block seen on their chain."""
    newest = receipts.groupBy("chain_id").agg(F.max("block_number").alias("_newest"))
    recent = receipts.join(newest, "chain_id").where(F.col("block_number") >= F.col("_newest") - F.lit(n_last_blocks))
    return normalize(recent.drop("_newest")).select(
        "chain_id", "transaction_hash", "log_index", "block_number", "event", "user", "set_cid", "object_cid",
        "timestamp",
    )


def sender_violations(receipts: DataFrame) -> DataFrame:
    """AddSet logs of successful receipts naming a user other than the transaction sender."""
    ok = receipts.where(F.col("status") == 1)
    logs = _explode_events(ok).where(F.col("log.event") == "AddSet")
    rows = logs.select(
        "chain_id", "transaction_hash", F.col("log.log_index").alias("log_index"),
        F.lower("sender").alias("sender"), F.lower("log.user").alias("event_user"),
        normalize_hex(F.col("log.set_cid")).alias("set_cid"),
    ).where(F.col("sender") != F.col("event_user"))
    return rows.dropDuplicates(["chain_id", "transaction_hash", "log_index"])


def backdated_events(receipts: DataFrame) -> DataFrame:
    """Object events whose own time is earlier than the block that holds them, which proves no such time.

    Times are whole epoch seconds; an event without two readable times is left out, its receipt's others are not.
    """
    logs = _explode_events(receipts.where(F.col("status") == 1)).where(F.col("log.event") != "AddSet")
    rows = logs.select(
        "chain_id", "transaction_hash", F.col("log.log_index").alias("log_index"), F.col("log.event").alias("event"),
        F.lower("log.user").alias("user"), normalize_hex(F.col("log.object_cid")).alias("object_cid"),
        chain_number(F.col("log.timestamp")).alias("claimed_ts"),
        chain_number(F.col("block_timestamp")).alias("block_ts"),
    ).where(F.col("claimed_ts") < F.col("block_ts"))
    return distinct_events(rows).withColumn("lag_seconds", F.col("block_ts") - F.col("claimed_ts"))


def events_to_tables(events: DataFrame) -> dict[str, DataFrame]:
    """Rows of the three event tables from normalised events."""
    return {
        "event_add_object": events.where(F.col("event").isin("AddObject")).select(
            "id", "user", "transaction_hash", "chain_id", "object_cid", "timestamp"
        ),
        "event_add_set_object": events.where(F.col("event") == "AddSetObject").select(
            "id", "user", "set_cid", "object_cid", "chain_id", "transaction_hash", "timestamp"
        ),
        "event_add_set": events.where(F.col("event") == "AddSet").select(
            "id", "user", "set_cid", "chain_id", "transaction_hash", "timestamp"
        ),
    }


def quarantined(receipts: DataFrame) -> DataFrame:
    """Successful receipts whose numbers cannot be parsed, with the reason."""
    _, bad = split_parsable(receipts)
    return bad.select(normalize_hex(F.col("transaction_hash")).alias("transaction_hash"), "chain_id", "block_number",
                      "block_timestamp", "reason")


def newest_block_ms(receipts: DataFrame) -> int | None:
    """Time of the newest block with a successful, parsable receipt, in epoch milliseconds."""
    good, _ = split_parsable(receipts)
    return good.agg(F.max(chain_number(F.col("block_timestamp")) * F.lit(1000))).first()[0]


def newest_heartbeats(current: DataFrame, index_id: str, newest_ms: int | None) -> list[tuple[str, int]]:
    """Heartbeat rows with ``index_id`` moved to ``newest_ms`` (never backwards).

    The heartbeat table holds one row per index, so it is read on the driver.
    """
    beats = {r["id"]: r["timestamp"] for r in current.select("id", "timestamp").collect()}
    if newest_ms is not None:
        old = beats.get(index_id)
        beats[index_id] = newest_ms if old is None else max(old, newest_ms)
    return sorted(beats.items())
