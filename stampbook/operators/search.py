"""Search for one identifier across the ledger without reading all of it.

The ledger's files are sorted by no identifier, so a search table is kept
beside it. It holds every event once for each identifier in it (user, set,
object, transaction), dealt to SHARDS folders by a hash of the identifier and
sorted within: a search opens one folder, and there only the row groups whose
range of identifiers fits. Each update adds the ledger files that are new.
"""

from __future__ import annotations

import os
from functools import reduce
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.sources import journal
from stampbook.sources.schemas import TABLES
from stampbook.sources.tables import Ledger

SHARDS = 64
EVENTS = {"event_add_set": "AddSet", "event_add_set_object": "AddSetObject", "event_add_object": "AddObject"}
IDENTIFIERS = ("user", "set_cid", "object_cid", "transaction_hash")
COLUMNS = "event string, id string, user string, set_cid string, object_cid string, chain_id int, transaction_hash string, timestamp bigint"


def search_rows(events: DataFrame, event: str) -> DataFrame:
    """The rows of one event table for the search table: each row once for each distinct identifier."""
    texts = {c: F.lower(c) if c in events.columns else F.lit(None).cast("string") for c in IDENTIFIERS}
    rows = events.select(F.lit(event).alias("event"), "id", "chain_id", "timestamp", *[v.alias(c) for c, v in texts.items()])
    key = F.explode(F.array_distinct(F.array_compact(F.array(*IDENTIFIERS)))).alias("key")
    return rows.select("*", key).withColumn("shard", F.crc32("key") % SHARDS)


def update_search_table(ledger: Ledger, folder: str) -> int:
    """Add the ledger files that the search table under ``folder`` lacks; returns how many there were.

    Ledger files never change once written; appends add files.
    """
    known, parts, files = journal.entries(ledger.spark, folder), [], []
    for table, event in EVENTS.items():
        new = sorted(f for f in getattr(ledger, table).inputFiles() if f"{table} {f}" not in known)
        if new:
            parts.append(search_rows(ledger.spark.read.schema(TABLES[table]).parquet(*new), event))
            files += [f"{table} {f}" for f in new]
    if files:
        rows = reduce(DataFrame.unionByName, parts)
        # By range, so that an identifier with a large share of the events fills several files.
        rows = rows.repartitionByRange("shard", "key", "event", "id").sortWithinPartitions("shard", "key")
        journal.write_part(rows, folder, files, ["shard"])
    return len(files)


def search(ledger: Ledger, folder: str, identifier: str) -> DataFrame:
    """Every event whose user, set, object or transaction is ``identifier``, in any case; events appended since are found too."""
    update_search_table(ledger, folder)
    wanted, spark = identifier.lower(), ledger.spark
    stored = sorted(set(journal.entries(spark, folder).values()))
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    if not stored:
        return spark.createDataFrame([], COLUMNS)
    schema = f"{COLUMNS}, key string, shard long"
    found = [spark.read.schema(schema).parquet(os.path.join(folder, part)) for part in stored]
    hits = (rows.where((F.col("shard") == crc32(wanted.encode()) % SHARDS) & (F.col("key") == wanted)) for rows in found)
    return reduce(DataFrame.unionByName, hits).select(*names)
