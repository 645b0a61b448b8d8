"""Jobs over dataset records: stamping, quarantine, audits, restoration, running sums.

A dataset is a named set owned by one user: its set CID is the CID of the
UTF-8 dataset name, and its records are committed as objects of that set.
Rows repeated exactly in the records table are one record (a record is keyed
by (dataset, seq)).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.functions import fieldcodec, hashing, records, timestamps, uint256
from stampbook.operators.joins import keep_small
from stampbook.operators.ordering import running_sums, value_bucket
from stampbook.sources.workspace import checkpointed


def unique_records(dataset_records: DataFrame) -> DataFrame:
    """One row per (dataset, seq); rows equal in those keys are copies."""
    return dataset_records.dropDuplicates(["dataset", "seq"])


def stamp(dataset_records: DataFrame) -> DataFrame:
    """Every input row with ``cid`` (null when invalid), ``valid`` and the invalid ``reason``."""
    return records.with_stamp(dataset_records)


def quarantine(dataset_records: DataFrame) -> DataFrame:
    """Rows that cannot be committed, with the first reason that applies."""
    checked = dataset_records.withColumn("reason", records.invalid_reason())
    return checked.where(F.col("reason").isNotNull()).select("dataset", "seq", "record_type", "reason")


def with_dataset_set(df: DataFrame) -> DataFrame:
    """Add the dataset's set key: ``user`` = lower(owner), ``set_cid`` = CID of the dataset name."""
    return df.withColumn("user", F.lower("owner")).withColumn("set_cid", hashing.cid_of_text(F.col("dataset")))


def dataset_sets(dataset_records: DataFrame) -> DataFrame:
    """Distinct datasets with their set key (dataset, user, set_cid); the name is hashed once per dataset."""
    ds = dataset_records.select("dataset", F.lower("owner").alias("user")).distinct()
    return ds.withColumn("set_cid", hashing.cid_of_text(F.col("dataset")))


def stamped_unique(dataset_records: DataFrame) -> DataFrame:
    """Unique records, stamped, with parsed ``ts_utc`` and the dataset's set key."""
    # Stamped before de-duplication: copies are exact, so they get the same CID, and the digests run
    # on the input's own partitions rather than on the shuffled ones.
    st = unique_records(stamp(dataset_records)).withColumn("ts_utc", timestamps.parse_record_ts(F.col("ts")))
    return st.join(dataset_sets(dataset_records), ["dataset"])


def normalize_timestamps(dataset_records: DataFrame) -> DataFrame:
    parsed = dataset_records.withColumn("ts_utc", timestamps.parse_record_ts(F.col("ts")))
    return parsed.select(
        "dataset", "seq", "ts", "ts_utc",
        timestamps.epoch_ms(F.col("ts_utc")).alias("epoch_ms"),
        timestamps.epoch_s(F.col("ts_utc")).alias("epoch_s"),
    )


def float_codec(dataset_records: DataFrame) -> DataFrame:
    """Fixed-point field encoding of every non-null float value and its decoding."""
    rows = dataset_records.where(F.col("float_value").isNotNull())
    x = F.col("float_value")
    valid = fieldcodec.representable(x)
    return rows.select(
        "dataset", "seq", "float_value",
        F.when(valid, fieldcodec.field_decimal(x)).alias("field"),
        F.when(valid, fieldcodec.field_to_float(x)).alias("decoded"),
        valid.alias("valid"),
    )


def running_cid_sum(dataset_records: DataFrame, bucket_width: int = 1024) -> DataFrame:
    """Running 256-bit CID sum and count of each dataset's valid records in append order."""
    # Stamped once (keys and CID only): the running sums read the rows twice.
    st = checkpointed(unique_records(stamp(dataset_records)).where("valid").select("dataset", "seq", "cid"))
    limbs = dict(zip(uint256.limb_names("_l"), uint256.limbs(F.col("cid"))))
    sums = {"n": F.lit(1).cast("bigint"), **limbs}
    out = running_sums(st, ["dataset"], ["seq"], value_bucket(F.col("seq"), bucket_width), sums)
    return out.select("dataset", "seq", "n", uint256.render_named("_l").alias("running_sum"))


def _ledger_keys(set_objects: DataFrame) -> DataFrame:
    return set_objects.select(
        F.lower("user").alias("user"),
        F.lower("set_cid").alias("set_cid"),
        F.lower("object_cid").alias("cid"),
        "timestamp",
        "id",
    )


def record_checks(stamped: DataFrame, ledger: DataFrame) -> DataFrame:
    """``passed`` per stamped record: a row of ``ledger`` has its set and CID at the same whole second.

    ``ledger`` holds set-object events, as stored or as keys in lower case.
    """
    keyed = stamped.withColumn("_sec", timestamps.epoch_s(F.col("ts_utc")))
    ledger = ledger if "cid" in ledger.columns else _ledger_keys(ledger)
    ledger = ledger.withColumn("_sec", F.floor(F.col("timestamp") / 1000))
    hits = (
        ledger.select("user", "set_cid", "cid", "_sec")
        .join(keyed.select("user", "set_cid", "cid", "_sec").where(F.col("cid").isNotNull()),
              ["user", "set_cid", "cid", "_sec"], "left_semi")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    out = keyed.join(hits, ["user", "set_cid", "cid", "_sec"], "left")
    return out.withColumn("passed", F.coalesce(F.col("_hit"), F.lit(False)) & F.col("valid")).drop("_hit", "_sec")


def ledger_diff(dataset_records: DataFrame, set_objects: DataFrame) -> DataFrame:
    """CIDs that a dataset's valid records and its committed set hold a different number of times.

    Both sides are counted in one aggregate over their union, so a dataset or
    CID with a large share of the rows is combined before the shuffle.
    """
    none = F.lit(None)
    held = unique_records(stamp(dataset_records)).where("valid").select(
        "dataset", F.lower("owner").alias("owner"), F.col("cid").alias("object_cid"), F.lit(1).alias("r"),
        F.lit(0).alias("c"), "seq", none.cast("bigint").alias("timestamp"),
    )
    committed = _ledger_keys(set_objects).join(dataset_sets(dataset_records), ["user", "set_cid"]).select(
        "dataset", F.col("user").alias("owner"), F.col("cid").alias("object_cid"), F.lit(0).alias("r"),
        F.lit(1).alias("c"), none.cast("int").alias("seq"), "timestamp",
    )
    return held.unionByName(committed).groupBy("dataset", "owner", "object_cid").agg(
        F.sum("r").alias("n_records"), F.sum("c").alias("n_commits"), F.min("seq").alias("first_seq"),
        F.min("timestamp").alias("first_commit"),
    ).where(F.col("n_records") != F.col("n_commits"))


def audit(dataset_records: DataFrame, set_objects: DataFrame) -> DataFrame:
    """Audit log: one row per failing record, one per failing CID sum, one summary per dataset.

    The stamped records (keys, CID and validity only, no payloads) and the
    ledger rows of the datasets' sets feed both kinds of check, so each is
    read once and checkpointed, and so are the failures.
    """
    st = checkpointed(
        stamped_unique(dataset_records).select("dataset", "seq", "user", "set_cid", "cid", "valid", "ts_utc")
    )
    claimed, _ = keep_small(
        st.groupBy("dataset", "user", "set_cid")
        .agg(*uint256.limb_sums(F.when(F.col("valid"), F.col("cid")), "_r"))
        .select("dataset", "user", "set_cid", uint256.render_named("_r").alias("claimed"))
    )
    ledger = checkpointed(
        _ledger_keys(set_objects).join(claimed.select("user", "set_cid"), ["user", "set_cid"], "left_semi").drop("id")
    )
    rec_fail = record_checks(st, ledger).where(~F.col("passed")).select("dataset", "seq", F.lit("record").alias("code"))
    committed = ledger.groupBy("user", "set_cid").agg(*uint256.limb_sums(F.col("cid"), "_g"))
    sum_fail = (
        claimed.join(committed, ["user", "set_cid"], "left")
        .where(F.col("claimed") != uint256.render_named("_g"))
        .select("dataset", F.lit(None).cast("int").alias("seq"), F.lit("sum").alias("code"))
    )
    failures = checkpointed(rec_fail.unionByName(sum_fail).withColumn("ok", F.lit(False)))
    failed = failures.select("dataset").distinct().withColumn("_failed", F.lit(True))
    summary = claimed.select("dataset").distinct().join(failed, "dataset", "left").select(
        "dataset", F.lit(None).cast("int").alias("seq"), F.lit("summary").alias("code"),
        F.col("_failed").isNull().alias("ok"),
    )
    return failures.unionByName(summary)


def restore_timestamps(dataset_records: DataFrame, set_objects: DataFrame) -> DataFrame:
    """Each record's earliest ledger commit time of its CID in its dataset's set; own time when none."""
    stamped = stamp(dataset_records).select("dataset", "seq", "owner", "ts", "cid")
    # Stamped once (keys and CID only): the rows feed both the lookup keys and the result.
    st = checkpointed(with_dataset_set(stamped).withColumn("ts_utc", timestamps.parse_record_ts(F.col("ts"))))
    wanted = st.where(F.col("cid").isNotNull()).select("user", "set_cid", "cid").distinct()
    ledger = _ledger_keys(set_objects).join(wanted, ["user", "set_cid", "cid"], "left_semi")
    first = ledger.groupBy("user", "set_cid", "cid").agg(F.min(F.struct("timestamp", "id")).alias("_first"))
    out = st.join(first, ["user", "set_cid", "cid"], "left")
    found = F.col("_first").isNotNull()
    return out.select(
        "dataset", "seq",
        F.when(found, F.col("_first.timestamp")).otherwise(timestamps.epoch_ms(F.col("ts_utc"))).alias("restored_ts"),
        found.alias("restored"),
    )


def verify_record_commitments(dataset_records: DataFrame, event_add_object: DataFrame) -> DataFrame:
    """Per input row: committed by its owner with its CID at the exact second of its timestamp."""
    stamped = stamp(dataset_records).select(
        "dataset", "seq", "owner", "cid", timestamps.parse_record_ts(F.col("ts")).alias("ts_utc")
    )
    # Stamped once (keys and CID only): the rows feed both the lookup keys and the result.
    keyed = checkpointed(
        stamped.withColumn("_u", F.lower("owner")).withColumn("_sec", timestamps.epoch_s(F.col("ts_utc")))
    )
    keys = keyed.where(F.col("cid").isNotNull() & F.col("_sec").isNotNull()).select(
        "_u", F.col("cid").alias("_c"), "_sec"
    )
    ledger = event_add_object.select(
        F.lower("user").alias("_u"), F.lower("object_cid").alias("_c"),
        F.floor(F.col("timestamp") / 1000).alias("_sec"),
    )
    hits = ledger.join(keys, ["_u", "_c", "_sec"], "left_semi").distinct().withColumn("_hit", F.lit(True))
    out = keyed.withColumn("_c", F.col("cid")).join(hits, ["_u", "_c", "_sec"], "left")
    return out.select("dataset", "seq", F.coalesce("_hit", F.lit(False)).alias("verified"))


def commits_to_datasets(dataset_records: DataFrame, set_objects: DataFrame) -> DataFrame:
    """Every commit into a dataset's set: id, dataset, requested_at (epoch ms), time, object_cid in lower case."""
    keyed = set_objects.select(
        "id", F.lower("user").alias("user"), F.lower("set_cid").alias("set_cid"), F.lower("object_cid").alias("object_cid"),
        F.col("timestamp").alias("requested_at"), F.timestamp_millis("timestamp").alias("time"),
    )
    return keyed.join(dataset_sets(dataset_records), ["user", "set_cid"]).drop("user", "set_cid")


def dataset_receipts(dataset_records: DataFrame, set_objects: DataFrame) -> DataFrame:
    """All set-object receipts of every dataset's set, with their position in commit order."""
    from stampbook.operators.lookups import with_user_seq

    sets = dataset_sets(dataset_records)
    rows = set_objects.select(
        F.lower("user").alias("user"), F.lower("set_cid").alias("set_cid"), F.col("set_cid").alias("_stored_set"),
        "object_cid", "chain_id", "transaction_hash", "timestamp", "id",
    ).join(sets, ["user", "set_cid"])
    out = with_user_seq(rows, ["dataset"])
    return out.select(
        "dataset", "user", F.col("_stored_set").alias("set_cid"), "object_cid", "chain_id", "transaction_hash",
        "timestamp", "id", "seq",
    )


def json_fields(dataset_records: DataFrame) -> DataFrame:
    """JSON records as (dataset, seq, ts, key, value, parsed) rows, one per key."""
    from stampbook.functions.jsonfields import number_fields

    rows = unique_records(dataset_records).where(F.col("record_type") == "json")
    fields = rows.select("dataset", "seq", "ts", number_fields(F.col("str_value")).alias("_fields"))
    # Text that is no JSON object keeps one row, without key and value.
    unparsed = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("double").alias("value")))
    each = fields.select("dataset", "seq", "ts", F.col("_fields").isNotNull().alias("parsed"),
                         F.explode(F.coalesce("_fields", unparsed)).alias("_f"))
    return each.select("dataset", "seq", "ts", "_f.key", "_f.value", "parsed")


def portfolio_symbol_ids(dataset_records: DataFrame) -> DataFrame:
    """Every portfolio symbol with its 64-bit commitment id (decimal) and its number of uses."""
    elems = dataset_records.select(F.explode("portfolio").alias("_e")).select(F.col("_e.id").alias("symbol"))
    counts = elems.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("n_uses"))
    digest = hashing.sha3_hex(F.encode(F.col("symbol"), "UTF-8"))
    return counts.select("symbol", hashing.u64_of_digest(digest).alias("u64_id"), "n_uses")


def name_cids(names: DataFrame) -> DataFrame:
    """CID of each distinct name (column ``name``), taken exactly as given."""
    return names.select("name").distinct().select("name", hashing.cid_of_text(F.col("name")).alias("cid"))


def json_fields_wide(dataset_records: DataFrame, keys: list[str]) -> DataFrame:
    """JSON records as one row per record with one double column per requested key (null when absent).

    The keys are given, so the pivot needs no pass to find them and the
    width of the result is bounded by the request.
    """
    fields = json_fields(dataset_records).where(F.col("parsed"))
    wide = fields.groupBy("dataset", "seq", "ts").pivot("key", list(keys)).agg(F.first("value"))
    return wide.select("dataset", "seq", "ts", *[F.col(f"`{k}`") for k in keys])
