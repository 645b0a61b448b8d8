"""Results are the same instants whatever the session time zone."""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from stampbook.plans import datasets, receipts
from tests.conftest import data_root


def _rows(df):
    cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return sorted(map(repr, df.select(*cols).collect()))


def test_time_dependent_jobs_ignore_session_time_zone(spark):
    base = os.path.join(data_root(), "sf0.01")
    jobs = [datasets.pit_last_record_grid, datasets.normalize_record_timestamps,
            datasets.verify_record_commitments, receipts.ingest_chain_receipts]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = [_rows(job(spark, base)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results["UTC"] == results["America/New_York"] == results["Asia/Kolkata"]
