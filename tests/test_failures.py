"""Jobs fail loudly where their rules say so: no heartbeat, no fresh index, bad parameters."""

import os

import pytest

from stampbook.operators import combine, matching
from stampbook.plans import ledger as ledger_jobs
from stampbook.plans import matching as matching_jobs
from stampbook.sources import schemas
from stampbook.sources.tables import table_path
from tests.conftest import data_root


def _ledger_with_heartbeats(spark, scratch, beats):
    """A copy of the sf0.01 ledger tables with a made-up heartbeat table."""
    src = os.path.join(data_root(), "sf0.01")
    for name in ("event_add_set_object", "mirror_add_set_object", "match_criteria"):
        spark.read.schema(schemas.TABLES[name]).parquet(table_path(src, name)).write.parquet(table_path(scratch, name))
    spark.createDataFrame(beats, schemas.HEARTBEAT).write.parquet(table_path(scratch, "last_batch_processing_time"))
    return scratch


def test_match_freshness_fails_without_heartbeats(spark, scratch):
    base = _ledger_with_heartbeats(spark, scratch, [])
    with pytest.raises(RuntimeError):
        ledger_jobs.match_data_freshness(spark, base)
    with pytest.raises(RuntimeError):
        matching_jobs.match_sets(spark, base)


def test_failover_fails_when_no_index_is_fresh(spark, scratch):
    now = ledger_jobs.REPORT_NOW_MS
    base = _ledger_with_heartbeats(spark, scratch, [("index-main", now - 3_600_000), ("index-mirror", now - 7_200_000)])
    with pytest.raises(RuntimeError):
        ledger_jobs.failover_fresh_source(spark, base)


def test_failover_takes_the_mirror_when_main_is_stale(spark, scratch):
    now = ledger_jobs.REPORT_NOW_MS
    base = _ledger_with_heartbeats(spark, scratch, [("index-main", now - 3_600_000), ("index-mirror", now - 1_000)])
    out = ledger_jobs.failover_fresh_source(spark, base)
    assert {r.source for r in out.select("source").distinct().collect()} == {"mirror"}


def test_missing_heartbeat_counts_as_stale(spark):
    beats = spark.createDataFrame([("index-mirror", 10_000)], schemas.HEARTBEAT)
    assert combine.choose_fresh_source(beats, [("main", "index-main"), ("mirror", "index-mirror")], 20_000, 60) == "mirror"


@pytest.mark.parametrize("tolerance", [-0.1, 1.5])
def test_tolerance_outside_unit_interval_is_rejected(spark, tolerance):
    crit = spark.createDataFrame([(1, 0, "0xa", 1)], schemas.MATCH_CRITERIA)
    rows = spark.createDataFrame([], schemas.EVENT_ADD_SET_OBJECT)
    with pytest.raises(ValueError):
        matching.fuzzy_candidates(crit, rows, tolerance)
