"""Jobs over dataset records: stamping, validation, audits, PIT reads, documents."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions import timestamps
from stampbook.operators import appends, backtest, datasets, feeds, pit, publishing
from stampbook.operators.partitioning import spread
from stampbook.sources import documents, schemas
from stampbook.sources.outputs import save_table, saved
from stampbook.sources.tables import Ledger, read_table, table_path, try_read_table
from stampbook.sources.workspace import new_run_dir

# Simulation grids of the point-in-time reports (UTC, inclusive).
GRID_START = dt.date(2024, 1, 1)
GRID_END = dt.date(2025, 7, 1)
# Chain and time (epoch ms) of AddSet events created when committing datasets.
COMMIT_CHAIN = 1
COMMIT_MS = 1_751_328_000_000
# Owner of the datasets that events are appended to.
FEED_OWNER = "0x" + "1".zfill(40)


def stamp_dataset_records(spark: SparkSession, base: str) -> DataFrame:
    """CID of every record by its type, and whether it can be committed.

    The stamped rows are written once; records that cannot be stamped go to a
    quarantine table with their reason.
    """
    run = new_run_dir(spark, "stamp")
    stamped = datasets.stamp(spread(Ledger(spark, base).dataset_records)).select(
        "dataset", "seq", "record_type", "cid", "valid", "reason"
    )
    stored = saved(spark, stamped, os.path.join(run, "stamped"))
    save_table(stored.where(~F.col("valid")).select("dataset", "seq", "record_type", "reason"),
               os.path.join(run, "quarantine"))
    return stored.drop("reason")


def dataset_record_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Records that cannot be committed, with the first reason that applies, written to a quarantine table."""
    run = new_run_dir(spark, "quarantine")
    return saved(spark, datasets.quarantine(Ledger(spark, base).dataset_records), os.path.join(run, "quarantine"))


def normalize_record_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Record timestamp strings as UTC instants and epoch milliseconds/seconds."""
    return datasets.normalize_timestamps(Ledger(spark, base).dataset_records)


def float_field_codec(spark: SparkSession, base: str) -> DataFrame:
    """Float values encoded as field elements and decoded back."""
    return datasets.float_codec(Ledger(spark, base).dataset_records)


def portfolio_symbol_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every portfolio symbol with its 64-bit commitment id."""
    return datasets.portfolio_symbol_ids(Ledger(spark, base).dataset_records)


def set_name_cids(spark: SparkSession, base: str) -> DataFrame:
    """CID of every claimed set name and dataset name."""
    led = Ledger(spark, base)
    names = led.set_names.select("name").unionByName(led.dataset_records.select(F.col("dataset").alias("name")))
    return datasets.name_cids(names)


def json_record_fields(spark: SparkSession, base: str) -> DataFrame:
    """JSON records as one row per key with its numeric value."""
    return datasets.json_fields(Ledger(spark, base).dataset_records)


def dataset_running_cid_sum(spark: SparkSession, base: str) -> DataFrame:
    """Running 256-bit CID sum of each dataset after every appended valid record."""
    return datasets.running_cid_sum(spread(Ledger(spark, base).dataset_records))


def verify_record_commitments(spark: SparkSession, base: str) -> DataFrame:
    """Whether each record was committed by its owner with its CID at its exact second."""
    led = Ledger(spark, base)
    return datasets.verify_record_commitments(spread(led.dataset_records), led.event_add_object)


def audit_datasets(spark: SparkSession, base: str) -> DataFrame:
    """Audit log of every dataset against the ledger: failing records, failing sums, summaries.

    The log is written as a table and returned as stored.
    """
    led = Ledger(spark, base)
    run = new_run_dir(spark, "audit")
    audit_log = datasets.audit(spread(led.dataset_records), led.event_add_set_object)
    return saved(spark, audit_log, os.path.join(run, "audit_log"))


def restore_dataset_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Each record's earliest ledger commit time of its CID in its dataset's set.

    Records that could not be restored keep their own time and are written
    to a restore log.
    """
    led = Ledger(spark, base)
    run = new_run_dir(spark, "restore")
    restored = saved(spark, datasets.restore_timestamps(spread(led.dataset_records), led.event_add_set_object),
                     os.path.join(run, "restored"))
    log = restored.where(~F.col("restored")).select(
        "dataset", "seq", "restored_ts", F.lit("no ledger commit of the record's CID in its set").alias("message")
    )
    save_table(log, os.path.join(run, "restore_log"))
    return restored


def dataset_receipts(spark: SparkSession, base: str) -> DataFrame:
    """All ledger receipts of every dataset's set, in commit order."""
    led = Ledger(spark, base)
    return datasets.dataset_receipts(led.dataset_records, led.event_add_set_object)


def commit_dataset_records(
    spark: SparkSession, base: str, ledger_dir: str | None = None, chain_id: int = COMMIT_CHAIN,
    commit_ms: int = COMMIT_MS,
) -> DataFrame:
    """Commit every valid, time-stamped record to the ledger and return the events appended.

    Events go to the three event tables under ``ledger_dir`` (by default a
    new folder that extends the ledger in ``base``). AddSetObject and AddObject
    of a record share one transaction hash and chain; ids are derived from the
    event's content, so a rerun appends nothing new. ``commit_ms`` is the
    time of new AddSet events (records keep their own times).
    """
    run = new_run_dir(spark, "commit")
    ledger_dir = ledger_dir or os.path.join(run, "ledger")
    led = Ledger(spark, base, appended=ledger_dir)
    commits = appends.commit_records(spread(led.dataset_records), led.event_add_set, led.event_add_set_object)
    stored = saved(spark, commits, os.path.join(run, "commits"))
    appends.append_to_ledger(spark, ledger_dir, appends.commit_events_to_tables(stored, chain_id, commit_ms),
                             current=led)
    return stored


def pit_last_record_grid(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset and day, the visible record with the highest sequence."""
    grid = pit.Grid.daily(GRID_START, GRID_END)
    return pit.last_record_grid(
        Ledger(spark, base).dataset_records, grid, ["int_value", "float_value", "str_value"]
    )


def pit_records_visible(spark: SparkSession, base: str) -> DataFrame:
    """Every record visible at each month start, with the visible count."""
    grid = pit.Grid.month_starts(GRID_START, GRID_END)
    return pit.records_visible(Ledger(spark, base).dataset_records, grid)


def pit_portfolio_weights(spark: SparkSession, base: str) -> DataFrame:
    """Daily weights of each portfolio dataset's current record, as a backtest reads them."""
    grid = pit.Grid.daily(GRID_START, GRID_END)
    return pit.portfolio_weights(Ledger(spark, base).dataset_records, grid)


def save_dataset_documents(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write one JSON document per non-bytes dataset and return the document rows.

    Documents go to ``folder`` (by default a new folder in the shared
    workspace); bytes datasets, which have no JSON form, are written to a
    rejects table beside it.
    """
    run = new_run_dir(spark, "documents")
    folder = folder or os.path.join(run, "docs")
    good, rejects = documents.document_rows(Ledger(spark, base).dataset_records)
    stored = saved(spark, good, os.path.join(run, "document_rows"))
    documents.write_documents(stored, folder)
    save_table(rejects, os.path.join(run, "rejects"))
    return stored


def load_dataset_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write the dataset documents to the shared folder, read them back and recompute every CID."""
    folder = os.path.join(new_run_dir(spark, "documents"), "docs")
    documents.save_documents(Ledger(spark, base).dataset_records, folder)
    rows, _ = documents.load_documents(documents.read_documents(spark, folder))
    return rows


def pit_simulation_callback(spark: SparkSession, base: str, fn=pit.drawdowns,
                            schema: str = "dataset string, n bigint, latest double, max_drawdown double") -> DataFrame:
    """A backtest over daily times: what ``fn`` returns when it sees only the float records visible then."""
    records = Ledger(spark, base).dataset_records.where(F.col("record_type") == "float")
    grid = pit.Grid.daily(GRID_START, GRID_END)
    if fn is pit.drawdowns:
        return pit.drawdown_grid(records, grid)
    return pit.simulate_visible(records, grid, ["float_value"], fn, schema)


def dataset_ledger_diff(spark: SparkSession, base: str) -> DataFrame:
    """Contents removed from, edited in, repeated in or never committed from each dataset."""
    led = Ledger(spark, base)
    return datasets.ledger_diff(spread(led.dataset_records), led.event_add_set_object)


def append_event_records(
    spark: SparkSession, base: str, ledger_dir: str | None = None, owner: str = FEED_OWNER,
    chain_id: int = COMMIT_CHAIN, commit_ms: int = COMMIT_MS,
) -> DataFrame:
    """Append the events table as new float records, one dataset for each event type, and commit them.

    Records are stored and numbered first and their ledger events appended
    after, both under ``ledger_dir`` (by default a new folder that extends the
    ledger in ``base``), so a rerun completes a stopped run and appends nothing
    twice. Rejected rows go to a quarantine table. Returns the records
    appended by this run.
    """
    run = new_run_dir(spark, "feed")
    ledger_dir = ledger_dir or os.path.join(run, "ledger")
    led = Ledger(spark, base, appended=ledger_dir)
    feed, rejected = feeds.event_records(spread(led.events), owner)
    save_table(rejected, os.path.join(run, "quarantine"))
    earlier = try_read_table(spark, ledger_dir, "dataset_records", schemas.FEED_RECORDS)
    new = saved(spark, feeds.number_records(feed, earlier, led.dataset_records), os.path.join(run, "new"))
    save_table(new, table_path(ledger_dir, "dataset_records"), "append")
    stored = read_table(spark, ledger_dir, "dataset_records", schemas.FEED_RECORDS)
    stored = stored.join(feed.select(*feeds.FEED_KEY), feeds.FEED_KEY, "left_semi")
    commits = saved(spark, feeds.record_commits(stored, led.event_add_set), os.path.join(run, "commits"))
    appends.append_to_ledger(spark, ledger_dir, appends.commit_events_to_tables(commits, chain_id, commit_ms),
                             current=led)
    return new.select("dataset", "seq", "event_id", F.col("float_value").alias("value"), "ts", "cid")


def pit_records_at_commits(spark: SparkSession, base: str, requests: DataFrame | None = None) -> DataFrame:
    """The record that a reader of a dataset got at each requested time; by default at every commit into a dataset.

    ``requests`` may be any table with id, dataset, time (TIMESTAMP),
    requested_at (epoch ms) and object_cid (the CID that the record is compared with).
    """
    led = Ledger(spark, base)
    if requests is None:
        requests = datasets.commits_to_datasets(led.dataset_records, led.event_add_set_object)
    stamped = datasets.unique_records(datasets.stamp(spread(led.dataset_records)))
    records = stamped.select("dataset", "seq", timestamps.parse_record_ts(F.col("ts")).alias("record_ts"), "cid")
    current = pit.current_records(records, requests)
    return current.select(
        "id", "dataset", "requested_at", "record.seq", "record.record_ts", F.col("record.cid").alias("record_cid"),
        F.coalesce(F.col("record.cid") == F.lower("object_cid"), F.lit(False)).alias("is_committed"),
    )


def pit_stateful_backtest(
    spark: SparkSession, base: str, fn: backtest.Strategy = backtest.turnover,
    schema: str = "seq int, turnover double, total_turnover double", folder: str | None = None,
) -> DataFrame:
    """A daily backtest whose function gets only the new portfolios and its own saved state; by default their turnover.

    With a ``folder`` of one's own, a stopped run goes on where it was.
    """
    records = Ledger(spark, base).dataset_records.where(F.col("record_type") == "portfolio")
    grid = pit.Grid.daily(GRID_START, GRID_END)
    return backtest.run_backtest(records, grid, ["portfolio"], fn, schema, folder or new_run_dir(spark, "backtest"))


def publish_json_datasets(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write every JSON dataset as a table with one typed column per key, and return the catalogue of columns."""
    return publishing.publish(spread(Ledger(spark, base).dataset_records), folder or new_run_dir(spark, "published"))
