"""Read ledger tables from a folder of parquet tables with their fixed schemas.

A ledger can be read through an *appended* folder: new event rows written
there are read together with the base folder's rows, and the newest heartbeat
of each index counts. This lets a job append to a ledger whose
base folder it may not modify (a published snapshot), and lets a rerun see
what the previous run appended. When both folders are the same, the ledger is
read once.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stampbook.sources.schemas import TABLES
from stampbook.sources.workspace import ship_package

# Event tables: rows appended to the ledger add to the base rows.
EVENT_TABLES = ("event_add_object", "event_add_set_object", "event_add_set")
HEARTBEAT_TABLE = "last_batch_processing_time"
# Tables whose rows in an appended folder count with the base rows.
APPENDED_TABLES = (*EVENT_TABLES, HEARTBEAT_TABLE, "dataset_records")


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under ``base``: ``<base>/<name>.parquet`` (file or folder)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one ledger table with its declared schema (or a wider one) so that scans prune and push filters."""
    # A table can hold folders, as streams write one for each micro-batch.
    return spark.read.schema(schema or TABLES[name]).option("recursiveFileLookup", "true").parquet(table_path(base, name))


def try_read_table(spark: SparkSession, base: str, name: str, schema: StructType | None = None) -> DataFrame | None:
    """The table under ``base``, or None when it has not been written there."""
    try:
        return read_table(spark, base, name, schema)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


class Ledger:
    """The ledger tables under one folder, read lazily by name, plus rows appended elsewhere."""

    def __init__(self, spark: SparkSession, base: str, appended: str | None = None):
        ship_package(spark)
        self.spark = spark
        self.base = base
        self.appended = appended if appended and appended != base else None

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        df = read_table(self.spark, self.base, name)
        if self.appended is None or name not in APPENDED_TABLES:
            return df
        extra = try_read_table(self.spark, self.appended, name)
        if extra is None:
            return df
        both = df.unionByName(extra)
        return both.groupBy("id").agg(F.max("timestamp").alias("timestamp")) if name == HEARTBEAT_TABLE else both
