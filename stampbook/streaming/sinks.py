"""Idempotent micro-batch sinks.

Each micro-batch writes into folders keyed by its batch id with overwrite
mode. A batch that is replayed after a failure recomputes the same rows from
the same checkpointed offsets and state version and overwrites the same
folders, so every row lands exactly once.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

BATCH_COLUMN = "batch_id"


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None):
    """Stream the files of a table: a folder of files, or one file read through its folder with a name filter."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.removeprefix("file:")
    if os.path.isfile(local):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(os.path.join(folder, f"{BATCH_COLUMN}={batch_id}"))


def _read_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame | None:
    full = StructType([*schema.fields]).add(BATCH_COLUMN, IntegerType())
    try:
        return spark.read.schema(full).parquet(folder)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All batches written under ``folder`` (empty frame when none), with the ``batch_id`` column."""
    rows = _read_folder(spark, folder, schema)
    if rows is None:
        return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(None).cast("int"))
    return rows


def earlier_batches(spark: SparkSession, folder: str, schema: StructType, batch_id: int) -> DataFrame | None:
    """Rows written under ``folder`` by batches before ``batch_id`` (None when nothing was written yet).

    The batch folders are partitions, so the filter prunes the current and
    later batches' folders: a replayed batch never sees its own earlier output.
    """
    rows = _read_folder(spark, folder, schema)
    return None if rows is None else rows.where(F.col(BATCH_COLUMN) < F.lit(batch_id))
