"""A journal of the parts of a stored table, so that a part counts only once it is complete.

Each part is written to a folder of its own; its entry in the journal follows.
A run that stops between the two leaves a folder that nothing reads, and the
next run writes the part anew.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from stampbook.sources.outputs import save_table
from stampbook.sources.tables import try_read_table

ENTRY = "part string, folder string"


def entries(spark: SparkSession, folder: str) -> dict[str, str]:
    """The complete parts under ``folder`` and where each is stored."""
    found = try_read_table(spark, folder, "journal", spark.createDataFrame([], ENTRY).schema)
    return {} if found is None else {row.part: row.folder for row in found.collect()}


def write_part(rows: DataFrame, folder: str, parts: list[str], partition_by: list[str] | None = None) -> str:
    """Write ``rows`` to a new folder under ``folder`` and enter it for all ``parts``; returns the new folder's name."""
    spark = rows.sparkSession
    name = f"part-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(*partition_by or []).parquet(os.path.join(folder, name))
    save_table(spark.createDataFrame([(p, name) for p in parts], ENTRY).coalesce(1), os.path.join(folder, "journal.parquet"), "append")
    return name
