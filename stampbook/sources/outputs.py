"""Writing job results as parquet tables.

Results that a job must keep (audit logs, quarantine tables, match tables,
rewritten ledger tables) are written once and read back, so later steps and
callers read the stored rows instead of recomputing the plan; this also cuts
the lineage for anything built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a parquet table at ``path``."""
    df.write.mode(mode).parquet(path)


def saved(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (overwriting) and return the stored table with the same schema."""
    save_table(df, path)
    return spark.read.schema(df.schema).parquet(path)
