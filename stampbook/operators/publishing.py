"""JSON datasets as tables with typed columns, whose keys and types are found in the data."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.jsonvalues import json_object_values
from stampbook.operators.datasets import unique_records
from stampbook.operators.ordering import position_in_group
from stampbook.sources.outputs import save_table, saved

# Columns that every table has; a key of the same name gets underscores in front.
OWN_COLUMNS = ("seq", "ts", "dataset")
ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string()}
# Records of a dataset that one file holds, and values that are held in memory as columns together.
RECORDS_AT_ONCE = 5_000
CELLS_AT_ONCE = 2_000_000


def parse_objects(records: DataFrame) -> DataFrame:
    """Each JSON record once: dataset, seq, ts and ``values`` (key, kind, text), null if it is no JSON object."""
    rows = unique_records(records.where(F.col("record_type") == "json"))
    return rows.select("dataset", "seq", "ts", json_object_values(F.col("str_value")).alias("values"))


def catalogue(parsed: DataFrame) -> DataFrame:
    """The columns of each dataset's table: dataset, key, type, n_values (records with a value that isn't null).

    A key whose values are all integers of 64 bits is a bigint, all numbers a
    double, all true or false a boolean; any other is a string.
    """
    each = parsed.select("dataset", F.explode("values").alias("v")).select("dataset", "v.key", "v.kind")
    count = lambda *kinds: F.count(F.when(F.col("kind").isin(*kinds), 1))
    found = each.groupBy("dataset", "key").agg(
        F.count("kind").alias("n_values"), count("bigint").alias("whole"), count("bigint", "double").alias("numbers"), count("boolean").alias("truths")
    )
    some = F.col("n_values") > 0
    kind = (
        F.when(some & (F.col("whole") == F.col("n_values")), "bigint").when(some & (F.col("numbers") == F.col("n_values")), "double")
        .when(some & (F.col("truths") == F.col("n_values")), "boolean").otherwise("string")
    )
    return found.select("dataset", "key", kind.alias("type"), "n_values")


def column_names(keys: list[str]) -> list[str]:
    """Distinct column names for the keys of a table: the keys themselves, except those of OWN_COLUMNS."""
    taken, names = {*OWN_COLUMNS, *keys}, []
    for key in keys:
        name = key
        while name in OWN_COLUMNS or not name or (name != key and name in taken):
            name = f"_{name}"
        taken.add(name)
        names.append(name)
    return names


@contextmanager
def exact_names(spark: SparkSession) -> Iterator[None]:
    """Column names that differ only in case are different ones meanwhile."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def _column(texts: list[str | None], kind: str) -> pa.Array:
    read = {"bigint": int, "double": float, "boolean": "true".__eq__, "string": str}[kind]
    return pa.array([None if t is None else read(t) for t in texts], ARROW_TYPES[kind])


def _typed(rows: pa.Table, columns: list[dict]) -> pa.Table:
    """``rows`` (dataset, seq, ts, values) with a typed column for each key instead of ``values``."""
    cells = {c["key"]: [None] * len(rows) for c in columns}
    for place, values in enumerate(rows["values"].to_pylist()):
        for v in values:
            cells[v["key"]][place] = v["text"]
    typed = [_column(cells[c["key"]], c["type"]) for c in columns]
    return pa.table([rows["seq"], rows["ts"], *typed, rows["dataset"]], ["seq", "ts", *column_names([*cells]), "dataset"])


def _table_writer(folder: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Writes one part of a dataset's table as a file below ``folder``; a part that is written again replaces its file."""

    def write(rows: pa.Table, layout: pa.Table) -> pa.Table:
        files, root = FileSystem.from_uri(folder if "://" in folder else os.path.abspath(folder))
        target = layout.select(["folder", "part", "columns"]).to_pylist()[0]
        path, name = f"{root}/{target['folder']}", f"part-{target['part']:08}.parquet"
        files.create_dir(path)
        unfinished = f"{path}/.{name}-{uuid.uuid4().hex}"
        step = max(1, CELLS_AT_ONCE // (len(target["columns"]) + 1))
        writer = None
        with files.open_output_stream(unfinished) as out:
            for start in range(0, len(rows), step):
                table = _typed(rows.slice(start, step), target["columns"])
                writer = writer or ParquetWriter(out, table.schema)
                writer.write_table(table)
            writer.close()
        files.move(unfinished, f"{path}/{name}")
        return layout.select(["dataset", "folder"])

    return write


def publish(records: DataFrame, folder: str) -> DataFrame:
    """Write one table per JSON dataset under ``folder`` and return the catalogue, which is stored beside them.

    ``places`` (dataset, folder) tells where each dataset's table is. All
    tables are written by one job, in parts of RECORDS_AT_ONCE records, however
    much their columns differ. Records that are no JSON object go to
    ``rejected`` (dataset, seq).
    """
    spark = records.sparkSession
    parsed = saved(spark, parse_objects(records), os.path.join(folder, "parsed"))
    save_table(parsed.where("values is null").select("dataset", "seq"), os.path.join(folder, "rejected"))
    columns = saved(spark, catalogue(parsed), os.path.join(folder, "catalogue"))

    objects = parsed.where("values is not null").withColumn("part", F.floor(F.col("seq") / RECORDS_AT_ONCE))
    parts = objects.select("dataset", "part").distinct()
    numbered = position_in_group(parts.select("dataset").distinct(), [], ["dataset"], F.expr("pmod(xxhash64(dataset), 1024)"), "number")
    keys = F.array_sort(F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", "type")))).alias("columns")
    layout = numbered.join(columns, "dataset", "left").groupBy("dataset", "number").agg(keys)
    layout = layout.select("dataset", F.concat(F.lit("tables/"), F.col("number") - 1).alias("folder"), "columns")
    layout = saved(spark, parts.join(layout, "dataset"), os.path.join(folder, "layout"))
    written = objects.groupBy("dataset", "part").cogroup(layout.groupBy("dataset", "part")).applyInArrow(
        _table_writer(folder), "dataset string, folder string")
    save_table(written.distinct(), os.path.join(folder, "places"))
    return columns
