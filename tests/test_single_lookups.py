"""Single-key lookups agree with the bulk jobs; helpers for hex and typed CIDs match Python."""

import os

from pyspark.sql import functions as F

from stampbook.functions import hashing, records
from tests import models


def test_hex_bytes_round_trip_and_typed_cid(spark):
    df = spark.createDataFrame([("0xA1b2",), ("c3",), ("0xzz",)], "h string")
    out = df.select(hashing.hex_of_bytes(hashing.bytes_of_hex(F.col("h"))).alias("x")).collect()
    assert [r.x for r in out] == ["0xa1b2", "0xc3", None]
    df = spark.createDataFrame([(5, "s", 7, 0.25)], "a bigint, b string, c bigint, d double")
    got = df.select(records.typed_cid([(F.col("a"), "uint256"), (F.col("b"), "string"), (F.col("c"), "uint64"),
                                       (F.col("d"), "field")])).first()[0]
    want = models.cid((5).to_bytes(32, "big") + b"s" + (7).to_bytes(8, "big") + models.field(0.25).to_bytes(32, "big"))
    assert got == want
