"""Commit requests, existence and completeness claims, and the point-in-time simulation callback."""

import datetime as dt
import os

import pandas as pd
from stampbook.sources import schemas
from stampbook.sources.tables import read_table

# Made-up addresses and CIDs for commit requests.
USER = "0x" + "ab" * 20
CIDS = ["0x" + format(i, "064x") for i in range(1, 6)]
SET = "0x" + "cd" * 32


def _requests(spark):
    rows = [
        (USER.upper(), CIDS[0], None, 1_000, None, 0, None),   # plain object
        (USER, CIDS[1], SET, 2_000, None, 0, None),            # object into a set
        (USER, CIDS[2], SET, 3_000, "b1", 0, None),            # batch of three, mixed
        (USER, CIDS[3], None, 3_000, "b1", 1, None),
        (USER, CIDS[4], SET, 3_000, "b1", 2, None),
        (USER, CIDS[0], None, 1_000, None, 0, "again"),        # same object committed a second time
    ]
    return spark.createDataFrame(
        rows, "user string, object_cid string, set_cid string, timestamp bigint, batch string, pos int, request_id string"
    )


def test_json_fields_wide_pivots_requested_keys(spark):
    # Made-up JSON records, one malformed.
    rows = [("d", "o", "json", 0, None, None, '{"AAA": 0.2, "BBB": 0.3}', None, None, None, "t0"),
            ("d", "o", "json", 1, None, None, '{"BBB": 1}', None, None, None, "t1"),
            ("d", "o", "json", 2, None, None, "{not json", None, None, None, "t2")]
    df = spark.createDataFrame(rows, schemas.DATASET_RECORDS)
    from stampbook.operators import datasets

    out = {r.seq: (r.AAA, r.BBB, r.CCC) for r in datasets.json_fields_wide(df, ["AAA", "BBB", "CCC"]).collect()}
    assert out == {0: (0.2, 0.3, None), 1: (None, 1.0, None)}
