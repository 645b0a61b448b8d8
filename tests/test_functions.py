"""Column functions against plain-Python models."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from stampbook.functions import editscript, fieldcodec, hashing, records, timestamps
from stampbook.sources import schemas
from tests import models


def test_sha3_of_text_matches_hashlib(spark):
    texts = ["", "a", "héllo wörld", "  padded  ", "UPPER", "x" * 20000, None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(hashing.cid_of_text(F.col("s"))).collect()]
    want = [None if t is None else models.cid(t.encode()) for t in texts]
    assert got == want


def test_u64_of_digest_is_unsigned_low_64_bits(spark):
    syms = ["AAA", "BBB", "ünïcode", " pad"]
    df = spark.createDataFrame([(s,) for s in syms], "s string")
    got = [r[0] for r in df.select(hashing.u64_of_digest(hashing.sha3_hex(F.encode("s", "UTF-8")))).collect()]
    want = [str(int(hashlib.sha3_256(s.encode()).hexdigest(), 16) % 2**64) for s in syms]
    assert got == want


def test_field_codec_matches_python(spark):
    rng = random.Random(3)
    xs = [0.1, -0.1, 0.0005, -0.0005, 0.0015, 0.0025, 1234.5678, -16172.3, 0.0, -0.0, 8.9e9, -8.9e9, 5e9, -5e9]
    xs += [rng.uniform(-1e6, 1e6) for _ in range(200)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select(
        "x", fieldcodec.field_hex(F.col("x")).alias("h"), fieldcodec.field_decimal(F.col("x")).alias("d"),
        fieldcodec.field_to_float(F.col("x")).alias("f"),
    ).collect()
    for r in rows:
        e = models.field(r.x)
        assert int(r.h, 16) == e and len(r.h) == 64
        assert int(r.d) == e
        assert r.f == ((e - models.P) / 1e9 if e > models.P // 2 else e / 1e9)
        assert r.f == round(r.f, 3)


def test_field_codec_rejects_non_finite(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (float("-inf"),), (None,)], "x double")
    rows = df.select(fieldcodec.field_hex(F.col("x")), fieldcodec.representable(F.col("x"))).collect()
    assert all(r[0] is None for r in rows)
    assert [r[1] for r in rows[:3]] == [False, False, False]


def test_field_codec_encodes_values_beyond_64_bits_exactly(spark):
    xs = [1e12, -1e12, 9.2e9, -9.2e9, 123456789012.345678, -3.5e20, 1.5e40, -2.5e60]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select(
        "x", fieldcodec.field_hex(F.col("x")).alias("h"), fieldcodec.field_decimal(F.col("x")).alias("d"),
        fieldcodec.field_to_float(F.col("x")).alias("f"), fieldcodec.representable(F.col("x")).alias("ok"),
    ).collect()
    for r in rows:
        e = models.field(r.x)
        assert r.ok
        assert int(r.h, 16) == e and len(r.h) == 64
        assert int(r.d) == e
        assert r.f == ((e - models.P) / 1e9 if e > models.P / 2 else e / 1e9)


def test_field_codec_rejects_values_at_or_past_the_modulus(spark):
    df = spark.createDataFrame([(3e67,), (-3e67,)], "x double")
    rows = df.select(fieldcodec.field_hex(F.col("x")), fieldcodec.representable(F.col("x"))).collect()
    assert [tuple(r) for r in rows] == [(None, False), (None, False)]


def _record_rows():
    # Made-up records covering every type and the invalid cases.
    pf = [{"id": "AAA", "weight": 0.2}, {"id": "BBB", "weight": 0.31}, {"id": "CCC", "weight": 0.49}]
    return [
        ("d", "o", "int", 0, 7, None, None, None, None, None, None),
        ("d", "o", "int", 1, -3, None, None, None, None, None, None),
        ("d", "o", "int", 2, None, None, None, None, None, None, None),
        ("d", "o", "private_int", 3, 2**62, None, None, "s4lt", None, None, None),
        ("d", "o", "private_int", 4, 5, None, None, None, None, None, None),
        ("d", "o", "float", 5, None, 0.1, None, None, None, None, None),
        ("d", "o", "float", 6, None, -16172.3, None, None, None, None, None),
        ("d", "o", "float", 7, None, float("nan"), None, None, None, None, None),
        ("d", "o", "private_float", 8, None, 0.25, None, "x", None, None, None),
        ("d", "o", "string", 9, None, None, "  Héllo  ", None, None, None, None),
        ("d", "o", "json", 10, None, None, '{"AAA": 0.2}', None, None, None, None),
        ("d", "o", "portfolio", 11, None, None, None, None, pf, None, None),
        ("d", "o", "portfolio", 12, None, None, None, None, list(reversed(pf)), None, None),
        ("d", "o", "portfolio", 13, None, None, None, None, [{"id": None, "weight": 0.5}], None, None),
        ("d", "o", "bytes", 14, None, None, None, None, None, bytearray(b"\x00\x01binary"), None),
        ("d", "o", "mystery", 15, 1, None, None, None, None, None, None),
    ]


def test_stamp_matches_python_model(spark):
    rows = _record_rows()
    df = spark.createDataFrame(rows, schemas.DATASET_RECORDS)
    got = {r.seq: (r.cid, r.valid, r.reason) for r in records.with_stamp(df).collect()}
    for r in rows:
        want = models.record_cid(r[2], r[4], r[5], r[6], r[7], r[8], r[9])
        assert got[r[3]][0] == want, r
        assert got[r[3]][1] == (want is not None)
    assert got[1][2] == "negative_int" and got[2][2] == "null_payload" and got[7][2] == "not_finite"
    assert got[13][2] == "bad_weight" and got[15][2] == "unknown_type" and got[4][2] == "null_payload"
    assert got[11][0] != got[12][0]


def test_string_and_bytes_of_same_content_share_cid(spark):
    df = spark.createDataFrame(
        [("d", "o", "string", 0, None, None, "same", None, None, None, None),
         ("d", "o", "bytes", 1, None, None, None, None, None, bytearray(b"same"), None)],
        schemas.DATASET_RECORDS,
    )
    cids = {r.cid for r in records.with_stamp(df).collect()}
    assert len(cids) == 1


def test_record_timestamps_round_trip(spark):
    texts = ["2024-02-29 08:14:24+00:00", "2024-12-02 10:37:54.909915+00:00", "1999-12-31 23:59:59.000001+00:00"]
    df = spark.createDataFrame([(t,) for t in texts + ["not a time", None]], "ts string")
    parsed = df.withColumn("t", timestamps.parse_record_ts(F.col("ts")))
    rows = parsed.select("ts", timestamps.render_record_ts(F.col("t")).alias("back"),
                         timestamps.epoch_ms(F.col("t")).alias("ms")).collect()
    for r in rows[:3]:
        assert r.back == r.ts
    assert rows[3].back is None and rows[4].ms is None
    assert rows[0].ms == 1709194464000


def test_chain_numbers_accept_n_suffix(spark):
    df = spark.createDataFrame([("1751000000",), ("1751000000n",), ("12x",), (None,)], "s string")
    assert [r[0] for r in df.select(timestamps.chain_number(F.col("s"))).collect()] == [1751000000, 1751000000, None, None]


@pytest.mark.parametrize("a, b, want", [
    ("kitten", "sitting", [("S", 0), ("S", 4), ("I", 6)]),
    ("ab", "ba", [("S", 0), ("S", 1)]),  # two substitutions come before an insertion with a deletion
    ("abc", "bc", [("D", 0)]),
    ("a", "ba", [("I", 0)]),
    ("", "xy", [("I", 0), ("I", 1)]),
    ("xy", "", [("D", 0), ("D", 1)]),
    ("same", "same", []),
])
def test_edit_script_hand_worked(a, b, want):
    out = editscript.edit_scripts([list(a)], [list(b)]).iloc[0]
    assert [(o["op"], o["pos"]) for o in out.operations] == want and out.distance == len(want)


def test_edit_scripts_turn_the_first_sequence_into_the_second():
    rng = random.Random(7)
    a, b = ([[rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(300)] for _ in range(2))
    forward, back = editscript.edit_scripts(a, b), editscript.edit_scripts(b, a)
    assert (forward.distance == back.distance).all()
    for x, y, out in zip(a, b, forward.itertuples()):
        ops = [(o["op"], o["pos"]) for o in out.operations]
        assert models.script_leads_to(x, y, ops)
        assert len(ops) == out.distance == out.insertions + out.deletions + out.substitutions == models.edit_distance(x, y)


def test_edit_script_column(spark):
    df = spark.createDataFrame([(["a", "b"], ["a", "x", "c"]), (None, ["a"])], "a array<string>, b array<string>")
    rows = df.select(editscript.edit_script_column(F.col("a"), F.col("b")).alias("e")).collect()
    assert [r.e.distance for r in rows] == [2, 1]


def test_portfolio_weights_beyond_64_bits_are_encoded_exactly(spark):
    # Made-up portfolios: one with a huge weight, one with a weight past the field modulus.
    pf_big = [{"id": "AAA", "weight": 0.25}, {"id": "BBB", "weight": 1e12}]
    pf_bad = [{"id": "AAA", "weight": 3e67}]
    rows = [("d", "o", "portfolio", 0, None, None, None, None, pf_big, None, None),
            ("d", "o", "portfolio", 1, None, None, None, None, pf_bad, None, None)]
    df = spark.createDataFrame(rows, schemas.DATASET_RECORDS)
    out = {r.seq: (r.cid, r.reason) for r in records.with_stamp(df).collect()}
    assert out[0] == (models.record_cid("portfolio", None, None, None, None, pf_big, None), None)
    assert out[1] == (None, "out_of_range")
