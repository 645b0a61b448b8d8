"""Typed record packing, validation and stamping.

A record's CID is '0x' + SHA3-256 of its packed bytes, chosen by record type:

  int            value as 32-byte big-endian unsigned
  private_int    the int bytes followed by the UTF-8 salt
  float          fixed-point field element as 32 bytes
  private_float  the float bytes followed by the UTF-8 salt
  string, json   UTF-8 bytes of the text, exactly as stored
  bytes          the binary value itself
  portfolio      for each element in order the 8-byte big-endian
                 (SHA3-256 of the UTF-8 symbol mod 2**64), then for each
                 element in order the 32-byte field element of its weight

Packing is native; only the digest runs in Python (Arrow batches).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stampbook.functions import fieldcodec, hashing

# Record type names understood by the ledger.
RECORD_TYPES = ("int", "private_int", "float", "private_float", "string", "json", "portfolio", "bytes")

# Reasons a record cannot be committed, in the order they are checked.
REASONS = ("null_payload", "negative_int", "not_finite", "bad_weight", "out_of_range", "unknown_type")


def _rt() -> Column:
    return F.col("record_type")


def _null_payload() -> Column:
    rt = _rt()
    return (
        F.when(rt == "int", F.col("int_value").isNull())
        .when(rt == "private_int", F.col("int_value").isNull() | F.col("salt").isNull())
        .when(rt == "float", F.col("float_value").isNull())
        .when(rt == "private_float", F.col("float_value").isNull() | F.col("salt").isNull())
        .when(rt.isin("string", "json"), F.col("str_value").isNull())
        .when(rt == "portfolio", F.col("portfolio").isNull())
        .when(rt == "bytes", F.col("bin_value").isNull())
        .otherwise(F.lit(False))
    )


def _bad_weight() -> Column:
    return F.exists(
        F.col("portfolio"),
        lambda e: e["id"].isNull() | e["weight"].isNull() | ~fieldcodec.is_finite(e["weight"]),
    )


def _weight_out_of_range() -> Column:
    return F.exists(fieldcodec.field_hex_each(F.col("portfolio")["weight"]), lambda h: h.isNull())


def invalid_reason() -> Column:
    """First reason the record in the current row cannot be committed, or null when it can."""
    rt = _rt()
    is_int = rt.isin("int", "private_int")
    is_float = rt.isin("float", "private_float")
    return (
        F.when(~rt.isin(*RECORD_TYPES), F.lit("unknown_type"))
        .when(_null_payload(), F.lit("null_payload"))
        .when(is_int & (F.col("int_value") < 0), F.lit("negative_int"))
        .when(is_float & ~fieldcodec.is_finite(F.col("float_value")), F.lit("not_finite"))
        .when((rt == "portfolio") & _bad_weight(), F.lit("bad_weight"))
        .when(is_float & ~fieldcodec.representable(F.col("float_value")), F.lit("out_of_range"))
        .when((rt == "portfolio") & _weight_out_of_range(), F.lit("out_of_range"))
    )


def _uint256_bytes(v: Column) -> Column:
    return F.unhex(F.lpad(F.hex(v), 64, "0"))


def _utf8(s: Column) -> Column:
    return F.encode(s, "UTF-8")


def _portfolio_bytes() -> Column:
    pf = F.col("portfolio")
    digests = hashing.sha3_hex_each(F.when(_rt() == "portfolio", pf["id"]))
    ids_hex = F.array_join(F.transform(digests, lambda d: F.substring(d, 49, 16)), "")
    weights_hex = F.array_join(fieldcodec.field_hex_each(pf["weight"]), "")
    return F.unhex(F.concat(ids_hex, weights_hex))


def packed_bytes() -> Column:
    """The bytes hashed into the CID of the record in the current row (by ``record_type``)."""
    rt = _rt()
    float_bytes = F.unhex(fieldcodec.field_hex(F.col("float_value")))
    return (
        F.when(rt == "int", _uint256_bytes(F.col("int_value")))
        .when(rt == "private_int", F.concat(_uint256_bytes(F.col("int_value")), _utf8(F.col("salt"))))
        .when(rt == "float", float_bytes)
        .when(rt == "private_float", F.concat(float_bytes, _utf8(F.col("salt"))))
        .when(rt.isin("string", "json"), _utf8(F.col("str_value")))
        .when(rt == "bytes", F.col("bin_value"))
        .when(rt == "portfolio", _portfolio_bytes())
    )


def with_stamp(records, reason_col: str = "reason"):
    """Add ``reason`` (null when valid), ``valid`` and ``cid`` (null when invalid) to a records frame.

    The frame needs the record payload columns: record_type, int_value,
    float_value, str_value, salt, portfolio, bin_value.
    """
    checked = records.withColumn(reason_col, invalid_reason())
    packed = F.when(F.col(reason_col).isNull(), packed_bytes())
    return checked.withColumn("valid", F.col(reason_col).isNull()).withColumn(
        "cid", hashing.cid_of_bytes(packed)
    )


# Packing of one value by its type name, for CIDs over several typed values.
def pack_value(value: Column, type_name: str) -> Column:
    """The bytes of a value as one of the types of ``typed_cid``; null where it has none."""
    if type_name == "uint256":
        return F.when(value.cast("decimal(38,0)") >= 0, _uint256_bytes(value.cast("bigint")))
    if type_name == "uint64":
        return F.when(value.cast("decimal(38,0)") >= 0, F.unhex(F.lpad(F.hex(value.cast("bigint")), 16, "0")))
    if type_name == "string":
        return _utf8(value.cast("string"))
    if type_name == "bytes":
        return value.cast("binary")
    if type_name == "field":
        return F.unhex(fieldcodec.field_hex(value.cast("double")))
    raise ValueError(f"unknown packed type {type_name!r}; one of uint256, uint64, string, bytes, field")


def typed_cid(values: list[tuple[Column, str]]) -> Column:
    """CID of several values packed in order by type: uint256 and uint64 big-endian, string as UTF-8,
    bytes as they are, field as the fixed-point field element of a float. Null when any part is null
    or a number is negative. Integers go through ``bigint``, so they must be below 2**63.
    """
    if not values:
        raise ValueError("typed_cid needs at least one value")
    return hashing.cid_of_bytes(F.concat(*[pack_value(v, t) for v, t in values]))
