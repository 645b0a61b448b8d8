"""SHA3-256 content identifiers.

Spark has no SHA3 builtin (``sha2`` is the SHA-2 family), so the digest itself
runs in an Arrow-batched pandas UDF; everything around it (packing bytes,
prefixes, slicing) stays in JVM expressions.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType


@pandas_udf(StringType())
def _sha3_hex(data: pd.Series) -> pd.Series:
    return pd.Series(
        [None if b is None else hashlib.sha3_256(b).hexdigest() for b in data],
        dtype=object,
    )


@pandas_udf(ArrayType(StringType()))
def _sha3_hex_each(texts: pd.Series) -> pd.Series:
    out = []
    for arr in texts:
        if arr is None:
            out.append(None)
        else:
            out.append(
                [None if s is None else hashlib.sha3_256(s.encode("utf-8")).hexdigest() for s in arr]
            )
    return pd.Series(out, dtype=object)


def sha3_hex(data: Column) -> Column:
    """Lower-case hex SHA3-256 of a binary column (64 characters, no prefix)."""
    return _sha3_hex(data)


def sha3_hex_each(texts: Column) -> Column:
    """Hex SHA3-256 of the UTF-8 bytes of every string in an array column."""
    return _sha3_hex_each(texts)


def cid_of_bytes(data: Column) -> Column:
    """CID of a binary column: '0x' + SHA3-256 hex; null stays null."""
    return F.concat(F.lit("0x"), sha3_hex(data))


def cid_of_text(text: Column) -> Column:
    """CID of the UTF-8 bytes of a string, taken exactly as given (no trimming)."""
    return cid_of_bytes(F.encode(text, "UTF-8"))


def u64_of_digest(hex_digest: Column) -> Column:
    """A 64-hex-digit digest read as an unsigned integer modulo 2**64, as a decimal string.

    The low 64 bits are the last 16 hex digits; ``conv`` treats its input as unsigned.
    """
    return F.conv(F.substring(hex_digest, 49, 16), 16, 10)


def normalize_hex(value: Column) -> Column:
    """Lower-case a hex string and add the '0x' prefix when it is missing."""
    low = F.lower(F.trim(value))
    return F.when(low.startswith("0x"), low).otherwise(F.concat(F.lit("0x"), low))


def hex_of_bytes(data: Column) -> Column:
    """'0x' + lower-case hex of a binary column."""
    return F.concat(F.lit("0x"), F.lower(F.hex(data)))


def bytes_of_hex(text: Column) -> Column:
    """Binary value of a hex string with or without the '0x' prefix (null when it is not hex)."""
    digits = F.regexp_replace(F.trim(text), "^0[xX]", "")
    return F.when(digits.rlike("^([0-9a-fA-F]{2})*$"), F.unhex(digits))
