"""Fixed-point encoding of floats as elements of the BN254 scalar field.

A float x is committed as v = round_half_even(trunc(x * 1e9), to a multiple of
1e6); negative v is stored as P + v. All of it is expressed with native
columns: the binary product ``x * 1e9`` is a double, ``cast(.. as bigint)``
truncates toward zero and ``bround(.., -6)`` rounds half to even.

The native path covers |x * 1e9| < 9e18 (|x| < 9e9), which keeps the integer
inside a signed 64-bit value. Larger finite magnitudes go through a small
Arrow function with Python integers (it receives null for every in-range
row); a value whose field element would not be below P cannot be encoded.
Arrays of values (portfolio weights) are encoded element by element
natively, or whole by the Arrow function when any element is beyond the
native range, since a Python function cannot run inside ``transform``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

# Field modulus P (BN254 scalar field), as decimal and as 64 hex digits.
FIELD_MODULUS = 21888242871839275222246405745257275088548364400416034343698204186575808495617
FIELD_MODULUS_HEX = "30644e72e131a029b85045b68181585d2833e84879b9709143e1f593f0000001"

# P split for 64-bit arithmetic: the top 48 hex digits, the same minus one
# (after a borrow), and the low 64 bits as a signed long.
_P_TOP_HEX = "30644e72e131a029b85045b68181585d2833e84879b97091"
_P_TOP_HEX_BORROW = "30644e72e131a029b85045b68181585d2833e84879b97090"
_P_LOW64 = 4891460686036598785

# P split for decimal rendering: leading 58 digits and trailing 19 digits.
_P_DEC_HEAD = "2188824287183927522224640574525727508854836440041603434369"
_P_DEC_HEAD_BORROW = "2188824287183927522224640574525727508854836440041603434368"
_P_DEC_TAIL = 8204186575808495617

_NATIVE_LIMIT = 9.0e18


WIDE_FIELD_TYPE = StructType(
    [StructField("hex", StringType()), StructField("dec", StringType()), StructField("decoded", DoubleType())]
)


def _wide_one(x: float) -> tuple[str, str, float] | tuple[None, None, None]:
    if x is None or not math.isfinite(x):
        return None, None, None
    v = round(int(x * 1e9), -6)
    field = v if v >= 0 else FIELD_MODULUS + v
    if field < 0 or field >= FIELD_MODULUS:
        return None, None, None
    decoded = (field - FIELD_MODULUS) / 1e9 if field > FIELD_MODULUS / 2 else field / 1e9
    return format(field, "064x"), str(field), decoded


@pandas_udf(WIDE_FIELD_TYPE)
def _wide_field(xs: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_wide_one(x) for x in xs], columns=["hex", "dec", "decoded"])


@pandas_udf(ArrayType(StringType()))
def _wide_field_hex_each(arrays: pd.Series) -> pd.Series:
    out = []
    for arr in arrays:
        out.append(None if arr is None else [None if x is None else _wide_one(float(x))[0] for x in arr])
    return pd.Series(out, dtype=object)


def field_hex_each(values: Column) -> Column:
    """``field_hex`` of every element of an array of doubles (null elements where there is none)."""
    native = F.transform(values, native_field_hex)
    wide_needed = F.exists(values, lambda x: is_finite(x) & ~in_range(x))
    return F.when(F.coalesce(wide_needed, F.lit(False)), _wide_field_hex_each(F.when(wide_needed, values))).otherwise(
        native
    )


def _wide(x: Column) -> Column:
    """Field element of finite values beyond the native range (null for every other row)."""
    return _wide_field(F.when(is_finite(x) & ~in_range(x), x))


def _scaled(x: Column) -> Column:
    return x * F.lit(1e9)


def in_range(x: Column) -> Column:
    """True when x is finite and its fixed-point value fits the native path."""
    return (~F.isnan(x)) & (F.abs(_scaled(x)) < F.lit(_NATIVE_LIMIT))


def is_finite(x: Column) -> Column:
    return (~F.isnan(x)) & (F.abs(x) != F.lit(float("inf")))


def fixed_point(x: Column) -> Column:
    """v = bround(trunc(x * 1e9), -6) as bigint; null when x is null, NaN, infinite or too large."""
    p = _scaled(x)
    return F.when(in_range(x), F.bround(p.cast("bigint"), -6))


def field_hex(x: Column) -> Column:
    """The field element of x as 64 lower-case hex digits (32 bytes big-endian); null when it has none."""
    return F.coalesce(native_field_hex(x), _wide(x)["hex"])


def representable(x: Column) -> Column:
    """True when x is finite and has a field element below P."""
    return in_range(x) | (is_finite(x) & _wide(x)["hex"].isNotNull())


def native_field_hex(x: Column) -> Column:
    """``field_hex`` for |x| < 9e9 only (null beyond); usable inside higher-order functions."""
    v = fixed_point(x)
    mag = F.abs(v)
    negative = F.concat(
        F.when(mag <= F.lit(_P_LOW64), F.lit(_P_TOP_HEX)).otherwise(F.lit(_P_TOP_HEX_BORROW)),
        F.lpad(F.lower(F.hex(F.lit(_P_LOW64) - mag)), 16, "0"),
    )
    return F.when(v >= 0, F.lpad(F.lower(F.hex(v)), 64, "0")).when(v < 0, negative)


def field_decimal(x: Column) -> Column:
    """The field element of x as a decimal string (v, or P + v when v < 0)."""
    return F.coalesce(_native_field_decimal(x), _wide(x)["dec"])


def _native_field_decimal(x: Column) -> Column:
    v = fixed_point(x)
    tail = F.lit(_P_DEC_TAIL) + v
    negative = F.when(
        tail >= 0, F.concat(F.lit(_P_DEC_HEAD), F.lpad(tail.cast("string"), 19, "0"))
    ).otherwise(
        F.concat(
            F.lit(_P_DEC_HEAD_BORROW),
            F.lpad((tail.cast("decimal(20,0)") + F.lit("10000000000000000000").cast("decimal(20,0)")).cast("string"), 19, "0"),
        )
    )
    return F.when(v >= 0, v.cast("string")).when(v < 0, negative)


def field_to_float(x: Column) -> Column:
    """Decode the field element of x back to a double: (field - P) / 1e9 above P/2, else field / 1e9."""
    return F.coalesce(fixed_point(x).cast("double") / F.lit(1e9), _wide(x)["decoded"])
