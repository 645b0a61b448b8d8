"""The keys of JSON objects with the kind and text of each value."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

VALUES_TYPE = ArrayType(StructType([StructField(name, StringType()) for name in ("key", "kind", "text")]))


class _Number(str):
    """A number as it was written."""


def _no_json(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _kind_and_text(value, written: str | None) -> tuple[str | None, str | None]:
    if value is None:
        return None, None
    if isinstance(value, bool):
        return "boolean", json.dumps(value)
    if isinstance(value, _Number):
        whole = value.lstrip("-").isdigit() and -(2**63) <= int(value) < 2**63
        return "bigint" if whole else "double", str(value)
    if isinstance(value, str):
        return "string", value
    return "string", written


def object_values(text: str | None) -> list[dict] | None:
    """Key, kind (bigint, double, boolean, string; None for null) and text of each value; None if it is no JSON object.

    The last value of a repeated key counts. Numbers keep all their digits,
    lists and objects become compact JSON text.
    """
    try:
        found = json.loads(text or "", parse_int=_Number, parse_float=_Number, parse_constant=_no_json)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    nested = any(isinstance(v, (dict, list)) for v in found.values())
    plain = json.loads(text) if nested else {}
    out = []
    for key, value in found.items():
        written = json.dumps(plain[key], ensure_ascii=False, separators=(",", ":")) if isinstance(value, (dict, list)) else None
        kind, own = _kind_and_text(value, written)
        out.append({"key": key, "kind": kind, "text": own})
    return out


@pandas_udf(VALUES_TYPE)
def _object_values(texts: pd.Series) -> pd.Series:
    return pd.Series([object_values(t) for t in texts], dtype=object)


def json_object_values(text: Column) -> Column:
    """``object_values`` of a column of texts."""
    return _object_values(text)
