"""Numeric fields of JSON object records, read with Python ``json`` semantics.

Spark's ``from_json`` into a map rejects duplicate keys, while a JSON object
with a repeated key is read as its last value by ``json.loads``. This small
Arrow helper keeps those semantics: keys in first-seen order, last value wins,
non-numeric values become null, and anything that is not a JSON object gives
null.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

FIELDS_TYPE = ArrayType(StructType([StructField("key", StringType()), StructField("value", DoubleType())]))


def _fields(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for k, v in obj.items():
        try:
            num = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        except OverflowError:  # an integer beyond the range of a double has no value here
            num = None
        out.append({"key": k, "value": num})
    return out


@pandas_udf(FIELDS_TYPE)
def _number_fields(texts: pd.Series) -> pd.Series:
    return pd.Series([_fields(t) for t in texts], dtype=object)


def number_fields(text: Column) -> Column:
    """Array of (key, value) of a JSON object string; null when the text is not a JSON object."""
    return _number_fields(text)
