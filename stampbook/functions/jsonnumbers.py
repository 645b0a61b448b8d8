"""Big numbers that JSON documents hold as text, such as ``"123n"``.

The text of the document is rewritten in place, in the JVM: a string value that
is an integer followed by ``n`` is replaced wherever it stands, however deep,
and all digits are kept. Everything else stays as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space within a JSON string, as such or escaped.
_SPACE = r"(?:\p{IsWhite_Space}|\\[fnrt]|\\u00(?:0[9a-dA-D]|20))*"
# An opening quote is never preceded by a backslash, and a key is followed by a colon.
# Groups: the minus sign of a number other than 0, and the digits without leading zeros.
BIG_NUMBER = rf'(?<!\\)"{_SPACE}(?:\+|-(?=0+{_SPACE}n)|(-))?0*([0-9]+){_SPACE}n"(?!\s*:)'


def convert_big_numbers(document: Column) -> Column:
    """The JSON text with its big numbers as JSON numbers; converting it again changes nothing."""
    return F.regexp_replace(document, BIG_NUMBER, "$1$2")


def count_big_numbers(document: Column) -> Column:
    """How many values ``convert_big_numbers`` replaces."""
    return F.regexp_count(document, F.lit(BIG_NUMBER)).cast("bigint")
