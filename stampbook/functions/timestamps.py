"""Timestamp conversions between record strings, instants and ledger epochs.

Dataset records carry 'YYYY-MM-DD HH:MM:SS[.ffffff]+00:00' strings; ledger
tables carry epoch milliseconds; chains carry epoch seconds. Instants are
built from epochs or from strings with an explicit offset, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_TS_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"


def parse_record_ts(text: Column) -> Column:
    """Record timestamp string to TIMESTAMP (UTC instant); null when null or unparsable."""
    return F.try_to_timestamp(text, F.lit(RECORD_TS_FORMAT))


def parse_any_ts(text: Column) -> Column:
    """A time with any number of fractional digits and any UTC offset (UTC if it has none) to TIMESTAMP; else null."""
    parts = r"^\s*(\d{4}-\d\d-\d\d)[ T](\d\d:\d\d:\d\d)(\.\d*)?\s*(Z|[+-]\d\d:?\d\d)?\s*$"
    offset = F.regexp_replace(F.regexp_extract(text, parts, 4), r"^(|Z)$", "+00:00")
    offset = F.regexp_replace(offset, r"^([+-]\d\d)(\d\d)$", "$1:$2")
    second = F.concat(F.regexp_extract(text, parts, 1), F.lit(" "), F.regexp_extract(text, parts, 2), offset)
    return F.try_to_timestamp(second, F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def epoch_s(ts: Column) -> Column:
    return F.unix_seconds(ts)


def render_record_ts(ts: Column) -> Column:
    """Inverse of ``parse_record_ts``: UTC wall time, '.ffffff' only when micros are nonzero, '+00:00'."""
    wall = F.to_utc_timestamp(ts, F.current_timezone())
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(wall, "yyyy-MM-dd HH:mm:ss"), frac, F.lit("+00:00"))


def chain_number(text: Column) -> Column:
    """Parse a chain number string such as '1751000000' or '1751000000n' to bigint; null if unparsable."""
    digits = F.regexp_extract(text, r"^\s*(-?\d+)n?\s*$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))
