"""Column expressions built only from Spark built-ins.

Times are epoch milliseconds held in ``bigint`` columns.  Calendar values are
derived through ``date_from_unix_date`` so that they are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_MS = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(epoch_ms) -> Column:
    """UTC calendar date of an epoch-millisecond value (NULL stays NULL)."""
    ms = _col(epoch_ms)
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def month_key(epoch_ms, null_month: int | None = 197001) -> Column:
    """``YYYYMM`` of an epoch-ms value in UTC; NULL gives ``null_month``."""
    ms = _col(epoch_ms)
    if null_month is not None:
        ms = F.coalesce(ms, F.lit(0).cast("bigint"))
    d = utc_day(ms)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def epoch_ms_of(ts) -> Column:
    """Epoch milliseconds of a timestamp column (truncating sub-ms digits)."""
    return F.unix_millis(_col(ts))


def row_checksum(cols: list[str]) -> Column:
    """Per-row checksum of the named columns, summable as ``decimal(38,0)``."""
    return row_checksum_of([F.col(c) for c in cols])


def row_checksum_of(cols: list[Column]) -> Column:
    """Per-row checksum, summable as ``decimal(38,0)`` without overflow.

    NULLs are encoded explicitly so that ``('a', NULL)`` and ``(NULL, 'a')``
    differ; the value is the first 15 hex digits of an MD5 of the row.
    """
    parts = [F.coalesce(F.concat(F.lit("v"), c.cast("string")), F.lit("n")) for c in cols]
    digest = F.md5(F.concat_ws("\u0001", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(38,0)")


# Phone numbers: the canonical local form is ten ASCII digits starting 05.
_CANONICAL_PHONE = r"\A05[0-9]{8}\z"
# Unicode White_Space: the separators (Z) plus tab, line feed, vertical tab,
# form feed, carriage return and next line.
_WHITESPACE = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"
# A Unicode decimal digit outside ASCII 0-9.
_NON_ASCII_DIGIT = r"[\p{Nd}&&[^0-9]]"


def phone_issue(phone) -> Column:
    """Kind of problem of a phone number, NULL when it is canonical."""
    p = _col(phone)
    return (
        F.when(p.isNull(), F.lit("null"))
        .when(p.rlike(_CANONICAL_PHONE), F.lit(None).cast("string"))
        .when(p.rlike(_WHITESPACE), F.lit("whitespace"))
        .when(p.startswith("+966") | p.startswith("966"), F.lit("country_prefix"))
        .when(p.rlike(_NON_ASCII_DIGIT), F.lit("non_ascii_digits"))
        .otherwise(F.lit("other"))
    )


def epoch_ms_utc(col: str, dtype) -> Column:
    """Epoch milliseconds of a timestamp read as UTC, whatever the session zone.

    A ``timestamp`` is an instant already; a ``timestamp_ntz`` wall-clock value
    is measured from the NTZ epoch, which reads it as UTC.
    """
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{col}`)")
    if isinstance(dtype, T.TimestampType):
        return F.unix_millis(F.col(col))
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(col)).cast("bigint") * F.lit(DAY_MS)
    return F.col(col).cast("bigint")
