"""Column expressions shared by the jobs: parsing, coercion and time arithmetic.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aewatch.config import DAY_US

# Time texts the loaders accept, read as UTC wall-clock time.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd")
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def parse_timestamp(col: Column) -> Column:
    """Text in one of the accepted formats -> timestamp; anything else -> NULL.

    Impossible calendar dates (``2023-02-30``) do not parse. The session time
    zone must be UTC (see :func:`aewatch.session.ensure_utc`).
    """
    text = col.cast("string")
    parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in TIMESTAMP_FORMATS])
    return F.when(text.rlike(_TIMESTAMP_SHAPE), parsed)


# A cast alone would also take type suffixes ('57d') and other white space than spaces.
_NUMBER_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_number(col: Column) -> Column:
    """Decimal text trimmed of spaces -> finite double, else NULL."""
    text = F.trim(col.cast("string"))
    num = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_SHAPE) & (F.abs(num) != F.lit(float("inf"))), num)


def parse_whole_number(col: Column) -> Column:
    """Text -> int when it is a finite integral number ('3.0' -> 3), else NULL."""
    num = parse_number(col)
    return F.when(num == F.floor(num), num.try_cast("int"))


def non_empty(col: Column) -> Column:
    """True when the value is neither NULL nor the empty string."""
    return col.isNotNull() & (col.cast("string") != F.lit(""))


def split_regimen(col: Column) -> Column:
    """';'-joined drug names -> array, untrimmed; NULL or '' -> empty array."""
    text = col.cast("string")
    return F.when(non_empty(text), F.split(text, ";", -1)).otherwise(
        F.array().cast("array<string>"))


def risk_proxy(age: Column) -> Column:
    """Age-based prior risk: age / 80 clipped to [0.1, 1.0]."""
    return F.least(F.greatest(age / F.lit(80.0), F.lit(0.1)), F.lit(1.0))


def micros(ts: Column) -> Column:
    """Timestamp -> microseconds since the epoch (long)."""
    return F.unix_micros(ts.cast("timestamp"))


def floored_days(later_us: Column, earlier_us: Column) -> Column:
    """Whole days of elapsed time between two microsecond instants, floored."""
    return F.floor((later_us - earlier_us) / F.lit(DAY_US)).cast("long")


def nan_to_null(col: Column) -> Column:
    """Double column with NaN turned into NULL."""
    num = col.try_cast("double")
    return F.when(~F.isnan(num), num)
