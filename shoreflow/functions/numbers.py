"""Strict number parsing for sensor and order fields.

Spark's casts accept more than plain decimals (``1.5d``, ``0x1p3``, ``1_000`` is
rejected but surrounding blanks are trimmed), so every cast sits behind a regex
that states the accepted syntax exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with optional point and fraction (or point and digits),
# optional exponent; or inf, infinity, nan in any case.
MEASURE_PATTERN = r"^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))$"
# Optional sign, digits, optional point and fraction, optional exponent.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_measure(text: Column) -> Column:
    """Double for a decimal or inf/infinity/nan (any case, any sign); else null.

    Spark's cast reads every accepted form except a signed ``nan``, so only
    that sign is dropped before the cast.
    """
    unsigned_nan = F.regexp_replace(text, r"^[+-](?=(?i:nan)$)", "")
    return F.when(text.rlike(MEASURE_PATTERN), unsigned_nan.try_cast("double"))


def parse_plain_decimal(text: Column) -> Column:
    """Double for a plain decimal number (no inf/nan); else null."""
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def parse_int64(text: Column) -> Column:
    """64-bit integer for an optionally signed run of ASCII digits that fits; else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_int32(text: Column) -> Column:
    """32-bit integer for an optionally signed run of ASCII digits that fits; else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def is_finite(value: Column) -> Column:
    """True for a number that is neither NaN nor infinite."""
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
