"""ISO 8601 timestamp parsing with an explicit grammar.

Spark's string-to-timestamp cast accepts forms the sensor line format rejects (a
bare time is read as today, ``2022-6-2`` is accepted, a space separator is
fine), so the text is first matched against the accepted grammar and then
assembled with ``try_make_timestamp``, which rejects impossible dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY[-MM[-DD[Thh[:mm[:ss[.fraction]]][Z|+hh|+hhmm|+hh:mm]]]] with real-clock
# ranges for hour, minute and second.
ISO_8601_PATTERN = (
    r"^(\d{4})(?:-(\d{2})(?:-(\d{2})"
    r"(?:T([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?)?)?)?$"
)


def _int_or(text: Column, default: int) -> Column:
    return F.when(text == "", F.lit(default)).otherwise(text.cast("int"))


def iso8601_parts(text: Column) -> Column:
    """The eight ISO 8601 groups of a text as an array of strings, or null when it does not match."""
    return F.when(text.rlike(ISO_8601_PATTERN),
                  F.split(F.regexp_replace(text, ISO_8601_PATTERN, "$1|$2|$3|$4|$5|$6|$7|$8"), r"\|", -1))


def timestamp_from_parts(parts: Column) -> Column:
    """Timestamp from the eight ISO 8601 groups: year, month, day, hour, minute, second, fraction, zone."""
    year = F.get(parts, 0).cast("int")
    fraction = F.rpad(F.substring(F.get(parts, 6), 1, 6), 6, "0")
    seconds = F.concat(_int_or(F.get(parts, 5), 0).cast("string"), F.lit("."), fraction).cast("decimal(8,6)")
    zone_text = F.get(parts, 7)
    zone = F.when(zone_text.isin("", "Z"), F.lit("UTC")).otherwise(F.concat(F.lit("GMT"), zone_text))
    return F.when(year >= 1, F.try_make_timestamp(
        year, _int_or(F.get(parts, 1), 1), _int_or(F.get(parts, 2), 1), _int_or(F.get(parts, 3), 0),
        _int_or(F.get(parts, 4), 0), seconds, zone))


def parse_iso8601(text: Column) -> Column:
    """TIMESTAMP for an ISO 8601 text; naive values are UTC, offsets are applied.

    Fractions beyond microseconds are truncated; anything outside the grammar
    or naming a date or time that does not exist gives null. The text is
    matched once and rewritten once into its eight groups; the groups are
    bound to a lambda variable (a one-element ``transform``) so the rewrite is
    not repeated for every component. Where a projection can be staged, use
    :func:`iso8601_parts` and :func:`timestamp_from_parts` in consecutive
    projections instead; both then run as generated code.
    """
    return F.get(F.transform(F.array(iso8601_parts(text)), timestamp_from_parts), 0)


def truncate_to_millis(ts: Column) -> Column:
    """Timestamp truncated to the millisecond, the precision of stored documents."""
    return F.timestamp_millis(F.unix_millis(ts))


def utc_wall_clock(ts: Column) -> Column:
    """An instant as UTC wall-clock TIMESTAMP_NTZ.

    Counted from the epoch: going through the session zone would confuse the
    two passes of an hour that clocks repeat.
    """
    micros = F.unix_micros(ts)
    # An interval holds whole days and the rest, so that no unit overflows.
    day = F.lit(86_400_000_000)
    rest = F.pmod(micros, day)
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            + F.make_dt_interval(((micros - rest) / day).cast("int"), F.lit(0), F.lit(0), (rest / 1e6).cast("decimal(18,6)")))


def to_local_wall_clock(ts: Column, zone: str) -> Column:
    """An instant as wall-clock TIMESTAMP_NTZ in the given zone, whatever the session zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(utc_wall_clock(ts))


def utc_floor(ts: Column, seconds: int) -> Column:
    """An instant floored to a multiple of ``seconds`` since the Unix epoch."""
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))
