"""Field-by-field validation of whitespace-separated sensor lines.

A layout is a list of field specs. Validation turns a text column into one
typed value column and one ``<field>_status`` column per spec, in a single
projection: the line is tokenized once and every field is a built-in
expression over that token array, so validation is a narrow, codegen-only
stage with no shuffle and no Python.

Statuses are ``ok``, ``Error`` (missing or unparseable token) and
``Sensor Malfunctions`` (a number outside its allowed range). A value is null
unless its status is ``ok``. A bad field never drops its row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreflow.functions.numbers import parse_int64, parse_measure
from shoreflow.functions.text import token_at, tokens
from shoreflow.functions.times import iso8601_parts, timestamp_from_parts
from shoreflow.operators.fence import fence

OK = "ok"
ERROR = "Error"
MALFUNCTION = "Sensor Malfunctions"

# Order of the six reading fields in every validated table.
FIELDS = ("timestamp", "beach", "water_temperature", "turbidity", "battery_life", "measurement_id")


@dataclass(frozen=True)
class FieldSpec:
    """How one token of a sensor line becomes a typed, checked field.

    kind is ``text`` (any token), ``iso_time`` (ISO 8601 instant), ``measure``
    (double) or ``integer`` (64-bit). ``strip`` is removed from the token,
    case-sensitively, before conversion. ``low``/``high`` are inclusive bounds;
    a NaN passes them, as every comparison with NaN is false.
    """

    name: str
    position: int
    kind: str
    strip: str | None = None
    low: float | None = None
    high: float | None = None


# Layout A: timestamp beach water_temperature turbidity battery_life measurement_id
LAYOUT_A = (
    FieldSpec("timestamp", 0, "text"),
    FieldSpec("beach", 1, "text"),
    FieldSpec("water_temperature", 2, "measure", strip="Beach", low=-10.0, high=99.0),
    FieldSpec("turbidity", 3, "measure", high=5000.0),
    FieldSpec("battery_life", 4, "measure"),
    FieldSpec("measurement_id", 5, "integer"),
)

# Layout B: timestamp water_temperature turbidity battery_life beach measurement_id
LAYOUT_B = (
    FieldSpec("timestamp", 0, "iso_time"),
    FieldSpec("water_temperature", 1, "measure", low=-10.0, high=99.0),
    FieldSpec("turbidity", 2, "measure", high=5000.0),
    FieldSpec("battery_life", 3, "measure"),
    FieldSpec("beach", 4, "text"),
    FieldSpec("measurement_id", 5, "integer", strip="Beach"),
)




def _parsed(spec: FieldSpec, token_array: Column) -> Column:
    """The token converted to the field's type, or null when it is missing or malformed.

    An ``iso_time`` field is returned as its ISO 8601 groups here and turned
    into a timestamp by :func:`_finished` in the next projection.
    """
    token = token_at(token_array, spec.position)
    if spec.strip:
        token = F.replace(token, F.lit(spec.strip), F.lit(""))
    if spec.kind == "text":
        return token
    if spec.kind == "iso_time":
        return iso8601_parts(token)
    if spec.kind == "measure":
        return parse_measure(token)
    if spec.kind == "integer":
        return parse_int64(token)
    raise ValueError(f"unknown field kind {spec.kind!r}")


def _finished(spec: FieldSpec, parsed: Column) -> Column:
    return timestamp_from_parts(parsed) if spec.kind == "iso_time" else parsed


def _status(spec: FieldSpec, parsed: Column) -> Column:
    out_of_range = F.lit(False)
    if spec.low is not None:
        out_of_range = out_of_range | (parsed < F.lit(spec.low))
    if spec.high is not None:
        out_of_range = out_of_range | (parsed > F.lit(spec.high))
    if spec.low is not None or spec.high is not None:
        out_of_range = ~F.isnan(parsed) & out_of_range
    return (F.when(parsed.isNull(), F.lit(ERROR))
            .when(out_of_range, F.lit(MALFUNCTION))
            .otherwise(F.lit(OK)))


def validate_text(df: DataFrame, layout: tuple[FieldSpec, ...], text_col: str = "text") -> DataFrame:
    """Append the validated fields of ``text_col`` to every row of ``df``.

    Adds ``<field>`` and ``<field>_status`` for each spec, in :data:`FIELDS`
    order, after the existing columns. The work is staged in separate
    projections (tokens, parsed values, timestamps from their parts,
    statuses, final values) so that each parse runs once per row: the
    optimizer keeps a projection boundary when an expensive expression is
    referenced several times downstream.
    """
    by_name = {spec.name: spec for spec in layout}
    kept = [F.col(c) for c in df.columns]
    staged = df.select(*kept, tokens(F.col(text_col)).alias("_tokens"))
    staged = staged.select(*kept, *[_parsed(by_name[n], F.col("_tokens")).alias(f"_p_{n}") for n in FIELDS])
    staged = staged.select(*kept, *[_finished(by_name[n], F.col(f"_p_{n}")).alias(f"_p_{n}") for n in FIELDS])
    staged = staged.select(*kept, *[F.col(f"_p_{n}") for n in FIELDS],
                           *[_status(by_name[n], F.col(f"_p_{n}")).alias(f"{n}_status") for n in FIELDS])
    columns = []
    for n in FIELDS:
        columns += [F.when(F.col(f"{n}_status") == OK, F.col(f"_p_{n}")).alias(n), F.col(f"{n}_status")]
    return fence(staged.select(*kept, *columns), validated_columns())


def status_columns() -> list[str]:
    return [f"{name}_status" for name in FIELDS]


def validated_columns() -> list[str]:
    """Value and status column names in table order."""
    out = []
    for name in FIELDS:
        out += [name, f"{name}_status"]
    return out


def all_ok() -> Column:
    """True when every field status is ok."""
    cond = F.lit(True)
    for c in status_columns():
        cond = cond & (F.col(c) == OK)
    return cond
