"""Joining points in time with the spans that they fall into."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def within_spans(points: DataFrame, spans: DataFrame, by: str, at: str, slot_seconds: int = 600) -> DataFrame:
    """The ``points`` that lie in a span of their ``by`` value, each with that span's columns as ``span``.

    ``spans`` has ``by``, ``start`` (inclusive), ``end`` (exclusive; null: no
    end) and any other columns; the spans of one ``by`` value must not overlap,
    but may touch. Points and spans without a ``by`` value or time match nothing.

    Spans are cut at the borders of fixed time slots. A point can then only be
    in the latest piece before it in its own slot, so each slot of a ``by``
    value is scanned once and alone: nothing is compared pair by pair, and a
    value with very many points is spread over many tasks.
    """
    width = F.lit(slot_seconds * 1_000_000)
    slot = lambda c: F.floor(F.unix_micros(c) / width)
    last = points.agg(F.max(at)).first()[0]  # where spans without an end are cut off
    spans = spans.where(F.col("start").isNotNull() & (F.col("end").isNull() | (F.col("end") > F.col("start"))) & (F.col("start") <= F.lit(last)))
    spans = spans.select(by, F.struct(*spans.columns).alias("span"))
    end = F.least(F.coalesce("span.end", F.lit(last)), F.lit(last))
    pieces = spans.select(by, "span", F.explode(F.sequence(slot("span.start"), slot(end))).alias("slot")).select(
        by, "slot", F.greatest("span.start", F.timestamp_micros((F.col("slot") * width).cast("long"))).alias("time"), "span",
        F.lit(None).cast(points.select(F.struct("*")).schema[0].dataType).alias("point"))
    rows = pieces.union(points.where(F.col(at).isNotNull()).select(
        by, slot(at).alias("slot"), F.col(at).alias("time"), F.lit(None).cast(pieces.schema["span"].dataType), F.struct("*")))
    before = Window.partitionBy(by, "slot").orderBy("time", F.col("point").isNotNull(), "span.start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = rows.where(F.col(by).isNotNull()).withColumn("span", F.last("span", ignorenulls=True).over(before)).where(F.col("point").isNotNull())
    inside = F.col("span").isNotNull() & (F.col("span.end").isNull() | (F.col("time") < F.col("span.end")))
    return found.where(inside).select("point.*", "span")
