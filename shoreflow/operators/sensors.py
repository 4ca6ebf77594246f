"""Sensor feed operators: decode, drop sentinels, validate, and tabulate readings.

Inputs are message DataFrames with the topic columns. Every operator here is
narrow (no shuffle) except the reports at the bottom, which aggregate with
partial (map-side) aggregation before their single exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreflow.functions.numbers import is_finite
from shoreflow.functions.text import decode_utf8, is_connection_error, is_valid_utf8
from shoreflow.functions.times import parse_iso8601, truncate_to_millis, utc_floor, utc_wall_clock
from shoreflow.operators.validate import (
    ERROR,
    FIELDS,
    LAYOUT_A,
    LAYOUT_B,
    MALFUNCTION,
    OK,
    all_ok,
    status_columns,
    validate_text,
    validated_columns,
)

LAYOUT_A_COLUMNS = ["partition", "offset", *validated_columns()]
LAYOUT_B_COLUMNS = ["partition", "offset", "raw_data", *validated_columns()]


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Every message with its text (bad bytes as U+FFFD) and a UTF-8 validity flag."""
    return messages.select(
        "partition", "offset", F.col("timestamp").alias("broker_time"),
        decode_utf8(F.col("value")).alias("text"),
        is_valid_utf8(F.col("value")).alias("valid_utf8"),
    )


def drop_connection_errors(messages: DataFrame) -> DataFrame:
    """Messages other than null values and the exact poller failure sentinel."""
    return messages.where(F.col("value").isNotNull() & ~is_connection_error(F.col("value")))


def sensor_lines(messages: DataFrame) -> DataFrame:
    """Sensor messages worth validating: ``topic, partition, offset, broker_time, text``."""
    return drop_connection_errors(messages).select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_time"),
        decode_utf8(F.col("value")).alias("text"),
    )


def validate_layout_a(messages: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Layout A readings: six typed fields with statuses, one row per kept message."""
    rows = validate_text(sensor_lines(messages), LAYOUT_A)
    extra = ["broker_time"] if keep_arrival else []
    return rows.select(*LAYOUT_A_COLUMNS, *extra)


def validate_layout_b(messages: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Layout B readings: parsed timestamp, six fields with statuses and the raw line."""
    rows = validate_text(sensor_lines(messages).withColumnRenamed("text", "raw_data"), LAYOUT_B,
                         text_col="raw_data")
    extra = ["broker_time"] if keep_arrival else []
    return rows.select(*LAYOUT_B_COLUMNS, *extra)


def unified_readings(feed_a: DataFrame, feed_b: DataFrame, keep_statuses: bool = False) -> DataFrame:
    """One reading table over both layouts with a parsed event time and a validity flag.

    Layout A's free-text timestamp is parsed with the same ISO 8601 rule as
    layout B, so both layouts share ``event_time``.
    """
    a = validate_layout_a(feed_a, keep_arrival=True).withColumn(
        "event_time", parse_iso8601(F.col("timestamp"))).withColumn("layout", F.lit("A"))
    b = validate_layout_b(feed_b, keep_arrival=True).withColumn(
        "event_time", F.col("timestamp")).withColumn("layout", F.lit("B"))
    cols = ["layout", "partition", "offset", "event_time", "beach", "water_temperature", "turbidity",
            "battery_life", "measurement_id"]
    valid = (all_ok() & F.col("event_time").isNotNull()).alias("valid")
    extra = [*status_columns(), "broker_time"] if keep_statuses else []
    return a.select(*cols, valid, *extra).unionByName(b.select(*cols, valid, *extra))


def field_status_counts(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Rows per layout, field and status, for data-quality dashboards.

    Statuses are unpivoted with ``stack`` (a narrow Generate) and counted with
    one partial + final aggregate; at most 3 x 6 x 2 groups leave each task.
    """
    def per_layout(rows: DataFrame, layout: str) -> DataFrame:
        pairs = ", ".join(f"'{name}', {name}_status" for name in FIELDS)
        return rows.select(F.lit(layout).alias("layout"),
                           F.expr(f"stack({len(FIELDS)}, {pairs}) as (field, status)"))

    both = per_layout(validate_layout_a(feed_a), "A").unionByName(per_layout(validate_layout_b(feed_b), "B"))
    return both.groupBy("layout", "field", "status").agg(F.count(F.lit(1)).alias("n"))


def beach_quality_report(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Per beach: readings, valid ones, malfunctions and rows with any Error field."""
    rows = unified_readings(feed_a, feed_b, keep_statuses=True)
    any_error = F.lit(False)
    for c in status_columns():
        any_error = any_error | (F.col(c) == ERROR)
    report = rows.groupBy("beach").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(F.col("water_temperature_status") == MALFUNCTION).alias("temperature_malfunctions"),
        F.count_if(F.col("turbidity_status") == MALFUNCTION).alias("turbidity_malfunctions"),
        F.count_if(any_error).alias("error_rows"),
    )
    return report.withColumn("valid_share", F.col("valid") / F.col("readings"))


def quarantine_reasons() -> Column:
    """``field:status`` for each non-ok field, in field order."""
    entries = [F.when(F.col(f"{name}_status") != OK, F.concat(F.lit(f"{name}:"), F.col(f"{name}_status")))
               for name in FIELDS]
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def split_quarantine(readings_b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reasons) of validated layout B readings."""
    clean = readings_b.where(all_ok())
    quarantined = readings_b.where(~all_ok()).select("partition", "offset", "raw_data",
                                                     quarantine_reasons().alias("reasons"))
    return clean, quarantined


def two_decimals(c: str) -> Column:
    """A finite double with two decimals, rounded half to even from its shortest decimal text.

    Doubles of 1e17 or more are whole numbers: their digits are followed by
    zeros as the text's exponent says. Smaller ones have at most 17 digits
    that count, and a decimal type keeps all of them.
    """
    text = F.col(c).cast("string")
    rounded = F.bround(text.try_cast("decimal(38,20)"), 2).cast("decimal(38,2)").cast("string")
    digits = F.regexp_replace(F.substring_index(text, "E", 1), r"[-.]|\.0$", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    whole = F.concat(F.when(F.col(c) < 0, "-").otherwise(""), F.rpad(digits, exponent + 1, "0"), F.lit(".00"))
    return F.when(F.abs(F.col(c)) < 1e17, rounded).otherwise(whole)


def relayout_lines(readings_b: DataFrame) -> DataFrame:
    """Fully valid, finite layout B readings re-encoded as layout A lines."""
    finite = all_ok() & is_finite(F.col("water_temperature")) & is_finite(F.col("turbidity")) \
        & is_finite(F.col("battery_life"))

    utc_text = F.date_format(
        utc_wall_clock(F.col("timestamp")),
        "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    line = F.concat_ws(" ", utc_text, F.col("beach"), two_decimals("water_temperature"),
                       two_decimals("turbidity"), two_decimals("battery_life"),
                       F.col("measurement_id").cast("string"))
    return readings_b.where(finite).select("partition", "offset", line.alias("line"))


def encode_sensor_lines(readings: DataFrame, layout: str = "A") -> DataFrame:
    """Readings (beach, event_time, measures, measurement_id) rendered as sensor lines.

    The timestamp is written as UTC ``yyyy-MM-dd'T'HH:mm:ss.SSSSSS``, measures
    as plain decimals with two fraction digits (rounded half to even), the id
    as a plain integer; a missing value is written as ``Error`` so later
    fields keep their positions. ``layout`` chooses the field order.
    """
    def or_error(c: Column) -> Column:
        return F.coalesce(c, F.lit(ERROR))

    fields = {
        "timestamp": F.date_format(utc_wall_clock(F.col("event_time")),
                                   "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
        "beach": F.col("beach"),
        "water_temperature": two_decimals("water_temperature"),
        "turbidity": two_decimals("turbidity"),
        "battery_life": two_decimals("battery_life"),
        "measurement_id": F.col("measurement_id").cast("string"),
    }
    spec = LAYOUT_A if layout == "A" else LAYOUT_B
    ordered = [or_error(fields[f.name]) for f in sorted(spec, key=lambda f: f.position)]
    return readings.withColumn("line", F.concat_ws(" ", *ordered))


def duplicate_measurement_ids(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Measurement ids used by more than one reading, with reading and beach counts."""
    cols = ["measurement_id", "beach"]
    rows = (validate_layout_a(feed_a).where(F.col("measurement_id_status") == OK).select(*cols)
            .unionByName(validate_layout_b(feed_b).where(F.col("measurement_id_status") == OK).select(*cols)))
    # Pre-aggregate per (id, beach) so a hot id is combined map-side before the id exchange.
    per_pair = rows.groupBy("measurement_id", "beach").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_pair.groupBy("measurement_id").agg(
        F.sum("n").alias("readings"), F.count("beach").alias("beaches"))
    return per_id.where(F.col("readings") > 1)


def timestamp_collisions(readings_b: DataFrame) -> DataFrame:
    """Millisecond timestamps (null for Error) reported by more than one distinct beach."""
    keyed = readings_b.where(F.col("beach").isNotNull()).select(
        truncate_to_millis(F.col("timestamp")).alias("ts"), "beach")
    per_pair = keyed.groupBy("ts", "beach").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_pair.groupBy("ts").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("beaches"))
    return per_key.where(F.col("beaches") > 1)


def ingest_lag_by_beach(readings_b: DataFrame) -> DataFrame:
    """Per beach, broker arrival minus reading time in seconds: min, mean and max."""
    ok = readings_b.where((F.col("timestamp_status") == OK) & (F.col("beach_status") == OK))
    lag = (F.unix_micros(F.col("broker_time")) - F.unix_micros(F.col("timestamp"))) / F.lit(1e6)
    return ok.withColumn("lag", lag).groupBy("beach").agg(
        F.count(F.lit(1)).alias("readings"), F.min("lag").alias("min_lag_s"),
        F.avg("lag").alias("avg_lag_s"), F.max("lag").alias("max_lag_s"))


def connection_error_rate(messages: DataFrame) -> DataFrame:
    """Per topic and UTC broker hour: messages, sentinel messages and their share."""
    hourly = messages.select("topic", utc_floor(F.col("timestamp"), 3600).alias("hour"),
                             is_connection_error(F.col("value")).alias("is_sentinel"))
    return hourly.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("is_sentinel")).alias("sentinels"),
    ).withColumn("sentinel_share", F.col("sentinels") / F.col("messages"))
