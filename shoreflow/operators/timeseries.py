"""Time-based sensor reports: windows, latest points, gaps, sessions and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreflow.functions.numbers import is_finite
from shoreflow.functions.times import utc_date, utc_floor
from shoreflow.operators.ordered import hour_block, running_max
from shoreflow.operators.validate import OK
from shoreflow.session import materialize

ARRIVAL = ("broker_time", "partition", "offset")


def _ranked(rows: DataFrame, order, columns: list[str]) -> DataFrame:
    # The input is already cut to n rows, so a global window here is over n rows only.
    return rows.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def latest_points(decoded: DataFrame, n: int) -> DataFrame:
    """The n last-arrived decoded documents with a time, as chart points (x local, y temperature).

    ``orderBy().limit()`` plans as a take-ordered: each task keeps its own top n
    and only n rows per task reach the final merge.
    """
    order = [F.col(c).desc() for c in ARRIVAL]
    top = decoded.where(F.col("ts").isNotNull()).orderBy(*order).limit(n)
    top = top.select("partition", "offset", F.col("local_time").alias("x"), F.col("water_temperature").alias("y"),
                     *ARRIVAL[:1])
    return _ranked(top, order, ["partition", "offset", "x", "y"])


def first_rows(rows: DataFrame, n: int, columns: list[str]) -> DataFrame:
    """The n first-arrived rows, ranked from 1."""
    order = [F.col(c).asc() for c in ARRIVAL]
    top = rows.orderBy(*order).limit(n)
    return _ranked(top, order, columns)


def beach_hourly_temperature(readings_b: DataFrame) -> DataFrame:
    """Per beach and UTC hour of reading time: count, mean, min and max temperature."""
    ok = readings_b.where((F.col("timestamp_status") == OK) & (F.col("beach_status") == OK)
                          & (F.col("water_temperature_status") == OK) & ~F.isnan("water_temperature"))
    return ok.groupBy("beach", utc_floor(F.col("timestamp"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("water_temperature").alias("avg_temperature"),
        F.min("water_temperature").alias("min_temperature"), F.max("water_temperature").alias("max_temperature"))


def beach_sliding_turbidity(readings_b: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Mean finite turbidity per beach over sliding windows aligned to the epoch."""
    ok = readings_b.where((F.col("timestamp_status") == OK) & (F.col("beach_status") == OK)
                          & (F.col("turbidity_status") == OK) & is_finite(F.col("turbidity")))
    grouped = ok.groupBy("beach", F.window("timestamp", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("turbidity").alias("avg_turbidity"))
    return grouped.select("beach", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "readings", "avg_turbidity")


def latest_reading_per_beach(readings_b: DataFrame) -> DataFrame:
    """Each beach's reading with the greatest reading time; ties go to the last arrival.

    ``max_by`` is a partial aggregate: a beach with a third of the rows is
    reduced to one candidate per task before the exchange.
    """
    ok = readings_b.where((F.col("timestamp_status") == OK) & (F.col("beach_status") == OK))
    order = F.struct(F.col("timestamp"), F.col("broker_time"), F.col("partition"), F.col("offset"))
    payload = F.struct(F.col("timestamp").alias("event_time"), "water_temperature", "turbidity", "battery_life",
                       "partition", "offset")
    return ok.groupBy("beach").agg(F.max_by(payload, order).alias("r")).select("beach", "r.*")


def daily_beach_summary(decoded: DataFrame) -> DataFrame:
    """Per beach and UTC day of the clean topic: readings, mean temperature, peak turbidity, lowest battery."""
    rows = decoded.where(F.col("ts").isNotNull() & F.col("beach").isNotNull())

    def finite(c: str):
        return F.when(is_finite(F.col(c)), F.col(c))

    return rows.groupBy("beach", utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(finite("water_temperature")).alias("avg_temperature"),
        F.max(finite("turbidity")).alias("max_turbidity"), F.min(finite("battery_life")).alias("min_battery"))


def late_readings(readings_b: DataFrame, offsets_per_block: int = 1 << 16) -> DataFrame:
    """Rows whose reading time is before the latest reading time earlier in their partition.

    The running maximum along offsets is computed per block of
    ``offsets_per_block`` offsets, so a busy partition is spread over many tasks.
    The parsed (partition, offset, time) rows are checkpointed first, since
    the two-level scan reads them twice.
    """
    ok = materialize(readings_b.where(F.col("timestamp_status") == OK).select(
        "partition", "offset", F.col("timestamp").alias("event_time")))
    scanned = running_max(ok, ["partition"], "offset", F.col("event_time"),
                          F.floor(F.col("offset") / F.lit(offsets_per_block)), inclusive=False,
                          out_col="max_prior_time")
    late = scanned.where(F.col("event_time") < F.col("max_prior_time"))
    behind = (F.unix_micros("max_prior_time") - F.unix_micros("event_time")) / F.lit(1e6)
    return late.select("partition", "offset", "event_time", "max_prior_time", behind.alias("behind_s"))


def sessions(readings: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per beach, runs of readings with no gap above ``gap_seconds``: start, end and count.

    Readings of the same time are counted first, inside each task.
    """
    times = readings.where(F.col("beach").isNotNull() & F.col("event_time").isNotNull()).groupBy("beach", "event_time").agg(
        F.count(F.lit(1)).alias("n"))
    # The window's end is the last reading plus the gap; a reading exactly there still belongs to it.
    runs = times.groupBy("beach", F.session_window("event_time", f"{gap_seconds} seconds").alias("w"))
    return runs.agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                    F.sum("n").alias("readings")).drop("w")


def outages(readings: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Consecutive distinct reading times of a beach more than ``gap_seconds`` apart.

    These are the gaps between neighbouring sessions, of which a beach has few.
    """
    runs = sessions(readings, gap_seconds)
    before = F.lag("session_end").over(Window.partitionBy("beach").orderBy("session_start"))
    gap = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1e6)
    return (runs.select("beach", before.alias("gap_start"), F.col("session_start").alias("gap_end"))
            .where(F.col("gap_start").isNotNull()).withColumn("gap_s", gap))


def cross_check(readings: DataFrame, tolerance_seconds: int = 3600) -> DataFrame:
    """Each layout B temperature beside the beach's latest layout A temperature of the ``tolerance_seconds`` before it.

    A match lies in the same time slot of ``tolerance_seconds`` or in the one
    before, so layout A readings go to both slots and each slot of a beach is
    scanned alone: a beach with very many readings is spread over many tasks.
    """
    rows = readings.dropna(subset=["beach", "event_time", "water_temperature"])  # NaN counts as missing here
    is_a = F.col("layout") == "A"
    slot = F.floor(F.unix_micros("event_time") / F.lit(tolerance_seconds * 1_000_000))
    slots = F.when(is_a, F.array(slot, slot + 1)).otherwise(F.array(slot))
    rows = rows.select("layout", "partition", "offset", "beach", "event_time", "water_temperature", F.explode(slots).alias("slot"))
    reading = F.when(is_a, F.struct("partition", "offset", "event_time", "water_temperature"))
    before = Window.partitionBy("beach", "slot").orderBy("event_time", "layout", "partition", "offset")
    seen = rows.withColumn("match", F.last(reading, ignorenulls=True).over(
        before.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where(~is_a)
    lag = F.unix_micros("event_time") - F.unix_micros("match.event_time")
    match = F.when(lag <= tolerance_seconds * 1_000_000, F.col("match"))
    return seen.withColumns({"match": match, "lag": lag}).select(
        "partition", "offset", "beach", "event_time", F.col("match.partition").alias("matched_partition"),
        F.col("match.offset").alias("matched_offset"), F.when(F.col("match").isNotNull(), F.col("lag") / F.lit(1e6)).alias("lag_s"),
        (F.col("water_temperature") - F.col("match.water_temperature")).alias("temperature_difference"))
