"""Sensor queries over a data folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the topic dumps as ``<name>.parquet``. These functions only
wire tables to operators; the logic lives in :mod:`shoreflow.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreflow.operators import alerts, documents, ranks, sensors, spans, timeseries
from shoreflow.operators.sensors import LAYOUT_A_COLUMNS, LAYOUT_B_COLUMNS
from shoreflow.sources.tables import feed_topic, read_feed, read_table
from shoreflow.session import run_folder
from shoreflow.streaming.quarantine import sensor_quarantine_job


def _feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_feed(spark, base_dir, name)


def readings_a(spark: SparkSession, base_dir: str, keep_arrival: bool = False) -> DataFrame:
    return sensors.validate_layout_a(_feed(spark, base_dir, "sensor_feed_a"), keep_arrival=keep_arrival)


def readings_b(spark: SparkSession, base_dir: str, keep_arrival: bool = False) -> DataFrame:
    return sensors.validate_layout_b(_feed(spark, base_dir, "sensor_feed_b"), keep_arrival=keep_arrival)


def validate_layout_a(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout A lines as six typed fields, each with its own status."""
    return readings_a(spark, base_dir)


def validate_layout_b(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout B lines as typed fields with statuses, a parsed timestamp and the raw line."""
    return readings_b(spark, base_dir)


def decode_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw layout A payloads as text, flagging null and invalid UTF-8 values."""
    return sensors.decode_payloads(_feed(spark, base_dir, "sensor_feed_a"))


def drop_connection_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both raw sensor feeds without null values and connection-failure sentinels."""
    both = _feed(spark, base_dir, "sensor_feed_a").unionByName(_feed(spark, base_dir, "sensor_feed_b"))
    return sensors.sensor_lines(both).select("topic", "partition", "offset", "text")


def unified_sensor_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both layouts in one typed table with a parsed event time and a validity flag."""
    return sensors.unified_readings(_feed(spark, base_dir, "sensor_feed_a"), _feed(spark, base_dir, "sensor_feed_b"))


def sensor_field_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per layout, field and status."""
    return sensors.field_status_counts(_feed(spark, base_dir, "sensor_feed_a"), _feed(spark, base_dir, "sensor_feed_b"))


def beach_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-beach counts of readings, valid readings, malfunctions and error rows."""
    return sensors.beach_quality_report(_feed(spark, base_dir, "sensor_feed_a"), _feed(spark, base_dir, "sensor_feed_b"))


def sensor_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split layout B readings into a clean table and a quarantine table; returns the quarantine."""
    run = run_folder(spark, "sensor_quarantine")
    sensor_quarantine_job(spark, feed_topic(base_dir, "sensor_feed_b"), f"{run}/clean", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def relayout_sensor_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fully valid layout B readings re-encoded as layout A lines."""
    return sensors.relayout_lines(readings_b(spark, base_dir))


def duplicate_measurement_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurement ids shared by several readings."""
    return sensors.duplicate_measurement_ids(_feed(spark, base_dir, "sensor_feed_a"), _feed(spark, base_dir, "sensor_feed_b"))


def timestamp_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Millisecond timestamps reported by more than one beach."""
    return sensors.timestamp_collisions(readings_b(spark, base_dir))


def ingest_lag_by_beach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival delay statistics per beach."""
    return sensors.ingest_lag_by_beach(readings_b(spark, base_dir, keep_arrival=True))


def connection_error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly share of sentinel messages per raw sensor topic."""
    both = _feed(spark, base_dir, "sensor_feed_a").unionByName(_feed(spark, base_dir, "sensor_feed_b"))
    return sensors.connection_error_rate(both)


def encode_clean_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated layout B readings as clean JSON documents."""
    return documents.encode_clean_json(readings_b(spark, base_dir))


def decode_clean_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean documents read back into typed columns."""
    return documents.decode_clean_json(_feed(spark, base_dir, "clean_sensor_feed")).select(*documents.DECODED_COLUMNS)


def store_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading-store documents as a typed table."""
    return documents.store_to_table(read_table(spark, base_dir, "reading_store"))


def clean_feed_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean documents whose fields disagree with their raw line."""
    return documents.clean_feed_audit(_feed(spark, base_dir, "clean_sensor_feed"))


def dedup_by_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first-arrived layout B reading of each millisecond timestamp."""
    firsts = documents.first_per_timestamp(readings_b(spark, base_dir, keep_arrival=True))
    return firsts.select(*LAYOUT_B_COLUMNS)


def unseen_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout B readings whose timestamp is not yet in the reading store."""
    return documents.unseen_timestamps(readings_b(spark, base_dir), read_table(spark, base_dir, "reading_store"))


def store_duplicate_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timestamps held by more than one stored document."""
    keys = documents.store_keys(read_table(spark, base_dir, "reading_store"))
    grouped = keys.groupBy(F.col("ts_ms")).agg(F.count(F.lit(1)).alias("docs"), F.min("_id").alias("first_id"))
    return grouped.where(F.col("docs") > 1)


def latest_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last ten clean-topic temperature points by arrival, in chart-zone time."""
    return timeseries.latest_points(documents.decode_clean_json(_feed(spark, base_dir, "clean_sensor_feed")), 10)


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first twenty layout A readings by arrival."""
    return timeseries.first_rows(readings_a(spark, base_dir, keep_arrival=True), 20, LAYOUT_A_COLUMNS)


def beach_hourly_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly temperature statistics per beach by reading time."""
    return timeseries.beach_hourly_temperature(readings_b(spark, base_dir))


def beach_sliding_turbidity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean turbidity per beach in one-hour windows sliding every fifteen minutes."""
    return timeseries.beach_sliding_turbidity(readings_b(spark, base_dir))


def latest_reading_per_beach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each beach's most recent reading by reading time."""
    return timeseries.latest_reading_per_beach(readings_b(spark, base_dir, keep_arrival=True))


def daily_beach_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily per-beach summary of the clean topic."""
    return timeseries.daily_beach_summary(documents.decode_clean_json(_feed(spark, base_dir, "clean_sensor_feed")))


def late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that arrived after a later-timed reading of the same partition."""
    return timeseries.late_readings(readings_b(spark, base_dir))


def sensor_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps of over an hour between consecutive reading times of each beach."""
    return timeseries.outages(unified_sensor_table(spark, base_dir), gap_seconds=3600)


def beach_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of each beach's readings with no gap above thirty minutes."""
    return timeseries.sessions(unified_sensor_table(spark, base_dir), gap_seconds=1800)


def sensor_cross_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each layout B temperature compared with the beach's latest layout A temperature of the hour before."""
    return timeseries.cross_check(unified_sensor_table(spark, base_dir))


def readings_during_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout A readings that arrived while their beach's layout B sensor had an open malfunction alert."""
    readings = readings_a(spark, base_dir, keep_arrival=True).where(F.col("beach").isNotNull()).select(
        "partition", "offset", "beach", F.col("broker_time").alias("arrived_at"))
    open_alerts = alerts.malfunction_alerts(readings_b(spark, base_dir, keep_arrival=True)).select(
        "beach", F.col("opened_at").alias("start"), F.col("closed_at").alias("end"), "partition", "offset")
    found = spans.within_spans(readings, open_alerts, by="beach", at="arrived_at")
    return found.select("partition", "offset", "beach", "arrived_at", F.col("span.partition").alias("alert_partition"),
                        F.col("span.offset").alias("alert_offset"),
                        ((F.unix_micros("arrived_at") - F.unix_micros("span.start")) / F.lit(1e6)).alias("open_s"))


def temperature_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading's water temperature with its exact percentile among the readings of both layouts."""
    readings = unified_sensor_table(spark, base_dir).select("layout", "partition", "offset", "water_temperature")
    return ranks.with_percentile(readings.where(F.col("water_temperature").isNotNull() & ~F.isnan("water_temperature")), "water_temperature")
