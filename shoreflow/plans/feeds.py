"""Feed-health, approximate-summary, model and flight-log queries over a data folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreflow.operators import approx, feeds, flightlog, models, sensors
from shoreflow.operators.validate import OK
from shoreflow.plans.orders import _orders
from shoreflow.plans.sensors import readings_a, readings_b, unified_sensor_table
from shoreflow.sources.tables import FEEDS, read_feed, read_table


def all_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message of the five topic dumps in one DataFrame."""
    return reduce(DataFrame.unionByName, [read_feed(spark, base_dir, name) for name in FEEDS])


def repeated_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads delivered more than once per topic, with their first copy."""
    return feeds.repeated_payloads(all_feeds(spark, base_dir))


def feed_health_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: messages, null and invalid-UTF-8 payloads, sentinels, partitions and spans."""
    return feeds.feed_health(all_feeds(spark, base_dir))


def offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing offset ranges in each partition of each feed."""
    return feeds.offset_gaps(all_feeds(spark, base_dir))


def approx_distinct_measurement_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct measurement ids per beach over both layouts."""
    ok = (F.col("beach_status") == OK) & (F.col("measurement_id_status") == OK)
    rows = readings_a(spark, base_dir).where(ok).select("beach", "measurement_id").unionByName(
        readings_b(spark, base_dir).where(ok).select("beach", "measurement_id"))
    return approx.approx_distinct(rows, "beach", "measurement_id", "readings")


def approx_temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of temperature per beach."""
    rows = readings_b(spark, base_dir).where(
        (F.col("beach_status") == OK) & (F.col("water_temperature_status") == OK) & ~F.isnan("water_temperature"))
    return approx.approx_quantiles(rows, "beach", "water_temperature", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_order_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of order amount per country."""
    rows = _orders(spark, base_dir).where(F.col("order_amount").isNotNull())
    return approx.approx_quantiles(rows, "order_country_name", "order_amount", {"p50": 0.5, "p95": 0.95})


def temperature_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-hour mean temperature per beach from its recent hourly trend."""
    return models.temperature_forecast(readings_b(spark, base_dir))


def reading_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unusual each valid reading is for its beach and hour of day."""
    return models.anomaly_scores(unified_sensor_table(spark, base_dir))


def beach_profile_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beaches clustered by their daily temperature, turbidity and battery profiles."""
    return models.beach_clusters(models.beach_daily_profiles(readings_b(spark, base_dir)))


def battery_depletion_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each beach's battery trend falls below the service level."""
    return models.battery_depletion(unified_sensor_table(spark, base_dir))


def flight_log_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-drone points, time span, highest altitude and lowest battery."""
    return flightlog.flight_summary(read_table(spark, base_dir, "flight_log_lines"))
