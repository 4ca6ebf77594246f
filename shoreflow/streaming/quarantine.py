"""Batch jobs that split a feed into accepted rows and a quarantine table with reasons."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoreflow.operators import orders, routing, sensors
from shoreflow.session import materialize
from shoreflow.sinks.tables import write_parquet
from shoreflow.sources.topics import Topic, read_topic


def sensor_quarantine_job(spark: SparkSession, source: Topic, clean_path: str, quarantine_path: str) -> None:
    """Validate layout B lines; write fully valid rows to ``clean_path`` and the rest, with reasons, to ``quarantine_path``.

    Both tables are overwritten, so a rerun replaces its earlier output.
    Every input row lands in exactly one of them.
    """
    clean, quarantined = sensors.split_quarantine(materialize(sensors.validate_layout_b(read_topic(spark, source))))
    write_parquet(clean, clean_path, mode="overwrite")
    write_parquet(quarantined, quarantine_path, mode="overwrite")


def order_quarantine_job(spark: SparkSession, source: Topic, quarantine_path: str) -> None:
    """Write order lines that do not parse cleanly, with reasons, to ``quarantine_path`` (overwritten)."""
    write_parquet(orders.order_quarantine(read_topic(spark, source)), quarantine_path, mode="overwrite")


def word_quarantine_job(spark: SparkSession, source: Topic, quarantine_path: str) -> None:
    """Write word messages that cannot be routed, with reasons, to ``quarantine_path`` (overwritten)."""
    write_parquet(routing.bad_events(read_topic(spark, source)), quarantine_path, mode="overwrite")
