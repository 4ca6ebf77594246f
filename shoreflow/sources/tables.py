"""Locating the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoreflow.sources.topics import Topic, read_topic

# Message-topic dumps and the name of the topic each one holds.
FEEDS = {
    "sensor_feed_a": "RawData",
    "sensor_feed_b": "RawSensorData",
    "clean_sensor_feed": "CleanSensorData",
    "order_feed": "test-topic",
    "word_feed": "words",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def feed_topic(base_dir: str, name: str) -> Topic:
    """The Parquet topic dump ``name`` in ``base_dir``."""
    return Topic.parquet(table_path(base_dir, name), name=FEEDS.get(name, name))


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A topic dump from ``base_dir`` as a batch DataFrame of messages."""
    return read_topic(spark, feed_topic(base_dir, name))
