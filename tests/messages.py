"""Builders for small topic-shaped DataFrames used by the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shoreflow.sources.topics import TOPIC_SCHEMA

BASE_TIME = datetime(2026, 5, 1, 12, 0, 0)


def topic_frame(spark: SparkSession, payloads: list, topic: str = "t", partition: int = 0,
                start_offset: int = 0) -> DataFrame:
    """Messages with the given payloads (str, bytes or None), one second apart, in offset order."""
    rows = []
    for i, payload in enumerate(payloads):
        value = payload.encode("utf-8") if isinstance(payload, str) else payload
        rows.append((None, value, topic, partition, start_offset + i, BASE_TIME + timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)
