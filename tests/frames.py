"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLES = ("sensor_feed_a", "sensor_feed_b", "clean_sensor_feed", "order_feed", "word_feed", "topic_keywords",
          "reading_store", "order_archive", "flight_log_lines", "orders", "customer", "nation", "region")


def data_dir(name: str) -> str:
    """A folder of the test data; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        path = os.path.join(base_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, date):
        return ("date", value.isoformat())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", value)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if hasattr(value, "__float__") and not isinstance(value, str):
        return ("num", float(value))
    return value


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == "num" and b[0] == "num":
            x, y = a[1], b[1]
            if math.isinf(x) or math.isinf(y):
                return x == y
            return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return repr(row)


def assert_same_rows(spark_df, base_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Spark rows equal DuckDB rows as multisets (floats within ``rel``); returns the row count."""
    spark_session = spark_df.sparkSession
    spark_session.conf.set("spark.sql.session.timeZone", "UTC")
    columns, duck = duckdb_rows(base_dir, sql)
    assert [c.lower() for c in columns] == [c.lower() for c in spark_df.columns], (columns, spark_df.columns)
    got = sorted((tuple(_norm(v) for v in row) for row in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in row) for row in duck), key=_sort_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} reference {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
    return len(got)
