"""Streams that meet a wrongly dated row, run for many batches, or restart."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shoreflow.operators import orders
from shoreflow.sources.topics import TOPIC_SCHEMA, Topic
from shoreflow.streaming import jobs
from test_streaming import ONCE, _run

START = datetime(2026, 5, 1)


def _hourly_topic(spark, folder, line):
    """60 messages in hourly files; the 21st is dated 2036, and a last one closes all windows."""
    for i in range(61):
        sent = START + timedelta(hours=i if i < 60 else 200)
        dated = datetime(2036, 1, 1) if i == 20 else sent
        row = [(None, line(i, dated).encode(), "t", 0, i, sent, 0)]
        part = f"{folder}-parts/{i}"
        spark.createDataFrame(row, TOPIC_SCHEMA).coalesce(1).write.parquet(part)
        os.makedirs(folder, exist_ok=True)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.link(f"{part}/{name}", f"{folder}/{i:03d}.parquet")
        os.utime(f"{folder}/{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return Topic.parquet(folder)


def test_one_future_reading_makes_no_other_late(spark, tmp_path):
    topic = _hourly_topic(spark, str(tmp_path / "topic"), lambda i, t: f"{t.isoformat()} 20.{i:02d} 1.0 9.0 north {10000 + i}")
    for query in jobs.watermarked_hourly_temperature(spark, topic, f"{tmp_path}/hours", f"{tmp_path}/c1", trigger=ONCE, max_per_trigger=6):
        _run(query)
    hours = spark.read.parquet(f"{tmp_path}/hours").collect()
    assert sorted(r.hour_start for r in hours) == [START + timedelta(hours=i) for i in range(60) if i != 20]
    assert spark.read.parquet(f"{tmp_path}/hours_ahead").count() == 1
    _run(jobs.dedup_within_watermark(spark, topic, f"{tmp_path}/dedup", f"{tmp_path}/c2", trigger=ONCE, max_per_trigger=6))
    assert spark.read.parquet(f"{tmp_path}/dedup").count() == 61


def test_one_future_order_makes_no_other_late(spark, tmp_path):
    topic = _hourly_topic(spark, str(tmp_path / "topic"), lambda i, t: f"{i},pen,visa,1.5,{t:%Y-%m-%d%H:%M:%S},Norway,Oslo,shop")
    for query in jobs.windowed_order_totals_stream(spark, topic, f"{tmp_path}/t", f"{tmp_path}/c", trigger=ONCE, max_per_trigger=6):
        _run(query)
    assert spark.read.parquet(f"{tmp_path}/t").agg(F.sum("orders"), F.sum("total_amount")).first() == (59, 88.5)
    assert spark.read.parquet(f"{tmp_path}/t_ahead").count() == 1


def test_old_snapshots_are_removed_and_all_updates_are_printed(spark, tmp_path, capsys):
    topic = _hourly_topic(spark, str(tmp_path / "topic"), lambda i, t: f"{t.isoformat()} 20.0 1.0 9.0 beach{i} {10000 + i}")
    _run(jobs.beach_status_upsert(spark, topic, f"{tmp_path}/status", f"{tmp_path}/c1", trigger=ONCE, max_per_trigger=8))
    left = sorted(int(f.split("=")[1]) for f in os.listdir(f"{tmp_path}/status") if "=" in f)
    assert len(left) == 3 and spark.read.parquet(f"{tmp_path}/status/batch_id={left[-1]}").count() == 61
    lines = _hourly_topic(spark, str(tmp_path / "orders"), lambda i, t: f"{i},pen,visa,1.5,,Norway,town{i},shop")
    _run(jobs.order_totals_job(spark, lines, f"{tmp_path}/c2", trigger=ONCE))
    assert capsys.readouterr().out.count("|Norway") == 61
