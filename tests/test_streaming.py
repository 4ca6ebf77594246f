"""Streams equal batches, also when stopped and restarted from their checkpoints.

Each test writes a topic table split into several files, consumes them one
file per micro-batch, stops half-way, restarts from the checkpoint and
compares the final output with the batch query over the whole table.
"""

import os

from pyspark.sql import functions as F

from frames import data_dir
from shoreflow.operators import orders, sensors
from shoreflow.sources.tables import read_feed
from shoreflow.sources.topics import Topic
from shoreflow.streaming import jobs

ONCE = {"availableNow": True}


def _split_topic(spark, source_dir, name, out_dir, parts=4):
    """Write the topic dump as ``parts`` files in arrival order, earliest first."""
    messages = read_feed(spark, source_dir, name).withColumn("_t", F.unix_micros("timestamp").cast("double"))
    bounds = messages.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
    ranked = messages.withColumn("_part", sum((F.col("_t") > b).cast("int") for b in bounds)).drop("_t")
    for part in range(parts):
        (ranked.where(F.col("_part") == part).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(out_dir, f"part={part:02d}")))
    return out_dir


def _stage(spark, tmp_path, name, parts=4):
    topic_dir = str(tmp_path / "topic")
    staged = _split_topic(spark, data_dir("sf0.001"), name, str(tmp_path / "parts"), parts)
    os.makedirs(topic_dir)
    return staged, topic_dir


def _feed_files(staged, topic_dir, parts):
    """Move the first ``parts`` staged files into the watched topic folder, one file each."""
    for part in parts:
        src = os.path.join(staged, f"part={part:02d}")
        for f in sorted(os.listdir(src)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(topic_dir, f"{part:02d}-{f}"))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_sensor_table_job_restart_equals_batch(spark, tmp_path):
    staged, topic_dir = _stage(spark, tmp_path, "sensor_feed_a")
    topic = Topic.parquet(topic_dir)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    _feed_files(staged, topic_dir, [0, 1])
    _run(jobs.sensor_table_job(spark, topic, table, ckpt, trigger=ONCE, max_per_trigger=1))
    _feed_files(staged, topic_dir, [2, 3])
    _run(jobs.sensor_table_job(spark, topic, table, ckpt, trigger=ONCE, max_per_trigger=1))
    streamed = spark.read.parquet(table)
    batch = sensors.validate_layout_a(read_feed(spark, data_dir("sf0.001"), "sensor_feed_a"))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_order_totals_job_restart_continues_totals(spark, tmp_path):
    staged, topic_dir = _stage(spark, tmp_path, "order_feed")
    topic = Topic.parquet(topic_dir)
    updates, ckpt = str(tmp_path / "updates"), str(tmp_path / "ckpt")
    _feed_files(staged, topic_dir, [0, 1])
    _run(jobs.order_totals_job(spark, topic, ckpt, updates_path=updates, console=False, trigger=ONCE,
                               max_per_trigger=1))
    _feed_files(staged, topic_dir, [2, 3])
    _run(jobs.order_totals_job(spark, topic, ckpt, updates_path=updates, console=False, trigger=ONCE,
                               max_per_trigger=1))
    assert spark.read.parquet(updates).select("batch_id").distinct().count() == 4
    streamed = {(r.order_country_name, r.order_city_name): r.total_order_amount
                for r in jobs.latest_group_totals(spark, updates).collect()}
    batch = {(r.order_country_name, r.order_city_name): r.total_order_amount
             for r in orders.order_totals(orders.parse_orders(read_feed(spark, data_dir("sf0.001"), "order_feed"))).collect()}
    assert streamed == batch


def test_clean_job_publishes_once_per_message(spark, tmp_path):
    staged, topic_dir = _stage(spark, tmp_path, "sensor_feed_b")
    topic = Topic.parquet(topic_dir)
    clean = Topic.parquet(str(tmp_path / "clean"), name="CleanSensorData")
    ckpt = str(tmp_path / "ckpt")
    _feed_files(staged, topic_dir, [0, 1])
    _run(jobs.sensor_clean_job(spark, topic, clean, ckpt, trigger=ONCE, max_per_trigger=1))
    _run(jobs.sensor_clean_job(spark, topic, clean, ckpt, trigger=ONCE, max_per_trigger=1))
    _feed_files(staged, topic_dir, [2, 3])
    _run(jobs.sensor_clean_job(spark, topic, clean, ckpt, trigger=ONCE, max_per_trigger=1))
    published = spark.read.parquet(clean.path)
    expected = sensors.validate_layout_b(read_feed(spark, data_dir("sf0.001"), "sensor_feed_b")).count()
    assert published.count() == expected
    assert published.select("headers").distinct().count() == expected
