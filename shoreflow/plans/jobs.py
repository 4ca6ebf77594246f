"""Jobs run over a data folder's topic dumps: each takes ``(spark, base_dir)`` and returns what it wrote.

A streaming job is run with ``availableNow`` (consume everything present,
then stop) against the topic dump, writing into a new folder under the
session's checkpoint root; the function returns the job's output read back.
A production deployment calls the same :mod:`shoreflow.streaming.jobs`
functions with Kafka topics, shared-storage paths and a processing-time
trigger.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoreflow.operators import archive, summaries
from shoreflow.operators.documents import DECODED_COLUMNS, mark_surplus
from shoreflow.operators.flightlog import FLIGHT_FIELDS, typed_lines
from shoreflow.operators.orders import ORDER_COLUMNS
from shoreflow.operators.routing import KEYWORD_HITS
from shoreflow.operators.sensors import LAYOUT_A_COLUMNS, LAYOUT_B_COLUMNS, unified_readings
from shoreflow.session import materialize, run_folder
from shoreflow.sinks import tables as table_sinks
from shoreflow.sinks.topics import header_value, read_published
from shoreflow.sources.files import read_csv_strings
from shoreflow.sources.tables import FEEDS, feed_topic, read_feed, read_table
from shoreflow.sources.topics import Topic
from shoreflow.streaming import alerts, confirmations, document_store, history, jobs
from shoreflow.streaming.publish import bulk_publish as publish

ONCE = {"availableNow": True}
_log = logging.getLogger(__name__)


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise a failure."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")


def sensor_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the layout A topic into an append-only table of validated readings."""
    run = run_folder(spark, "sensor_table_job")
    run_to_end(jobs.sensor_table_job(spark, feed_topic(base_dir, "sensor_feed_a"), f"{run}/table",
                                     f"{run}/checkpoint", trigger=ONCE))
    return spark.read.parquet(f"{run}/table").select(*LAYOUT_A_COLUMNS)


def sensor_clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the layout B topic and publish clean JSON documents; returns the published messages."""
    run = run_folder(spark, "sensor_clean_job")
    clean = Topic.parquet(f"{run}/clean_topic", name=jobs.CLEAN_TOPIC)
    run_to_end(jobs.sensor_clean_job(spark, feed_topic(base_dir, "sensor_feed_b"), clean, f"{run}/checkpoint",
                                     trigger=ONCE))
    published = read_published(spark, clean, jobs.CLEAN_TOPIC)
    return published.select(header_value("source_partition").cast("int").alias("partition"),
                            header_value("source_offset").cast("bigint").alias("offset"),
                            F.col("value").cast("string").alias("value"))


def sensor_store_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store and publish the first layout B reading of each timestamp not yet stored; returns those rows."""
    run = run_folder(spark, "sensor_store_job")
    clean = Topic.parquet(f"{run}/clean_topic", name=jobs.CLEAN_TOPIC)
    run_to_end(jobs.sensor_store_job(spark, feed_topic(base_dir, "sensor_feed_b"),
                                     read_table(spark, base_dir, "reading_store"), f"{run}/store",
                                     f"{run}/output", clean, f"{run}/checkpoint", trigger=ONCE))
    return spark.read.parquet(f"{run}/output").select(*LAYOUT_B_COLUMNS)


def temperature_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow the clean topic and keep the chart's last ten points; returns the final snapshot."""
    run = run_folder(spark, "temperature_series_job")
    run_to_end(jobs.temperature_series_job(spark, feed_topic(base_dir, "clean_sensor_feed"), f"{run}/snapshot",
                                           f"{run}/checkpoint", trigger=ONCE))
    last = table_sinks.latest_batch(spark, f"{run}/snapshot")
    if last is None:
        return spark.createDataFrame([], "partition INT, offset BIGINT, x TIMESTAMP_NTZ, y DOUBLE")
    return spark.read.parquet(table_sinks.batch_path(f"{run}/snapshot", last)).select("partition", "offset", "x", "y")


def order_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running order totals per country and city; returns each group's last emitted total."""
    run = run_folder(spark, "order_totals_job")
    run_to_end(jobs.order_totals_job(spark, feed_topic(base_dir, "order_feed"), f"{run}/checkpoint",
                                     updates_path=f"{run}/updates", trigger=ONCE))
    return jobs.latest_group_totals(spark, f"{run}/updates")


def word_routing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route word events to the keyword-hit and topic-mention topics; returns what was published."""
    run = run_folder(spark, "word_routing_job")
    out = Topic.parquet(f"{run}/routed", name="routed")
    query = jobs.word_routing_job(spark, feed_topic(base_dir, "word_feed"), read_table(spark, base_dir, "topic_keywords"),
                                  out, f"{run}/checkpoint", trigger=ONCE)
    run_to_end(query)
    for batch_id, records in jobs.records_per_batch(query):
        _log.info("batch %s: Number of records: %s", batch_id, records)
    published = read_published(spark, out)
    body = F.from_json(F.col("value").cast("string"), "source STRING, word STRING, topics ARRAY<STRING>, topic STRING")
    hit = F.col("topic") == KEYWORD_HITS
    return published.select(
        header_value("source_partition").cast("int").alias("partition"),
        header_value("source_offset").cast("bigint").alias("offset"),
        F.col("topic").alias("out_topic"), body.getField("source").alias("source"),
        F.when(hit, body.getField("word")).alias("word"), F.when(hit, body.getField("topics")).alias("topics"),
        F.when(~hit, body.getField("topic")).alias("topic"))


def sensor_archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the Parquet archive of validated layout A readings by replaying the whole topic."""
    run = run_folder(spark, "sensor_archive_job")
    jobs.sensor_archive_job(spark, feed_topic(base_dir, "sensor_feed_a"), f"{run}/archive")
    return spark.read.parquet(f"{run}/archive").select(*LAYOUT_A_COLUMNS)


def raw_topic_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every message of the five feeds unchanged, partitioned by topic and broker date."""
    run = run_folder(spark, "raw_topic_archive")
    sources = [feed_topic(base_dir, name) for name in FEEDS]
    run_to_end(jobs.raw_topic_archive(spark, sources, f"{run}/archive", f"{run}/checkpoint", trigger=ONCE))
    return spark.read.parquet(f"{run}/archive").select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "broker_date")


def beach_status_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert each beach's latest layout B reading into a per-beach table; returns the final table."""
    run = run_folder(spark, "beach_status_upsert")
    run_to_end(jobs.beach_status_upsert(spark, feed_topic(base_dir, "sensor_feed_b"), f"{run}/table",
                                        f"{run}/checkpoint", trigger=ONCE))
    last = table_sinks.latest_batch(spark, f"{run}/table")
    columns = ["beach", "event_time", "water_temperature", "turbidity", "battery_life", "partition", "offset"]
    if last is None:
        return spark.createDataFrame([], "beach STRING, event_time TIMESTAMP, water_temperature DOUBLE, "
                                         "turbidity DOUBLE, battery_life DOUBLE, partition INT, offset BIGINT")
    return spark.read.parquet(table_sinks.batch_path(f"{run}/table", last)).select(*columns)


def sensor_alert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raise an alert when a beach's layout B sensor starts to malfunction, close it when it recovers; returns all alerts."""
    run = run_folder(spark, "sensor_alert_job")
    run_to_end(alerts.sensor_alert_job(spark, feed_topic(base_dir, "sensor_feed_b"), f"{run}/alerts",
                                       Topic.parquet(f"{run}/alert_topic", name=alerts.ALERT_TOPIC), f"{run}/checkpoint", trigger=ONCE))
    return alerts.read_alerts(spark, f"{run}/alerts")


def document_store_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow the clean topic into a store with one document per beach and reading time; returns the store."""
    run = run_folder(spark, "document_store_job")
    store = document_store.reading_store(f"{run}/store")
    run_to_end(document_store.document_store_job(spark, feed_topic(base_dir, "clean_sensor_feed"), store, f"{run}/checkpoint", trigger=ONCE))
    return store.read(spark).select(*document_store.DOCUMENT_COLUMNS)


def unconfirmed_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout A readings that no layout B reading of their beach confirms within ten minutes, reported once that is certain."""
    run = run_folder(spark, "unconfirmed_readings_job")
    run_to_end(confirmations.unconfirmed_readings_job(
        spark, feed_topic(base_dir, "sensor_feed_a"), feed_topic(base_dir, "sensor_feed_b"), f"{run}/reports", f"{run}/state",
        f"{run}/checkpoint", trigger=ONCE))
    return spark.read.parquet(f"{run}/reports").select("partition", "offset", "beach", "event_time")


def beach_status_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep a gapless history of each beach's sensor status, corrected by late readings; returns its periods."""
    run = run_folder(spark, "beach_status_history_job")
    run_to_end(history.beach_status_history_job(spark, feed_topic(base_dir, "sensor_feed_b"), f"{run}/history", f"{run}/checkpoint", trigger=ONCE))
    return history.read_history(spark, f"{run}/history")


def archive_repair_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the order archive against its topic and write a repaired one; returns each wrong message.

    The repaired archive goes to a new folder and the old one is left as it is.
    """
    run = run_folder(spark, "archive_repair_job")
    topic = read_feed(spark, base_dir, "order_feed")
    table_sinks.write_parquet(archive.repaired_archive(topic), f"{run}/archive", mode="overwrite")
    return archive.archive_findings(topic, read_feed(spark, base_dir, "order_archive"))


def period_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write small daily summaries of the readings of both layouts; returns weekly answers read from them alone."""
    run = run_folder(spark, "period_summary_job")
    summaries.write_summaries(unified_readings(read_feed(spark, base_dir, "sensor_feed_a"), read_feed(spark, base_dir, "sensor_feed_b")),
                              f"{run}/summaries")
    return summaries.weekly_answers(spark.read.schema(summaries.SUMMARY).parquet(f"{run}/summaries"))


def clean_topic_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the decoded clean topic in a table partitioned by reading date."""
    run = run_folder(spark, "clean_topic_to_table")
    run_to_end(jobs.clean_topic_to_table(spark, feed_topic(base_dir, "clean_sensor_feed"), f"{run}/table",
                                         f"{run}/checkpoint", trigger=ONCE))
    return spark.read.parquet(f"{run}/table").select(*DECODED_COLUMNS)


def order_topic_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land parsed orders from the order topic in a table."""
    run = run_folder(spark, "order_topic_to_table")
    run_to_end(jobs.order_topic_to_table(spark, feed_topic(base_dir, "order_feed"), f"{run}/table",
                                         f"{run}/checkpoint", trigger=ONCE))
    return spark.read.parquet(f"{run}/table").select(*ORDER_COLUMNS)


def watermarked_hourly_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly per-beach temperature by reading time, closed by a watermark."""
    run = run_folder(spark, "watermarked_hourly_temperature")
    run_to_end(*jobs.watermarked_hourly_temperature(spark, feed_topic(base_dir, "sensor_feed_b"), f"{run}/table",
                                                   f"{run}/checkpoint", trigger=ONCE))
    return spark.read.parquet(f"{run}/table")


def windowed_order_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order totals per country in tumbling event-time windows, closed by a watermark."""
    run = run_folder(spark, "windowed_order_totals_stream")
    run_to_end(*jobs.windowed_order_totals_stream(spark, feed_topic(base_dir, "order_feed"), f"{run}/table",
                                                 f"{run}/checkpoint", trigger=ONCE))
    return spark.read.parquet(f"{run}/table")


def dedup_within_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout B readings deduplicated by timestamp with watermark-bounded state."""
    run = run_folder(spark, "dedup_within_watermark")
    run_to_end(jobs.dedup_within_watermark(spark, feed_topic(base_dir, "sensor_feed_b"), f"{run}/table",
                                           f"{run}/checkpoint", trigger=ONCE))
    return spark.read.parquet(f"{run}/table").select(*LAYOUT_B_COLUMNS)


def bulk_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every flight-log line, stripped, as one message; returns the messages and the sent count."""
    run = run_folder(spark, "bulk_publish")
    sink = Topic.parquet(f"{run}/topic", name="flight_log_lines")
    published = publish(read_table(spark, base_dir, "flight_log_lines"), sink, id_col="line_id", text_col="line")
    sent = read_published(spark, sink, "flight_log_lines")
    return sent.select(header_value("line_id").cast("bigint").alias("line_id"),
                       F.col("value").cast("string").alias("value"), F.lit(published).cast("bigint").alias("published"))


def store_cleanup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the reading store with one document per timestamp, the others going to an archive; returns the new store.

    The archive is written first and the old store is left as it is, so a job
    that stops halfway loses nothing and can be run again.
    """
    run = run_folder(spark, "store_cleanup_job")
    marked = mark_surplus(read_table(spark, base_dir, "reading_store"))
    table_sinks.write_parquet(marked.where("surplus").drop("surplus"), f"{run}/archive", mode="overwrite")
    table_sinks.write_parquet(marked.where("not surplus").drop("surplus"), f"{run}/store", mode="overwrite")
    return spark.read.parquet(f"{run}/store")


def load_flight_logs(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Load flight-log lines into a table by day, and malformed ones into a quarantine table.

    Both tables are also partitioned by source file, so loading a file again
    replaces its rows and leaves those of other files alone.
    """
    rows = materialize(typed_lines(lines))
    good = rows.where("not malformed").drop("line", "malformed").withColumn("log_day", F.to_date("log_time"))
    bad = rows.where("malformed").select("file_name", "line_id", "line")
    for part, path, keys in ((good, table_path, ("log_day", "file_name")), (bad, quarantine_path, ("file_name",))):
        part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def flight_log_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load flight-log lines into a typed table partitioned by day, setting malformed lines aside; returns the table."""
    run = run_folder(spark, "flight_log_table_job")
    load_flight_logs(read_table(spark, base_dir, "flight_log_lines"), f"{run}/table", f"{run}/quarantine")
    schema = """line_id BIGINT, log_time TIMESTAMP_NTZ, drone_serial STRING, lat DOUBLE, lon DOUBLE, alt_m DOUBLE,
                speed_mps DOUBLE, battery_pct INT, status STRING"""
    return spark.read.schema(schema).parquet(f"{run}/table").select("line_id", *FLIGHT_FIELDS)


def load_csv_to_jdbc(spark: SparkSession, csv_path: str, url: str | None = None, table: str | None = None,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read CSV files as all-string columns and, with a database ``url``, overwrite ``table`` with them."""
    frame = read_csv_strings(spark, csv_path)
    if url:
        table_sinks.write_jdbc(frame, url, table, properties or {}, mode="overwrite")
    return frame
