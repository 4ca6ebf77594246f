"""Long-running jobs over message topics, each resumable from its checkpoint.

Every job takes its source topic, output locations and checkpoint location as
arguments and returns the started :class:`StreamingQuery`. ``trigger`` is
passed to ``writeStream.trigger`` (for example ``{"processingTime": "5
seconds"}``, or ``{"availableNow": True}`` to consume what is there and stop).

Exactly-once output comes from one of two mechanisms:

- file sinks (Parquet tables and Parquet topics) record committed files in a
  log next to the data, so a restarted query never duplicates or loses a file;
- ``foreachBatch`` jobs write each micro-batch under its own ``batch_id``
  folder in overwrite mode, so a replayed batch replaces its earlier attempt.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoreflow.operators import documents, feeds, orders, routing, sensors
from shoreflow.operators.validate import OK
from shoreflow.functions.times import utc_date
from shoreflow.operators.timeseries import ARRIVAL
from shoreflow.session import materialize
from shoreflow.sinks.documents import replace_documents
from shoreflow.sinks.tables import Snapshots, batch_path, latest_batch, of_days, read_batches, write_batch, write_parquet
from shoreflow.sinks.topics import as_messages, lineage_headers, stream_messages, write_messages
from shoreflow.sources.topics import Topic, read_topic, read_topic_stream

_log = logging.getLogger(__name__)

CLEAN_TOPIC = "CleanSensorData"
ORDER_TRIGGER = {"processingTime": "5 seconds"}
WORD_TRIGGER = {"processingTime": "60 seconds"}


def start(writer, trigger: dict | None, name: str | None = None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None):
    writer = (df.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return writer.partitionBy(*partition_by) if partition_by else writer


# ---------------------------------------------------------------- sensor tables

def sensor_table_job(spark: SparkSession, source: Topic, table_path: str, checkpoint: str,
                     trigger: dict | None = None, max_per_trigger: int | None = None) -> StreamingQuery:
    """Replay the layout A topic and append every validated reading to a Parquet table."""
    stream = read_topic_stream(spark, source, starting_offsets="earliest", max_per_trigger=max_per_trigger)
    readings = sensors.validate_layout_a(stream)
    return start(_file_sink(readings, table_path, checkpoint), trigger, None)


def sensor_archive_job(spark: SparkSession, source: Topic, archive_path: str) -> None:
    """Replay the whole layout A topic and overwrite the Parquet archive with its validated readings.

    A batch job: rerunning it gives the same archive, whatever it held before.
    """
    write_parquet(sensors.validate_layout_a(read_topic(spark, source)), archive_path, mode="overwrite")


def sensor_clean_job(spark: SparkSession, source: Topic, clean_topic: Topic, checkpoint: str,
                     trigger: dict | None = None, max_per_trigger: int | None = None) -> StreamingQuery:
    """Replay the layout B topic and publish each validated line as a clean JSON document."""
    stream = read_topic_stream(spark, source, starting_offsets="earliest", max_per_trigger=max_per_trigger)
    readings = sensors.validate_layout_b(stream)
    messages = as_messages(readings, documents.clean_document(readings), clean_topic.name,
                           headers=lineage_headers(F.col("partition"), F.col("offset")))
    return start(stream_messages(messages, clean_topic, checkpoint), trigger)


def clean_topic_to_table(spark: SparkSession, source: Topic, table_path: str, checkpoint: str,
                         trigger: dict | None = None, max_per_trigger: int | None = None) -> StreamingQuery:
    """Land decoded clean documents in a Parquet table partitioned by the UTC date of the reading."""
    stream = read_topic_stream(spark, source, max_per_trigger=max_per_trigger)
    decoded = documents.decode_clean_json(stream).select(*documents.DECODED_COLUMNS)
    dated = decoded.withColumn("ts_date", utc_date(F.col("ts")))
    return start(_file_sink(dated, table_path, checkpoint, ["ts_date"]), trigger)


def order_topic_to_table(spark: SparkSession, source: Topic, table_path: str, checkpoint: str,
                         trigger: dict | None = None, max_per_trigger: int | None = None) -> StreamingQuery:
    """Land parsed orders in a Parquet table."""
    stream = read_topic_stream(spark, source, max_per_trigger=max_per_trigger)
    return start(_file_sink(orders.parse_orders(stream), table_path, checkpoint), trigger)


def raw_topic_archive(spark: SparkSession, sources: list[Topic], archive_path: str, checkpoint: str,
                      trigger: dict | None = None, max_per_trigger: int | None = None) -> StreamingQuery:
    """Land every message of several topics unchanged, partitioned by topic and broker date.

    The topics are unioned into one query so that one file-sink log owns the
    archive folder.
    """
    streams = [feeds.with_broker_date(read_topic_stream(spark, t, starting_offsets="earliest",
                                                        max_per_trigger=max_per_trigger)) for t in sources]
    union = reduce(DataFrame.unionByName, streams)
    return start(_file_sink(union, archive_path, checkpoint, ["topic", "broker_date"]), trigger)


# ---------------------------------------------------------------- store and dedup

def _doc_id(partition, offset):
    """A 24-hex-digit document id derived from the source message, stable across replays."""
    return F.lower(F.concat(F.lpad(F.hex(partition.cast("bigint")), 8, "0"), F.lpad(F.hex(offset), 16, "0")))


def store_key_view(spark: SparkSession, keys_path: str, before_batch: int, days: DataFrame) -> DataFrame:
    """Stored keys of the given UTC days (``key_day``) plus the Error key, from batches before ``before_batch``.

    Keys are in folders by day, and joined by day, so only those days' files
    are read.
    """
    keys = read_batches(spark, keys_path, schema="ts_ms BIGINT, is_error BOOLEAN, batch_id INT, key_day DATE",
                        before=before_batch)
    return of_days(keys, days, "key_day", ["key_day"]).unionByName(keys.where(F.col("key_day").isNull()))


def sensor_store_job(spark: SparkSession, source: Topic, existing_store: DataFrame, store_path: str,
                     output_path: str, clean_topic: Topic, checkpoint: str, trigger: dict | None = None,
                     max_per_trigger: int | None = None, keys_path: str | None = None,
                     document_sink: dict[str, str] | None = None) -> StreamingQuery:
    """Store and publish only the first layout B reading of each timestamp not yet stored.

    The keys of ``existing_store`` are parsed once into a key table
    (``keys_path``, default ``<store_path>_keys``) partitioned by the UTC day
    of the key, when the job first starts. Per micro-batch: validate (the
    validated rows are kept for the batch), read only the key-table days the
    batch's readings fall on plus the Error key, anti-join, keep the first
    arrival per key, then write the kept rows, their keys, their store
    documents and their clean-topic messages. The work of a batch grows with
    the batch and the days it touches, not with the store's history. Every
    write is batch-versioned and the key view leaves out the batch being
    written, so a replayed batch reproduces the same output instead of
    finding its own documents. ``document_sink`` (arguments of
    :func:`replace_documents`) also sends the documents, with a column for each field, to a document store.
    """
    keys_path = keys_path or f"{store_path.rstrip('/')}_keys"
    if latest_batch(spark, keys_path) is None:
        write_batch(documents.key_table(documents.store_keys(existing_store)), keys_path, -1, partition_by=["key_day"])
    stream = read_topic_stream(spark, source, starting_offsets="earliest", max_per_trigger=max_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        readings = sensors.validate_layout_b(batch, keep_arrival=True).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = readings.select(documents.key_day(F.unix_millis("timestamp")).alias("key_day")).distinct()
            keys = store_key_view(session, keys_path, batch_id, days)
            firsts = documents.first_per_timestamp(documents.unseen_keys(readings, keys))
            write_batch(firsts, output_path, batch_id)
        finally:
            readings.unpersist()
        kept = session.read.parquet(batch_path(output_path, batch_id))
        new_keys = kept.select(F.unix_millis("timestamp").alias("ts_ms"),
                               (F.col("timestamp_status") != OK).alias("is_error"))
        write_batch(documents.key_table(new_keys), keys_path, batch_id, partition_by=["key_day"])
        docs = kept.select(_doc_id(F.col("partition"), F.col("offset")).alias("_id"),
                           documents.clean_document(kept).alias("doc"))
        write_batch(docs, store_path, batch_id)
        if document_sink:
            replace_documents(documents.document_fields(session.read.parquet(batch_path(store_path, batch_id))), batch_id=batch_id, **document_sink)
        messages = as_messages(kept, documents.clean_document(kept), clean_topic.name,
                               headers=lineage_headers(F.col("partition"), F.col("offset")))
        if clean_topic.fmt == "kafka":
            write_messages(messages, clean_topic)
        else:
            write_batch(messages, clean_topic.path, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return start(writer, trigger)


def dedup_within_watermark(spark: SparkSession, source: Topic, table_path: str, checkpoint: str,
                           delay: str = "1 day", trigger: dict | None = None,
                           max_per_trigger: int | None = None) -> StreamingQuery:
    """Stream-deduplicate layout B readings by millisecond timestamp with bounded state.

    ``dropDuplicatesWithinWatermark`` keeps each key's state only until the
    watermark passes it, so state stays bounded on an endless stream; a copy
    arriving later than that is treated as new. The watermark follows the
    broker's receive time, which no sensor can set: a wrong reading time never
    makes other readings late. Readings without a valid timestamp share one
    key, as in the document store.
    """
    stream = read_topic_stream(spark, source, starting_offsets="earliest", max_per_trigger=max_per_trigger)
    readings = sensors.validate_layout_b(stream, keep_arrival=True)
    keyed = readings.withColumn("ts_ms", F.when(F.col("timestamp_status") == OK, F.unix_millis(F.col("timestamp"))))
    deduped = keyed.withWatermark("broker_time", delay).dropDuplicatesWithinWatermark(["ts_ms"])
    return start(_file_sink(deduped.drop("ts_ms", "broker_time"), table_path, checkpoint), trigger)


# ---------------------------------------------------------------- series and upserts

def temperature_series_job(spark: SparkSession, source: Topic, snapshot_path: str, checkpoint: str,
                           n: int = 10, trigger: dict | None = None,
                           max_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a snapshot of the last ``n`` temperature points by arrival, for the live chart.

    Sorting an unaggregated stream is not allowed, and one global state key
    would put every row in one task; instead each micro-batch takes its own
    top ``n`` (a take-ordered, ``n`` rows per task) and merges it with the
    previous snapshot, written under the batch id.
    """
    stream = read_topic_stream(spark, source, max_per_trigger=max_per_trigger)
    points = documents.decode_clean_json(stream).where(F.col("ts").isNotNull()).select(
        "partition", "offset", *ARRIVAL[:1], F.col("local_time").alias("x"), F.col("water_temperature").alias("y"))
    order = [F.col(c).desc() for c in ARRIVAL]
    snapshots = Snapshots(snapshot_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        candidates = batch.orderBy(*order).limit(n)
        if snapshots.has_previous(session, batch_id):
            candidates = candidates.unionByName(session.read.parquet(batch_path(snapshot_path, batch_id - 1)))
        snapshots.write(candidates.orderBy(*order).limit(n), batch_id)

    writer = points.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return start(writer, trigger)


def beach_status_upsert(spark: SparkSession, source: Topic, table_path: str, checkpoint: str,
                        trigger: dict | None = None, max_per_trigger: int | None = None) -> StreamingQuery:
    """Keep one row per beach with its latest reading, replacing rows in place as readings arrive.

    The latest reading per beach is streaming state (``max_by`` over reading
    time, then arrival), emitted in update mode; each micro-batch merges the
    updated beaches into a new batch-versioned version of the table.
    """
    stream = read_topic_stream(spark, source, starting_offsets="earliest", max_per_trigger=max_per_trigger)
    readings = sensors.validate_layout_b(stream, keep_arrival=True).where(
        (F.col("timestamp_status") == OK) & (F.col("beach_status") == OK))
    order = F.struct("timestamp", "broker_time", "partition", "offset")
    payload = F.struct(F.col("timestamp").alias("event_time"), "water_temperature", "turbidity", "battery_life",
                       "partition", "offset", F.col("broker_time"))
    latest = readings.groupBy("beach").agg(F.max_by(payload, order).alias("r")).select("beach", "r.*")
    versions = Snapshots(table_path)

    def process(updated: DataFrame, batch_id: int) -> None:
        session = updated.sparkSession
        table = updated
        if versions.has_previous(session, batch_id):
            kept = session.read.parquet(batch_path(table_path, batch_id - 1)).join(updated.select("beach"), "beach",
                                                                               "left_anti")
            table = kept.unionByName(updated)
        versions.write(table, batch_id)

    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(process)
    return start(writer, trigger)


# ---------------------------------------------------------------- orders and words

def order_totals_job(spark: SparkSession, source: Topic, checkpoint: str, updates_path: str | None = None,
                     console: int = 1000, trigger: dict | None = ORDER_TRIGGER,
                     max_per_trigger: int | None = None) -> StreamingQuery:
    """Running order totals per country and city, emitting only the groups each trigger touched.

    State never expires. Up to ``console`` of each trigger's updated groups are
    printed, untruncated. With ``updates_path`` all of them are written under the batch id, so
    the latest total of every group can be read back.
    """
    stream = read_topic_stream(spark, source, starting_offsets="latest", max_per_trigger=max_per_trigger) \
        if source.fmt == "kafka" else read_topic_stream(spark, source, max_per_trigger=max_per_trigger)
    totals = orders.order_totals(orders.parse_orders(stream))

    def process(updated: DataFrame, batch_id: int) -> None:
        if updates_path:
            write_batch(updated, updates_path, batch_id)
            updated = updated.sparkSession.read.parquet(batch_path(updates_path, batch_id))
        if console:
            updated.show(console, truncate=False)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(process)
    return start(writer, trigger)


def latest_group_totals(spark: SparkSession, updates_path: str) -> DataFrame:
    """The last emitted row of each (country, city) group across all batches of :func:`order_totals_job`."""
    updates = spark.read.parquet(updates_path)
    last = updates.groupBy("order_country_name", "order_city_name").agg(
        F.max_by("total_order_amount", "batch_id").alias("total_order_amount"))
    return last


class RecordCountReporter:
    """Logs the ``records`` metric a query observes, once per micro-batch: ``Number of records: n``."""

    def __init__(self, metric: str = "records_per_batch"):
        self.metric = metric

    def listener(self):
        from pyspark.sql.streaming import StreamingQueryListener

        metric = self.metric

        class _Listener(StreamingQueryListener):
            def onQueryStarted(self, event):
                pass

            def onQueryProgress(self, event):
                observed = event.progress.observedMetrics.get(metric)
                if observed is not None:
                    _log.info("batch %s: Number of records: %s", event.progress.batchId, observed["records"])

            def onQueryIdle(self, event):
                pass

            def onQueryTerminated(self, event):
                pass

        return _Listener()


def records_per_batch(query: StreamingQuery) -> list[tuple[int, int]]:
    """``(batch id, parsed events)`` for the recent micro-batches of a :func:`word_routing_job` query."""
    counts = []
    for progress in query.recentProgress:
        observed = (progress.get("observedMetrics") or {}).get("records_per_batch")
        if observed is not None:
            counts.append((progress["batchId"], int(observed["records"])))
    return counts


def word_routing_job(spark: SparkSession, source: Topic, dictionary: DataFrame, out_topic: Topic, checkpoint: str,
                     trigger: dict | None = WORD_TRIGGER, max_per_trigger: int | None = None,
                     report_counts: bool = False) -> StreamingQuery:
    """Route word events to a keyword-hit topic and a topic-mention topic, counting records per batch.

    Each output row is published to the topic named in its ``out_topic``
    column. The number of parsed events of every micro-batch is the observed
    metric ``records_per_batch.records`` in the query's progress; with
    ``report_counts`` a listener also logs it for every batch.
    """
    if report_counts:
        spark.streams.addListener(RecordCountReporter().listener())
    stream = read_topic_stream(spark, source, max_per_trigger=max_per_trigger)
    parsed = routing.parse_events(stream)
    observed = parsed.observe("records_per_batch", F.count_if(F.col("is_object")).alias("records"))
    events = observed.where(F.col("word").isNotNull())
    routed = routing.route(events, dictionary)
    messages = as_messages(routed, routing.routed_json(), F.col("out_topic"),
                           headers=lineage_headers(F.col("partition"), F.col("offset")))
    return start(stream_messages(messages, out_topic, checkpoint), trigger)


# ---------------------------------------------------------------- event-time windows

# How far an event's own time may lie ahead of its arrival: clock differences and time zones, no more.
AHEAD_TOLERANCE = "1 day"


def set_aside_ahead(rows: DataFrame, event_time: str, tolerance: str = AHEAD_TOLERANCE) -> tuple[DataFrame, DataFrame]:
    """(rows to aggregate, rows dated more than ``tolerance`` after their ``broker_time``).

    A watermark follows the latest event time. One row from the far future
    would close every window and make all later rows late, so such rows go to
    a table of their own before the watermark sees them.
    """
    ahead = F.col(event_time) > F.col("broker_time") + F.expr(f"INTERVAL {tolerance}")
    return rows.where(~ahead), rows.where(ahead)


def _windows_and_ahead(rows: DataFrame, ahead: DataFrame, table_path: str, checkpoint: str,
                       trigger: dict | None) -> tuple[StreamingQuery, StreamingQuery]:
    return (start(_file_sink(rows, table_path, checkpoint), trigger),
            start(_file_sink(ahead, f"{table_path.rstrip('/')}_ahead", f"{checkpoint.rstrip('/')}_ahead"), trigger))

def watermarked_hourly_temperature(spark: SparkSession, source: Topic, table_path: str, checkpoint: str,
                                   delay: str = "2 hours", trigger: dict | None = None,
                                   max_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Hourly per-beach temperature statistics by reading time, each hour emitted once it closes.

    The watermark trails the latest reading time by ``delay``; an hour is
    final (and appended) once the watermark passes its end, and readings
    arriving after that are dropped, which keeps the aggregation state bounded.
    A second query writes readings dated well ahead of their arrival to
    ``<table_path>_ahead``; both queries are returned.
    """
    stream = read_topic_stream(spark, source, starting_offsets="earliest", max_per_trigger=max_per_trigger)
    ok, ahead = set_aside_ahead(sensors.validate_layout_b(stream, keep_arrival=True).where(
        (F.col("timestamp_status") == OK) & (F.col("beach_status") == OK)
        & (F.col("water_temperature_status") == OK) & ~F.isnan("water_temperature")), "timestamp")
    hourly = ok.withWatermark("timestamp", delay).groupBy(F.window("timestamp", "1 hour").alias("w"), "beach").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("water_temperature").alias("avg_temperature"),
        F.min("water_temperature").alias("min_temperature"), F.max("water_temperature").alias("max_temperature"))
    rows = hourly.select("beach", F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"),
                         "readings", "avg_temperature", "min_temperature", "max_temperature")
    return _windows_and_ahead(rows, ahead, table_path, checkpoint, trigger)


def windowed_order_totals_stream(spark: SparkSession, source: Topic, table_path: str, checkpoint: str,
                                 window: str = "1 hour", delay: str = "2 hours", trigger: dict | None = None,
                                 max_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Order totals per country in tumbling windows of the orders' own time, emitted once each window closes.

    Order times are wall-clock texts; they are read as UTC instants. Orders
    without a valid time have no event time and are left out. A second query
    writes orders dated well ahead of their arrival to ``<table_path>_ahead``;
    both queries are returned.
    """
    stream = read_topic_stream(spark, source, max_per_trigger=max_per_trigger)
    parsed = orders.parse_orders(stream).withColumn(
        "event_time", F.to_utc_timestamp(orders.parse_order_time(F.col("order_datetime")).cast("timestamp"),
                                         F.current_timezone()))
    timed, ahead = set_aside_ahead(parsed.where(F.col("event_time").isNotNull()), "event_time")
    totals = timed.withWatermark("event_time", delay).groupBy(
        F.window("event_time", window).alias("w"), "order_country_name").agg(
        F.count(F.lit(1)).alias("orders"), orders.money_sum("order_amount").alias("total_amount"))
    rows = totals.select("order_country_name", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "orders", "total_amount")
    return _windows_and_ahead(rows, ahead, table_path, checkpoint, trigger)
