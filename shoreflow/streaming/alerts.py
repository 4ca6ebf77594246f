"""Following a raw sensor topic and raising malfunction alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoreflow.operators import sensors
from shoreflow.operators.alerts import ALERT_COLUMNS, as_alerts, fault_runs
from shoreflow.sinks.tables import batch_path, latest_batch, path_exists, write_batch
from shoreflow.sinks.topics import as_messages, lineage_headers, write_messages
from shoreflow.sources.topics import Topic, read_topic_stream
from shoreflow.streaming.jobs import start

ALERT_TOPIC = "SensorAlerts"
_STORED = ("partition INT, offset BIGINT, beach STRING, opened_at TIMESTAMP, closed_at TIMESTAMP, faulty_readings BIGINT, "
           "carried BOOLEAN, closing STRUCT<broker_time: TIMESTAMP, partition: INT, offset: BIGINT>, batch_id INT")


def _events(alerts: DataFrame) -> DataFrame:
    """One row for each alert that opened and each that closed in a batch, with the message that caused it."""
    def event(rows: DataFrame, name: str, partition: str, offset: str, at: str) -> DataFrame:
        body = F.struct(F.lit(name).alias("event"), "beach", "opened_at", "closed_at", "faulty_readings")
        return rows.select("beach", F.to_json(body).alias("body"), F.col(partition).alias("partition"), F.col(offset).alias("offset"), F.col(at).alias("at"))

    opened = alerts.where(~F.col("carried")).withColumns({"closed_at": F.lit(None).cast("timestamp"), "faulty_readings": F.lit(1)})
    return event(opened, "opened", "partition", "offset", "opened_at").union(
        event(alerts.where(F.col("closed_at").isNotNull()), "closed", "closing.partition", "closing.offset", "closed_at"))


def sensor_alert_job(spark: SparkSession, source: Topic, alerts_path: str, alert_topic: Topic, checkpoint: str,
                     trigger: dict | None = None, max_per_trigger: int | None = None) -> StreamingQuery:
    """Raise an alert when a beach's sensor starts to malfunction, and close it when the sensor recovers.

    Each batch writes the alerts that it closed or left open to a folder of its own, and
    takes up those that the batch before left open, at most one a beach. A
    replayed batch replaces its folder. One message is published when an alert
    opens and one when it closes. To Kafka, a replayed batch sends its messages
    again, with the same headers (source partition and offset) to tell them by.
    """
    stream = read_topic_stream(spark, source, max_per_trigger=max_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        runs = fault_runs(sensors.validate_layout_b(batch, keep_arrival=True)).withColumn("carried", F.lit(False))
        before = batch_path(alerts_path, batch_id - 1)
        if batch_id > 0 and path_exists(session, before):
            # What was open continues as the part before the beach's first good reading of this batch.
            still = session.read.schema(_STORED).parquet(before).where(F.col("closed_at").isNull())
            opening = F.struct(F.col("opened_at").alias("broker_time"), "partition", "offset")
            kind = runs.schema["after"].dataType
            runs = runs.union(still.select("beach", F.lit(None).cast(kind), opening, F.lit(None).cast(kind), "faulty_readings", F.lit(True)))
            runs = runs.groupBy("beach", "after").agg(F.min("opening").alias("opening"), F.min("closing").alias("closing"),
                                                      F.sum("faulty_readings").alias("faulty_readings"), F.max("carried").alias("carried"))
        write_batch(as_alerts(runs, "carried", "closing"), alerts_path, batch_id)
        events = _events(session.read.schema(_STORED).parquet(batch_path(alerts_path, batch_id)))
        messages = as_messages(events, F.col("body"), alert_topic.name, headers=lineage_headers(F.col("partition"), F.col("offset")),
                               key=F.col("beach"))
        if alert_topic.fmt == "kafka":
            write_messages(messages, alert_topic)
        else:
            write_batch(messages, alert_topic.path, batch_id)

    return start(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process), trigger)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Every alert that :func:`sensor_alert_job` has raised, once: closed ones, and those still open after the last batch."""
    last = latest_batch(spark, alerts_path)
    if last is None:
        return spark.createDataFrame([], _STORED).select(*ALERT_COLUMNS)
    rows = spark.read.schema(_STORED).parquet(alerts_path)
    return rows.where(F.col("closed_at").isNotNull() | (F.col("batch_id") == last)).select(*ALERT_COLUMNS)
