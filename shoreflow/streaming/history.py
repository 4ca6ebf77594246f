"""Keeping the status history of every beach while readings arrive, also late ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoreflow.functions.times import utc_date
from shoreflow.operators import history, sensors
from shoreflow.sinks.tables import of_days, read_batches, write_batch
from shoreflow.sources.topics import Topic, read_topic_stream
from shoreflow.streaming.jobs import start


def beach_status_history_job(spark: SparkSession, source: Topic, history_path: str, checkpoint: str,
                             trigger: dict | None = None, max_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the periods of each beach's sensor status by reading time, and correct them when late readings arrive.

    Each batch stores its readings by day and works out anew the hours that
    they belong to, from these hours' readings of all batches. The work of a
    batch grows with the hours that it touches, not with the history. A
    replayed batch replaces its rows. :func:`read_history` joins the hours.
    """
    stream = read_topic_stream(spark, source, max_per_trigger=max_per_trigger)
    readings_path, runs_path = f"{history_path}/readings", f"{history_path}/hours"

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = history.status_readings(sensors.validate_layout_b(batch, keep_arrival=True))
        write_batch(new.withColumn("day", utc_date(F.col("ts"))), readings_path, batch_id, partition_by=["day"])
        stored = read_batches(session, readings_path, schema=f"{history.READING}, batch_id INT, day DATE", before=batch_id + 1)
        touched = stored.where(F.col("batch_id") == batch_id).select("day", "beach", "hour").distinct()
        rows = of_days(stored, touched, "day", ["day", "beach", "hour"]).drop("day", "batch_id")
        write_batch(history.hour_runs(history.last_arrived(rows)), runs_path, batch_id)

    return start(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process), trigger)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The status periods after the last batch of :func:`beach_status_history_job`."""
    runs = read_batches(spark, f"{history_path}/hours", schema=f"{history.HOUR_RUN}, batch_id INT")
    if runs is None:
        runs = spark.createDataFrame([], f"{history.HOUR_RUN}, batch_id INT")
    newest = runs.groupBy("beach", "hour").agg(F.max("batch_id").alias("batch_id"))
    return history.status_periods(runs.join(newest, ["beach", "hour", "batch_id"]).drop("batch_id"))
