"""Publishing rows as topic messages, to Kafka or to a Parquet topic folder.

A message is ``key BINARY, value BINARY, topic STRING, headers``. Headers
carry the partition and offset of the message each output was derived from,
so downstream readers can trace and de-duplicate published records. Kafka
assigns partition and offset on write; a Parquet topic keeps the columns as
written. Both writers run on the executors; nothing is collected to the
driver, and a failed write fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoreflow.sources.topics import Topic

MESSAGE_COLUMNS = ("key", "value", "topic", "headers")
HEADER_TYPE = "array<struct<key:string,value:binary>>"


def lineage_headers(partition: Column, offset: Column) -> Column:
    """Headers naming the source message: ``source_partition`` and ``source_offset``."""
    return F.array(
        F.struct(F.lit("source_partition").alias("key"), partition.cast("string").cast("binary").alias("value")),
        F.struct(F.lit("source_offset").alias("key"), offset.cast("string").cast("binary").alias("value")),
    )


def header_value(name: str, headers: str = "headers") -> Column:
    """The text of header ``name``, or null."""
    match = F.filter(F.col(headers), lambda h: h.getField("key") == F.lit(name))
    return F.get(match, 0).getField("value").cast("string")


def as_messages(rows: DataFrame, value: Column, topic: str | Column, headers: Column | None = None,
                key: Column | None = None) -> DataFrame:
    """Rows as unkeyed (unless ``key``) UTF-8 messages for ``topic``."""
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    return rows.select(
        (key.cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
        value.cast("binary").alias("value"),
        topic_col.alias("topic"),
        (headers if headers is not None else F.lit(None).cast(HEADER_TYPE)).alias("headers"),
    )


def write_messages(messages: DataFrame, sink: Topic, mode: str = "append") -> None:
    """Batch-publish messages. A Parquet topic is a folder partitioned by topic name."""
    if sink.fmt == "kafka":
        messages.write.format("kafka").options(**sink.options).option("includeHeaders", "true").save()
        return
    messages.write.mode(mode).partitionBy("topic").parquet(sink.path)


def stream_messages(messages: DataFrame, sink: Topic, checkpoint: str) -> DataStreamWriter:
    """A stream writer publishing messages; exactly-once for Parquet topics (file sink log)."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if sink.fmt == "kafka":
        return writer.format("kafka").options(**sink.options).option("includeHeaders", "true")
    return writer.format("parquet").option("path", sink.path).partitionBy("topic")


def read_published(spark, sink: Topic, topic: str | None = None) -> DataFrame:
    """Messages previously published to a Parquet topic folder (optionally one topic)."""
    df = spark.read.parquet(sink.path)
    return df.where(F.col("topic") == topic) if topic else df
