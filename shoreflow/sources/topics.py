"""Reading message topics as batch or streaming DataFrames.

A topic is either a Kafka topic or a Parquet dump of one (files with the
columns a Kafka reader returns). Both give the same DataFrame shape:
``key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
timestamp TIMESTAMP, timestampType INT``, so every operator downstream works
on either.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

TOPIC_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``fmt="kafka"``: ``name`` is the Kafka topic and ``options`` carries at
    least ``kafka.bootstrap.servers``. ``fmt="parquet"``: ``path`` is a folder
    of Parquet files with the topic columns, or one such file.
    """

    name: str
    fmt: str = "parquet"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def parquet(path: str, name: str | None = None) -> "Topic":
        return Topic(name=name or os.path.basename(path.rstrip("/")), fmt="parquet", path=path)

    @staticmethod
    def kafka(name: str, bootstrap_servers: str, **options: str) -> "Topic":
        return Topic(name=name, fmt="kafka", options={"kafka.bootstrap.servers": bootstrap_servers, **options})


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All messages of a topic from its first offset, as a batch DataFrame."""
    if topic.fmt == "kafka":
        return (spark.read.format("kafka").option("subscribe", topic.name)
                .option("startingOffsets", "earliest").option("endingOffsets", "latest")
                .options(**topic.options).load())
    return spark.read.schema(TOPIC_SCHEMA).parquet(topic.path)


def read_topic_stream(spark: SparkSession, topic: Topic, *, starting_offsets: str = "earliest",
                      max_per_trigger: int | None = None) -> DataFrame:
    """A topic as an unbounded streaming DataFrame.

    For Kafka, ``starting_offsets`` chooses replay (``earliest``) or tail
    (``latest``) and ``max_per_trigger`` caps offsets per micro-batch. For a
    Parquet topic the folder is watched for new files; ``max_per_trigger``
    caps files per micro-batch. A single file is read through its folder
    with a glob filter, since file streams watch folders.
    """
    if topic.fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", topic.name)
                  .option("startingOffsets", starting_offsets).options(**topic.options))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    path = topic.path
    if path.endswith(".parquet") and not _is_directory(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()
