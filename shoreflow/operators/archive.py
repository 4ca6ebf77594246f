"""Checking a stored copy of a topic against the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreflow.session import materialize
from shoreflow.sources.topics import TOPIC_COLUMNS

MESSAGE = ["topic", "partition", "offset"]
CONTENT = ["key", "value", "timestamp", "timestampType"]
BLOCK = 256


def _digests(messages: DataFrame, side: int) -> DataFrame:
    """Per block of offsets: how many messages it has, and sums of their hashes, which no order changes."""
    columns = [*MESSAGE, *CONTENT]
    own = F.xxhash64(*columns, *(F.col(name).isNull() for name in columns))
    rows = messages.select("topic", "partition", F.floor(F.col("offset") / F.lit(BLOCK)).alias("block"), own.alias("own"))
    low, high = F.col("own").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("own", 32)
    return rows.groupBy("topic", "partition", "block").agg(
        F.struct(F.count("*"), F.sum(low), F.sum(high), F.bit_xor(F.hash("own").cast("long") * F.col("own").bitwiseAND(0x7FFFFFFF))).alias("digest")
    ).withColumn("side", F.lit(side))


def archive_findings(topic: DataFrame, archive: DataFrame) -> DataFrame:
    """Messages for which ``archive`` is wrong: ``lost``, ``added``, ``altered`` or ``repeated``, with their rows there (``archived``).

    Both sides are reduced to digests of blocks of offsets first. Only messages
    in blocks whose digests differ are compared, byte for byte, so a sound
    archive costs one scan and hardly any exchange. The messages of ``topic``
    are taken as right, and each of them as there once.
    """
    blocks = _digests(topic, 0).union(_digests(archive, 1)).groupBy("topic", "partition", "block")
    doubtful = materialize(blocks.agg(F.count("*").alias("sides"), F.min("digest").alias("a"), F.max("digest").alias("b"))
                           .where("sides < 2 or a != b").select("topic", "partition", "block"))

    def suspects(messages: DataFrame, content: str) -> DataFrame:
        rows = messages.select(*MESSAGE, F.struct(*CONTENT).alias(content), F.floor(F.col("offset") / F.lit(BLOCK)).alias("block"))
        return rows.join(doubtful, ["topic", "partition", "block"], "left_semi").drop("block")

    pairs = suspects(topic, "sent").dropDuplicates(MESSAGE).join(suspects(archive, "stored"), MESSAGE, "full")
    compared = pairs.groupBy(*MESSAGE).agg(
        F.count("stored").alias("archived"), F.count("sent").alias("sent"), F.count_if(~F.col("sent").eqNullSafe(F.col("stored"))).alias("different"))
    finding = (F.when(F.col("archived") == 0, "lost").when(F.col("sent") == 0, "added").when(F.col("different") > 0, "altered")
               .when(F.col("archived") > 1, "repeated"))
    return compared.select(*MESSAGE, finding.alias("finding"), "archived").where(F.col("finding").isNotNull())


def repaired_archive(topic: DataFrame) -> DataFrame:
    """What the archive should hold: every message of the topic once, unchanged."""
    return topic.select(*TOPIC_COLUMNS).dropDuplicates(MESSAGE)
