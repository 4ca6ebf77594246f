"""Feed-health operators over raw topic messages: retries, offset gaps, raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreflow.functions.text import is_connection_error, is_valid_utf8
from shoreflow.functions.times import utc_date
from shoreflow.operators.ordered import running_max
from shoreflow.session import materialize
from shoreflow.sources.topics import TOPIC_COLUMNS


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once on a topic, with the first-arrived copy.

    Grouping is on the payload bytes, with ``count`` and ``min_by`` as partial
    aggregates: each payload crosses the network at most once per task, and a
    payload repeated millions of times (the poller sentinel) is combined per
    task first. A digest-first plan would need a second pass that shuffles
    the payloads again once the candidate set is too large to broadcast, so
    this single exchange is the cheapest exact plan.
    """
    arrival = F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))
    first = F.struct(F.col("partition").alias("first_partition"), F.col("offset").alias("first_offset"))
    grouped = messages.where(F.col("value").isNotNull()).groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min_by(first, arrival).alias("first"))
    return grouped.where(F.col("copies") > 1).select("topic", "value", "copies", "first.*")


def offset_gaps(messages: DataFrame, offsets_per_block: int = 1 << 20) -> DataFrame:
    """Maximal runs of missing offsets between the smallest and largest offset of each partition.

    For each present offset the previous present offset is a running maximum,
    computed in offset blocks so one busy partition is spread over many tasks.
    """
    offsets = materialize(messages.select("topic", "partition", "offset").distinct())
    scanned = running_max(offsets, ["topic", "partition"], "offset", F.col("offset"),
                          F.floor(F.col("offset") / F.lit(offsets_per_block)), inclusive=False,
                          out_col="previous")
    gaps = scanned.where(F.col("offset") - F.col("previous") > 1)
    return gaps.select("topic", "partition", (F.col("previous") + 1).alias("gap_start"),
                       (F.col("offset") - 1).alias("gap_end"),
                       (F.col("offset") - F.col("previous") - 1).alias("missing"))


def feed_health(messages: DataFrame) -> DataFrame:
    """Per topic: message count, null and invalid-UTF-8 payloads, poller sentinels, partitions, and spans.

    One partial + final aggregate over the message metadata and payload bytes;
    no payload is shuffled.
    """
    partitions = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(~is_valid_utf8(F.col("value"))).alias("invalid_utf8"),
        F.count_if(is_connection_error(F.col("value"))).alias("sentinels"),
        F.min("timestamp").alias("first_broker_time"),
        F.max("timestamp").alias("last_broker_time"),
        (F.max("offset") - F.min("offset") + 1).alias("offset_span"))  # each partition counts on its own
    return partitions.groupBy("topic").agg(
        *(F.sum(c).alias(c) for c in ("messages", "null_values", "invalid_utf8", "sentinels")),
        F.count(F.lit(1)).alias("partitions"), F.min("first_broker_time").alias("first_broker_time"),
        F.max("last_broker_time").alias("last_broker_time"), F.sum("offset_span").alias("offset_span"))


def with_broker_date(messages: DataFrame) -> DataFrame:
    """Raw messages, columns unchanged, plus ``broker_date``: the UTC date of the broker time."""
    return messages.select(*TOPIC_COLUMNS, utc_date(F.col("timestamp")).alias("broker_date"))
