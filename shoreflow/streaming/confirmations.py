"""Following two sensor topics together, to find readings that the other layout does not confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoreflow.operators.sensors import unified_readings
from shoreflow.session import materialize
from shoreflow.sinks.tables import Snapshots, batch_path, write_batch
from shoreflow.sources.topics import Topic, read_topic_stream
from shoreflow.streaming.jobs import start

_SECOND = 1_000_000
LATEST_ARRIVAL = 24 * 3600 * _SECOND  # a reading that arrives later than this after its time does not count
TOLERANCE = 600 * _SECOND

PENDING = "partition INT, offset BIGINT, beach STRING, event_time TIMESTAMP"
SLOTS = "beach STRING, slot BIGINT, first BIGINT, last BIGINT"
PROGRESS = "layout STRING, latest BIGINT, counted BIGINT, late BIGINT, future_dated BIGINT"


def unconfirmed(readings_a: DataFrame, slots: DataFrame) -> DataFrame:
    """The layout A readings without a layout B reading of their beach at most ten minutes earlier or later.

    ``slots`` has the first and last layout B reading of each beach and slot
    of ten minutes. That is enough: any reading of the same slot confirms, and
    of the slots beside it the last or the first one is the nearest.
    """
    near = slots.select("beach", F.expr("""stack(3, slot, true, null, null, slot + 1, null, last, null, slot - 1, null, null, first)
                                           as (slot, same, before, after)"""))
    near = near.groupBy("beach", "slot").agg(F.max("same").alias("same"), F.max("before").alias("before"), F.min("after").alias("after"))
    time = F.unix_micros("event_time")
    confirmed = F.coalesce("same", F.lit(False)) | F.coalesce(time - F.col("before") <= TOLERANCE, F.lit(False)) \
        | F.coalesce(F.col("after") - time <= TOLERANCE, F.lit(False))
    return readings_a.withColumn("slot", _slot(time)).join(near, ["beach", "slot"], "left").where(~confirmed).select(*readings_a.columns)


def _slot(micros: Column) -> Column:
    return F.floor(micros / F.lit(TOLERANCE))


def unconfirmed_readings_job(spark: SparkSession, source_a: Topic, source_b: Topic, report_path: str, state_path: str, checkpoint: str,
                             trigger: dict | None = None, max_per_trigger: int | None = None) -> StreamingQuery:
    """Report each layout A reading that no layout B reading of its beach confirms within ten minutes.

    A reading is reported once both topics have brought readings more than a
    day and ten minutes after it, as nothing that still counts can confirm it
    then. Until then it is kept in ``state_path``, beside the first and last
    layout B reading of each ten minutes; what can no longer matter is left
    out of the next version. Each batch starts from the version before it and
    writes its reports under its own number, so a replayed batch repeats none.

    ``<state_path>/progress`` counts the readings of each layout, also those
    left out because they came over a day late or are dated after their arrival.
    """
    stream = unified_readings(read_topic_stream(spark, source_a, max_per_trigger=max_per_trigger),
                              read_topic_stream(spark, source_b, max_per_trigger=max_per_trigger), keep_statuses=True)
    stream = stream.where(F.col("beach").isNotNull() & F.col("event_time").isNotNull()).select(
        "layout", "partition", "offset", "beach", "event_time", (F.unix_micros("broker_time") - F.unix_micros("event_time")).alias("delay"))
    versions = {name: (Snapshots(f"{state_path}/{name}"), schema) for name, schema in
                (("pending", PENDING), ("slots", SLOTS), ("progress", PROGRESS))}

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def before(name: str) -> DataFrame:
            stored, schema = versions[name]
            if stored.has_previous(session, batch_id):
                return session.read.schema(schema).parquet(batch_path(stored.root, batch_id - 1))
            return session.createDataFrame([], schema)

        def write(name: str, rows: DataFrame) -> None:
            versions[name][0].write(rows, batch_id)

        rows = materialize(batch)
        counts = F.col("delay").between(0, LATEST_ARRIVAL)
        time = F.unix_micros("event_time")
        progress = rows.groupBy("layout").agg(
            F.max(F.when(counts, time)).alias("latest"), F.count_if(counts).alias("counted"),
            F.count_if(F.col("delay") > LATEST_ARRIVAL).alias("late"), F.count_if(F.col("delay") < 0).alias("future_dated"))
        write("progress", before("progress").union(progress).groupBy("layout").agg(
            F.max("latest").alias("latest"), *(F.sum(name).alias(name) for name in ("counted", "late", "future_dated"))))
        latest = {r.layout: r.latest for r in session.read.parquet(batch_path(versions["progress"][0].root, batch_id)).collect()}
        both = min(latest["A"], latest["B"]) if latest.get("A") is not None and latest.get("B") is not None else None
        closed = both - LATEST_ARRIVAL - TOLERANCE if both is not None else -2 ** 62

        rows = rows.where(counts)
        slots = rows.where("layout = 'B'").groupBy("beach", _slot(time).alias("slot")).agg(F.min(time).alias("first"), F.max(time).alias("last"))
        slots = materialize(before("slots").union(slots).groupBy("beach", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last")))
        pending = before("pending").union(rows.where("layout = 'A'").select("partition", "offset", "beach", "event_time"))
        left = materialize(unconfirmed(pending, slots))
        write_batch(left.where(time < closed), report_path, batch_id)
        write("pending", left.where(time >= closed))
        write("slots", slots.where(F.col("last") >= closed - TOLERANCE))

    return start(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process), trigger)
