"""The history of each beach's sensor status, as periods without gaps.

Readings are cut into hours. A period that runs on past the end of an hour is
found from one row an hour and beach, so no task ever holds all readings of a
beach, and a late reading changes the rows of its own hour only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreflow.operators.ordered import hour_block
from shoreflow.operators.validate import ERROR, MALFUNCTION, OK
from shoreflow.session import materialize

READING = "beach STRING, ts TIMESTAMP, status STRING, arrival STRUCT<broker_time: TIMESTAMP, partition: INT, offset: BIGINT>, hour BIGINT"
HOUR_RUN = "beach STRING, hour BIGINT, valid_from TIMESTAMP, status STRING, position BIGINT, in_hour BIGINT"


def status_readings(readings_b: DataFrame) -> DataFrame:
    """``beach, ts, status, arrival, hour`` of validated layout B readings with a time and a beach, the last arrived of each time."""
    measures = [F.col(f"{name}_status") for name in ("water_temperature", "turbidity", "battery_life")]
    status = (F.when((measures[0] == MALFUNCTION) | (measures[1] == MALFUNCTION), MALFUNCTION)
              .when((measures[0] == ERROR) | (measures[1] == ERROR) | (measures[2] == ERROR), ERROR).otherwise(OK))
    rows = readings_b.where((F.col("timestamp_status") == OK) & (F.col("beach_status") == OK)).select(
        "beach", F.col("timestamp").alias("ts"), status.alias("status"), F.struct("broker_time", "partition", "offset").alias("arrival"))
    return last_arrived(rows).withColumn("hour", hour_block(F.col("ts")))


def last_arrived(readings: DataFrame) -> DataFrame:
    """Of readings with one beach and time, the one that arrived last."""
    rest = [name for name in readings.columns if name not in ("beach", "ts")]
    return readings.groupBy("beach", "ts").agg(F.max_by(F.struct(*rest), "arrival").alias("last")).select("beach", "ts", "last.*")


def hour_runs(readings: DataFrame) -> DataFrame:
    """The readings with which a new status begins inside an hour, their place in it, and how many readings it has."""
    own = Window.partitionBy("beach", "hour")
    ordered = own.orderBy("ts")
    rows = readings.withColumns({"before": F.lag("status").over(ordered), "position": F.row_number().over(ordered).cast("long") - 1,
                                 "in_hour": F.count("*").over(own)})
    return rows.where(F.col("before").isNull() | (F.col("before") != F.col("status"))).select(
        "beach", "hour", F.col("ts").alias("valid_from"), "status", "position", "in_hour")


def status_periods(runs: DataFrame) -> DataFrame:
    """``beach, valid_from, valid_to, status, readings``: the runs of all hours, joined where a status goes on."""
    runs = materialize(runs)
    by_hour = Window.partitionBy("beach").orderBy("hour")
    hours = runs.groupBy("beach", "hour").agg(F.max("in_hour").alias("n"), F.max_by("status", "position").alias("last"))
    hours = hours.select("beach", "hour", F.lag("last").over(by_hour).alias("status_before"),
                         (F.sum("n").over(by_hour) - F.col("n")).alias("readings_before"), F.sum("n").over(Window.partitionBy("beach")).alias("total"))
    goes_on = (F.col("position") == 0) & F.col("status").eqNullSafe(F.col("status_before"))
    starts = materialize(runs.join(hours, ["beach", "hour"]).where(~goes_on).select(
        "beach", "hour", "status", "total", F.struct(F.col("valid_from").alias("at"), (F.col("readings_before") + F.col("position")).alias("place")).alias("start")))
    later = starts.groupBy("beach", "hour").agg(F.min("start").alias("first")).select(
        "beach", "hour", F.lead("first").over(by_hour).alias("first_later"))
    following = F.coalesce(F.lead("start").over(Window.partitionBy("beach", "hour").orderBy("start")), F.col("first_later"))
    return starts.join(later, ["beach", "hour"]).withColumn("next", following).select(
        "beach", F.col("start.at").alias("valid_from"), F.col("next.at").alias("valid_to"), "status",
        (F.coalesce("next.place", "total") - F.col("start.place")).alias("readings"))
