"""Malfunction alerts: from a beach's first faulty reading to its next one that is not faulty.

Each reading only needs to know the last good reading before it. All faulty
readings after the same good one are one alert, and the next good reading,
which has the same one before it, closes it. So alerts are an aggregate, whose
parts can come from different tasks and different batches of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreflow.operators.ordered import running_max
from shoreflow.operators.validate import MALFUNCTION, OK
from shoreflow.session import materialize

ALERT_COLUMNS = ["partition", "offset", "beach", "opened_at", "closed_at", "faulty_readings"]
_MINUTE = 60_000_000


def fault_runs(readings_b: DataFrame) -> DataFrame:
    """``beach, after, opening, closing, faulty_readings``: the faulty readings after each good one.

    ``readings_b`` are validated layout B readings with their arrival. Each of
    ``after``, ``opening`` (the first faulty reading) and ``closing`` (the next
    good reading) is a struct of broker time, partition and offset, in which
    order readings count. ``after`` is null for what comes before a beach's
    first good reading; ``opening`` is null where no faulty reading lies between.
    """
    faulty = (F.col("water_temperature_status") == MALFUNCTION) | (F.col("turbidity_status") == MALFUNCTION)
    rows = materialize(readings_b.where(F.col("beach_status") == OK).select(
        "beach", F.struct("broker_time", "partition", "offset").alias("arrival"), faulty.alias("faulty")))
    rows = running_max(rows, ["beach"], "arrival", F.when(~F.col("faulty"), F.col("arrival")),
                       F.floor(F.unix_micros("arrival.broker_time") / F.lit(_MINUTE)), inclusive=False, out_col="after", blocks_at_once=1440)
    # A message that is delivered again right away is its own last good reading and closes nothing.
    closing = ~F.col("faulty") & (F.col("after").isNull() | (F.col("arrival") > F.col("after")))
    return rows.groupBy("beach", "after").agg(
        F.min(F.when(F.col("faulty"), F.col("arrival"))).alias("opening"), F.min(F.when(closing, F.col("arrival"))).alias("closing"),
        F.count_if("faulty").alias("faulty_readings"))


def as_alerts(runs: DataFrame, *extra: str) -> DataFrame:
    """The runs with faulty readings, as alerts."""
    return runs.where(F.col("opening").isNotNull()).select(
        F.col("opening.partition").alias("partition"), F.col("opening.offset").alias("offset"), "beach",
        F.col("opening.broker_time").alias("opened_at"), F.col("closing.broker_time").alias("closed_at"), "faulty_readings", *extra)


def malfunction_alerts(readings_b: DataFrame) -> DataFrame:
    """One row per alert: its first message, beach, when it opened and closed (null: still open), and its faulty readings."""
    return as_alerts(fault_runs(readings_b))
