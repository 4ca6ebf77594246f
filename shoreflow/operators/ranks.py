"""Exact ranks of values over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreflow.session import materialize


def with_percentile(rows: DataFrame, value: str) -> DataFrame:
    """``rows`` with ``percentile``: the share, in percent, of rows with a lower ``value`` and half of those with the same.

    Rows are counted by value first. The values are dealt to tasks by range,
    each task sums up its own, and one row a task tells how many rows lie in
    the ranges before. ``value`` must not be null or NaN; -0.0 equals 0.0.
    """
    # Exchanged by range before the range's number is taken, and written so that it stays.
    counts = rows.groupBy(F.col(value).alias("v")).agg(F.count("*").alias("n")).repartitionByRange("v")
    counts = materialize(counts.withColumn("range", F.spark_partition_id()))
    ranges = counts.groupBy("range").agg(F.sum("n").alias("n"))
    every = Window.orderBy("range")  # one row a task
    ranges = ranges.select("range", (F.sum("n").over(every) - F.col("n")).alias("before"),
                           F.sum("n").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))
    within = F.sum("n").over(Window.partitionBy("range").orderBy("v"))
    placed = counts.withColumn("upto", within).join(F.broadcast(ranges), "range").select(
        "v", (100 * (F.col("before") + F.col("upto") - F.col("n") / 2) / F.col("total")).alias("percentile"))
    return rows.join(placed, F.col(value) == F.col("v")).drop("v")
