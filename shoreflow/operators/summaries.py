"""Small daily summaries of readings that answer questions about any longer period.

A day's summary holds sketches of fixed size, however many readings the day
has. Sketches of several days merge into that of the whole period, so an id
that is seen on several days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreflow.functions.times import utc_date
from shoreflow.operators.approx import HLL_LG_K

# Size of the quantile sketches: ranks are off by less than 0.3 % of the readings.
KLL_K = 1200
SUMMARY = "beach STRING, readings BIGINT, ids BINARY, temperatures BINARY, day DATE"


def daily_summaries(readings: DataFrame) -> DataFrame:
    """One row per beach and UTC day: its readings, and sketches of its measurement ids and temperatures."""
    temperature = F.when(~F.isnan("water_temperature"), F.col("water_temperature"))
    return readings.where(F.col("beach").isNotNull() & F.col("event_time").isNotNull()).groupBy(
        "beach", utc_date(F.col("event_time")).alias("day")).agg(
        F.count("*").alias("readings"), F.hll_sketch_agg("measurement_id", HLL_LG_K).alias("ids"),
        F.kll_sketch_agg_double(temperature, KLL_K).alias("temperatures"))


def weekly_answers(summaries: DataFrame) -> DataFrame:
    """Readings, estimated distinct measurement ids and a median temperature per beach and week (from Monday)."""
    weeks = summaries.groupBy("beach", F.trunc("day", "week").alias("week_start")).agg(
        F.sum("readings").alias("readings"), F.hll_union_agg("ids").alias("ids"), F.kll_merge_agg_double("temperatures").alias("temperatures"))
    median = F.when(F.kll_sketch_get_n_double("temperatures") > 0, F.kll_sketch_get_quantile_double("temperatures", F.lit(0.5)))
    return weeks.select("beach", "week_start", "readings", F.hll_sketch_estimate("ids").cast("double").alias("est_distinct_ids"),
                        median.alias("median_temperature"))


def write_summaries(readings: DataFrame, path: str) -> None:
    """Write the summaries of the days in ``readings`` to a table by day; days that are not among them stay as they are."""
    (daily_summaries(readings).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
