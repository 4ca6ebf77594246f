"""How many different customers ordered, at every level of a cube."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = ("order_year", "country", "priority")
KEPT = ("by_year", "by_country", "by_priority")


def customer_reach(orders: DataFrame, customers: DataFrame, nations: DataFrame) -> DataFrame:
    """Orders and different customers for each combination of year, country and priority, with all subtotals.

    ``by_year``, ``by_country`` and ``by_priority`` tell which of the three a
    row is for; the others are null there. The orders are read once: customers
    become bits of bitmaps of 32,768 keys each, and a subtotal's bitmap is the
    union of those below it, so a customer in several parts counts once.
    Customer keys are taken to be numbered densely, as in a warehouse; sparse
    keys count right, but fill more bitmaps.
    """
    country = customers.join(nations, F.col("c_nationkey") == F.col("n_nationkey")).select("c_custkey", F.col("n_name").alias("country"))
    rows = orders.join(country, F.col("o_custkey") == F.col("c_custkey"), "left").select(
        F.year("o_orderdate").alias("order_year"), "country", F.col("o_orderpriority").alias("priority"), "o_custkey")
    finest = rows.groupBy(*LEVELS, F.bitmap_bucket_number("o_custkey").alias("block")).agg(
        F.count("*").alias("orders"), F.bitmap_construct_agg(F.bitmap_bit_position("o_custkey")).alias("bits"))
    kept = [[name for i, name in enumerate(LEVELS) if level >> i & 1] for level in range(1 << len(LEVELS))]
    every = finest.groupingSets([[*names, "block"] for names in kept], *LEVELS, "block").agg(
        *((F.grouping(name) == 0).alias(by) for name, by in zip(LEVELS, KEPT)), F.sum("orders").alias("orders"),
        F.bitmap_count(F.bitmap_or_agg("bits")).alias("customers"))
    return every.groupBy(*KEPT, *LEVELS).agg(F.sum("orders").alias("orders"), F.sum("customers").alias("customers"))
