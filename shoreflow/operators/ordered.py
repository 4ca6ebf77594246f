"""Ordered scans that stay distributed when one group holds most of the rows.

A plain ``Window.partitionBy(group).orderBy(t)`` sends a whole group to one
task; with a hot beach or a busy topic partition that task holds a third of
the data. These helpers compute the same running values in two levels:

1. rows are cut into blocks along the order (``block``: an hour of event time,
   a range of offsets), and a window runs inside each (group, block) only;
2. each block's aggregate is reduced to one row, a window over the (small)
   per-group block sequence carries the running value across blocks, and the
   result is joined back on (group, block).

The join is on the window's own partitioning keys, so the large side is not
shuffled again; the block table is broadcast by AQE when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoreflow.session import materialize


def running_max(df: DataFrame, group_cols: list[str], order_col: str, value: Column, block: Column,
                inclusive: bool, out_col: str, blocks_at_once: int | None = None) -> DataFrame:
    """Add ``out_col``: max of ``value`` over the group's rows ordered before this one.

    ``block`` must be non-decreasing along ``order_col`` within a group.
    With ``inclusive`` the row itself counts. Nulls in ``value`` are ignored.
    Where a group can have very many blocks, numbered by whole numbers,
    ``blocks_at_once`` has these scanned in two levels as well.
    """
    upper = Window.currentRow if inclusive else -1
    staged = df.withColumn("_block", block).withColumn("_value", value)
    in_block = Window.partitionBy(*group_cols, "_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, upper)
    so_far = Window.partitionBy(*group_cols, "_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_within", F.max("_value").over(in_block)) \
        .withColumn("_through", F.max("_value").over(so_far))
    # Block maxima come from the windowed rows, which are already partitioned by
    # (group, block): the aggregate adds no exchange, and both uses of the rows
    # share one shuffle of the input.
    blocks = staged.groupBy(*group_cols, "_block").agg(F.max("_through").alias("_block_max"))
    if blocks_at_once:
        blocks = running_max(materialize(blocks).withColumnRenamed("_block", "_place"), group_cols, "_place", F.col("_block_max"),
                             F.floor(F.col("_place") / F.lit(blocks_at_once)), inclusive=False, out_col="_earlier")
        blocks = blocks.select(*group_cols, F.col("_place").alias("_block"), F.col("_earlier").alias("_before"))
    else:
        earlier = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = blocks.select(*group_cols, "_block", F.max("_block_max").over(earlier).alias("_before"))
    joined = staged.join(blocks, [*group_cols, "_block"], "inner")
    return joined.withColumn(out_col, F.greatest("_within", "_before")).drop("_block", "_value", "_within", "_through", "_before")


def hour_block(ts: Column) -> Column:
    """Hours since the Unix epoch: a block key that follows time order."""
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000))
