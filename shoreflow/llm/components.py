"""Connected components of a link table, computed as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreflow.session import materialize


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """One star step: tie each node's neighbours to its smallest neighbour.

    The large step ties larger neighbours, the small step smaller ones and the
    node itself. Minima are combined inside each task before the exchange, so
    a node with very many links is no burden.
    """
    if large:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    tied = both.join(smallest, "u")
    if large:
        return tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return (tied.select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest.select("u", F.col("m").alias("v")))
            .where("u != v").distinct())


def _settled(edges: DataFrame) -> bool:
    """Whether each node is tied to one smaller node at most, and that one to none."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("ties"), F.lit(0).alias("tied_to")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("ties").alias("ties"), F.max("tied_to").alias("tied_to")).where("ties + tied_to > 1 and ties > 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (columns ``u`` and ``v``).

    Alternates large-star and small-star steps until every node is tied to
    its component's smallest node; the number of rounds grows with the
    logarithm of the links. Nodes without links are not listed. Each round is
    written to the checkpoint folder, so a lost executor costs one round.
    """
    edges = materialize(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while not _settled(edges):
        edges = materialize(_stars(_stars(edges, large=True), large=False))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
