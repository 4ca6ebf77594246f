"""Order queries over a data folder: each takes ``(spark, base_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoreflow.operators import orders as O
from shoreflow.operators.reach import customer_reach
from shoreflow.sources.tables import feed_topic, read_feed, read_table
from shoreflow.session import run_folder
from shoreflow.streaming.quarantine import order_quarantine_job


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.parse_orders(read_feed(spark, base_dir, "order_feed"))


def parse_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order messages as typed order columns beside the message time."""
    return _orders(spark, base_dir)


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total order amount per country and city over the whole feed."""
    return O.order_totals(_orders(spark, base_dir))


def order_parse_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write order lines that do not parse cleanly, with reasons, to a quarantine table; returns it."""
    run = run_folder(spark, "order_parse_quarantine")
    order_quarantine_job(spark, feed_topic(base_dir, "order_feed"), f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def order_totals_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and amount per product."""
    return O.order_totals_by_product(_orders(spark, base_dir))


def order_totals_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """City, country and overall order totals in one result."""
    return O.order_totals_rollup(_orders(spark, base_dir))


def top_products_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three highest-grossing products of each country."""
    return O.top_products_per_country(_orders(spark, base_dir), 3)


def order_totals_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order totals with producer-retry copies counted once."""
    return O.order_totals_dedup(read_feed(spark, base_dir, "order_feed"))


def hourly_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and amount per country and hour of the order's own time."""
    return O.hourly_order_totals(_orders(spark, base_dir))


def website_order_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each website's share of a country's orders."""
    return O.website_order_share(_orders(spark, base_dir))


def encode_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse orders rendered as order-feed lines."""
    return O.encode_order_lines(read_table(spark, base_dir, "orders"), read_table(spark, base_dir, "customer"),
                                read_table(spark, base_dir, "nation"), read_table(spark, base_dir, "region"))


def country_name_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country names that look like misspellings of a more common one, with that name."""
    return O.country_corrections(read_feed(spark, base_dir, "order_feed"))


def customer_reach_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and different customers for every combination of year, country and priority, with all subtotals."""
    return customer_reach(*(read_table(spark, base_dir, name) for name in ("orders", "customer", "nation")))
