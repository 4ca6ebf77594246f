"""File sources read the way a user's ad-hoc loader reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """CSV files read with no options: no header, every column a string named ``_c0``, ``_c1``, ...

    Quoted fields keep their commas, empty fields are null, rows shorter than
    the first line are padded with nulls and longer ones are cut.
    """
    return spark.read.format("csv").load(path)
