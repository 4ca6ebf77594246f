"""An optimizer fence for computed columns.

Catalyst pushes a filter below a projection by substituting each referenced
column with the expression that defines it. For columns defined by long
parse expressions, a filter on several of them then re-evaluates (and
re-generates code for) every parse, which can exceed the JVM method size
limit. Emitting the columns through a one-row ``inline`` (a Generate node)
stops that substitution: a filter on the generated columns stays above it,
and the parse runs once per row. Filters on the pass-through columns are
still pushed below, so scans keep their pushed-down predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreflow.functions.text import in_braces, json_values


def fence(df: DataFrame, computed: list[str]) -> DataFrame:
    """``df`` with the ``computed`` columns re-emitted behind a Generate node, in the same order."""
    passthrough = [c for c in df.columns if c not in computed]
    fenced = df.select(*passthrough, F.inline(F.array(F.struct(*computed))))
    return fenced.select(*df.columns)


def with_json_object(df: DataFrame, text_col: str, fields: str, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """``df`` with ``name``: ``text_col`` as a struct of ``fields`` if all of it is one JSON object, else null; parsed once a row."""
    text = F.col(text_col)
    parsed = fence(df.select("*", in_braces(text).alias("_braces"), json_values(text, fields, options).alias("_values")),
                   [text_col, "_braces", "_values"])
    return parsed.select(*df.columns, F.when(F.col("_braces") & (F.size("_values") == 1), F.col("_values")[0]).alias(name))
