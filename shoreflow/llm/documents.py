"""Running a function of text batches over a table of documents (``doc_id``, ``text``)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoreflow.llm.text import row_groups, utf8_column

Compute = Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]


def per_document(docs: DataFrame, compute: Compute, columns: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: its ``keep`` columns and what ``compute(bytes, offsets)`` returns.

    ``columns`` is the DDL of the computed columns. Null texts count as empty.
    """
    kept = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column(len(keep)))
            for a, b in row_groups(offsets):
                own = {name: batch.column(i).slice(a, b - a) for i, name in enumerate(keep)}
                yield pa.RecordBatch.from_pydict(own | compute(data, offsets[a:b + 1]))

    return docs.select(*keep, "text").mapInArrow(run, f"{kept}, {columns}")


def keep_documents(docs: DataFrame, verdict: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text ``verdict(bytes, offsets)`` accepts."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column(at))
            for a, b in row_groups(offsets):
                yield batch.slice(a, b - a).filter(pa.array(verdict(data, offsets[a:b + 1])))

    return docs.mapInArrow(run, docs.schema)
