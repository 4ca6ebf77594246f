"""What each of several document filters removes, alone and after the others.

Filters that remove a document are players of a game: a coalition is worth the
documents that at least one of its filters removes. The potential of every
coalition follows from those of its parts (Hart and Mas-Colell): it is the
coalition's worth plus the potentials of the coalitions without one filter,
divided by the number of filters. A filter's Shapley value is the potential of
all filters less the potential without it, and what it removes at one step of
an order is the difference in worth between two coalitions.

The documents are reduced to counts by set of failed filters first, at most
2**n a part, so the game is solved on a few numbers whatever the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreflow.llm.documents import per_document
from shoreflow.session import materialize

UPPER_CASE = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"


def potentials(worth: np.ndarray) -> np.ndarray:
    """Potentials of all coalitions (bit sets, last axis) times the factorial of the number of players; exact for integers."""
    players = worth.shape[-1].bit_length() - 1
    found = np.zeros_like(worth)
    for coalition in range(1, worth.shape[-1]):
        members = [i for i in range(players) if coalition >> i & 1]
        parts = sum(found[..., coalition ^ 1 << i] for i in members)
        found[..., coalition] = (factorial(players) * worth[..., coalition] + parts) // len(members)
    return found


def audit(failures: DataFrame, filters: str, losses: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``part``, order of ``filters`` and step, with what the step's filter removes there.

    ``failures`` has one row per document: its ``part`` (a text), ``failed``
    (bit i is set if it fails the i-th of ``filters``, one letter each) and a
    boolean column for each name in ``losses``. Columns: ``part``,
    ``filter_order``, ``step`` (from 1), and the documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter, but removed
    before), ``unique_fails`` (failing its filter only), ``<loss>_lost``
    (removed by it) and ``shapley``: what the filter removes, summed over all
    orders. Parts without documents have no rows.
    """
    sets, players = 1 << len(filters), len(filters)
    counted = failures.groupBy("part", "failed").agg(F.count("*").alias("n"), *(F.count_if(name).alias(name) for name in losses))
    measures = ["n", *losses]
    table = counted.groupBy("part").agg(*(  # each measure as an array over all sets of failures
        F.array(*(F.coalesce(F.sum(F.when(F.col("failed") == i, F.col(name))), F.lit(0)) for i in range(sets))).alias(name)
        for name in measures))
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *(f"{name}_lost" for name in losses), "shapley"]
    steps = [(order, step) for order in permutations(range(players)) for step in range(players)]
    player = np.array([order[step] for order, step in steps])
    before = np.array([sum(1 << i for i in order[:step]) for order, step in steps])
    after = before | 1 << player
    hit = (np.arange(sets)[:, None] & np.arange(sets)) > 0  # whether a coalition removes a set of failures

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array([row[name] for name in measures])
                worth = counts @ hit.T
                potential = potentials(worth[0])
                removed = worth[:, after] - worth[:, before]
                columns = [counts[0].sum() - worth[0, after], removed[0], worth[0, 1 << player] - removed[0], counts[0, 1 << player],
                           *removed[1:], potential[-1] - potential[(sets - 1) ^ 1 << player]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(steps), pa.string()), pa.array(["".join(filters[i] for i in order) for order, _ in steps]),
                    pa.array([step + 1 for _, step in steps], pa.int32()), *(pa.array(own.astype(np.int64)) for own in columns)], names)

    return table.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in names[3:]))


def _text_failures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    failed, hashes = np.zeros(len(offsets) - 1, np.int32), []
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        text = data[start:end].tobytes()
        words = text.split()
        points = int(((data[start:end] & 0xC0) != 0x80).sum())
        failed[i] = ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
                     | (100 * (len(text) - len(text.translate(None, UPPER_CASE))) > 3 * points) << 2
                     | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)
        hashes.append(xxhash.xxh3_128_digest(text))
    return {"failed": failed, "text_hash": pa.array(hashes, pa.binary())}


def text_failures(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` of each document, for the filters A to E.

    A document fails A with fewer than 200 words, B if under half of its words
    are distinct, C if over 3 % of its characters are A-Z, D with any of
    ``#$%&*|``, and E if a document with a smaller id has the same text. Null
    texts are empty; a null part is the empty string. Rows without an id never
    fail E, nor do they make others fail it.
    """
    own = materialize(per_document(docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text"),
                                   _text_failures, "failed int, text_hash binary", keep=("doc_id", "part")))
    # Joined by text and id together, so that a text with very many copies is spread over all tasks.
    first = own.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return own.join(first, ["text_hash", "doc_id"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"))
