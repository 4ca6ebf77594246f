"""Removing lines that many documents share, such as menus, licence headers and disclaimers.

Two Bloom filters, for hashes seen once and seen twice, are filled in one pass
over the texts. Only lines that the second filter suspects are exchanged, as
hashes combined inside each task, to count their documents exactly. Other
lines never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreflow.session import materialize

FILTER_BITS = 27          # 2**27 bits, 16 MB to broadcast; a fuller filter only suspects more lines
BLOCK_BITS = 16           # filters are merged in blocks of 2**16 bits
HELD_LINES = 1 << 20      # lines whose hashes a task holds at once
BROADCAST_LINES = 1 << 21  # shared lines up to which their hashes (24 bytes each) are broadcast
WHITE_SPACE = b" \t\n\v\f\r"


def line_keys(text: bytes) -> list[bytes]:
    """What is compared of each line: no white space at either end, and A-Z in lower case."""
    return [line.strip(WHITE_SPACE).lower() for line in text.split(b"\n")]


def _hashes(keys: list[bytes] | set[bytes]) -> np.ndarray:
    """Two 64-bit hashes of each key."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), np.int64).reshape(-1, 2)


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (value or b"" for value in column.cast(pa.large_binary()).to_pylist())


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the distinct lines of each document, and the document's id, in parts of bounded size.

    Empty lines are left out.
    """
    hashes, ids, count = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).fill_null(np.iinfo(np.int64).max).to_pylist(), _texts(batch.column(1))):
            own = _hashes(set(line_keys(text)) - {b""})
            hashes.append(own)
            ids.append(np.full(len(own), doc, np.int64))
            count += len(own)
            if count >= HELD_LINES:
                yield np.concatenate(hashes), np.concatenate(ids)
                hashes, ids, count = [], [], 0
    if count:
        yield np.concatenate(hashes), np.concatenate(ids)


def _seen_twice(lines: DataFrame, bits: int) -> np.ndarray:
    """The filter of hashes seen twice or more, as packed bits.

    Each line sets two places. A task sends the places that it saw, two bytes
    each; places that two tasks saw, or one task twice, are set.
    """
    low = (1 << BLOCK_BITS) - 1

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, _ in _held(batches):
            places, counts = np.unique(hashes & ((1 << bits) - 1), return_counts=True)
            blocks, first = np.unique(places >> BLOCK_BITS, return_index=True)
            once = np.split((places & low).astype(np.uint16), first[1:])
            again = np.split(counts > 1, first[1:])
            yield pa.RecordBatch.from_arrays([
                pa.array(blocks.astype(np.int32)), pa.array([own.tobytes() for own in once]),
                pa.array([own[more].tobytes() for own, more in zip(once, again)])], ["block", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, np.zeros(1 << BLOCK_BITS, bool), np.zeros(1 << BLOCK_BITS, bool)

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(twice).tobytes()])], ["block", "bits"])

        for batch in batches:
            for block, seen, more in zip(*(column.to_pylist() for column in batch.columns)):
                if block != current:
                    if current is not None:
                        yield done()
                    current = block
                    once[:] = twice[:] = False
                seen = np.frombuffer(seen, np.uint16)
                twice[seen[once[seen]]] = True
                twice[np.frombuffer(more, np.uint16)] = True
                once[seen] = True
        if current is not None:
            yield done()

    merged = (lines.mapInArrow(mark, "block int, once binary, twice binary").repartition("block").sortWithinPartitions("block")
              .mapInArrow(merge, "block int, bits binary"))
    found = np.zeros((1 << bits) // 8, np.uint8)
    size = (1 << BLOCK_BITS) // 8
    for row in merged.toLocalIterator():
        found[row.block * size:(row.block + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return found


def _passes(hashes: np.ndarray, twice: np.ndarray, bits: int) -> np.ndarray:
    places = hashes & ((1 << bits) - 1)
    return ((twice[places >> 3] >> (7 - (places & 7))) & 1).all(1)


def _suspects(lines: DataFrame, twice: Broadcast, bits: int) -> DataFrame:
    """Hashes of lines that the filter has twice, with their documents in one task and the smallest id there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, ids in _held(batches):
            own = _passes(hashes, twice.value, bits)
            hashes, ids = hashes[own], ids[own]
            order = np.lexsort((ids, hashes[:, 1], hashes[:, 0]))
            hashes, ids = hashes[order], ids[order]
            first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]).any(1))) if len(ids) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes[first, 0]), pa.array(hashes[first, 1]), pa.array(np.diff(np.append(first, len(ids)))), pa.array(ids[first])],
                ["a", "b", "documents", "first"])

    return lines.mapInArrow(run, "a long, b long, documents long, first long")


def _drop(doc: int | None, text: bytes, shared: np.ndarray, keep_first: bool) -> tuple[bytes, int, int]:
    """The text without its shared lines, its number of lines, and how many went; ``shared`` is sorted by its first hash."""
    lines, keys = text.split(b"\n"), line_keys(text)
    if not len(shared):
        return text, len(lines), 0
    hashes = _hashes(keys)
    at = np.minimum(np.searchsorted(shared[:, 0], hashes[:, 0]), len(shared) - 1)
    gone = (shared[at, :2] == hashes).all(1) & np.array([key != b"" for key in keys])
    if keep_first and gone.any():
        _, first = np.unique(hashes[:, 0], return_index=True)
        stays = first[gone[first] & (shared[at[first], 2] == doc)]
        gone[stays] = False
    if not gone.any():
        return text, len(lines), 0
    return b"\n".join([line for line, out in zip(lines, gone.tolist()) if not out]), len(lines), int(gone.sum())


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, keep_first: bool = False,
                      filter_bits: int = FILTER_BITS, broadcast_lines: int = BROADCAST_LINES) -> DataFrame:
    """``doc_id``, ``text`` without shared lines, ``n_lines`` (before) and ``n_dropped`` of each document.

    A line is shared when at least ``min_documents`` rows have it, ignoring
    ASCII white space at its ends and the case of A-Z; it then goes wherever
    it stands. With ``keep_first`` its first place in the document with the
    smallest (integer) id stays; rows that repeat that id each keep it. Blank
    lines always stay. Null and empty texts are one empty line. Each row
    counts as a document, also if it repeats another one.

    The hashes of shared lines are broadcast if there are few. Otherwise each
    text is joined with its own shared lines; the results are the same.
    """
    lines = docs.select(F.col("doc_id").try_cast("long").alias("doc_id"), "text")
    twice = docs.sparkSession.sparkContext.broadcast(_seen_twice(lines, filter_bits))
    found = _suspects(lines, twice, filter_bits)
    shared = materialize(found.groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.min("first").alias("first"))
                         .where(F.col("documents") >= min_documents).select("a", "b", "first"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    number = F.col("doc_id").try_cast("long").alias("number")
    columns = f"doc_id {kind}, text string, n_lines long, n_dropped long"

    def rows(ids: pa.Array, cleaned: list[tuple[bytes, int, int]]) -> pa.RecordBatch:
        texts, counts, gone = zip(*cleaned) if cleaned else ((), (), ())
        return pa.RecordBatch.from_arrays([ids, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                                           pa.array(gone, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])

    if shared.count() <= broadcast_lines:
        table = np.array(shared.orderBy("a").toPandas(), np.int64).reshape(-1, 3)
        sent = docs.sparkSession.sparkContext.broadcast(table)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield rows(batch.column(0), [_drop(doc, text, sent.value, keep_first)
                                             for doc, text in zip(batch.column(1).to_pylist(), _texts(batch.column(2)))])

        return docs.select("doc_id", number, "text").mapInArrow(run, columns)

    def hashes_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_key, text in zip(batch.column(0).to_pylist(), _texts(batch.column(1))):
                own = _hashes(set(line_keys(text)) - {b""})
                own = own[_passes(own, twice.value, filter_bits)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), text_key)), pa.array(own[:, 0]), pa.array(own[:, 1])],
                                                 ["text_key", "a", "b"])

    def run_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.array([(s["a"], s["b"], s["first"]) for s in own or ()], np.int64).reshape(-1, 3) for own in batch.column(3).to_pylist()]
            yield rows(batch.column(0), [_drop(doc, text, own, keep_first) for doc, text, own in
                                         zip(batch.column(1).to_pylist(), _texts(batch.column(2)), lists)])

    # Which lines a text loses depends on the text alone, so copies of a text share one list.
    text_key = F.xxhash64("text").alias("text_key")
    lists = (docs.select(text_key, "text").mapInArrow(hashes_of_texts, "text_key long, a long, b long").distinct().join(shared, ["a", "b"])
             .groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("a", "b", "first"))).alias("shared")))
    return (docs.select("doc_id", number, "text", text_key).join(lists, "text_key", "left")
            .select("doc_id", "number", "text", "shared").mapInArrow(run_joined, columns))
