"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector a key of random hyperplane bits, orders all
vectors by key, and compares each with the ones just before it. Similar vectors
agree in most bits, so each pass brings a share of the similar pairs close
together. How large this share is depends on how densely the vectors lie, so
passes are made in rounds until a whole round hardly connects anything new.
Verified pairs of all passes are united into components.

Links are then counted exactly inside each component, block by block, so that
the number of links does not depend on the window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreflow.llm.components import connected_components
from shoreflow.session import materialize

SIMILARITY = 0.95
WINDOW = 64
KEY_BITS = 64
MISSED_SHARE = 1e-3
BLOCK_ROWS = 1000


def passes_needed(vectors: int, window: int = WINDOW, similarity: float = SIMILARITY, missed: float = MISSED_SHARE) -> int:
    """Passes of one round: with evenly spread vectors, these miss a pair at the threshold with a chance of at most ``missed``.

    A pair meets in a window if its first log2(vectors / window) bits agree;
    each bit does with a chance of one minus the pair's angle over pi.
    """
    bits = max(0.0, math.log2(max(vectors, 1) / window)) + 1
    meets = (1 - math.acos(similarity) / math.pi) ** bits
    return max(2, math.ceil(math.log(missed) / math.log(1 - meets)))


def unit_rows(vectors: list | pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(1, keepdims=True)  # first, so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _keyed(vectors: DataFrame, passes: int, seed: int = 11) -> DataFrame:
    """Each vector once per pass, with the pass's key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = np.uint64(1) << np.arange(KEY_BITS - 1, -1, -1, dtype=np.uint64)
        for batch in batches:
            lists = batch.column(1).to_pylist()
            sizes = np.array([len(v) for v in lists])
            for size in np.unique(sizes).tolist():
                same = np.flatnonzero(sizes == size)
                rows = unit_rows([lists[i] for i in same.tolist()])
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).standard_normal((size, passes * KEY_BITS))
                part = batch.take(pa.array(same))
                for k in range(passes):
                    bits = rows @ planes[size][:, k * KEY_BITS:(k + 1) * KEY_BITS] > 0
                    keys = (bits * weights).sum(1, dtype=np.uint64).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(same), k, np.int32)), pa.array(np.full(len(same), size, np.int32)),
                                                      pa.array(keys), *part.columns], ["pass", "size", "key", "vec_id", "embedding"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(run, f"pass int, size int, key long, vec_id long, embedding {kind}")


def _window_links(keyed: DataFrame, window: int, similarity: float) -> DataFrame:
    """For each vector, links to similar ones among the ``window`` before it in its pass.

    A link that only repeats a connection already made inside the same stretch
    of rows is left out. Windows end where a partition does; other passes put
    these places elsewhere.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None
        for batch in batches:
            marks = np.stack([batch.column(k).to_numpy() for k in (0, 1)], axis=1)
            ids, lists = batch.column(2).to_numpy(), batch.column(3).to_pylist()
            cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                for at in range(a, b, 512):
                    stop = min(at + 512, b)
                    own, rows, before = ids[at:stop], unit_rows(lists[at:stop]), 0
                    if last and last[0] == tuple(marks[a]):
                        before = len(last[1])
                        own, rows = np.concatenate([last[1], own]), np.concatenate([last[2], rows])
                    close = rows @ rows.T >= similarity
                    place = np.arange(len(own))
                    close &= (place[:, None] > place) & (place[:, None] - place <= window)
                    close[:before] = False
                    root = list(range(len(own)))

                    def top(i: int) -> int:
                        while root[i] != i:
                            root[i] = root[root[i]]
                            i = root[i]
                        return i

                    links = []
                    for i, j in zip(*(x.tolist() for x in np.nonzero(close))):
                        x, y = top(i), top(j)
                        if x != y:
                            root[x] = y
                            links.append((i, j))
                    if links:
                        u, v = np.array(links).T
                        yield pa.RecordBatch.from_arrays([pa.array(own[u]), pa.array(own[v])], ["u", "v"])
                    last = (tuple(marks[a]), own[-window:], rows[-window:])

    order = ["pass", "size", "key", F.xxhash64("pass", "vec_id")]
    dealt = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    return dealt.select("pass", "size", "vec_id", "embedding").mapInArrow(run, "u long, v long")


def _components(vectors: DataFrame, passes: int, window: int, similarity: float, missed: float = MISSED_SHARE) -> DataFrame:
    """``node`` and ``component`` of the linked vectors.

    Where vectors lie densely, others stand between similar ones and a round
    finds fewer of the pairs. New planes are then drawn for another round, until
    one adds at most a share of ``missed`` to the connections.
    """
    component, connections, seed = None, 0, 11
    while True:
        links = _window_links(_keyed(vectors, passes, seed), window, similarity)
        if component is not None:
            links = links.union(component.select("node", "component"))
        component = materialize(connected_components(links))
        before, connections = connections, component.where("node != component").count()
        if connections - before <= missed * connections:
            return component
        seed += 1


def _count_links(members: DataFrame, similarity: float) -> DataFrame:
    """Exact number of links of each vector to others of its component, weighted by copies.

    Components are cut into blocks of about ``BLOCK_ROWS`` vectors and compared
    block against block; only counts leave a comparison, never pairs.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    groups = max(1, members.count() // BLOCK_ROWS)  # of small components, so that their number grows and not their size
    placed = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    # A lone block is enough for a small component, and many of these share a task group.
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.when(F.col("blocks") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(groups))).alias("part"),
        F.when(F.col("blocks") > 1, F.least("block", "other")).otherwise(-1).alias("i"), F.greatest("block", "other").alias("j"),
        "component", "block", "vec_id", "copies", "embedding")

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(len(rows), np.int64)
        component, block, copies = (rows[c].to_numpy() for c in ("component", "block", "copies"))
        across = rows["i"].iloc[0] not in (-1, rows["j"].iloc[0])
        sizes = rows["embedding"].map(len).to_numpy()
        order = np.lexsort((sizes, component))
        cuts = np.flatnonzero((np.diff(component[order]) != 0) | (np.diff(sizes[order]) != 0)) + 1
        for own in np.split(order, cuts):
            units = unit_rows(rows["embedding"].iloc[own])
            for a in range(0, len(own), BLOCK_ROWS):
                part = own[a:a + BLOCK_ROWS]
                close = units[a:a + BLOCK_ROWS] @ units.T >= similarity
                close[np.arange(len(part)), np.arange(a, a + len(part))] = False
                if across:
                    close &= block[part][:, None] != block[own]
                total[part] += close @ copies[own]
        return pd.DataFrame({"vec_id": rows["vec_id"], "n": total})

    return met.groupBy("part", "i", "j").applyInPandas(count, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))


def similar_embeddings(embeddings: DataFrame, similarity: float = SIMILARITY, window: int = WINDOW) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each row of ``embeddings``.

    Vectors are linked when their cosine similarity, in double precision, is
    at least ``similarity``. Null, empty and zero vectors, and those with null
    or non-finite components, are linked with nothing, as are vectors of
    different lengths with each other. One vector of each component is kept:
    the one with the smallest id. Equal vectors are compared once.
    """
    usable = F.expr("embedding is not null and vec_id is not null and exists(embedding, x -> x != 0) and forall(embedding, x -> "
                    "x is not null and not isnan(x) and abs(x) != double('infinity'))")
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding").withColumn("usable", F.coalesce(usable, F.lit(False)))
    rows = rows.withColumn("content", F.when(F.col("usable"), F.xxhash64("embedding")).otherwise(F.xxhash64("vec_id")))
    kinds = materialize(rows.where("usable").groupBy("content", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    component = _components(kinds, passes_needed(kinds.count(), window, similarity), window, similarity)
    members = kinds.join(component.withColumnRenamed("node", "vec_id"), "vec_id")
    counts = _count_links(members.select("component", "vec_id", "copies", "embedding"), similarity)
    kinds = (kinds.join(component.withColumnRenamed("node", "vec_id"), "vec_id", "left").join(counts, "vec_id", "left")
             .select("content", "embedding", F.coalesce("component", "vec_id").alias("component_id"),
                     (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (rows.where("usable").join(kinds, ["content", "embedding"]).select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
