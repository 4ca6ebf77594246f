"""Exact Jaccard self-join of documents on word n-grams, by vertical partitioning.

All n-grams have one global order: rare ones first, then by hash. Two sets
with a Jaccard similarity of at least 80 % share an n-gram among the first fifth
of each, so only those are exchanged to find candidate pairs.

Candidates are compared fragment by fragment: the n-gram space is cut into
ranges, the overlap of a pair is counted in each range separately, and the
parts are summed.

Groups of copies never expand into all their pairs. Documents with equal sets
form one class; classes that share an n-gram are first compared with one of
them only, and the comparisons left afterwards are those between classes that
are still in different components. No link between components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoreflow.llm.components import connected_components
from shoreflow.llm.text import Words, mix, row_groups, utf8_column
from shoreflow.session import materialize

SHINGLE_WORDS = 5
BUCKET_BITS = 24  # n-gram frequencies are counted in 2**24 buckets: 16 MB to broadcast, whatever the input
BLOCK = 1 << 16
COUNTED_DOCS = 1 << 14  # documents that a task counts before it sends the counts on
FRAGMENT_BITS = 3
FILTER_BITS = 22
PARITY_WORDS = 16  # 64-bit words of the parity sketch that rules out most candidates before texts are compared
HOT_CLASS = 25  # n-grams in about 16,000 documents or more are first joined in parts
SENT_BITS = np.uint64((1 << 64) - (1 << 24))  # of an n-gram's hash: 40 find all candidates, and few that share no n-gram
SENT_SLOTS = 1 << 16  # sets that a task remembers to have sent, so that copies of one text are not exchanged each


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each document, as (document, hash) in rising order."""
    words = Words(data, offsets, lower=True)
    hashes, first = words.windows(SHINGLE_WORDS)
    hashes, docs = [hashes], [words.docs[first]]
    counts = np.bincount(words.docs, minlength=len(offsets) - 1)
    for size in range(1, SHINGLE_WORDS):  # a shorter text is one n-gram
        if (counts == size).any():
            whole, first = words.windows(size)
            own = counts[words.docs[first]] == size
            hashes.append(mix(whole[own] + np.uint64(size)))
            docs.append(words.docs[first[own]])
    hashes, docs = np.concatenate(hashes), np.concatenate(docs)
    order = np.lexsort((hashes, docs))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    return docs[new], hashes[new]


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts as compressed bit planes: most are 0 or 1, which takes less than a bit each."""
    planes = [np.packbits(counts >> k & 1) for k in range(int(counts.max()).bit_length())]
    return zstandard.compress(b"".join(plane.tobytes() for plane in planes), 1)


def unpack_counts(packed: bytes, size: int) -> np.ndarray:
    """What :func:`pack_counts` was given; ``size`` is a multiple of 8."""
    planes = np.unpackbits(np.frombuffer(zstandard.decompress(packed), np.uint8)).reshape(-1, size)
    return sum((plane.astype(np.uint64) << np.uint64(k) for k, plane in enumerate(planes)), np.zeros(size, np.uint64))


def _signatures(docs: DataFrame) -> DataFrame:
    """One pass over the texts: each document's set size and set key, and blocks of n-gram bucket counts."""
    names = ["doc_id", "n_shingles", "set_key", "parity", "block", "counts"]
    parity_bits = 64 * PARITY_WORDS

    def counted(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for block in np.flatnonzero(counts.reshape(-1, BLOCK).any(1)).tolist():
            packed = pack_counts(counts[block * BLOCK:(block + 1) * BLOCK])
            yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64())] * 3 + [
                pa.nulls(1, pa.list_(pa.int64())), pa.array([block], pa.int32()), pa.array([packed])], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counts of two bytes: a document has an n-gram once, and the room beyond COUNTED_DOCS is for n-grams that share a bucket.
        counts, held = np.zeros(1 << BUCKET_BITS, np.uint16), 0
        for batch in batches:
            data, offsets = utf8_column(batch.column(1))
            for a, b in row_groups(offsets):
                owner, hashes = shingle_sets(data, offsets[a:b + 1])
                if held + b - a > COUNTED_DOCS:
                    yield from counted(counts)
                    counts[:], held = 0, 0
                held += b - a
                np.add.at(counts, (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.uint16(1))
                sizes = np.bincount(owner, minlength=b - a)
                sums = np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64))
                ends = np.cumsum(sizes)
                keys = (sums[ends] - sums[ends - sizes]).view(np.int64)
                odd = np.bincount(owner * parity_bits + (hashes % np.uint64(parity_bits)).astype(np.int64),
                                  minlength=(b - a) * parity_bits).astype(np.uint8) & 1
                parity = pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1, dtype=np.int32) * PARITY_WORDS),
                                                  pa.array(np.packbits(odd).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a).cast(pa.int64()), pa.array(sizes, pa.int64()),
                                                  pa.array(keys), parity, pa.nulls(b - a, pa.int32()), pa.nulls(b - a, pa.binary())], names)
        yield from counted(counts)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key long, parity array<long>, block int, counts binary")


def _frequency_classes(blocks: DataFrame) -> np.ndarray:
    """Frequency class of each bucket: its count up to 15, then 12 plus the count's binary logarithm."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[block] = totals.get(block, 0) + unpack_counts(counts.as_py(), BLOCK)
        for block, total in totals.items():
            classes = np.where(total < 16, total, 12 + np.log2(np.maximum(total, 1))).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([classes.tobytes()])], ["block", "classes"])

    table = np.zeros(1 << BUCKET_BITS, np.uint8)
    for row in blocks.repartition("block").mapInArrow(run, "block int, classes binary").toLocalIterator():
        table[row.block * BLOCK:(row.block + 1) * BLOCK] = np.frombuffer(row.classes, np.uint8)
    return table


def _first_shingles(docs: DataFrame, classes: np.ndarray) -> DataFrame:
    """The rarest n-grams of each set, as many as two linked documents must share one of.

    A task sends the n-grams of equal texts once, or again if another set has
    taken their slot meanwhile; copies of a text are thus no burden to the
    tasks that its n-grams go to.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classes)
    names = ["set_key", "n_shingles", "first"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.zeros(SENT_SLOTS, np.int64)
        for batch in batches:
            data, offsets = utf8_column(batch.column(0))
            for a, b in row_groups(offsets):
                owner, hashes = shingle_sets(data, offsets[a:b + 1])
                sizes = np.bincount(owner, minlength=b - a)
                ends = np.cumsum(sizes)
                sums = np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64))
                keys = (sums[ends] - sums[ends - sizes]).view(np.int64)
                new = np.zeros(b - a, bool)
                new[np.unique(keys, return_index=True)[1]] = True
                new &= sent[keys % SENT_SLOTS] != keys
                sent[keys[new] % SENT_SLOTS] = keys[new]
                rank = shared.value[(hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
                order = np.argsort(owner.astype(np.int64) * 256 + rank, kind="stable")
                place = np.arange(len(hashes)) - (ends - sizes)[owner]
                kept = new[owner] & (place <= (sizes - (4 * sizes + 4) // 5)[owner])
                hot = np.clip(rank[order][kept].astype(np.int64) - HOT_CLASS, 0, 31)
                starts = np.append(0, np.cumsum(np.bincount(owner[kept], minlength=b - a))).astype(np.int32)
                grams = pa.StructArray.from_arrays([pa.array((hashes[order][kept] & SENT_BITS).view(np.int64)), pa.array(place[kept] << 5 | hot)],
                                                   ["gram", "place"])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sizes.astype(np.int32)),
                                                  pa.ListArray.from_arrays(pa.array(starts), grams)], names)

    sets = docs.select("text").mapInArrow(run, "set_key long, n_shingles int, first array<struct<gram: long, place: long>>")
    # Size, place and frequency share a number, as these rows are by far the most that are exchanged.
    return sets.select("set_key", "n_shingles", F.inline("first")).select(
        "gram", "set_key", F.expr("shiftleft(place, 31) | n_shingles").alias("packed"))


def _shared_shingles(first: DataFrame) -> DataFrame:
    """Rows of ``first`` whose n-gram other sets have too, each with one of these sets (``hub``).

    The hub is the set in whose order the n-gram comes first: a text that was
    copied with changes has no rare n-grams of its own before the shared ones.
    A very frequent n-gram is split into parts by set key; the hubs of its
    parts are then tied to each other.
    """
    hot = F.shiftrightunsigned("packed", 31).bitwiseAND(31)
    parts = first.withColumn("part", F.when(hot > 0, F.pmod("set_key", F.pow(F.lit(2), hot + 1).cast("long"))).otherwise(0))
    parts = parts.repartition("gram", "part")  # before the window, which would have its computed columns exchanged too
    size = F.col("packed").bitwiseAND((1 << 31) - 1)
    group = Window.partitionBy("gram", "part").orderBy(size, "set_key", "packed")
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tied = parts.withColumns({"hub": F.min(F.struct("packed", "set_key")).over(whole), "before": F.lag("set_key").over(group),
                              "smaller": F.lag(size).over(group), "larger": F.lead(size).over(group),
                              "low": F.min("set_key").over(whole), "high": F.max("set_key").over(whole)})
    # Sets link only if their sizes are close; then the next smaller or larger set with the n-gram is close too.
    close = F.coalesce(5 * F.col("smaller") >= 4 * size, F.lit(False)) | F.coalesce(5 * size >= 4 * F.col("larger"), F.lit(False))
    tied = tied.where(((hot > 0) | ((F.col("low") != F.col("high")) & close)) & ~F.col("set_key").eqNullSafe(F.col("before")))
    return tied.select("gram", "set_key", "packed", F.col("hub.set_key").alias("hub_key"), F.col("hub.packed").alias("hub_packed"))


def _set(key: str = "set_key", packed: str = "packed") -> Column:
    """The set of a row: its key, its size, and the n-gram's place in its order."""
    return F.struct(F.col(key).alias("set_key"), F.col(packed).bitwiseAND((1 << 31) - 1).alias("n_shingles"),
                    F.shiftrightunsigned(packed, 36).alias("place"))


def _across_components(rows: DataFrame) -> DataFrame:
    """The rows whose n-gram stands in several components, with the ``band`` in which to compare them.

    Rows of a very frequent n-gram never meet in one task: its components are
    combined inside each task first, and its sets are dealt to two
    neighbouring bands of set sizes each. Sets of which one has at least 80 %
    of the other's size share a band.
    """
    hot, ends = F.shiftrightunsigned("packed", 31).bitwiseAND(31) > 0, {"low": F.min("component"), "high": F.max("component")}
    group = Window.partitionBy("gram")
    cold = rows.where(~hot).withColumns({name: end.over(group) for name, end in ends.items()}).where("low < high")
    mixed = rows.where(hot).groupBy("gram").agg(*(end.alias(name) for name, end in ends.items())).where("low < high")
    band = F.floor(F.log(F.col("packed").bitwiseAND((1 << 31) - 1)) / math.log(1.26)).cast("int")  # a little over 1 / 0.8, for rounding
    names = ["gram", "component", "set_key", "packed"]
    return cold.select(*names, F.lit(0).alias("band")).union(
        rows.where(hot).join(mixed, "gram", "left_semi").select(*names, F.explode(F.array(band, band + 1)).alias("band")))


def _pairs(rows: DataFrame) -> DataFrame:
    """Distinct pairs of sets (``a``, ``b``) that share an n-gram and can still reach the similarity.

    What two sets share from their first common n-gram on is at most what the
    shorter rest holds.
    """
    rows = rows.where("""a.set_key != b.set_key and 9 * least(a.n_shingles - a.place, b.n_shingles - b.place)
                         >= 4 * (a.n_shingles + b.n_shingles)""")
    key = lambda side: F.struct(f"{side}.set_key", f"{side}.n_shingles")
    return rows.select(F.least(key("a"), key("b")).alias("a"), F.greatest(key("a"), key("b")).alias("b")).distinct()


def _links(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs with a Jaccard similarity of 80 % or more, as document ids ``u`` and ``v``.

    Each bit in which two parity sketches differ stands for an n-gram that
    only one of the sets has, and linked sets have at most a ninth of their
    total size of these.
    """
    side = lambda name: classes.select(F.struct("set_key", "n_shingles").alias(name), F.col("node").alias(f"{name}_id"),
                                       F.col("parity").alias(f"{name}_parity"))
    apart = F.expr("aggregate(zip_with(a_parity, b_parity, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)")
    total = F.col("a.n_shingles") + F.col("b.n_shingles")
    pairs = materialize(pairs.join(side("a"), "a").join(side("b"), "b").where(9 * apart <= total)
                        .select("a_id", "b_id", F.col("a.set_key").alias("a_key"), F.col("b.set_key").alias("b_key"), total.alias("total")))
    wanted = pairs.select(F.explode(F.array("a_id", "b_id")).alias("id"))
    bit = F.pmod("id", F.lit(1 << FILTER_BITS)) + 1
    bits = np.zeros(1 << FILTER_BITS, bool)  # a fixed-size filter keeps most other texts from being cut into n-grams
    for row in wanted.groupBy(F.bitmap_bucket_number(bit).alias("k")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toLocalIterator():
        found = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        bits[(row.k - 1) * len(found):row.k * len(found)] = found
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch.column(0).to_numpy(zero_copy_only=False) % (1 << FILTER_BITS)]))
            data, offsets = utf8_column(batch.column(1))
            for a, b in row_groups(offsets):
                owner, hashes = shingle_sets(data, offsets[a:b + 1])
                fragment = (hashes >> np.uint64(64 - FRAGMENT_BITS)).astype(np.int64)
                count = np.bincount((owner << FRAGMENT_BITS) + fragment, minlength=(b - a) << FRAGMENT_BITS)
                sums = np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64))
                ends = np.cumsum(np.bincount(owner, minlength=b - a))
                keys = (sums[ends] - sums[np.append(0, ends[:-1])]).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(batch.column(0).slice(a, b - a).to_numpy(), 1 << FRAGMENT_BITS)),
                    pa.array(np.repeat(keys, 1 << FRAGMENT_BITS)),
                    pa.array(np.tile(np.arange(1 << FRAGMENT_BITS, dtype=np.int32), b - a)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)).astype(np.int32)), pa.array(hashes.view(np.int64)))],
                    ["id", "key", "fragment", "grams"])

    sets = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null").mapInArrow(
        run, "id long, key long, fragment int, grams array<long>").where(F.size("grams") > 0)
    left = sets.select(F.col("id").alias("a_id"), F.col("key").alias("a_key"), "fragment", F.col("grams").alias("a_grams"))
    right = sets.select(F.col("id").alias("b_id"), F.col("key").alias("b_key"), "fragment", F.col("grams").alias("b_grams"))
    # Both joins need the sets by id, key and fragment, so one exchange of them serves both.
    parts = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit((1 << FRAGMENT_BITS) - 1))))
    partial = parts.join(left, ["a_id", "a_key", "fragment"]).join(right, ["b_id", "b_key", "fragment"]).select(
        "a_id", "b_id", "a_key", "b_key", "total", "fragment", F.size(F.array_intersect("a_grams", "b_grams")).alias("overlap"))
    # Rows that repeat an id and its text give the same overlap again, which counts once.
    pair = ["a_id", "b_id", "a_key", "b_key", "total"]
    overlap = partial.groupBy(*pair, "fragment").agg(F.max("overlap").alias("overlap")).groupBy(*pair).agg(F.sum("overlap").alias("overlap"))
    return overlap.where("100 * overlap >= 80 * (total - overlap)").select(F.col("a_id").alias("u"), F.col("b_id").alias("v"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document with an integer ``doc_id``.

    Two documents are linked when their n-gram sets have a Jaccard similarity
    of at least 0.8; a component is named after its smallest id. Words are
    separated by ASCII white space and compared with A-Z in lower case. A text
    of fewer than five words is one n-gram; null and blank texts have none and
    are linked with nothing. Rows that repeat an id belong to one component if
    their texts are alike.
    """
    found = materialize(_signatures(docs))
    sets = found.where("block is null").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).otherwise(F.xxhash64("doc_id")).alias("set_key"), "parity")
    classes = materialize(sets.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("node"), F.first("parity").alias("parity")))
    first = _first_shingles(docs, _frequency_classes(found.where("block is not null").select("block", "counts")))
    shared = materialize(_shared_shingles(first))
    hubs = shared.where("(shiftrightunsigned(packed, 31) & 31) > 0 and set_key = hub_key").select("gram", _set().alias("b"))
    top = hubs.groupBy("gram").agg(F.min("b").alias("a"))
    links = materialize(_links(docs, classes, _pairs(
        shared.select(_set("hub_key", "hub_packed").alias("a"), _set().alias("b")).union(hubs.join(top, "gram").select("a", "b")))))

    # What is left: sets that share an n-gram but are still in different components.
    component = connected_components(links)
    placed = classes.join(component, "node", "left").select(
        "set_key", F.col("n_shingles").alias("size"), F.coalesce("component", "node").alias("component"))
    rows = shared.select("gram", "set_key", "packed").join(placed, "set_key").where(F.col("packed").bitwiseAND((1 << 31) - 1) == F.col("size"))
    rows = materialize(_across_components(rows))
    rest = (rows.select("gram", "band", "component", _set().alias("a"))
            .join(rows.select("gram", "band", F.col("component").alias("other"), _set().alias("b")), ["gram", "band"]).where("component < other"))
    more = materialize(_links(docs, classes, _pairs(rest)))
    if not more.isEmpty():
        component = connected_components(links.union(more))
    return (sets.join(classes.drop("parity"), ["set_key", "n_shingles"]).join(component, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller id.

    All columns stay. Rows that repeat an id stand for one document and stay or
    go together; rows without an id stay.
    """
    surplus = similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(surplus, docs["doc_id"].cast("long") == surplus["doc_id"], "left_anti")
