"""Packing tokenized documents into fixed windows for training.

Documents longer than a window are cut into full windows and a rest. The rests
of a stretch of documents are shared out by Karmarkar-Karp multiway
differencing: partial partitions are merged so that the fullest part of one
meets the emptiest of the other, which leaves windows of nearly equal length.
When the fullest window is over capacity, the number of windows rises.

Packing works inside each input partition and needs no shuffle; small
partitions are joined first. At most one stretch's rests are held in memory.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreflow.llm.tokenizers import HashedWordIds, joined, share_file, tokenizer_path

WINDOW = 4096
END_ID = 2
STRETCH_WINDOWS = 128
STRETCH_PIECES = 4096
TEXTS_AT_ONCE = 512
PARTITION_BYTES = 4 << 20  # smaller input partitions are joined, as each one ends in a window that is not full
_MARKS = tuple(".,;:!?")
_OWN_CASE = re.compile("[\u03a3\u0130\u0300-\u036f]")  # letters that change in lower case in ways that depend on their neighbours
# Neighbouring marks form one token run, and the normal form of some letters outside the Latin script ends in a mark.
_IN_A_RUN = re.compile("[,.](?<![0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f].)(?=\\s)")


def difference(sizes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Share ``sizes`` out over ``parts``; returns the part of each size and the parts' sums."""
    count = len(sizes)
    parent = list(range(count))
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums, nodes = np.zeros(parts, np.int64), np.full(parts, -1)
        sums[0], nodes[0] = size, i
        heap.append((-size, i, sums, nodes))  # sums in falling order; a node stands for the pieces of one part
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, turn, more, others = heapq.heappop(heap)
        sums, others = sums + more[::-1], others[::-1]
        both = np.flatnonzero((nodes >= 0) & (others >= 0))
        merged = np.maximum(nodes, others)
        fresh = np.arange(len(parent), len(parent) + len(both))
        parent.extend(fresh.tolist())
        for child, other, node in zip(nodes[both].tolist(), others[both].tolist(), fresh.tolist()):
            parent[child] = parent[other] = node
        merged[both] = fresh
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), turn, sums, merged[order]))
    _, _, sums, nodes = heap[0]
    part = np.zeros(len(parent), np.int64)
    part[nodes[nodes >= 0]] = np.flatnonzero(nodes >= 0)
    for node in range(len(parent) - 1, -1, -1):
        if parent[node] != node:
            part[node] = part[parent[node]]
    return part[:count], sums


def share_out(sizes: np.ndarray, capacity: int = WINDOW) -> np.ndarray:
    """The window of each size, with no window over ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        part, sums = difference(sizes, windows)
        if sums.max() <= capacity:
            return part
        windows += 1


def split_words(text: str) -> str:
    """The text, where it is safe in lower case and with commas and full stops split from their words.

    The tokenizer ignores case and white space, so this only makes more words alike.
    """
    if "<|" in text:
        return text
    if text.isascii() or not _OWN_CASE.search(text):
        text = text.lower()
    return text if _IN_A_RUN.search(text) else text.replace(", ", " , ").replace(". ", " . ").replace(".\n", " .\n")


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> HashedWordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor's cores already have a task each
    from tokenizers import Tokenizer

    tokenizer, settings = Tokenizer.from_str(model.decode()), json.loads(model)
    steps = settings["pre_tokenizer"]
    steps = [{"type": "WhitespaceSplit"}, *(s for s in steps.get("pretokenizers", [steps]) if s["type"] == "ByteLevel")]
    # For normal forms whose runs stand apart already.
    runs_only = Tokenizer.from_str(json.dumps(
        settings | {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": steps}}))
    last = np.zeros(tokenizer.get_vocab_size(), bool)  # ids that end a run of letters or of punctuation
    last[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Plain words, with or without one mark after them, are encoded as one text and told apart by their last ids.
        # The normal form decides what is plain: it spells some letters as a letter and a mark.
        normal = tokenizer.normalizer.normalize_str(" ".join(words)).split(" ")
        if len(normal) != len(words):  # white space inside a word
            normal = [tokenizer.normalizer.normalize_str(w) for w in words]
        runs = np.array([1 if w.isalpha() else 2 if w[-1:] in _MARKS and w[:-1].isalpha() else 0 for w in normal])
        plain, other = np.flatnonzero(runs), np.flatnonzero(runs == 0)
        text = " ".join([w if run == 1 else f"{w[:-1]} {w[-1]}" for w, run in zip(normal, runs.tolist()) if run])
        ids = np.array(runs_only.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        ends = np.flatnonzero(last[ids])[np.cumsum(runs[plain]) - 1] + 1 if len(plain) else np.zeros(0, np.int64)
        more, lengths = joined(e.ids for e in tokenizer.encode_batch_fast([words[i] for i in other.tolist()], add_special_tokens=False))
        sizes = np.zeros(len(words), np.int64)
        sizes[plain], sizes[other] = np.diff(ends, prepend=0), lengths
        out, owner = np.zeros(len(ids) + len(more), np.int64), np.repeat(runs > 0, sizes)
        out[owner], out[~owner] = ids, more
        return out, sizes

    return HashedWordIds(encode)


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: where it starts there, its ids, and its place in a sequence.

    ``tokenizer`` is a ``tokenizers`` JSON file whose tokens never span white
    space. Each document's ids are followed by :data:`END_ID`; null and empty
    texts consist of that id alone. ``ids`` holds little-endian unsigned
    32-bit ids. Sequences are numbered uniquely, not consecutively.
    """
    model = share_file(docs.sparkSession, tokenizer or tokenizer_path("word_bpe_49k.json"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(model.value)
        sequence = TaskContext.get().partitionId() << 33
        rests: list[tuple] = []  # (doc_id, start, doc_tokens, ids)
        held, kind_of_id = 0, None

        def rows(pieces: list[tuple], sequences: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
            ids, starts, totals, tokens = zip(*pieces)
            return pa.RecordBatch.from_arrays([
                pa.array(ids, kind_of_id), pa.array(starts, pa.int64()), pa.array([len(t) for t in tokens], pa.int64()),
                pa.array(totals, pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64()),
                pa.array([t.tobytes() for t in tokens], pa.binary())], names)

        def place() -> pa.RecordBatch:
            nonlocal sequence, rests, held
            part = share_out(np.array([len(piece[3]) for piece in rests]), window)
            order = np.argsort(part, kind="stable")
            pieces = [rests[i] for i in order]
            ends = np.cumsum([len(piece[3]) for piece in pieces])
            begins = np.append(0, ends[:-1])
            _, first, number = np.unique(part[order], return_index=True, return_inverse=True)
            out = rows(pieces, sequence + number, begins - begins[first][number])
            sequence, rests, held = sequence + len(first), [], 0
            return out

        for batch in batches:
            kind_of_id = batch.schema.field(0).type
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [split_words(text or "") for text in part.column(1).to_pylist()]
                tokens, counts = encode(texts)
                full, ends = [], np.cumsum(counts)
                for doc, end, count in zip(part.column(0).to_pylist(), ends.tolist(), counts.tolist()):
                    ids = np.append(tokens[end - count:end], END_ID).astype("<u4")
                    cut = len(ids) - len(ids) % window
                    full += [(doc, k, len(ids), ids[k:k + window]) for k in range(0, cut, window)]
                    if cut < len(ids):
                        rests.append((doc, cut, len(ids), ids[cut:]))
                        held += len(ids) - cut
                    if held >= STRETCH_WINDOWS * window or len(rests) >= STRETCH_PIECES:
                        yield place()
                if full:
                    yield rows(full, sequence + np.arange(len(full)), np.zeros(len(full), np.int64))
                    sequence += len(full)
        if rests:
            yield place()
        encode.forget()
        pa.default_memory_pool().release_unused()

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.select("doc_id", "text").coalesce(size // PARTITION_BYTES + 1).mapInArrow(
        run, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
