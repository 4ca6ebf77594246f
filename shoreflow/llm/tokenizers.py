"""Loading tokenizer files on executors and encoding texts word by word."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from shoreflow.llm.text import Words, utf8_column

WORD_BYTES = 100  # what a known word takes beside its letters


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder`` (default: the environment variable ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a vocabulary file (a few MB, whatever the input), so that only the driver needs to hold the file."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def joined(ids: Iterable[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Id lists one after the other, and the length of each."""
    ids = list(ids)
    lengths = np.array([len(own) for own in ids], np.int64)
    return np.fromiter(chain.from_iterable(ids), np.int64, int(lengths.sum())), lengths


class WordIds:
    """Token ids of texts, put together from the ids of their words.

    ``encode`` returns the ids of a list of new words one after the other, and
    the number of ids of each. Known words are kept until they take more than
    about ``limit`` bytes; then the table starts afresh.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 32 << 20):
        self.encode, self.limit = encode, limit
        self.forget()

    def forget(self) -> None:
        """Free the table, as at the end of a task: its process stays for other tasks."""
        self.index: dict[str, int] = {}
        self.size = 0
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def __call__(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (lists of words) one after the other, and the number of ids of each text."""
        words = [word for text in texts for word in text]
        if self.size > self.limit:
            self.forget()
        new = list(set(words).difference(self.index))
        if new:
            self.size += sum(map(len, new)) + WORD_BYTES * len(new)
            ids, lengths = self.encode(new)
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.append(self.lengths, lengths)
            self.ids = np.append(self.ids, ids.astype(np.uint32))
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.starts[at] - ends + lengths, lengths) + np.arange(total)]
        text_ends = np.cumsum([len(text) for text in texts])
        upto = np.append(0, ends)[np.append(0, text_ends).astype(np.int64)]
        return ids, np.diff(upto)


class HashedWordIds:
    """Like :class:`WordIds` for texts that are not yet split: words end at ASCII white space and are known by their 64-bit hashes.

    No word of a text becomes an object of its own unless it is new. The table
    starts afresh when it takes more than ``limit`` bytes.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 32 << 20):
        self.encode, self.limit = encode, limit
        self.forget()

    def forget(self) -> None:
        """Free the table, as at the end of a task: its process stays for other tasks."""
        self.hashes = np.zeros(0, np.uint64)  # in rising order, with the place of each word's ids
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, lengths = self.encode(words)
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.starts = np.insert(self.starts, at, (len(self.ids) + np.cumsum(lengths) - lengths)[order])
        self.lengths = np.insert(self.lengths, at, lengths[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.ids = np.append(self.ids, ids.astype(np.uint32))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after the other, and the number of ids of each text."""
        data, offsets = utf8_column(pa.array(texts, pa.large_string()))
        words = Words(data, offsets)
        if self.hashes.nbytes + self.starts.nbytes + self.lengths.nbytes + self.ids.nbytes > self.limit:
            self.forget()
        coded = pa.array(words.hashes).dictionary_encode()
        distinct, code = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        at = np.searchsorted(self.hashes, distinct)
        new = np.flatnonzero(np.append(self.hashes, 0)[at] != distinct) if len(self.hashes) else np.arange(len(distinct))
        if len(new):
            first = np.zeros(len(distinct), np.int64)
            first[code[::-1]] = np.arange(len(code))[::-1]
            letters = data.tobytes()
            self._learn(distinct[new], [letters[a:b].decode() for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())])
            at = np.searchsorted(self.hashes, distinct)
        lengths = self.lengths[at][code]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[at][code] - ends + lengths, lengths) + np.arange(int(lengths.sum()))]
        return ids, np.bincount(words.docs, lengths, len(texts)).astype(np.int64)
