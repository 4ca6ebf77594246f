"""SentencePiece encoding and decoding in numpy batches.

Pieces never reach across the start of a word, so a text's ids follow from its
distinct words. New words of equal length are encoded together as one matrix of
characters: substrings are hashed from prefix sums and looked up in the sorted
keys of all pieces.

- Unigram models: Viterbi search. All words advance one character at a time, and
  a vectorised maximum over the last piece's length stores the backpointers.
- BPE models: their scores order merges, and the best-scoring path is not their
  segmentation. All words advance one merge at a time instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from shoreflow.llm.text import _BASE, _INVERSE, _powers, mix
from shoreflow.llm.tokenizers import WordIds, share_file, tokenizer_path

SPACE = "▁"
MAX_WORD = 512  # longer words go to the sentencepiece library one by one
MATRIX_CELLS = 1 << 18
UNKNOWN_PENALTY = 10.0


class Pieces:
    """The vocabulary of a model, keyed by hashes of code points."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        p, ids = self.processor, range(self.processor.piece_size())
        texts = [p.id_to_piece(i) for i in ids]
        self.byte_ids = np.array([i for i in ids if p.is_byte(i)])
        self.unknown = p.unk_id()
        plain = [i for i in ids if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))]
        if any(SPACE in texts[i].lstrip(SPACE) for i in plain):
            raise ValueError("the model has pieces that reach across the start of a word")
        keys = np.concatenate([self.hash(self.matrix([texts[i]]))[2](0, len(texts[i])) for i in plain])
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain)[order]
        self.scores = np.array([p.get_score(i) for i in plain])[order]
        self.longest = max(len(texts[i]) for i in plain)
        self.raw = [bytes([int(texts[i][1:-1], 16)]) if p.is_byte(i) else b"" if p.is_control(i) else
                    " ⁇ ".encode() if p.is_unknown(i) else texts[i].replace(SPACE, " ").encode() for i in ids]

    @staticmethod
    def matrix(words: list[str]) -> np.ndarray:
        """Code points of words of equal length, one row each."""
        return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)

    @staticmethod
    def hash(chars: np.ndarray) -> tuple:
        """Prefix sums of character hashes, inverse powers, and the hash of columns ``a`` to ``b`` of all rows."""
        width = chars.shape[1]
        sums = np.zeros((len(chars), width + 1), np.uint64)
        np.cumsum(mix(chars.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, width), axis=1, out=sums[:, 1:])
        inverse = _powers(_INVERSE, width + 1)
        return sums, inverse, lambda a, b: (sums[:, b] - sums[:, a]) * inverse[a]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key among the pieces, or -1."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def merge(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """BPE: (rows, their piece boundaries) after merging the best-scoring neighbours again and again."""
        sums, inverse, _ = self.hash(chars)
        rows, width = chars.shape

        def score(row: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
            at = self.find((sums[row, b] - sums[row, a]) * inverse[a])
            return np.where(at >= 0, self.scores[at], -np.inf)

        row = np.arange(rows)
        cuts = np.tile(np.arange(width + 1), (rows, 1))  # every row still at work has as many pieces as the others
        gain = score(row[:, None], cuts[:, :-2], cuts[:, 2:])
        while len(row):
            best = gain.argmax(1) if gain.shape[1] else np.zeros(len(row), np.int64)
            going = gain[np.arange(len(row)), best] > -np.inf if gain.shape[1] else np.zeros(len(row), bool)
            if not going.all():
                yield row[~going], cuts[~going]
                row, cuts, gain, best = row[going], cuts[going], gain[going], best[going]
            if not len(row):
                break
            cuts = cuts[np.arange(cuts.shape[1]) != best[:, None] + 1].reshape(len(row), -1)
            gain = gain[np.arange(gain.shape[1]) != best[:, None]].reshape(len(row), -1)
            for at in (best - 1, best):  # the merged piece has new neighbours on both sides
                near = np.flatnonzero((at >= 0) & (at < gain.shape[1]))
                gain[near, at[near]] = score(row[near], cuts[near, at[near]], cuts[near, at[near] + 2])

    def viterbi(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Unigram: (rows, their piece boundaries) on the best-scoring path."""
        _, _, key = self.hash(chars)
        rows, width = chars.shape
        total = np.full((rows, width + 1), -np.inf)
        total[:, 0] = 0
        back = np.zeros((rows, width + 1), np.int64)
        unknown = self.scores.min() - UNKNOWN_PENALTY
        for end in range(1, width + 1):
            for start in range(max(0, end - self.longest), end):
                at = self.find(key(start, end))
                gain = total[:, start] + np.where(at >= 0, self.scores[at], unknown if end - start == 1 else -np.inf)
                better = gain > total[:, end]
                total[better, end], back[better, end] = gain[better], start
        at, cuts = np.full(rows, width), np.zeros((rows, width + 1), bool)
        cuts[:, width] = True
        while at.any():
            at = back[np.arange(rows), at]
            cuts[np.arange(rows), at] = True
        pieces = cuts.sum(1)
        for count in np.unique(pieces).tolist():
            same = np.flatnonzero(pieces == count)
            yield same, np.nonzero(cuts[same])[1].reshape(len(same), count)

    def encode(self, words: list[str], unigram: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, each standing after one space, one after the other, and the number of ids of each."""
        parts: list[tuple[np.ndarray, np.ndarray]] = []  # words with equally many ids, and these ids
        lengths = np.array([len(word) for word in words], np.int64) + 1
        for length in np.unique(lengths).tolist():
            same = np.flatnonzero(lengths == length)
            if length > MAX_WORD:
                parts += [(same[i:i + 1], np.array([self.processor.encode(words[k])])) for i, k in enumerate(same.tolist())]
                continue
            step = max(1, MATRIX_CELLS // length)
            for a in range(0, len(same), step):
                part = same[a:a + step]
                chars = self.matrix([SPACE + words[i] for i in part.tolist()])
                sums, inverse, _ = self.hash(chars)
                for rows, cuts in (self.viterbi if unigram else self.merge)(chars):
                    start, end = cuts[:, :-1], cuts[:, 1:]
                    at = self.find((sums[rows[:, None], end] - sums[rows[:, None], start]) * inverse[start])
                    whole = (at >= 0).all(1)
                    parts.append((part[rows[whole]], self.ids[at[whole]]))
                    for i in np.flatnonzero(~whole).tolist():
                        parts.append((part[rows[i:i + 1]], self._spell(at[i], chars[rows[i], start[i]])[None]))
        sizes = np.zeros(len(words), np.int64)
        for own, ids in parts:
            sizes[own] = ids.shape[1]
        starts, out = np.cumsum(sizes) - sizes, np.zeros(int(sizes.sum()), np.int64)
        for own, ids in parts:
            out[starts[own][:, None] + np.arange(ids.shape[1])] = ids
        return out, sizes

    def _spell(self, at: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Ids of one word in which some characters have no piece: their bytes, or one unknown id for neighbouring ones."""
        ids: list[int] = []
        for k, code in zip(at.tolist(), chars.tolist()):
            if k >= 0:
                ids.append(int(self.ids[k]))
            elif len(self.byte_ids):
                ids += self.byte_ids[list(chr(code).encode())].tolist()
            elif ids[-1:] != [self.unknown]:
                ids.append(self.unknown)
        return np.array(ids)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


@lru_cache(maxsize=2)
def _word_ids(model: bytes, unigram: bool) -> WordIds:
    return WordIds(lambda words: _pieces(model).encode(words, unigram), limit=44 << 20)


def split_words(text: str) -> list[str]:
    """Words of a text, each without the one space that goes before it; further ones stay at its front as :data:`SPACE`."""
    text = text.replace(SPACE, " ")
    if not text:
        return []
    parts = text.split(" ")
    if "" not in parts:
        return parts
    words, spaces = [], 0
    for part in parts[:-1]:
        if part:
            words.append(SPACE * spaces + part)
            spaces = 0
        else:
            spaces += 1
    return [*words, SPACE * spaces + parts[-1]]


def encode(docs: DataFrame, model: str | None = None, unigram: bool = False) -> DataFrame:
    """``doc_id``, ``text`` and ``ids`` of each document; null and empty texts have no ids.

    ``model`` is a SentencePiece model that keeps the text as it is and puts
    one space before it; ``unigram`` says which kind of model it is.
    """
    shared = share_file(docs.sparkSession, model or tokenizer_path("piece_bpe_32k.model"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _word_ids(shared.value, unigram)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [split_words(t or "") for t in part.column(1).to_pylist()]
                ids, counts = word_ids(texts)
                offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))],
                    ["doc_id", "text", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, text string, ids array<int>")


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` (any columns, with ``ids``) and the text that the ids stand for, as ``decoded``; null ids give null."""
    shared = share_file(encoded.sparkSession, model or tokenizer_path("piece_bpe_32k.model"))
    at, names = encoded.columns.index("ids"), [*encoded.columns, "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(shared.value)
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                texts = [None if ids is None else pieces.decode(ids) for ids in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names)

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", StringType())]))
