"""Token counts that follow edits.

A text is cut into segments of whole pre-tokens, and a segment tree over them
keeps the sums of characters and tokens. Edits re-encode only the segments
that they touch, plus neighbours when they reach a segment's edge, and update
the sums above them; the new count equals that of encoding the whole new text.

Segments begin where white space follows another character. The tokenizer's
split pattern always breaks there, whatever stands on either side.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoreflow.llm.tokenizers import share_file, tokenizer_path

SEGMENT_CHARS = 512
# The split pattern of the .tiktoken vocabulary files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Python counts \x1c-\x1f as white space; the tokenizer does not.
_BREAK = re.compile(r"(?<=[\S\x1c-\x1f])[^\S\x1c-\x1f]")

Edit = tuple[int, int, str]


def segments(text: str) -> list[str]:
    """Cut ``text`` into parts of at least ``SEGMENT_CHARS`` characters that can be encoded on their own."""
    cuts = [0]
    while (found := _BREAK.search(text, cuts[-1] + SEGMENT_CHARS)):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)]) if a < b]


class SegmentTree:
    """Sums of characters and tokens over segments; node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.leaves = len(sums) // 2

    @classmethod
    def build(cls, leaves: list[tuple[int, int]]) -> SegmentTree:
        size = 1 << max(0, (len(leaves) - 1).bit_length())
        sums = np.zeros((2 * size, 2), np.int64)
        if leaves:
            sums[size:size + len(leaves)] = leaves
        while size > 1:
            size //= 2
            sums[size:2 * size] = sums[2 * size:4 * size].reshape(size, 2, 2).sum(1)
        return cls(sums)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, positions: np.ndarray) -> np.ndarray:
        """The leaf that holds each character position; the last one with text, for positions past the end."""
        left = np.minimum(positions, max(int(self.sums[1, 0]) - 1, 0))
        nodes = np.ones(len(left), np.int64)
        while nodes.size and nodes[0] < self.leaves:
            nodes *= 2
            second = left >= self.sums[nodes, 0]
            left = left - np.where(second, self.sums[nodes, 0], 0)
            nodes += second
        return nodes - self.leaves

    def update(self, leaves: np.ndarray, values: np.ndarray) -> None:
        """Set the characters and tokens of ``leaves`` and bring the sums above them up to date."""
        nodes = leaves + self.leaves
        self.sums[nodes] = values
        while nodes.size and nodes[0] > 1:
            nodes = np.unique(nodes // 2)
            self.sums[nodes] = self.sums[2 * nodes] + self.sums[2 * nodes + 1]


class CountedText:
    """A text with its segment tree."""

    def __init__(self, text: str, tree: SegmentTree, count: Callable[[str], int]):
        self.text, self.tree, self.count = text, tree, count
        self.before = tree.tokens
        self.encoded = 0  # characters encoded since

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> CountedText:
        return cls(text, SegmentTree.build([(len(part), count(part)) for part in segments(text)]), count)

    def edit(self, *edits: Edit) -> None:
        """Replace characters ``start`` to ``end`` of each edit, all at once, and bring the sums up to date.

        Edits come in rising order, do not overlap, and refer to the text as it is.
        """
        if not edits:
            return
        if not self.text:
            self.tree = SegmentTree.build([(0, 0)])
        old, tree = self.text, self.tree
        starts, ends = np.array([(min(a, len(old)), min(max(a, b), len(old))) for a, b, _ in edits]).T
        kept = [old[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(old)])]
        self.text = kept[0] + "".join(new + after for (_, _, new), after in zip(edits, kept[1:]))
        grown = np.append(0, np.cumsum([len(new) for _, _, new in edits] - (ends - starts)))

        # Leaves with text, and for each edge between two of them whether it is still a place where the tokenizer breaks.
        live = np.flatnonzero(tree.sums[tree.leaves:, 0]) if old else np.zeros(1, np.int64)  # an empty text has one leaf
        edges = np.append(0, np.cumsum(tree.sums[tree.leaves + live, 0]))
        moved = edges + grown[np.searchsorted(starts, edges)]
        moved[-1] = len(self.text)
        first = np.searchsorted(live, tree.find(np.maximum(starts - 1, 0)))
        last = np.searchsorted(live, tree.find(ends))
        inside = np.zeros(len(live) + 2, np.int64)
        np.add.at(inside, first + 1, 1)
        np.add.at(inside, last + 1, -1)
        joined = np.cumsum(inside)[:len(live) + 1] > 0
        touched = np.zeros(len(live), bool)
        touched[first] = touched[last] = True
        touched |= joined[:-1]
        for edge in np.flatnonzero((touched[1:] | touched[:-1]) & ~joined[1:-1]) + 1:
            joined[edge] = not _BREAK.match(self.text, moved[edge])

        # Leaves joined by such edges form regions; those with an edit are encoded again.
        region = np.cumsum(~joined[:-1]) - 1
        changed, parts = [], []
        begins = np.append(np.flatnonzero(~joined[:-1]), len(live))
        for k in np.unique(region[touched]).tolist():
            a, b = begins[k], begins[k + 1]
            part = self.text[moved[a]:moved[b]]
            self.encoded += len(part)
            changed.append(live[a:b])
            parts.append([(len(piece), self.count(piece)) for piece in segments(part)])
        if all(len(part) <= len(leaves) for leaves, part in zip(changed, parts)):
            values = [part + [(0, 0)] * (len(leaves) - len(part)) for leaves, part in zip(changed, parts)]
            tree.update(np.concatenate(changed), np.concatenate(values))
            return
        leaves = {int(leaf): [tuple(tree.sums[tree.leaves + leaf])] for leaf in live}  # more segments than leaves: a larger tree
        for old_leaves, part in zip(changed, parts):
            leaves |= dict.fromkeys(old_leaves.tolist(), []) | {int(old_leaves[0]): part}
        self.tree = SegmentTree.build([leaf for place in sorted(leaves) for leaf in leaves[place]])

    def edit_in_turn(self, edits: list[Edit]) -> None:
        """Make edits whose positions refer to the text as the previous edits left it.

        Edits that each lie before the one that they follow don't move one another and are made at once.
        """
        run: list[Edit] = []
        for edit in edits:
            if run and max(edit[:2]) > min(run[-1][0], len(self.text)):
                self.edit(*reversed(run))
                run = []
            run.append(edit)
        self.edit(*reversed(run))


def repeated_line_edits(text: str) -> list[Edit]:
    """Edits that delete lines equal to an earlier line, last one first."""
    seen, edits, at = set(), [], 0
    for line in text.split("\n"):
        if line in seen and line.strip():
            edits.append((at - 1, at + len(line), ""))
        seen.add(line)
        at += len(line) + 1
    return edits[::-1]


@lru_cache(maxsize=1)
def _counter(ranks: bytes) -> Callable[[str], int]:
    import tiktoken

    vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def token_trees(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id``, ``text``, ``n_tokens`` and the segment tree's sums (``tree``, two numbers a node) of each document.

    ``ranks`` is a ``.tiktoken`` file. Null texts are kept as null and count as empty.
    """
    return _over_texts(docs.select("doc_id", "text"), ranks, lambda text, count: CountedText.of(text, count))


def recount(trees: DataFrame, edits: Callable[[str], list[Edit]], ranks: str | None = None) -> DataFrame:
    """Apply ``edits(text)`` to each row of :func:`token_trees`, one after the other, and update its tree.

    Returns the same columns for the edited texts, ``n_before``, the count
    before the edits, and ``n_encoded``, the characters encoded again. Edits' positions refer to the
    text as the previous edits left it; positions past its end mean its end.
    Edits listed from the end of a text to its beginning are made together, in
    time proportional to the text.
    """
    def apply(text: str, count: Callable[[str], int], tree: list[int]) -> CountedText:
        counted = CountedText(text, SegmentTree(np.array(tree, np.int64).reshape(-1, 2)), count)
        counted.edit_in_turn(edits(text))
        return counted

    return _over_texts(trees.select("doc_id", "text", "tree"), ranks, apply)


def _over_texts(frame: DataFrame, ranks: str | None, build: Callable[..., CountedText]) -> DataFrame:
    shared = share_file(frame.sparkSession, ranks or tokenizer_path("byte_bpe_50k.tiktoken"))
    kind = frame.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "text", "n_tokens", "tree", "n_before", "n_encoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts = part.column(1).to_pylist()
                trees = [column.to_pylist() for column in part.columns[2:]]
                done = [build(text or "", count, *rest) for text, *rest in zip(texts, *trees)]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([None if t is None else d.text for t, d in zip(texts, done)], pa.string()),
                    pa.array([d.tree.tokens for d in done], pa.int64()),
                    pa.array([d.tree.sums.ravel() for d in done], pa.list_(pa.int64())),
                    pa.array([d.before for d in done], pa.int64()), pa.array([d.encoded for d in done], pa.int64())], names)

    return frame.mapInArrow(run, f"doc_id {kind}, text string, n_tokens long, tree array<long>, n_before long, n_encoded long")
