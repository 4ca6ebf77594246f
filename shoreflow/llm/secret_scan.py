"""Secret scanning by patterns and by following assignments.

Patterns find credentials by their shape. The assignment lexer reads source
and configuration syntax as name-literal pairs, carries literals through
constants (``k = "..."`` then ``password = k``) and string concatenation, and
scores each literal by the most sensitive name it ends up in.

Spans are code point ranges, end exclusive, written ``kind:start:end``.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")  # every run of hex digits is one match, so short runs can be skipped
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

_TERM = r"""(?:"(?:[^"\\\n]++|\\.)*+"|'(?:[^'\\\n]++|\\.)*+'|\$?\{?[A-Za-z0-9_][\w.+/=-]*\}?)"""
_STATEMENT = re.compile(rf"""(?<![\w.-])([A-Za-z_][\w.-]*)["']?\]?[ \t]*(?::=|=>|=(?!=)|:)[ \t]*({_TERM}(?:[ \t]*\+[ \t]*{_TERM})*)""")
_PART = re.compile(_TERM)
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
# How strongly a part of a name suggests that its value is a credential.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "credential": 0.9,
             "credentials": 0.9, "apikey": 1.0, "auth": 0.5, "private": 0.5, "access": 0.3, "api": 0.4, "key": 0.4}
MIN_LENGTH = 8
MIN_SCORE = 0.6
_PLACEHOLDER = re.compile(r"(?i)change.?me|example|placeholder|dummy|your.|<.*>|\*{3}|x{4}|none|null|true|false|undefined")


def name_score(name: str) -> float:
    """0 to 1: how likely a value assigned to ``name`` is a credential."""
    parts = {part.lower() for part in _NAME_PART.findall(name)}
    return min(1.0, sum(SENSITIVE.get(part, 0.0) for part in parts))


class Value:
    """What a name stands for: literals of the text, and the values of other names that they were joined with.

    A value knows how often it has each character, so that one built up in
    many steps is never put together again to judge it.
    """

    __slots__ = ("spans", "uses", "counts", "ordinary", "reached")

    def __init__(self) -> None:
        self.spans: list[tuple[int, int]] = []
        self.uses: list[Value] = []
        self.counts: Counter = Counter()
        self.ordinary = False  # holds a blank or a placeholder
        self.reached = 0.0     # score of the most sensitive name that it ends up in

    def add_literal(self, text: str, start: int, end: int) -> None:
        literal = text[start:end]
        self.spans.append((start, end))
        self.counts.update(literal)
        self.ordinary |= " " in literal or bool(_PLACEHOLDER.search(literal))

    def add_value(self, other: Value) -> None:
        if other not in self.uses:
            self.uses.append(other)
            self.counts.update(other.counts)
            self.ordinary |= other.ordinary

    def score(self) -> float:
        """0 to 1: how much it looks like a generated value rather than a word or a placeholder."""
        length = self.counts.total()
        if length < MIN_LENGTH or self.ordinary:
            return 0.0
        entropy = -sum(n / length * math.log2(n / length) for n in self.counts.values())
        kinds = len({"a" if "a" <= c <= "z" else "A" if "A" <= c <= "Z" else "0" if "0" <= c <= "9" else "_" for c in self.counts})
        return min(1.0, entropy / 3) * (1.0 if kinds > 1 else 0.5)


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through constants."""
    constants: dict[str, Value] = {}
    values: list[Value] = []
    for statement in _STATEMENT.finditer(text):
        value = Value()
        for part in _PART.finditer(text, statement.start(2), statement.end(2)):
            term, start = part[0], part.start()
            if term[0] in "\"'":
                value.add_literal(text, start + 1, part.end() - 1)
                continue
            name = term.strip("${}")
            names = [name] if name in constants else name.split("+")
            if all(own in constants for own in names):
                for own in names:
                    value.add_value(constants[own])
            elif term[0] != "$":
                value.add_literal(text, start, part.end())
        constants[statement[1]] = value
        values.append(value)
        sensitive = name_score(statement[1])
        if sensitive >= MIN_SCORE:
            value.reached = sensitive * value.score()
    # A value only uses earlier ones, so one pass from the last to the first carries every score to all literals.
    scores: dict[tuple[int, int], float] = {}
    for value in reversed(values):
        for other in value.uses:
            other.reached = max(other.reached, value.reached)
        for span in value.spans:
            scores[span] = value.reached
    return sorted(span for span, score in scores.items() if score >= MIN_SCORE and span[0] < span[1])


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Pattern matches of each kind, leftmost and non-overlapping; matches that fail a length rule are dropped."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def scan(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Pattern spans, and the literals outside them that assignments give away (kind ``literal``)."""
    base = base_spans(text)
    lower = text.lower()
    if ("=" not in text and ":" not in text) or not any(word in lower for word in SENSITIVE):
        return base, []
    taken = sorted((a, b) for _, a, b in base)
    starts, ends = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)  # pattern spans that begin before the literal ends
        return not before or ends[before - 1] <= start

    return base, [("literal", a, b) for a, b in assigned_secrets(text) if free(a, b)]


_ORDER = {"assign": 0, "access": 1, "hex": 2, "literal": 3}


def joined(spans: list[tuple[str, int, int]]) -> str:
    """``kind:start:end`` by start, then kind."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], _ORDER[s[0]])))


def secret_scan(docs: DataFrame) -> DataFrame:
    """One row per document: counts per pattern kind, pattern spans and all spans.

    Null and empty texts have no spans. Other columns are ignored; repeated
    rows are scanned one by one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in ("n_assign", "n_access", "n_hex", "base_spans", "spans")}
            for text in batch.column(1):
                base, more = scan(text.as_py() or "")
                for name in ("assign", "access", "hex"):
                    rows[f"n_{name}"].append(sum(k == name for k, _, _ in base))
                rows["base_spans"].append(joined(base))
                rows["spans"].append(joined(base + more))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(v, pa.int64() if k[0] == "n" else pa.string()) for k, v in rows.items())],
                ["doc_id", *rows])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_spans string, spans string")
