"""Toxicity categories predicted by a chain of linear models.

Categories are predicted one after the other. Each model sees the words of a
text and the probabilities of all earlier categories; in training these are
out-of-fold predictions, so that later models meet them as they will be on
unseen texts. The last category is the overall verdict.

Features are the presence of telling words and word beginnings (inflected and
compounded forms share their beginning), chosen by how much more often they
occur in texts of a category than elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreflow.llm.boosted_trees import sigmoid
from shoreflow.llm.documents import keep_documents, per_document
from shoreflow.llm.quality_classifier import labelled_sample
from shoreflow.llm.text import Words, byte_set, mix
from shoreflow.session import materialize

MAX_TRAINING_ROWS = 12_000
FEATURES_PER_CATEGORY = 256
MIN_SUPPORT = 5
FOLDS = 3
THRESHOLD = 0.5
# Words that mark a toxic text as belonging to a category, for label tables that only say "toxic".
CATEGORY_WORDS = {
    "insult": ("idiot", "moron", "stupid", "clown", "loser"),
    "contempt": ("pathetic", "disgusting", "worthless"),
    "dehumanising": ("scum", "trash"),
}
_BREAKS = byte_set(*(b for b in range(128) if not chr(b).isalnum()))
_PREFIXES = (4, 5, 6)


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) pairs: hashes of lower-cased words and of their beginnings; may repeat."""
    words = Words(data, offsets, separators=_BREAKS, lower=True, prefixes=_PREFIXES)
    kinds = [words.hashes, *(mix(head + np.uint64(k + 1)) for k, head in enumerate(words.heads))]
    return np.tile(words.docs, len(kinds)), np.concatenate(kinds).view(np.int64)


def categorise(labels: DataFrame, text: str = "text") -> DataFrame:
    """Add one 0/1 column per category of :data:`CATEGORY_WORDS` to rows with a ``toxic`` label and a text."""
    has = lambda terms: F.lower(text).rlike(r"\b(" + "|".join(terms) + r")\b")
    return labels.withColumns({name: (F.col("toxic") * F.coalesce(has(terms), F.lit(False)).cast("int"))
                               for name, terms in CATEGORY_WORDS.items()})


@dataclass
class Features:
    """Rows of a sparse 0/1 matrix as (row, column) pairs, beside dense columns."""

    row: np.ndarray
    column: np.ndarray
    dense: np.ndarray

    def select(self, rows: np.ndarray) -> Features:
        """The rows where the mask ``rows`` is true."""
        inside = rows[self.row]
        return Features((np.cumsum(rows) - 1)[self.row[inside]], self.column[inside], self.dense[rows])

    def append(self, values: np.ndarray) -> Features:
        return Features(self.row, self.column, np.column_stack([self.dense, values]))

    def times(self, weights: np.ndarray, width: int) -> np.ndarray:
        """The product with ``weights``: ``width`` sparse columns, the dense ones, the intercept."""
        sparse = np.bincount(self.row, weights[self.column], len(self.dense))
        return sparse + self.dense @ weights[width:-1] + weights[-1]


@dataclass
class Chain:
    categories: tuple[str, ...]
    vocabulary: np.ndarray     # sorted feature hashes
    weights: list[np.ndarray]  # per category: vocabulary, earlier categories, intercept

    def features(self, data: np.ndarray, offsets: np.ndarray) -> Features:
        """Which features of the vocabulary each document has."""
        rows, width = len(offsets) - 1, len(self.vocabulary)
        docs, keys = text_features(data, offsets)
        at = np.searchsorted(self.vocabulary, keys)
        hit = np.append(self.vocabulary, 0)[at] == keys
        hit &= at < width
        pairs = np.unique(docs[hit] * max(width, 1) + at[hit])
        return Features(pairs // max(width, 1), pairs % max(width, 1), np.zeros((rows, 0)))

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each category (columns) for each document (rows)."""
        x = self.features(data, offsets)
        for weights in self.weights:
            x = x.append(sigmoid(x.times(weights, len(self.vocabulary))))
        return x.dense


def fit_linear(x: Features, y: np.ndarray, width: int, penalty: float = 1.0, steps: int = 300) -> np.ndarray:
    """Logistic regression with an L2 penalty by accelerated gradient descent."""
    rows, size = max(len(y), 1), width + x.dense.shape[1] + 1
    decay = np.append(np.full(size - 1, penalty / rows), 0)
    trace = (len(x.row) + np.square(x.dense).sum()) / rows + 1  # bounds the largest eigenvalue of x'x / rows
    step = 1 / (0.25 * trace + penalty / rows)
    weights = ahead = np.zeros(size)
    for k in range(steps):
        error = sigmoid(x.times(ahead, width)) - y
        slope = np.concatenate([np.bincount(x.column, error[x.row], width), error @ x.dense, [error.sum()]])
        after = ahead - step * (slope / rows + decay * ahead)
        ahead = after + k / (k + 3) * (after - weights)
        weights = after
    return weights


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Chain:
    """Fit the chain to ``labels`` (``doc_id``, ``toxic`` 0 or 1; nulls are left out).

    At most ``max_rows`` labelled documents are used. Telling features are
    counted on the executors. Without toxic examples nothing is toxic.
    """
    categories = (*CATEGORY_WORDS, "toxic")
    chosen = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic in (0, 1)")
    sample = materialize(categorise(labelled_sample(docs, chosen, max_rows)))

    def pairs(data: np.ndarray, offsets: np.ndarray) -> dict:
        docs_, keys = text_features(data, offsets)
        _, first = np.unique(mix(keys.view(np.uint64)) ^ docs_.astype(np.uint64), return_index=True)
        order = first[np.argsort(docs_[first], kind="stable")]
        ends = np.searchsorted(docs_[order], np.arange(len(offsets)))
        return {"keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[order]))}

    totals = sample.agg(F.count("*").alias("rows"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in categories)).first()
    counts = (per_document(sample, pairs, "keys array<long>", keep=categories)
              .select(F.explode("keys").alias("key"), *categories)
              .groupBy("key").agg(F.count("*").alias("seen"), *(F.sum(c).alias(c) for c in categories)))
    counts = materialize(counts.where(F.col("toxic") >= MIN_SUPPORT))
    vocabulary = set()
    for name in categories:
        inside, outside = F.col(name), F.col("seen") - F.col(name)
        odds = (F.log((inside + 0.5) / (totals[name] - inside + 0.5))
                - F.log((outside + 0.5) / (totals["rows"] - totals[name] - outside + 0.5)))
        best = counts.where((inside >= MIN_SUPPORT) & (odds > 2)).orderBy((inside * odds).desc(), "key")
        vocabulary |= {row.key for row in best.limit(FEATURES_PER_CATEGORY).collect()}
    chain = Chain(categories, np.array(sorted(vocabulary), np.int64), [])

    def found(data: np.ndarray, offsets: np.ndarray) -> dict:
        x = chain.features(data, offsets)
        return {"x": np.split(x.column, np.searchsorted(x.row, np.arange(1, len(offsets) - 1)))}

    rows = per_document(sample, found, "x array<long>", keep=("doc_id", *categories)).orderBy("doc_id").toPandas()
    hits = [np.asarray(h, np.int64) for h in rows["x"]]
    x = Features(np.repeat(np.arange(len(hits)), [len(h) for h in hits]), np.concatenate([np.zeros(0, np.int64), *hits]),
                 np.zeros((len(hits), 0)))
    fold, width = np.arange(len(rows)) % FOLDS, len(vocabulary)
    for name in categories:
        y = rows[name].to_numpy(float)
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            weights = fit_linear(x.select(fold != k), y[fold != k], width)
            unseen[fold == k] = sigmoid(x.select(fold == k).times(weights, width))
        chain.weights.append(fit_linear(x, y, width) if y.any() else np.append(np.zeros(width + x.dense.shape[1]), -30.0))
        x = x.append(unseen)
    return chain


def toxicity(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: the probability of each category, and ``is_toxic`` from the last one.

    Null and empty texts get the probabilities of a text without telling words.
    """
    def judge(data: np.ndarray, offsets: np.ndarray) -> dict:
        p = chain.predict(data, offsets)
        return {name: p[:, k] for k, name in enumerate(chain.categories)} | {"is_toxic": p[:, -1] >= threshold}

    return per_document(docs, judge, ", ".join(f"{c} double" for c in chain.categories) + ", is_toxic boolean")


def drop_toxic_documents(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose verdict is not toxic, with all their columns."""
    return keep_documents(docs, lambda data, offsets: chain.predict(data, offsets)[:, -1] < threshold)
