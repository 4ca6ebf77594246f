"""A quality classifier on document statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreflow.llm.boosted_trees import Forest, fit
from shoreflow.llm.document_stats import document_stats
from shoreflow.llm.documents import per_document

MAX_TRAINING_ROWS = 20_000


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Length-normalised statistics of each document, one row each."""
    s = {name: values.astype(float) for name, values in document_stats(data, offsets).items()}
    words, size, lines = np.maximum(s["n_words"], 1), np.maximum(s["n_bytes"], 1), np.maximum(s["n_lines"], 1)
    return np.stack([
        np.log1p(s["n_words"]), s["word_chars"] / words, s["n_symbols"] / words, s["n_dup_lines"] / lines,
        s["n_repeat_words"] / words, s["n_distinct_words"] / words, s["n_punctuation"] / words, s["n_upper"] / size,
        s["n_digits"] / size, words / lines, s["ratio"], s["ratio_low"], s["ratio_high"]], axis=1)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, chosen by a hash of their id.

    The chosen labels are at most ``rows`` small rows, so they are broadcast.
    """
    chosen = labels.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Forest:
    """Fit the classifier to ``labels`` (``doc_id``, ``label`` 0 or 1; nulls are left out).

    At most ``max_rows`` labelled documents are used; their statistics are
    computed on the executors. Without labels every score is one half.
    """
    sample = labelled_sample(docs, labels.select("doc_id", F.col("label").cast("int")).where("label in (0, 1)"), max_rows)
    rows = per_document(sample, lambda data, offsets: {"x": list(features(data, offsets))}, "x array<double>",
                        keep=("doc_id", "label")).orderBy("doc_id", "label").toPandas()
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, 1))
    return fit(x, rows["label"].to_numpy(float))


def quality_scores(docs: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id`` and ``score`` (probability of label 1) of every document; null texts score as empty ones."""
    return per_document(docs, lambda data, offsets: {"score": forest.predict(features(data, offsets))}, "score double")
