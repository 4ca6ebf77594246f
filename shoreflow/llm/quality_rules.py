"""Quality rules on word counts and zstandard compression bands.

Text that compresses far better than prose of its length repeats itself; text
that hardly compresses is noise (encoded data, random characters). Both the
whole text and every fixed chunk of it must stay inside the band for its
length, so a short junk passage in a long clean text is found too. Letters
count as one byte in every alphabet, so that no script is taken for junk.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from shoreflow.llm.document_stats import CHUNK_BYTES, document_stats
from shoreflow.llm.documents import keep_documents, per_document

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# (text length in bytes from which the band holds, lowest and highest zstandard ratio)
BANDS = ((0, 0.0, 2.1), (512, 1.2, 2.15), (1024, 1.25, 2.25), (2048, 1.3, 2.3), (4096, 1.35, 2.4),
         (8192, 1.4, 2.5), (32768, 1.4, 2.7), (131072, 1.4, 3.2))


def _in_band(ratios: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    starts, low, high = map(np.array, zip(*BANDS))
    band = np.searchsorted(starts, lengths, "right") - 1
    return (ratios >= low[band]) & (ratios <= high[band])


def judge(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts, the base rule and the verdict of each document."""
    stats = document_stats(data, offsets)
    words, repeats = stats["n_words"], stats["n_repeat_words"]
    base_failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
    chunk = np.minimum(stats["n_bytes"], CHUNK_BYTES)
    in_bands = (_in_band(stats["ratio"], stats["n_bytes"]) & _in_band(stats["ratio_low"], chunk)
                & _in_band(stats["ratio_high"], chunk))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "ratio_low", "ratio_high")
    return {name: stats[name] for name in names} | {"base_failed": base_failed, "kept": ~base_failed & in_bands}


def quality_rules(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, compression ratios and verdict.

    Null and empty texts have zero counts, ratio 1, and are not kept. Other
    columns of ``docs`` are ignored; repeated rows are judged one by one.
    """
    return per_document(docs, judge, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                                     "ratio double, ratio_low double, ratio_high double, base_failed boolean, kept boolean")


def keep_quality_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    return keep_documents(docs, lambda data, offsets: judge(data, offsets)["kept"])
