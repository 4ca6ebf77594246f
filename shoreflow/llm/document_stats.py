"""Per-document counts behind the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np
import zstandard

from shoreflow.llm.text import NEWLINE, WHITE_SPACE, Words, byte_set, counts_between, mix

SYMBOLS = byte_set("#*$%&|<>")
PUNCTUATION = byte_set(".,;:!?")
UPPER = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = byte_set("0123456789")
CONTINUATION = byte_set(*range(0x80, 0xC0))
CHUNK_BYTES = 4096


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs at least twice."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags


def distinct_per_document(keys: np.ndarray, docs: np.ndarray, rows: int) -> np.ndarray:
    """Number of distinct keys of each document."""
    _, first = np.unique(keys ^ mix(docs.astype(np.uint64) + np.uint64(1)), return_index=True)
    return np.bincount(docs[first], minlength=rows)


def one_byte_letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with one byte for each letter of an alphabet, so that scripts compress alike.

    UTF-8 spells Greek, Cyrillic, Arabic or Devanagari letters with two or
    three bytes, of which all but the last hardly change from letter to letter.
    Characters from U+3000 on, such as Chinese ones, keep their three bytes,
    which they fill. Different letters may get the same byte, but hardly in one alphabet.
    """
    text = data[offsets[0]:offsets[-1]]
    if not (text > 0x7F).any():
        return text, offsets - offsets[0]
    two, three = (text >= 0xC2) & (text <= 0xDF), (text >= 0xE0) & (text <= 0xE2)
    last, gone = np.zeros(len(text), bool), two | three
    last[1:] = two[:-1]
    last[2:] |= three[:-2]
    gone[1:] |= three[:-1]
    letters = text.copy()
    at = np.flatnonzero(last)
    letters[at] = 0x80 | (text[at - 1] & 1) << 6 | text[at] & 0x3F
    places = np.zeros(len(text) + 1, np.int64)
    np.cumsum(~gone, out=places[1:])
    return letters[~gone], places[offsets - offsets[0]]


def compression(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """zstandard ratios (raw / compressed): whole text, and the lowest and highest of its fixed chunks.

    A text of up to one chunk is its own only chunk. If whole chunks leave a
    rest, the last chunk ends with the text and overlaps the one before it.
    Empty texts have ratio 1.
    """
    packer = zstandard.ZstdCompressor(level=1, write_content_size=False, write_checksum=False)
    ratio = lambda part: len(part) / len(packer.compress(part))
    whole = np.ones(len(offsets) - 1)
    low, high = whole.copy(), whole.copy()
    view = memoryview(data)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if a == b:
            continue
        whole[i] = low[i] = high[i] = ratio(view[a:b])
        if b - a > CHUNK_BYTES:
            parts = [ratio(view[k:k + CHUNK_BYTES]) for k in (*range(a, b - CHUNK_BYTES, CHUNK_BYTES), b - CHUNK_BYTES)]
            low[i], high[i] = min(parts), max(parts)
    return whole, low, high


def document_stats(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts and compression ratios of each document between ``offsets``."""
    rows = len(offsets) - 1
    text = data[offsets[0]:offsets[-1]]
    count = lambda table: counts_between(table[text], offsets)
    words = Words(data, offsets)
    lines = Words(data, offsets, separators=NEWLINE)
    n_words = np.bincount(words.docs, minlength=rows)

    windows, first = words.windows(3)
    again = first[repeated(windows ^ mix(words.docs[first].astype(np.uint64) + np.uint64(1)))]
    covered = np.zeros(len(words.hashes), bool)
    for k in range(3):
        covered[again + k] = True

    inside = np.zeros(len(text) + 1, np.int64)
    np.cumsum(~WHITE_SPACE[text], out=inside[1:])
    filled = inside[lines.ends - offsets[0]] > inside[lines.starts - offsets[0]]
    n_lines = np.bincount(lines.docs[filled], minlength=rows)
    letters, ends = one_byte_letters(data, offsets)
    whole, low, high = compression(letters, ends)
    return {
        "n_bytes": np.diff(ends),  # with one byte for each letter
        "n_words": n_words,
        "word_chars": counts_between(~(WHITE_SPACE | CONTINUATION)[text], offsets),
        "n_symbols": count(SYMBOLS),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - distinct_per_document(lines.hashes[filled], lines.docs[filled], rows),
        "n_repeat_words": np.bincount(words.docs[covered], minlength=rows),
        "n_distinct_words": distinct_per_document(words.hashes, words.docs, rows),
        "n_punctuation": count(PUNCTUATION),
        "n_upper": count(UPPER),
        "n_digits": count(DIGITS),
        "ratio": whole, "ratio_low": low, "ratio_high": high,
    }
