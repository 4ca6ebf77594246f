"""Dropping shared lines against a plain version."""

import random
from collections import Counter

import pytest

from shoreflow.llm.line_dedup import drop_shared_lines

SPACE = " \t\n\v\f\r"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain(rows, least, keep_first):
    keys = [(i, [lower(line.strip(SPACE)) for line in (text or "").split("\n")], (text or "").split("\n")) for i, text in rows]
    documents = Counter(key for _, own, _ in keys for key in set(own) if key)
    first = {key: min(i for i, own, _ in keys if key in own) for key in documents}
    out = []
    for i, own, lines in keys:
        kept = [line for at, (key, line) in enumerate(zip(own, lines))
                if documents[key] < least or (keep_first and first[key] == i and own.index(key) == at)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    random.seed(5)
    common = ["Home | About", "  all RIGHTS reserved \r", "é É", "x" * 5000, "", " "]
    texts = ["\n".join(random.choices(common + [f"own line {i} {k}" for k in range(4)], k=random.randrange(1, 12))) for i in range(80)]
    return [*enumerate(texts), (80, None), (81, ""), (82, "\n\n"), (83, "home | ABOUT"), (84, " own line 1 1"), (85, "home | about\nHOME | about\n")]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("settings", [{}, {"broadcast_lines": 0}, {"filter_bits": 16, "broadcast_lines": 0}])
def test_equals_the_plain_version(spark, rows, keep_first, settings):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for least in (2, 10):
        found = drop_shared_lines(docs, least, keep_first, **settings)
        assert sorted(tuple(r) for r in found.collect()) == plain(rows, least, keep_first)


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents):
    found = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(odd_documents, 2).collect()}
    assert (4, "", 1, 1) in found and (0, "", 1, 0) in found and len(found) == 9
    unnamed = odd_documents.selectExpr("cast(null as long) as doc_id", "text")
    assert drop_shared_lines(unnamed, 2, keep_first=True).where("n_dropped > 0").count() == 2
    assert drop_shared_lines(odd_documents.selectExpr("concat('d', doc_id) as doc_id", "text"), 2).where("n_dropped > 0").count() == 2
    assert drop_shared_lines(no_documents).count() == 0
