"""The audit of filters against applying them one after the other in every order."""

import random
import re
from collections import defaultdict
from itertools import permutations

from shoreflow.llm.filter_audit import audit, text_failures


def failed(rows):
    """The filters that each document fails, by their definition."""
    out = []
    for i, text, _ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        out.append({name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search("[#$%&*|]", text), "E": any(j < i and (other or "") == text for j, other, _ in rows)}.items() if fails})
    return out


def test_equals_filtering_in_every_order(spark):
    random.seed(9)
    words = [a + b for a in "bdfgkl" for b in ("a", "e", "io")] + ["É", "漢字", " "]
    rows = [(0, None, "en"), (1, "", None), (2, "", "en")]
    for i in range(3, 60):
        text = " ".join(random.choices(words if i % 3 else words[:4] + [f"w{k}" for k in range(300)], k=random.choice([150, 199, 200, 250])))
        text += random.choice(["", "", " A" * 20, " #", "\x0b|"])
        rows.append((i, random.choice([text, rows[-1][1]]), random.choice(["en", "de", None])))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    failures = text_failures(docs, "lang").selectExpr("*", "doc_id % 2 = 0 as even")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit(failures, "ABCDE", ("even",)).collect()}
    fails, want, shapley = failed(rows), {}, defaultdict(int)
    for part in {lang or "" for _, _, lang in rows}:
        own = [(i, f) for (i, _, lang), f in zip(rows, fails) if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                removed = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[part, name] += len(removed)
                want[part, order, step] = [len(left), len(removed), sum(name in f for _, f in own) - len(removed), sum(f == {name} for _, f in own),
                                           sum(i % 2 == 0 for i in removed)]
    assert got == {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in want.items()}


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents):
    rows = text_failures(odd_documents, "spans").collect()
    assert len(rows) == odd_documents.count() and {r.part for r in rows} == {"a", ""}
    assert {r.failed >> 4 for r in rows if r.doc_id == 4} == {0}  # rows that repeat an id aren't copies of a smaller one
    unnamed = odd_documents.selectExpr("cast(null as long) as doc_id", "text", "spans")
    assert text_failures(unnamed, "spans").where("failed >= 16").count() == 0
    assert audit(text_failures(no_documents, "spans"), "ABCDE").count() == 0
