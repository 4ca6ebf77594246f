"""Near copies of texts and vectors against brute force."""

import random
import re

import numpy as np
import pytest

from shoreflow.llm import components, embedding_dedup, ngram_join
from shoreflow.llm.components import connected_components


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {n: 1 if n < 100 else 100 for link in links for n in link}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_nodes_tied_to_their_smallest_take_no_round(spark, monkeypatch):
    monkeypatch.setattr(components, "_stars", None)
    links = spark.createDataFrame([(1, 2), (3, 1), (5, 9), (9, 5)], "u long, v long")
    assert sorted(map(tuple, connected_components(links).collect())) == [(1, 1), (2, 1), (3, 1), (5, 5), (9, 5)]


def test_ngram_counts_take_less_than_a_bit_where_most_are_zero():
    counts = np.random.default_rng(5).poisson(0.15, 1 << 16).astype(np.uint16)
    assert len(ngram_join.pack_counts(counts)) < len(counts) / 8
    counts[7] = 65535
    for some in (counts, np.zeros(64, np.uint16)):
        assert ngram_join.unpack_counts(ngram_join.pack_counts(some), len(some)).tolist() == some.tolist()


def edited(words, changes):
    words = list(words)
    for _ in range(changes):
        words[random.randrange(len(words))] = f"w{random.random()}"
    return words


@pytest.mark.parametrize("hot_class", [ngram_join.HOT_CLASS, 3])
def test_similar_documents_equal_brute_force(spark, monkeypatch, hot_class):
    monkeypatch.setattr(ngram_join, "HOT_CLASS", hot_class)  # 3: even n-grams of a few documents are joined in parts
    random.seed(5)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for _ in range(12):
        base = [f"v{random.randrange(5000)}" for _ in range(random.choice([4, 8, 60, 200]))]
        texts += [" ".join(edited(base, k)) for k in (0, 0, 1, 1, 2, 4)]
        texts.append(" ".join(base + passage))
    texts += ["Same Text", "same\ttext", None, "", " \n", "one two three four five", "one two three four five six"]
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0]
    want = smallest_reachable(range(len(texts)), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as set_key", "2 as component_id")
    found = ngram_join.similar_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), want[i]) for i, s in enumerate(sets)}
    kept = ngram_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_repeated_rows_do_not_make_documents_similar(spark):
    shared, own, other = ([f"{name}{i}" for i in range(size)] for name, size in (("s", 4000), ("a", 2000), ("b", 2000)))
    texts = {1: shared + own, 2: shared + other, 3: own + other, 4: own + other + ["end"]}  # the first two are half alike
    docs = spark.createDataFrame([(i, " ".join(texts[i])) for i in (1, 1, 2, 2, 3, 4)], "doc_id long, text string")
    want = {1: 1, 2: 2, 3: 3, 4: 3}
    assert {(r.doc_id, r.component_id) for r in ngram_join.similar_documents(docs).collect()} == set(want.items())


def test_similar_documents_of_odd_tables(spark, odd_documents, no_documents):
    assert ngram_join.similar_documents(no_documents).count() == 0
    assert ngram_join.similar_documents(odd_documents).count() == odd_documents.count()


def test_similar_embeddings_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((60, 16))
    vectors = [(c + draw.standard_normal(16) * 0.12).tolist() for c in centres for _ in range(4)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[9]]]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    rows = list(enumerate(vectors + odd))
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' as component")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    want = smallest_reachable(range(len(rows)), np.argwhere(close).tolist())
    found = {r.vec_id: r for r in embedding_dedup.similar_embeddings(docs).collect()}
    assert len(found) == len(rows)
    for i in range(len(rows)):
        links = int(close[i].sum()) if i < len(vectors) else 0
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (links, want[i], want[i] == i)


def test_similar_embeddings_in_a_dense_region_are_found(spark):
    draw = np.random.default_rng(4)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    cloud = unit(draw.standard_normal((3000, 64)))
    near = unit(cloud[:300] + 0.6 * unit(draw.standard_normal((300, 64))))
    vectors = np.hstack([np.full((3300, 1), 2.0), np.vstack([cloud, near])])  # mean cosine 0.8
    close = np.argwhere(np.triu(unit(vectors) @ unit(vectors).T >= 0.95, 1)).tolist()
    assert len(close) >= 250
    want = smallest_reachable(range(len(vectors)), close)
    docs = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r.component_id for r in embedding_dedup.similar_embeddings(docs, window=8).collect()}
    assert found == want


def test_a_large_group_is_counted_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 10)
    rows = [(i, [1.0, i / 1e4, 0.0]) for i in range(100)]
    found = embedding_dedup.similar_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(99, 0)}
