"""Classifiers on made-up labelled texts, judged on texts that they were not trained on."""

import random

import numpy as np
import pytest

from shoreflow.llm import boosted_trees, quality_classifier, toxicity


def sentence(rng, n=80):
    return " ".join("".join(rng.choices(["ba", "de", "ki", "lo", "mu", "ra", "sti"], k=rng.choice([1, 2, 3]))) for _ in range(n))


def test_trees_learn_an_interaction():
    draw = np.random.default_rng(1)
    x = draw.standard_normal((4000, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    forest = boosted_trees.fit(x[:3000], y[:3000])
    assert ((forest.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_all_trees_at_once_equal_walking_each_tree():
    draw = np.random.default_rng(5)
    x = draw.standard_normal((800, 4)).round(1)  # rounded, so that values equal to a threshold occur
    forest = boosted_trees.fit(x, (x[:, 0] * x[:, 1] > 0).astype(float), trees=15, depth=3)
    for row, found in zip(x, forest.predict(x)):
        total = forest.base
        for feature, threshold, value in zip(forest.feature, forest.threshold, forest.value):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += value[node - len(feature)]
        assert abs(found - 1 / (1 + np.exp(-total))) < 1e-12


def test_a_chain_feeds_each_category_to_the_next():
    texts = ["Idiot! you idiot", "trash idiots", "", "clean words"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.append(0, np.cumsum([len(t) for t in texts]))
    key = lambda word: toxicity.text_features(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word)]))[1][0]
    words = sorted(("idiot", "trash"), key=key)
    chain = toxicity.Chain(("first", "toxic"), np.array([key(w) for w in words]), [np.array([2.0, -1.0, 0.5]), np.array([1.0, 3.0, -4.0, 0.25])])
    for text, found in zip(texts, chain.predict(data, offsets)):
        has = [w in text.lower().replace("!", "").split() for w in words]
        first = 1 / (1 + np.exp(-(2.0 * has[0] - 1.0 * has[1] + 0.5)))
        assert np.allclose(found, [first, 1 / (1 + np.exp(-(has[0] + 3.0 * has[1] - 4.0 * first + 0.25)))])


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        text = sentence(rng)
        junk, toxic = i % 5 == 0, i % 7 == 0
        if junk:
            text = " ".join(w + "%%" for w in text.split())
        if toxic:  # insults stand for made-up hostile posts
            text += " " + " ".join(rng.sample(["idiot", "moron", "scum", "trash", "pathetic", "Worthless!"], 4))
        rows.append((i, text, int(not junk), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_quality_scores_on_held_out_texts(labelled, odd_documents, no_documents):
    docs, labels = labelled.select("doc_id", "text"), labelled.selectExpr("doc_id", "if(doc_id % 50 = 3, null, quality) as label")
    forest = quality_classifier.train(docs, labels.where("doc_id < 600"))
    scores = {r.doc_id: r.score for r in quality_classifier.quality_scores(docs, forest).collect()}
    truth = {r.doc_id: r.quality for r in labelled.where("doc_id >= 600").collect()}
    assert sum((scores[i] >= 0.5) == bool(q) for i, q in truth.items()) / len(truth) > 0.97
    assert all(0 <= r.score <= 1 for r in quality_classifier.quality_scores(odd_documents, forest).collect())
    assert quality_classifier.quality_scores(no_documents, forest).count() == 0


def test_without_labels_scores_are_one_half(labelled):
    forest = quality_classifier.train(labelled, labelled.selectExpr("doc_id", "quality as label").limit(0))
    assert {r.score for r in quality_classifier.quality_scores(labelled, forest).collect()} == {0.5}


def test_toxic_texts_are_found_and_clean_ones_stay(labelled, odd_documents, no_documents):
    docs = labelled.select("doc_id", "text")
    chain = toxicity.train(docs, labelled.where("doc_id < 600").select("doc_id", "toxic"))
    rows = {r.doc_id: r for r in toxicity.toxicity(docs, chain).collect()}
    truth = {r.doc_id: bool(r.toxic) for r in labelled.where("doc_id >= 600").collect()}
    assert all(rows[i].is_toxic == toxic for i, toxic in truth.items())
    assert toxicity.drop_toxic_documents(docs, chain).where("doc_id >= 600").count() == sum(not t for t in truth.values())
    assert not any(r.is_toxic for r in toxicity.toxicity(odd_documents, chain).collect())
    assert toxicity.toxicity(no_documents, chain).count() == 0


def test_without_toxic_examples_nothing_is_toxic(labelled):
    chain = toxicity.train(labelled, labelled.selectExpr("doc_id", "0 as toxic"))
    assert toxicity.toxicity(labelled, chain).where("is_toxic").count() == 0
