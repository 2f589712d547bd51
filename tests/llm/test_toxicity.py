"""Toxicity scores: held-out accuracy on texts with made-up insults."""

import random

import numpy as np

from keyflow.llm import toxicity as module
from keyflow.llm.toxicity import BUCKETS, Scorer, subwords, toxicity, without_toxic, word_margins

SCHEMA = "doc_id long, text string, score string, toxic string"


def made_up(count: int):
    pick = random.Random(5)
    words = ["".join(pick.choices("aeioulmnrst", k=pick.randint(2, 7))) for _ in range(400)]
    docs, labels = [], []
    for i in range(count):
        text, toxic = pick.choices(words, k=pick.randint(5, 150)), i % 5 == 0
        for at in range(0, len(text), 25) if toxic else ():
            text[at] = pick.choice(["grumblef", "Zwackelh", "dopquidd"]) + pick.choice(["", "s", "y", "!"])
        docs.append((i, " ".join(text), "x", "y"))
        labels.append((i, int(toxic), "clash"))
    return docs, labels


def test_held_out_texts_and_misspellings(spark):
    docs, labels = made_up(800)
    odd = [(900, None, "", ""), (901, "", "", ""), (902, "you zwackellh", "", ""), (903, "tiles " * 50_000 + "grumblefs", "", "")]
    table = spark.createDataFrame(docs + odd, SCHEMA)
    known = [r for r in labels if r[0] % 4] + [(900, None, ""), (None, 1, ""), (901, 7, "")]
    scores = {r.doc_id: r.score for r in toxicity(table, spark.createDataFrame(known, "doc_id long, toxic int, text string")).collect()}
    assert len(scores) == len(docs) + 4 and all(0 <= s <= 1 for s in scores.values())
    held_out = [(i, toxic) for i, toxic, _ in labels if i % 4 == 0]
    right = sum((scores[i] >= 0.3) == bool(toxic) for i, toxic in held_out)
    assert right >= 0.97 * len(held_out)
    assert scores[900] == scores[901] < 0.3
    assert scores[902] >= 0.3 and scores[903] >= 0.3


def test_without_toxic_keeps_clean_rows(spark):
    docs, labels = made_up(400)
    table = spark.createDataFrame(docs, SCHEMA)
    kept = without_toxic(table, spark.createDataFrame(labels, "doc_id long, toxic int, text string"))
    assert kept.columns == table.columns
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids - {i for i, toxic, _ in labels if not toxic}) <= 4 and len(ids) >= 310


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "", "")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity(docs, labels).collect()] == [0.5]
    assert toxicity(docs.limit(0), labels).collect() == []


def test_margins_of_many_words_are_the_means_of_their_ngrams():
    margins = np.random.default_rng(1).normal(size=BUCKETS)
    words = ["a", "...", "Héllo,", "ab", "x" * 300, "日本語", "İstanbul", "word", "Word!"]
    expected = [margins[subwords(w)].mean() for w in words]
    assert np.allclose(word_margins(words, margins), expected, rtol=0, atol=1e-12)


def test_scores_do_not_depend_on_what_is_remembered(monkeypatch):
    margins = np.random.default_rng(2).normal(size=BUCKETS)
    texts = [" ".join(f"w{i * j % 97}x" for j in range(i)) for i in range(60)] + [None, ""]
    expected = Scorer(margins, -1.0)(texts)
    monkeypatch.setattr(module, "REMEMBERED", 10)
    monkeypatch.setattr(module, "AT_ONCE", 25)
    scorer = Scorer(margins, -1.0)
    assert [scorer([t])[0] for t in texts] == expected == scorer(texts)
