"""Ranked search against scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from keyflow.llm import search as module
from keyflow.llm.search import best, exact_product, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    held = [(i, Counter(plain_terms(t))) for i, t in docs]
    n = sum(1 for _, c in held if c)
    total = sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 75 + (25 * c.total() * n) // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
                for t in plain_terms(text)
                if t in c
            )
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, k, None if no else d, -s) for k, (s, no, d) in enumerate(sorted(scores)[:most], 1)]
    return out


def made_up_texts(count: int, size: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    words = ["Été", "É", "a1", "B", "b", "x_y", "naïve", "日本", "don't", "ſ", "K", "c", "D", "e", "f", "gh"]
    return ["".join(w + pick.choice(" \n,-\x7f ") for w in pick.choices(words, k=pick.randrange(1, size))) for _ in range(count)]


@pytest.mark.parametrize("block", [20, 500_000])
def test_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_TERMS", block)
    monkeypatch.setattr(module, "QUERY_TILE", 4)
    monkeypatch.setattr(module, "DOCUMENT_TILE", 16)
    texts = made_up_texts(120, 40, 1)
    # Many equal texts, so that ties reach over the last place.
    docs = [(200 - i, t) for i, t in enumerate(texts + texts[:1] * 30)] + [(None, "a1 gh"), (5000, None), (5001, " ,"), (7, "gh"), (7, "gh")]
    items = list(enumerate([*made_up_texts(9, 12, 2), "", None, "unseen", "gh " * 50]))
    got = search(
        spark.createDataFrame([d + (1,) for d in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"),
        most=10,
    ).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == plain_search(docs, items, 10)


def test_products_stay_exact_beyond_double_precision():
    pick = np.random.default_rng(3)
    most = 30_000_000_000
    right = pick.integers(0, most, (500, 7))
    left = pick.integers(0, 4, (3, 500))
    left[0, 3] = 30_000_000
    expected = [[sum(int(a) * int(b) for a, b in zip(row, col)) for col in right.T] for row in left]
    assert expected[0][0] > 1 << 53
    assert exact_product(left, right, most).tolist() == expected


def test_ties_go_to_the_smaller_id():
    scores, ids = np.array([5, 0, 5, 9, 5]), np.array([8, 1, 3, 7, 4])
    assert ids[best(scores, ids, 3)].tolist() == [7, 3, 4]


def test_no_documents_and_no_items(spark):
    docs, items = (spark.createDataFrame([(1, "a")], f"{i} long, text string") for i in ("doc_id", "item_id"))
    assert search(docs.limit(0), items).collect() == [] and search(docs, items.limit(0)).collect() == []
