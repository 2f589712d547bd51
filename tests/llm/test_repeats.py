"""Repeated strings against comparing every string with every other."""

import random
from collections import Counter

import numpy as np
import pytest

from keyflow.llm import repeats
from keyflow.llm.repeats import COVERS, without_repeats


def plain(texts: list[str | None], length: int) -> list[tuple[int, list, bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [any(seen[d[i : i + length]] > 1 for i in range(max(0, k - length + 1), min(k, len(d) - length) + 1)) for k in range(len(d))]
        edges = [k for k in range(len(d) + 1) if (k < len(d) and gone[k]) != (k > 0 and gone[k - 1])]
        out.append((len(d), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up_texts() -> list[str | None]:
    pick = random.Random(7)

    def noise(n: int) -> str:
        return "".join(pick.choices("abcdefgh é\n", k=n))

    passage, texts = noise(90), [None, "", "x", noise(300)]
    texts += [noise(pick.randrange(40)) + passage[pick.randrange(30) :] + noise(pick.randrange(60)) for _ in range(25)]
    texts += [noise(120)] * 3 + ["ab" * 70, "z" * 41, "z" * 40, noise(39)]
    near = noise(200)
    texts += [near[:k] + "#" + near[k + 1 :] for k in (3, 50, 100, 101, 199)]
    return texts


@pytest.mark.parametrize("length", [1, 15, 40])
def test_equals_comparing_all_strings(spark, monkeypatch, length):
    # Small files, so that repeats are found within and between them.
    monkeypatch.setattr(repeats, "FILE_DOCS", 7)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 500)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, file string")
    got = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in without_repeats(docs.repartition(3), length).collect()}
    expected = plain(texts, length)
    assert got == dict(enumerate(expected))
    assert any(spans for _, spans, _ in expected)


def test_repeated_and_null_ids_are_separate_documents(spark):
    rows = [(None, "a" * 50 + "b"), (None, "c" * 10), (1, "a" * 50), (1, "d")]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 50).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in got) == [(0, b"b"), (0, b"c" * 10), (1, b""), (1, b"d")]


def test_no_documents(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_covers_hold_every_difference():
    assert all({(a - b) % period for a in cover for b in cover} == set(range(period)) for period, cover in COVERS.items())


def test_fingerprints_depend_on_the_string_alone():
    data = np.tile(np.random.default_rng(2).integers(0, 256, 50_000, np.uint8), 3)
    at = np.arange(0, 99_000, 7)
    keys = repeats.fingerprints(data, at, 400, 1)
    again = repeats.fingerprints(data, at + 50_000, 400, 1)
    assert (keys == again).all() and len(np.unique(keys)) == len(np.unique(at % 50_000))
