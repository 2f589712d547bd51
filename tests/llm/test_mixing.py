"""Source mixing against a plain Python version."""

import re

import pytest

from keyflow.llm.mixing import mix_sources, mixed_documents

WEIGHTS = (3.0, 1.0, 2.0)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, target string"


def plain_targets(sizes: dict) -> dict:
    """Share out by weight, cap, and share the excess again until nothing is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    left, free, out = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        total = sum(weight[s] for s in free)
        full = [s for s in free if left * weight[s] / total > 2 * sizes[s]]
        if not full:
            return out | {s: left * weight[s] / total for s in free}
        for s in full:
            out[s] = 2 * sizes[s]
            left -= out[s]
            free.discard(s)
    return out


def documents(spark):
    rows = []
    for i in range(300):
        source = ["big", "big", "big", "a", "b", "Ä", None, ""][i % 8]
        text = [" ".join(["w"] * (i % 50 + 1)), None, "", "\t one two  three\n"][0 if i % 9 else i // 9 % 4]
        rows.append((i, text, None, source, 0, "clash"))
    return spark.createDataFrame(rows, SCHEMA), rows


def test_budgets_and_taken_words(spark):
    docs, rows = documents(spark)
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    sizes = {}
    for r in rows:
        sizes[r[3]] = sizes.get(r[3], 0) + size[r[0]]
    targets = plain_targets(sizes)
    got = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in got) == list(range(300))
    for r in got:
        assert r["size"] == size[r.doc_id] and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 2 * r["size"]
    for source, target in targets.items():
        assert sum(r.taken for r in got if r.source == source) == round(target)
    assert sorted(got) == sorted(mix_sources(docs.repartition(5)).collect())


def test_mixed_texts_follow_taken_words(spark):
    docs, rows = documents(spark)
    taken = {r.doc_id: r.taken for r in mix_sources(docs).collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = dict.fromkeys(taken, 0)
    texts = {r[0]: r[1] for r in rows}
    for r in mixed.collect():
        words[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
        assert texts[r.doc_id].startswith(r.text) and r.n_chars == len(r.text)
    assert words == taken


def test_no_rows_and_no_words(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty).collect() == []
    blank = spark.createDataFrame([(1, None, None, None, 0, ""), (2, " ", None, "a", 0, "")], SCHEMA)
    assert [(r.target, r.taken) for r in mix_sources(blank).collect()] == [(0.0, 0), (0.0, 0)]
    assert mixed_documents(blank).collect() == []
