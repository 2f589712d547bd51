"""Nearest neighbours against comparing every pair."""

import numpy as np
import pytest

from keyflow.llm import neighbours
from keyflow.llm.neighbours import chi_square_quantile, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, query_id string, score string"


def plain(vectors: dict[int, np.ndarray], queries: list[int], count: int) -> dict[int, list[tuple[int, float]]]:
    unit = {i: v / np.linalg.norm(v) for i, v in vectors.items()}
    out = {}
    for q in queries:
        scored = sorted((-round(float(unit[q] @ v), 12), i) for i, v in unit.items() if i != q)
        out[q] = [(i, -s) for s, i in scored[:count]]
    return out


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF", 100)
    pick = np.random.default_rng(3)
    data = pick.normal(size=(1500, 24)).astype(np.float32)
    data[1000:1400] = data[:400] + pick.normal(0, 0.05, (400, 24))
    data[1400:] = data[7]
    vectors = dict(enumerate(data.astype(np.float64)))
    odd = [(2000, None), (2050, [0.0] * 24), (2100, [float("nan")] + [1.0] * 23), (2150, [None] + [1.0] * 23), (2200, [1.0]), (2250, [])]
    rows = [(i, v.tolist(), 0, "", "") for i, v in vectors.items()] + [(i, v, 0, "", "") for i, v in odd]
    table = spark.createDataFrame(rows, SCHEMA)
    got: dict[int, list] = {}
    for r in nearest(table, table.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    expected = plain(vectors, [i for i in vectors if i % 50 == 0], 5)
    assert got.keys() == expected.keys()
    hits = 0
    for q, rows in got.items():
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
        for _, i, score in rows:
            exact = vectors[q] @ vectors[i] / np.linalg.norm(vectors[q]) / np.linalg.norm(vectors[i])
            assert score == pytest.approx(exact, abs=1e-12)
        hits += len({i for _, i, _ in rows} & {i for i, _ in expected[q]})
    assert hits >= 0.9 * 5 * len(expected)
    assert [i for _, i, _ in got[1400]] == [7, 1007, 1401, 1402, 1403] or [i for _, i, _ in got[1400]] == [7, 1401, 1402, 1403, 1404]


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 0, "", ""), (3, [1.0, 1.0], 0, "", ""), (2, [2.0, 2.0], 0, "", "")], SCHEMA)
    got = nearest(table, table.filter("vec_id = 0")).collect()
    assert [(r.rank, r.vec_id) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 2), (2, 3)]
    assert nearest(table.limit(0), table).collect() == [] and nearest(table, table.limit(0)).collect() == []


def test_quantile():
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=0.05)


def test_each_length_is_searched(spark):
    rows = [(i, [1.0, float(i)]) for i in range(30)] + [(100 + i, [1.0, float(i), 2.0]) for i in range(4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(vectors, vectors.filter("vec_id IN (20, 100)"), 3).collect()
    assert {r.vec_id for r in got if r.query_id == 100} == {101, 102, 103}
    assert {r.vec_id for r in got if r.query_id == 20} <= set(range(30)) and len(got) == 6
