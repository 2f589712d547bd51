"""The tree of hashes against one built node by node in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from keyflow.llm.merkle import field_hash, fold, manifest


def plain_hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top node and each node's siblings from its level up."""
    found, runs = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, below in enumerate(runs):
            for leaf in below:
                found[leaf] += [nodes[j] for j in range(i - i % 3, min(i - i % 3 + 3, len(nodes))) if j != i]
        runs = [sum(runs[i : i + 3], []) for i in range(0, len(runs), 3)]
        nodes = [plain_hash(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], found


def text_leaf(doc_id, source, text) -> str:
    return plain_hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, text)])


def expected(rows: list[tuple]) -> dict:
    """Leaf, subroot, root and siblings by id and text."""
    groups: dict = {}
    for doc_id, source, text in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, text_leaf(doc_id, source, text), text))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([n for _, _, n, _ in sorted(groups[s])]) for s in names]
    root, above = plain_tree([top for top, _ in trees])
    return {
        (i if known else None, text): (leaf, top, root, below + upper)
        for s, (top, found), upper in zip(names, trees, above)
        for (known, i, leaf, text), below in zip(sorted(groups[s]), found)
    }


# 243 leaves fill one subtree; the groups below end before, at and after such a border.
SIZES = {None: 1, "a": 3, "b": 4, "ab": 243, "é": 244, "Z": 800, "": 2}


def test_equals_tree_built_node_by_node(spark):
    rows = [(i * 10 + n, source, f"text {i}\né") for n, (source, size) in enumerate(SIZES.items()) for i in range(size)]
    rows += [(None, "b", "no id"), (5, "b", "same id"), (5, "b", "same id too"), (7777, "b", None)]
    docs = spark.createDataFrame([r + ("x",) for r in rows], "doc_id long, source string, text string, size string")
    leaf = field_hash(F.col("doc_id"), F.col("source"), F.col("text"))
    out = manifest(docs.repartition(5), leaf, carried={"words": F.col("text")})
    got = out.withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()
    found = {(r.doc_id, r.words): (r.leaf, r.subroot, r.root, [s for l in r.proof for s in (l.before, l.after)]) for r in got}
    want = expected(rows)
    assert len(got) == len(rows) and found.keys() == want.keys()
    for key, (leaf, top, root, proof) in want.items():
        assert found[key][:3] == (leaf, top, root)
        assert "".join(found[key][3]) == "".join(proof)
    assert all(r.folded == r.root for r in got)


def test_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.range(30).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"))
    out = manifest(docs, field_hash(F.col("doc_id")), carried={"seen": field_hash(F.col("doc_id") + F.col("doc_id") % 2)})
    rows = out.select("doc_id", (fold(F.col("seen"), F.col("proof")) == F.col("root")).alias("same")).collect()
    assert {r.doc_id: r.same for r in rows} == {i: i % 2 == 0 for i in range(30)}


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, source string")
    (row,) = manifest(docs, F.lit("ab")).collect()
    assert (row.leaf, row.subroot, row.root, row.proof) == ("ab", "ab", "ab", [])
    assert manifest(docs.limit(0), F.lit("ab")).collect() == []


def test_names_in_use_are_refused(spark):
    with pytest.raises(ValueError, match="proof"):
        manifest(spark.range(1).select(F.col("id").alias("doc_id")), F.lit(""), carried={"proof": F.lit("")})
