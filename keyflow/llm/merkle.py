"""A dataset manifest as a tree of hashes, with a proof for every row.

Rows are the leaves. Within a group they are put in order, and every few
neighbours are hashed into one node, level by level, until one node stands for
the group; the groups' nodes, in order, lead to the root in the same way. Only
every few levels are stored. A proof needs the levels between as well: they are
computed again for one aligned subtree at a time from its stored lowest nodes,
and forgotten once its siblings are given out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.store import stored

#: Nodes hashed into one.
FAN = 3
#: Levels from one stored level to the next, and the nodes of a subtree's lowest level.
STEP = 5
SUBTREE = FAN**STEP

PROOF = "array<struct<before string, after string>>"


def field_hash(*fields: Column) -> Column:
    """Hash of a row: each field as its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def climb(nodes: list[str], levels: int) -> list[list[str]]:
    """``nodes`` and the levels above them: so many, or up to a single node."""
    out = [nodes]
    for _ in range(levels):
        below = out[-1]
        out.append([hashlib.sha256("".join(below[i : i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
    return out


def height(nodes: int) -> int:
    """Levels above ``nodes`` nodes until one is left, at most those of a subtree."""
    levels = 0
    while nodes > 1 and levels < STEP:
        nodes, levels = -(-nodes // FAN), levels + 1
    return levels


def siblings(levels: list[list[str]], place: int) -> list[dict[str, str]]:
    """What stands before and after a node in its run, on each level below the top one."""
    out = []
    for nodes in levels[:-1]:
        first = place - place % FAN
        out.append({"before": "".join(nodes[first:place]), "after": "".join(nodes[place + 1 : first + FAN])})
        place //= FAN
    return out


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``, counted from 0 within each group, and ``size``, the rows of the group.

    The rows are sorted in ranges, so a group of any size is spread over tasks;
    only the number of rows per group and range is summed up.
    """
    ranged = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(group, *order)
    ranged = stored(ranged.withColumn("_row", F.monotonically_increasing_id()), "merkle")
    chunk = F.shiftright("_row", 33)
    runs = ranged.groupBy(F.col(group).alias("_group"), chunk.alias("_chunk")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_rows")
    )
    before = Window.partitionBy("_group").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_group")
    runs = runs.select(
        "_group",
        "_chunk",
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("size"),
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (chunk == F.col("_chunk"))
    placed = ranged.join(runs, same).withColumn("place", F.col("_row") + F.col("_shift"))
    return placed.drop("_row", "_group", "_chunk", "_shift")


def _subtrees(nodes: DataFrame, members: Column) -> DataFrame:
    """One row per aligned subtree: ``group``, ``place`` among the subtrees, ``size`` of the level and its members in order."""
    return nodes.groupBy("group", F.floor(F.col("place") / SUBTREE).alias("place")).agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(members)).alias("members")
    )


@dataclass
class Tree:
    """Stored levels of the trees of all groups, lowest first, and ``tops``: one ``node`` per ``group``."""

    levels: list[DataFrame]
    tops: DataFrame


def grow(leaves: DataFrame, more: list[str]) -> Tree:
    """Build the trees over ``leaves``: ``group``, ``place``, ``size``, ``node`` and further columns to keep with them."""
    schema = pa.schema([("group", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("node", pa.string())])

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, place, size, nodes = (c.to_pylist() for c in batch.columns)
            tops = [climb(n, height(s))[-1][0] for n, s in zip(nodes, size)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip((group, place, [-(-s // SUBTREE) for s in size], tops), schema)], schema=schema
            )

    levels, nodes, kept = [], leaves, more
    while True:
        levels.append(stored(_subtrees(nodes, F.struct("place", "node", *kept)), "merkle"))
        lowest = levels[-1].select("group", "place", "size", "members.node")
        nodes, kept = stored(lowest.mapInArrow(top, "group string, place long, size long, node string"), "merkle"), []
        # One more stored level for every factor of SUBTREE in the largest group.
        if nodes.filter("size > 1").isEmpty():
            return Tree(levels, nodes.select("group", "node"))


def _give_out(tree: Tree, proofs: DataFrame) -> DataFrame:
    """Extend the ``proof`` of every group's top node down to its leaves.

    ``proofs`` has ``group``, ``proof`` and further columns, which all leaves of the
    group get. Returns these and, per leaf, ``member``.
    """
    carried = [f for f in proofs.schema if f.name not in ("group", "proof")]
    above = proofs.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(tree.levels):
        member = level.schema["members"].dataType.elementType

        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    levels = climb([m["node"] for m in row["members"]], height(row["size"]))
                    proofs = [siblings(levels, i) + row["proof"] for i in range(len(row["members"]))]
                    same = {c.name: [row[c.name]] * len(proofs) for c in carried}
                    yield pa.RecordBatch.from_pydict(
                        {"group": [row["group"]] * len(proofs), "member": row["members"], "proof": proofs} | same,
                        schema=pa.schema([(n, t) for n, t in types]),
                    )

        out = f"group string, member {member.simpleString()}, proof {PROOF}" + "".join(f", {c.name} string" for c in carried)
        level_of = pa.struct([(f.name, _arrow(f.dataType.simpleString())) for f in member])
        proof = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        types = [("group", pa.string()), ("member", level_of), ("proof", proof), *[(c.name, pa.string()) for c in carried]]
        subtrees = level.withColumnRenamed("group", "_group").withColumnRenamed("place", "_place")
        joined = subtrees.join(above, F.col("group").eqNullSafe(F.col("_group")) & (F.col("place") == F.col("_place")))
        given = joined.select("group", "size", "members", "proof", *[c.name for c in carried]).mapInArrow(emit, out)
        above = given.withColumn("place", F.col("member.place"))
    return above.drop("place", "group")


def _arrow(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "string": pa.string()}[kind]


def manifest(docs: DataFrame, leaf: Column, group: str = "source", carried: dict[str, Column] | None = None) -> DataFrame:
    """Build the tree over all rows and return each one's proof.

    ``docs`` has ``doc_id`` and the column ``group``; ``leaf`` is a row's hash, for
    instance from :func:`field_hash`, and ``carried`` names further text columns to
    return. Leaves ascend by ``doc_id`` (null first, ties by hash) in their
    group; groups ascend by their UTF-8 bytes, null first. Returns ``doc_id``,
    ``leaf``, ``subroot`` (top node of the group), ``root``, ``proof`` (per level, the
    siblings before and after the node) and the carried columns. An empty table
    gives an empty result.
    """
    more = carried or {}
    if clash := {"doc_id", "leaf", "subroot", "root", "proof", "group", "node", "place", "size"} & set(more):
        raise ValueError(f"names in use: {sorted(clash)}")
    rows = docs.select(
        F.col(group).cast("string").alias("group"),
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf.alias("node"),
        *[c.cast("string").alias(n) for n, c in more.items()],
    )
    # Stored first: ranges are found by reading the rows once more, and hashing texts is the larger part.
    leaves = _placed(stored(rows, "merkle"), "group", ["doc_id", "node", *more])
    tree = grow(leaves, ["doc_id", *more])
    subroots = _placed(tree.tops.select(F.lit("").alias("all"), "group", "node"), "all", ["group"])
    crown = grow(subroots.select(F.col("all").alias("group"), "place", "size", "node", F.col("group").alias("name")), ["name"])
    root = crown.tops.select("group", F.col("node").alias("root"), F.array().cast(PROOF).alias("proof"))
    tops = _give_out(crown, root).select(
        F.col("member.name").alias("group"), F.col("member.node").alias("subroot"), "root", "proof"
    )
    proved = _give_out(tree, stored(tops, "merkle"))
    return proved.select(
        "member.doc_id", F.col("member.node").alias("leaf"), "subroot", "root", "proof", *[f"member.{n}" for n in more]
    )
