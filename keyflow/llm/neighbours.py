"""Nearest neighbours by cosine, found through a few random projections.

Unit vectors are projected onto a few random directions. A projected squared
distance, divided by the true one, follows a chi-square distribution, so a
vector whose projection lies far enough from the query's is almost surely no
nearer than what has been found. The projections are indexed by a kd-tree whose
leaves are spread over the cluster. Each query searches its own leaf, then
every leaf that the chi-square test does not rule out; within a leaf, vectors
are verified in the order of their projected distance until the test holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.store import stored

DIRECTIONS = 8
#: Vectors that the tree is fitted on; all are indexed.
SAMPLE = 20_000
#: Vectors wanted in a leaf, and queries answered together.
LEAF, TOGETHER = 4096, 256
#: Share of true neighbours that the stopping test may not lose.
CERTAINTY = 0.98
#: Vectors verified between two stopping tests.
STEP = 256


def chi_square_quantile(share: float, freedom: int) -> float:
    """Quantile of the chi-square distribution, by Wilson and Hilferty's approximation."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(share) * spread**0.5) ** 3


@dataclass
class Tree:
    """Random ``directions`` and the boxes (``low``, ``high``) of the kd-tree's leaves.

    ``axis`` and ``cut`` describe inner nodes in heap order, root first.
    """

    directions: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.directions

    def leaves(self, projected: np.ndarray) -> np.ndarray:
        node = np.zeros(len(projected), np.int64)
        for _ in range(int(np.log2(len(self.axis) + 1))):
            node = 2 * node + 1 + (projected[np.arange(len(node)), self.axis[node]] > self.cut[node])
        return node - len(self.axis)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a projected point to each leaf's box."""
        return (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1)


def fit_tree(sample: np.ndarray, count: int, seed: int = 11) -> Tree:
    """Split a sample of unit vectors at medians until leaves of all ``count`` vectors hold about LEAF."""
    directions = np.random.default_rng(seed).normal(size=(sample.shape[1], DIRECTIONS))
    depth = int(np.clip(np.ceil(np.log2(max(1, count / LEAF))), 0, np.log2(max(1, len(sample) / 8))))
    groups, boxes = [sample @ directions], [(np.full(DIRECTIONS, -np.inf), np.full(DIRECTIONS, np.inf))]
    axes, cuts = [], []
    for _ in range(depth):
        next_groups, next_boxes = [], []
        for points, (low, high) in zip(groups, boxes):
            axis = int(np.argmax(np.ptp(points, axis=0))) if len(points) else 0
            cut = float(np.median(points[:, axis])) if len(points) else 0.0
            axes.append(axis)
            cuts.append(cut)
            left, right = high.copy(), low.copy()
            left[axis] = right[axis] = cut
            above = points[:, axis] > cut
            next_groups += [points[~above], points[above]]
            next_boxes += [(low, left), (right, high)]
        groups, boxes = next_groups, next_boxes
    low, high = (np.array(side) for side in zip(*boxes))
    return Tree(directions, np.array(axes, np.int64), np.array(cuts), low, high)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first: squares of very large or small components would overflow or vanish.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that take part.

    Null and empty vectors, zero vectors and those with null, infinite or NaN
    components don't.
    """
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )


def _blocks(rows: DataFrame, size: int, *columns: str) -> DataFrame:
    """Rows of each leaf in arrays of about ``size``, however many a leaf has."""
    # One row per leaf of the tree, whose number the sample bounds.
    parts = rows.groupBy("leaf").agg(F.ceil(F.count("*") / F.lit(size)).alias("_parts"))
    return (
        rows.join(F.broadcast(parts), "leaf")
        .groupBy("leaf", F.pmod(F.xxhash64(columns[0]), "_parts").alias("_part"))
        .agg(F.collect_list(F.struct(*columns)).alias("rows"))
        .select("leaf", "rows")
    )


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest other vectors of each query.

    Both tables have ``vec_id`` (unique) and ``embedding``; a query's own id is no
    candidate. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    cosine in double precision; ties go to the smaller id. Vectors that
    ``usable`` leaves out take no part on either side. Vectors of different lengths
    cannot be compared: each length is indexed and searched on its own.
    """
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = F.size("embedding")
    points, asked = usable(vectors), usable(queries)
    # A table holds the output of a few models, so there are few lengths.
    for (length,) in asked.select(size.alias("n")).distinct().orderBy("n").collect():
        found = found.unionByName(_nearest_alike(points.filter(size == length), asked.filter(size == length), count))
    return found


def _nearest_alike(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The search among usable vectors of one length.

    Copies of a vector are searched once: of each distinct vector only the
    ``count + 1`` smallest ids can be among the results.
    """
    spark = vectors.sparkSession
    copy = Window.partitionBy("embedding").orderBy("vec_id")
    points = stored(
        vectors.withColumn("_copy", F.row_number().over(copy))
        .filter(F.col("_copy") <= count + 1)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.array_sort(F.collect_list("vec_id")).alias("ids")),
        "neighbours",
    )
    total = points.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], schema)
    sample = points.orderBy(F.xxhash64("first_id")).limit(SAMPLE).select("embedding").toArrow()
    tree = fit_tree(_unit(_matrix(sample.column(0).combine_chunks())), total)
    limit = chi_square_quantile(CERTAINTY, DIRECTIONS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaf = tree.leaves(tree.project(_unit(_matrix(batch.column("embedding")))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

    leaves = stored(
        _blocks(
            points.mapInArrow(place, "embedding array<double>, first_id long, ids array<long>, leaf long"),
            LEAF,
            "first_id",
            "embedding",
            "ids",
        ),
        "neighbours",
    )
    width = sample.column(0)[0].values.__len__()
    asked = queries.select(F.col("vec_id").alias("query_id"), "embedding")
    home = stored(asked.mapInArrow(place, "query_id long, embedding array<double>, leaf long"), "neighbours")
    home = home.withColumn("reach", F.lit(float("inf")))
    found = "query_id long, vec_id long, score double"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, held in zip(batch.column("asked"), batch.column("held")):
                yield _search(asked.values, held.values, tree, count, limit)

    def searched(queries: DataFrame) -> DataFrame:
        blocks = _blocks(queries, TOGETHER, "query_id", "embedding", "reach").withColumnRenamed("rows", "asked")
        return blocks.join(leaves.withColumnRenamed("rows", "held"), "leaf").select("asked", "held").mapInArrow(search, found)

    first = stored(searched(home), "neighbours")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # The squared distance of unit vectors is 2 - 2 cosine.
    reach = (
        first.withColumn("_n", F.row_number().over(nearest_first))
        .filter(F.col("_n") == count)
        .select("query_id", F.greatest(F.lit(0.0), 2 - 2 * F.col("score")).alias("reach"))
    )

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["query_id", "embedding", "leaf", "reach"]
        for batch in batches:
            if not len(batch):
                continue
            projected = tree.project(_unit(_matrix(batch.column("embedding"))))
            own, far = batch.column("leaf").to_numpy(), batch.column("reach").to_numpy()
            for at in range(len(batch)):
                leaf = np.flatnonzero(tree.distances(projected[at]) <= far[at] * limit)
                leaf = leaf[leaf != own[at]]
                row = batch.slice(at, 1).take(pa.array(np.zeros(len(leaf), np.int64)))
                yield pa.RecordBatch.from_arrays([row.column("query_id"), row.column("embedding"), pa.array(leaf), row.column("reach")], names=names)

    # A query whose own leaf has too few vectors searches all leaves.
    wider = (
        home.drop("reach")
        .join(reach, "query_id", "left")
        .withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
        .mapInArrow(others, "query_id long, embedding array<double>, leaf long, reach double")
    )
    return (
        first.union(searched(wider))
        .withColumn("rank", F.row_number().over(nearest_first))
        .filter(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search(asked: pa.StructArray, held: pa.StructArray, tree: Tree, count: int, limit: float) -> pa.RecordBatch:
    """Best matches of a block of queries among the vectors of one leaf."""
    query_ids, reach = asked.field("query_id").to_pylist(), asked.field("reach").to_numpy()
    queries, points = _unit(_matrix(asked.field("embedding"))), _unit(_matrix(held.field("embedding")))
    ids = held.field("ids")
    seen, placed = tree.project(queries), tree.project(points)
    apart = (seen**2).sum(axis=1)[:, None] + (placed**2).sum(axis=1)[None] - 2 * seen @ placed.T
    rows: list[tuple[int, int, float]] = []
    for query, query_id in enumerate(query_ids):
        order = np.argsort(apart[query])
        far, best, scores = reach[query], np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(order), STEP):
            step = order[at : at + STEP]
            if apart[query, step[0]] > far * limit + 1e-9:
                break
            # Summed row by row, so that a pair's score does not depend on its block.
            best = np.concatenate([best, step])
            scores = np.concatenate([scores, (points[step] * queries[query]).sum(axis=1)])
            if len(best) > count + 1:
                # One more than wanted, as the query itself may be among them; ties stay.
                least = np.partition(scores, len(scores) - count - 1)[-count - 1]
                best, scores = best[scores >= least], scores[scores >= least]
                far = min(far, max(0.0, 2 - 2 * least))
        matches = [(-score, i) for score, at in zip(scores.tolist(), best.tolist()) for i in ids[at].as_py() if i != query_id]
        rows += [(query_id, i, -score) for score, i in sorted(matches)[:count]]
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
        names=["query_id", "vec_id", "score"],
    )
