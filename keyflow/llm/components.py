"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.store import stored


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
    return row[0], row[1]


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has a link.

    ``edges`` has the node columns ``a`` and ``b`` (long), in any direction,
    repeats allowed. Returns ``node`` and ``root``, one row per node other than
    the roots themselves.

    Each pass hangs every node's larger neighbours, then its smaller ones, on
    the smallest of them, until only stars are left; the number of passes grows
    with the logarithm of the longest chain. Each pass is written to shared
    storage, so a lost executor costs no earlier pass.
    """
    edges = stored(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    before = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("_m")).withColumn("_m", F.least("a", "_m"))
        large = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("_m"))
        small = large.join(lowest, "a")
        hung = small.filter("b <> _m").select(F.col("b").alias("a"), F.col("_m").alias("b"))
        edges = stored(hung.union(lowest.select("a", F.col("_m").alias("b"))).distinct(), "components")
        after = _state(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
