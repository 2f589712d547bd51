"""Keyed running aggregates over a global order, split so hot keys scale.

An update history ("after each record, the key's new count") is a running
aggregate per key in record order. The plain plan, a window partitioned by
the key, puts every row of a key into one task; one hot key holding a third
of all rows would then sort a third of the data in one place.

This module computes the same result in two levels instead:

1. ``order_chunks`` range-partitions rows by their global order and tags
   each with its chunk (a contiguous slice of that order).
2. ``running_aggregates`` totals every (key, chunk), turns those totals into
   exclusive prefixes over the chunks of each key (at most one row per chunk,
   so a small window), joins them back, and finishes with a window over
   (key, chunk). A hot key is spread over all chunks, so all tasks share it.

Sum, max, min and "last non-null value in order" are supported; each can be
inclusive (up to and including the row) or exclusive (strictly before it).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.store import stored

CHUNK = "_chunk"


@dataclass(frozen=True)
class Running:
    """One running aggregate: output ``name``, ``kind`` and the ``value`` fed to it."""

    name: str
    kind: str
    value: Column
    inclusive: bool = True


def order_chunks(
    df: DataFrame,
    order: list[str],
    num_chunks: int | None = None,
    dedupe: list[str] | None = None,
) -> DataFrame:
    """Range-partition ``df`` by ``order`` and tag each row with its chunk.

    Chunk numbers rise with the order, so every row of chunk ``c`` precedes
    every row of chunk ``c + 1``. When ``dedupe`` names the columns that
    identify a row and contains all ``order`` columns, copies are removed in
    the same shuffle.

    The tagged rows are written as a table in the session's checkpoint
    folder: the running scan reads them twice (for chunk totals and for the
    final window), and both reads must see the same chunk boundaries
    without re-running the scan and the range shuffle.
    """
    cols = [F.col(c) for c in order]
    # Without an explicit count, adaptive execution sizes the chunks from the
    # data; coalescing merges neighbouring ranges, so chunk ids stay ordered.
    out = df.repartitionByRange(num_chunks, *cols) if num_chunks else df.repartitionByRange(*cols)
    if dedupe:
        out = out.dropDuplicates(dedupe)
    return stored(out.withColumn(CHUNK, F.spark_partition_id()), "order_chunks")


def _chunk_total(spec: Running, order: list[str]) -> Column:
    v = F.col(f"_v_{spec.name}")
    if spec.kind == "sum":
        return F.sum(v)
    if spec.kind == "max":
        return F.max(v)
    if spec.kind == "min":
        return F.min(v)
    if spec.kind == "last":
        return F.max(F.when(v.isNotNull(), F.struct(*[F.col(o) for o in order], v.alias("v"))))
    raise ValueError(f"unknown running aggregate kind {spec.kind!r}")


def _combine(spec: Running, before: Column, within: Column) -> Column:
    if spec.kind == "sum":
        return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
    if spec.kind == "min":
        return F.least(before, within)
    if spec.kind == "last":
        return F.greatest(before, within).getField("v")
    return F.greatest(before, within)


def running_aggregates(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    specs: list[Running],
    start: DataFrame | None = None,
) -> DataFrame:
    """Add one column per spec: its running value per key in ``order``.

    ``start`` has what earlier rows came to, for scans that go on where the last
    one ended: the keys and a column for each spec. It counts as a chunk before
    all others, so a hot key's rows need not be joined to it.

    The chunk column is kept, so the result can feed another running scan.
    ``df`` must carry the chunk column from :func:`order_chunks`; ``order``
    must be unique within a key and keys must be non-null.
    """
    tmp = df
    for s in specs:
        tmp = tmp.withColumn(f"_v_{s.name}", s.value)

    totals = tmp.groupBy(*keys, CHUNK).agg(
        *[_chunk_total(s, order).alias(f"_t_{s.name}") for s in specs]
    )
    if start is not None:
        earlier = [F.col(s.name).alias(f"_t_{s.name}") for s in specs]
        totals = totals.unionByName(start.select(*keys, F.lit(-1).alias(CHUNK), *earlier))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)

    def prefix(s: Running) -> Column:
        t = F.col(f"_t_{s.name}")
        if s.kind == "sum":
            return F.sum(t).over(before)
        if s.kind == "min":
            return F.min(t).over(before)
        return F.max(t).over(before)

    prefixes = totals.select(*keys, CHUNK, *[prefix(s).alias(f"_p_{s.name}") for s in specs])
    joined = tmp.join(prefixes, on=[*keys, CHUNK], how="inner")

    within = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(o) for o in order])
    out = joined
    for s in specs:
        frame = within.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        inner = _chunk_total(s, order).over(frame)
        out = out.withColumn(s.name, _combine(s, F.col(f"_p_{s.name}"), inner))
    drop = [f"_{p}_{s.name}" for s in specs for p in ("v", "p")]
    return out.drop(*drop)
