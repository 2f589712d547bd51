"""Near-duplicates by SimHash.

Every text gets a 64-bit fingerprint, each bit the majority vote of its
shingles' hashes. Fingerprints within a few differing bits are linked, and
links join documents into components. All distinct fingerprints are compared
exactly, tile against tile: a tile holds fingerprints whose three parts have
the same bit counts, and two tiles are skipped when their counts differ by more
than the allowed distance, because then every pair in them does.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.components import components
from keyflow.llm.rows import numbered
from keyflow.operators.store import stored

HASH_SEED = 42
#: The parts of a fingerprint whose bits are counted: (lowest bit, width).
PARTS = ((0, 21), (21, 21), (42, 22))
#: Most fingerprints, on average, in one tile.
TILE = 2048
#: Hashes whose bits are unpacked at once.
VOTES = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text in UTF-8; 0 if it has no words.

    Words are runs without ASCII white space, A-Z lower-cased; a text with
    fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashed = xxhash.xxh64_intdigest
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1 :])
    hashes = np.array([hashed(joined[s : e - 1], HASH_SEED) for s, e in spans], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), VOTES):
        block = hashes[at : at + VOTES].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long, the 64 bits) of every row; null texts count as empty."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        mark, "doc_id long, fingerprint long"
    )


def _stars(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all close pairs do, at most one per fingerprint.

    Each fingerprint with a close partner is linked to one member of its group
    within the two tiles, so a tile full of near copies gives a star, not all pairs.
    """
    nodes = np.concatenate([left, right])
    root = np.arange(len(nodes))
    # Rows per step, so that the matrix of differences stays small.
    step = max(1, (1 << 19) // max(1, len(right)))

    def close(at: int) -> tuple[np.ndarray, np.ndarray]:
        near = np.bitwise_count(left[at : at + step, None] ^ right[None, :]) <= distance
        a, b = np.nonzero(near)
        return a + at, b + len(left)

    for at in range(0, len(left), step):
        a, b = close(at)
        while len(a):
            low = np.minimum(root[a], root[b])
            high = np.maximum(root[a], root[b])
            apart = low != high
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while True:
                up = root[root]
                if (up == root).all():
                    break
                root = up
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]


def close_fingerprints(marks: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that join all those within ``distance`` bits.

    ``marks`` has one row per distinct ``fingerprint``. Every pair within the
    distance ends up connected; not every such pair is a row.
    """
    counts = [
        F.bit_count(F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))) for low, width in PARTS
    ]
    cell = counts[0] * 10_000 + counts[1] * 100 + counts[2]
    placed = marks.select("fingerprint", cell.cast("int").alias("cell"))
    # One row per combination of bit counts: at most 22 * 22 * 23 rows, whatever the input.
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / F.lit(TILE)).alias("tiles"))
    tiles = stored(
        placed.join(F.broadcast(sizes), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), "tiles").cast("int").alias("part"))
        .agg(F.collect_list("fingerprint").alias("marks")),
        "simhash-tiles",
    )
    # Half of the neighbouring cells: each pair of cells meets once.
    steps = [
        x * 10_000 + y * 100 + z
        for x, y, z in product(range(-distance, distance + 1), repeat=3)
        if abs(x) + abs(y) + abs(z) <= distance and (x, y, z) >= (0, 0, 0)
    ]
    near = F.explode(F.array(*[F.lit(s) for s in steps]))
    other = tiles.select("cell", F.col("part").alias("_part"), F.col("marks").alias("_marks"))
    pairs = (
        tiles.withColumn("_step", near)
        .withColumn("cell", F.col("cell") + F.col("_step"))
        .join(other, "cell")
        .filter("_step <> 0 OR part <= _part")
        .select("marks", "_marks")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1)):
                a, b = _stars(
                    left.values.to_numpy().view(np.uint64), right.values.to_numpy().view(np.uint64), distance
                )
                if len(a):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], schema=schema
                    )

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Component of near-duplicates of every document.

    ``docs`` has unique ``doc_id`` and ``text``. Returns one row per document:
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id reachable over links of at most ``distance`` differing bits,
    itself included. Texts without words, null ones among them, share
    fingerprint 0 and are linked like any others.
    """
    marked = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    roots = components(close_fingerprints(distinct, distance)).withColumnRenamed("node", "fingerprint")
    # Documents of linked fingerprints only; all others are components of their own fingerprint.
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """One document of each component, the one with the smallest id, all columns kept.

    Ids may be null or repeated: null ones come last, and ties are broken by text.
    """
    rows = numbered(docs, "simhash")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, distance)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row").alias("_order")
    kept = (
        groups.select(F.col("doc_id").alias("_row"), "component_id")
        .join(rows.select("_row", order), "_row")
        .groupBy("component_id")
        .agg(F.min("_order")["_row"].alias("_row"))
    )
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
