"""Ranked lexical search as multiplications of dense tiles.

A block of queries is cut into tiles of a few queries with the few terms that
they use. A tile of documents becomes a dense matrix of what each of these
terms adds to a score there, and one matrix product scores every query of the
tile against every document of the other. Scores are whole numbers: products
run in float64, where sums below 2**53 are exact, and are added up as int64.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.store import stored

#: Queries and documents in a tile.
QUERY_TILE, DOCUMENT_TILE = 64, 1024
#: Distinct terms of all queries searched for in one pass over the documents, on average, and queries.
BLOCK_TERMS, BLOCK_QUERIES = 500_000, 20_000
#: What a term adds to a score is below its weight times this.
MOST = 1_000_000
#: Groups in which a query's best documents meet before the last ranking.
HEATS = 32

#: Upper case to lower case, and everything in ASCII but letters and digits to spaces.
LETTERS = bytes((b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32) for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The runs of ASCII letters and digits and of other characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode().translate(LETTERS).split()


@dataclass
class Queries:
    """A block of queries: their ids, their terms' counts and a number for each distinct term."""

    ids: list[int | None]
    counts: list[dict[bytes, int]]
    number: dict[bytes, int]


def term_counts(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``length`` (terms of the whole text), and ``terms`` and ``counts`` of those that have a number."""
    ints = pa.list_(pa.int32())
    schema = pa.schema([("doc_id", pa.int64()), ("length", pa.int64()), ("terms", ints), ("counts", ints)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = number.keys()
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                held = Counter(words)
                here = [w for w in held if w in known]
                lengths.append(len(words))
                found.append([number[w] for w in here])
                counts.append([held[w] for w in here])
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, ints), pa.array(counts, ints)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, length long, terms array<int>, counts array<int>"
    )


def _weights(counted: DataFrame, size: int) -> tuple[np.ndarray, int, int]:
    """Weight of each numbered term, the documents that hold any term, and all their terms."""
    documents, length = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(size, np.int64)
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    # At most one row per term of the block.
    for term, held in holding.toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
    return weights, documents, length


def exact_product(left: np.ndarray, right: np.ndarray, most: int) -> np.ndarray:
    """``left @ right`` in int64; both hold whole numbers from 0, those of ``right`` at most ``most``.

    Partial sums stay below 2**53, where float64 is exact: terms are taken in
    groups, and counts too large for one product in several.
    """
    out = np.zeros((len(left), right.shape[1]), np.int64)
    width = max(1, min(right.shape[0], (1 << 53) // max(1, most) // 64))
    largest = max(1, ((1 << 53) - 1) // (width * max(1, most)))
    for at in range(0, right.shape[0], width):
        rest, part = left[:, at : at + width].copy(), right[at : at + width].astype(np.float64)
        while rest.any():
            now = np.minimum(rest, largest)
            out += (now.astype(np.float64) @ part).astype(np.int64)
            rest -= now
    return out


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` highest scores above 0; equal scores by ascending id, all of them weighed."""
    positions = np.flatnonzero(scores > 0)
    if len(positions) > most:
        # Everything at the lowest score that can still count stays in, so ties are settled by id.
        least = np.partition(scores[positions], len(positions) - most)[len(positions) - most]
        positions = positions[scores[positions] >= least]
    return positions[np.lexsort((ids[positions], -scores[positions]))][:most]


class Scorer:
    """Scores tiles of documents against all queries of a block."""

    def __init__(self, queries: Queries, weights: np.ndarray, documents: int, length: int) -> None:
        self._documents, self._length, self._weights = documents, length, weights
        self._most = int(weights.max(initial=0)) * MOST
        self.tiles: list[tuple[int, np.ndarray, np.ndarray]] = []
        for first in range(0, len(queries.ids), QUERY_TILE):
            counts = queries.counts[first : first + QUERY_TILE]
            used = np.unique(np.array([queries.number[t] for c in counts for t in c], np.int64))
            matrix = np.zeros((len(counts), len(used)), np.int64)
            for row, held in zip(matrix, counts):
                row[np.searchsorted(used, [queries.number[t] for t in held])] = list(held.values())
            self.tiles.append((first, used, matrix))

    def impacts(self, lengths: np.ndarray, row: np.ndarray, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        """What each term of each document adds to a score."""
        norm = 75 + (25 * lengths * self._documents) // max(1, self._length)
        return self._weights[term] * ((1_000_000_000 * count) // (1000 * count + 12 * norm[row]))

    def score(self, lengths: np.ndarray, row: np.ndarray, term: np.ndarray, count: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Per tile of queries: its first query and the scores, one row per query and one column per document."""
        impact = self.impacts(lengths, row, term, count)
        place = np.full(len(self._weights), -1, np.int64)
        for first, used, matrix in self.tiles:
            place[used] = np.arange(len(used))
            at = place[term]
            here = at >= 0
            place[used] = -1
            if here.any():
                dense = np.zeros((len(used), len(lengths)), np.int64)
                dense[at[here], row[here]] = impact[here]
                yield first, exact_product(matrix, dense, self._most)


def _ranked(counted: DataFrame, queries: Queries, most: int) -> DataFrame:
    """The best documents of every query of a block."""
    scorer = Scorer(queries, *_weights(counted, len(queries.number)))
    last = np.iinfo(np.int64).max
    schema = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in queries.ids]
        for whole in batches:
            for begin in range(0, len(whole), DOCUMENT_TILE):
                batch = whole.slice(begin, DOCUMENT_TILE)
                known = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
                ids = batch.column(0).fill_null(last).to_numpy()
                sizes = np.diff(np.asarray(batch.column(2).offsets))
                flat = [batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3)]
                for first, scores in scorer.score(batch.column(1).to_numpy(), np.repeat(np.arange(len(batch)), sizes), *flat):
                    for query, row in enumerate(scores, first):
                        # What cannot reach the best so far need not be sorted with them.
                        least = held[query][1][-1] if len(held[query][1]) == most else 1
                        new = np.flatnonzero(row >= least)
                        if len(new):
                            joined = [np.concatenate(p) for p in zip(held[query], (ids[new], row[new], known[new]))]
                            order = best(joined[1], joined[0], most)
                            held[query] = tuple(p[order] for p in joined)
        found = [len(ids) for ids, _, _ in held]
        ids, scores, known = (np.concatenate(c) for c in zip(*held))
        columns = [np.repeat(np.arange(len(held)), found).astype(np.int32), pa.array(ids, mask=~known), scores]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    found = counted.mapInArrow(rank, "query int, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    heat = Window.partitionBy("query", F.pmod(F.xxhash64("doc_id"), F.lit(HEATS))).orderBy(*order)
    ahead = found.withColumn("rank", F.row_number().over(heat)).filter(F.col("rank") <= most)
    final = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= most)
    ids = found.sparkSession.createDataFrame(list(enumerate(queries.ids)), "query int, item_id long")
    return final.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents for every item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other columns
    are ignored. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``,
    highest first, equal scores by ascending ``doc_id``, null ids last. Documents that
    share no weighty term with an item have score 0 and are left out. Rows with
    equal ids are separate documents or items; null and empty texts match nothing.

    Items are searched for in blocks, each with one pass over all documents.
    """
    spark = docs.sparkSession
    schema = pa.schema([("item_id", pa.int64()), ("terms", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [Counter(terms(t.as_py())) for t in batch.column(1)]
            columns = [batch.column(0), *(pa.array([list(part(h)) for h in held], f.type) for part, f in ((dict.keys, schema.field(1)), (dict.values, schema.field(2))))]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    asked = stored(
        items.select(F.col("item_id").cast("long"), "text").mapInArrow(count, "item_id long, terms array<binary>, counts array<long>"),
        "search",
    )
    held, rows = asked.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0)), F.count("*")).first()
    blocks = max(1, -(-held // BLOCK_TERMS), -(-rows // BLOCK_QUERIES))
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        # About BLOCK_TERMS terms, however many items there are.
        chosen = asked.filter((F.size("terms") > 0) & (F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == block)).collect()
        if chosen:
            counts = [dict(zip(map(bytes, r.terms), r.counts)) for r in chosen]
            number = {t: n for n, t in enumerate(dict.fromkeys(t for c in counts for t in c))}
            queries = Queries([r.item_id for r in chosen], counts, number)
            out = out.unionByName(_ranked(stored(term_counts(docs, number), "search"), queries, most))
    return out
