"""Finding benchmark items in documents, also where they were reworded.

Items and documents are cut into passages of words. The TF-IDF vectors of the
benchmark's passages span a latent space, found by a randomised singular value
decomposition; document passages that hold enough of an item's passage in it,
and do not lack too many of its words, are candidates. A candidate counts when the longest common subsequence of words
covers the item, or covers most of it and the item's answer is there in full.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.store import stored

#: Words per half passage; passages overlap by half.
HALF = 16
#: Items searched for in one pass over the documents.
BLOCK = 5_000
#: Dimensions of the latent space, and those added for the sketch.
RANK, EXTRA = 256, 16
#: Bits that mark the words of a passage.
MARKS = 512
#: Words of documents handled at once.
AT_ONCE = 60_000
EDGES = ".,;:!?\"'()[]{}<>*#%&$-_|"


def word_id(word: str) -> int:
    """Number of a word, the same with other case or outer punctuation; 0 if nothing is left."""
    core = word.lower().strip(EDGES)
    return (zlib.crc32(core.encode()) & 0x7FFFFFFF) or 1 if core else 0


class WordNumbers(dict):
    """Numbers of words, each worked out when first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = word_id(word)
        return number

    def forget(self, most: int = 500_000) -> None:
        """Drop the later half if there are more than ``most``; frequent words turn up early."""
        if len(self) > most:
            for word in list(self)[most // 2 :]:
                del self[word]


def word_ids(text: str | None) -> np.ndarray:
    ids = np.array([word_id(w) for w in (text or "").split()], np.int32)
    return ids[ids > 0]


def numbered_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``words``, the word numbers of the whole text in order."""
    schema = pa.schema([("doc_id", pa.int64()), ("words", pa.list_(pa.int32()))])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordNumbers()
        for batch in batches:
            out = []
            for text in batch.column(1):
                words = (text.as_py() or "").split()
                ids = np.fromiter(map(known.__getitem__, words), np.int32, len(words))
                out.append(ids[ids > 0])
                known.forget()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, schema.field(1).type)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(number, "doc_id long, words array<int>")


def common_length(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, by bits of one number per step."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        match = row & where.get(x, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


@dataclass
class Item:
    """A benchmark item: its words and those of its answer."""

    item_id: int
    words: list[int]
    answer: list[int]


def answer_of(text: str) -> str:
    """The last sentence of an item that comes without an answer of its own."""
    sentences = [s for s in re.split(r"[.!?\n]+", text) if s.strip()]
    return sentences[-1] if len(sentences) > 1 else ""


def passages(words: np.ndarray) -> list[np.ndarray]:
    """Passages of two halves, overlapping by one; the last may be shorter."""
    return [words[i : i + 2 * HALF] for i in range(0, max(1, len(words) - HALF), HALF)]


@dataclass
class Space:
    """Latent space of benchmark passages: vocabulary, its weights and vectors, the passages and their items.

    ``marks`` has a bit set per passage for each of its words, ``missing`` how many
    of them a text may lack, and ``least`` is the smallest weight of a passage.
    """

    vocabulary: np.ndarray
    weights: np.ndarray
    words: np.ndarray
    passages: np.ndarray
    item_of: np.ndarray
    marks: np.ndarray
    missing: np.ndarray
    least: float


def _marks(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One row of MARKS bits per run of words, given as positions in the vocabulary; no run may be empty."""
    bits = np.zeros((len(words), MARKS // 64), np.uint64)
    bits[np.arange(len(words)), words % MARKS // 64] = np.uint64(1) << (words % 64).astype(np.uint64)
    return np.bitwise_or.reduceat(bits, begins, axis=0)


def may_miss(size: int, lengths: list[int], least_share: float) -> list[float]:
    """Words that each passage of an item may lack.

    Wherever ``least_share`` of the item's ``size`` words are found, at least one
    passage lacks no more than this.
    """
    if size < 8:
        return [0.0] * len(lengths)
    # A word lies in at most two passages, so the passages together lack at most twice what the item does.
    share = (1 - least_share) * size * min(2, len(lengths)) / sum(lengths)
    return [share * n + 1e-6 for n in lengths]


def _tf_idf(rows: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """Vectors of passages given as positions in the vocabulary."""
    out = np.zeros((len(rows), len(idf)), np.float32)
    for vector, row in zip(out, rows):
        np.add.at(vector, row, idf[row])
    return out


def randomised_svd(rows: DataFrame, idf: np.ndarray, rank: int, seed: int = 5) -> np.ndarray:
    """Leading right singular vectors (as columns) of the TF-IDF matrix of passages.

    ``rows`` has one passage per row, ``words`` holding positions in the
    vocabulary of ``idf``. Tasks multiply their passages with a random sketch;
    what returns to the session is one matrix per task, its size set by the
    vocabulary and the rank, not by the number of passages.
    """
    def product(basis: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(basis.shape, np.float32)
            for batch in batches:
                lists = batch.column(0).to_pylist()
                for at in range(0, len(lists), 256):
                    matrix = _tf_idf([np.array(x, np.int64) for x in lists[at : at + 256]], idf)
                    total += matrix.T @ (matrix @ basis)
            yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

        total = np.zeros(basis.shape)
        for row in rows.select("words").mapInArrow(multiply, "part binary").toLocalIterator():
            total += np.frombuffer(row.part, np.float32).reshape(basis.shape)
        return total

    width = min(rank + EXTRA, len(idf))
    basis = np.random.default_rng(seed).normal(size=(len(idf), width)).astype(np.float32)
    for _ in range(2):
        basis = np.linalg.qr(product(basis))[0].astype(np.float32)
    # The last product holds the squared singular values within the sketch.
    values, turn = np.linalg.eigh(basis.T @ product(basis))
    return basis @ turn[:, np.argsort(-values)[:rank]].astype(np.float32)


def document_frequencies(words: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each word of a sorted vocabulary occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            ids, doc, _ = _in_vocabulary(batch.column(0), vocabulary)
            pairs = np.unique(doc * len(vocabulary) + ids)
            total += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["word", "docs"])

    out = np.zeros(len(vocabulary), np.int64)
    counted = words.select("words").mapInArrow(count, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    # At most one row per word of the vocabulary.
    for row in counted.collect():
        out[row.word] = row.docs
    return out


def _in_vocabulary(lists: pa.ListArray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all words that are in the vocabulary: their position there, their row, and their place in the row."""
    flat, offsets = lists.flatten().to_numpy(), np.asarray(lists.offsets).astype(np.int64)
    offsets = offsets - offsets[0]
    marks = np.zeros(1 << 20, bool)
    marks[vocabulary & 0xFFFFF] = True
    maybe = np.flatnonzero(marks[flat & 0xFFFFF])
    at = np.searchsorted(vocabulary, flat[maybe])
    at[at == len(vocabulary)] = 0
    same = vocabulary[at] == flat[maybe]
    maybe, at = maybe[same], at[same]
    row = np.searchsorted(offsets, maybe, side="right") - 1
    return at.astype(np.int64), row, maybe - offsets[row]


def fit_space(spark, items: list[Item], words: DataFrame, documents: int, least_share: float) -> Space:
    """Latent space of the items' passages, words weighted by their rarity in all documents."""
    vocabulary = np.unique(np.concatenate([np.array(i.words, np.int32) for i in items]))
    rarity = np.log((documents + 1) / (document_frequencies(words, vocabulary) + 1)).astype(np.float32) + 0.1
    # Squared, so that the common words of a language do not make all its passages alike.
    idf = rarity**2
    parts = [(n, np.searchsorted(vocabulary, p)) for n, i in enumerate(items) for p in passages(np.array(i.words, np.int32))]
    rows = spark.createDataFrame([(p.tolist(),) for _, p in parts], "words array<long>")
    basis = randomised_svd(rows, idf, min(RANK, len(parts)))
    placed = np.concatenate(
        [_tf_idf([p for _, p in parts[at : at + 256]], idf) @ basis for at in range(0, len(parts), 256)]
    )
    lengths = np.array([len(p) for _, p in parts])
    begins, flat = np.cumsum(lengths) - lengths, np.concatenate([p for _, p in parts])
    missing = [m for i in items for m in may_miss(len(i.words), [len(p) for p in passages(np.array(i.words))], least_share)]
    # A word that recurs in a passage counts squared in its norm, but not in the weight of a text's words.
    least = np.minimum(np.add.reduceat(idf[flat] ** 2, begins), np.linalg.norm(placed, axis=1) ** 2).min()
    item_of = np.array([n for n, _ in parts])
    return Space(vocabulary, idf, basis * idf[:, None], placed, item_of, _marks(flat, begins), np.array(missing), float(least))


def candidates(lists: pa.ListArray, space: Space, part: float = 0.35) -> Iterator[tuple[int, int, int]]:
    """Row, first word and item (position) of document passages that may hold an item's passage.

    They hold at least ``part`` of the item passage's own weight in the latent
    space, and they and the halves beside them lack no more of its words than
    allowed. What else stands around an item does not matter.
    """
    at, row, place = _in_vocabulary(lists, space.vocabulary)
    if not len(at):
        return
    sizes = np.diff(np.asarray(lists.offsets).astype(np.int64)) // HALF + 2
    first = np.cumsum(sizes) - sizes
    half = first[row] + place // HALF
    # Most passages hold only common words and weigh less than the least part asked for.
    weight = np.bincount(half, space.weights[at] ** 2, int(sizes.sum()))
    filled = np.flatnonzero(weight[:-1] + weight[1:] >= part * space.least)
    if not len(filled):
        return
    # One empty half before the first and two after the last, for the halves beside a passage.
    marks = np.zeros((len(weight) + 3, MARKS // 64), np.uint64)
    runs = np.flatnonzero(np.diff(half, prepend=-1))
    marks[half[runs] + 1] = _marks(at, runs)
    around = marks[filled] | marks[filled + 1] | marks[filled + 2] | marks[filled + 3]
    needed = np.zeros(len(weight), bool)
    needed[filled] = needed[filled + 1] = True
    at, half = at[needed[half]], half[needed[half]]
    number = np.cumsum(needed) - 1
    begins = np.flatnonzero(np.diff(half, prepend=-1))
    nth = np.arange(len(half)) - np.repeat(begins, np.diff(begins, append=len(half)))
    sums = np.zeros((int(needed.sum()), space.words.shape[1]), np.float32)
    # The n-th words of all halves at once; a half has at most HALF.
    for n in range(HALF):
        these = nth == n
        sums[number[half[these]]] += space.words[at[these]]
    # Each row ends in an empty half, so no passage reaches into the next row.
    both = sums[number[filled]] + sums[number[filled + 1]]
    scaled = (space.passages / np.maximum(1e-9, (space.passages**2).sum(axis=1, keepdims=True))).T
    found = set()
    for begin in range(0, len(both), 4096):
        held = both[begin : begin + 4096] @ scaled
        near, passage = np.divmod(np.flatnonzero(held >= part), held.shape[1])
        lacking = np.bitwise_count(space.marks[passage] & ~around[near + begin]).sum(axis=1)
        enough = lacking <= space.missing[passage]
        near, passage = near[enough], passage[enough]
        halves = filled[near + begin]
        rows = np.searchsorted(first, halves, side="right") - 1
        found.update(zip(rows.tolist(), ((halves - first[rows]) * HALF).tolist(), space.item_of[passage].tolist()))
    yield from sorted(found)


def verify(words: np.ndarray, start: int, item: Item, share: float, least_share: float) -> tuple[float, bool] | None:
    """Share of an item found around a passage and whether its answer is there, or None if too little is."""
    size = len(item.words)
    low, high = max(0, start - size), start + 2 * HALF + size
    around = words[low:high].tolist()
    if size < 8:
        # So few words are common to many texts: they must stand together.
        exact = any(around[i : i + size] == item.words for i in range(len(around) - size + 1))
        return (1.0, True) if exact else None
    if common_length(item.words, around) < least_share * size:
        return None
    # The words must also stand close together: windows a quarter longer than the item.
    window, step = size + size // 4, max(1, size // 8)
    best, where = 0, 0
    for i in range(0, max(1, len(around) - window + step), step):
        common = common_length(item.words, around[i : i + window])
        if common > best:
            best, where = common, i
            if best == size:
                break
    near = around[max(0, where - step) : where + window + step]
    answered = bool(item.answer) and common_length(item.answer, near) == len(item.answer)
    covered = best / size
    return (covered, answered) if covered >= share or (covered >= least_share and answered) else None


def find_items(
    docs: DataFrame, benchmark: DataFrame, share: float = 0.8, least_share: float = 0.6
) -> DataFrame:
    """Documents that contain benchmark items.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id``, ``text`` and
    optionally ``answer`` (else an item's last sentence is its answer). Returns
    one row per document and item found: ``doc_id``, ``item_id``, ``covered`` (share
    of the item's words found in order) and ``answered``. An item is found when
    ``share`` of it is, or ``least_share`` with the whole answer. Items of fewer
    than eight words must appear word for word. Items without words, and null
    texts, are never found.

    The benchmark is searched for in blocks of items, each with one pass over
    the numbered words of all documents, which are stored once.
    """
    spark = docs.sparkSession
    if "answer" not in benchmark.columns:
        benchmark = benchmark.withColumn("answer", F.lit(None).cast("string"))
    items = benchmark.select("item_id", "text", "answer").filter("text IS NOT NULL")
    blocks = -(-items.count() // BLOCK)
    found = spark.createDataFrame([], "doc_id long, item_id long, covered double, answered boolean")
    if not blocks:
        return found
    words = stored(numbered_words(docs), "decontamination")
    documents = words.count()
    for block in range(blocks):
        # About BLOCK items, whatever the size of the benchmark.
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        chosen = [
            Item(r.item_id, word_ids(r.text).tolist(), word_ids(r.answer or answer_of(r.text)).tolist()) for r in rows
        ]
        chosen = [i for i in chosen if i.words]
        if chosen:
            space = fit_space(spark, chosen, words, documents, min(share, least_share))
            found = found.union(_search(words, chosen, space, share, least_share))
    return found


def _search(words: DataFrame, items: list[Item], space: Space, share: float, least_share: float) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("covered", pa.float64()), ("answered", pa.bool_())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.asarray(batch.column(1).offsets).astype(np.int64)[1:]
            at = 0
            while at < len(batch):
                begun = ends[at - 1] if at else np.asarray(batch.column(1).offsets)[0]
                to = max(at + 1, int(np.searchsorted(ends, begun + AT_ONCE, side="right")))
                ids, lists = batch.column(0).slice(at, to - at), batch.column(1).slice(at, to - at)
                best: dict[tuple[int, int], tuple[float, bool]] = {}
                for row, start, number in candidates(lists, space):
                    held = best.get((row, number))
                    if held and held[0] == 1:
                        continue
                    result = verify(lists[row].values.to_numpy(), start, items[number], share, least_share)
                    if result and (held is None or result > held):
                        best[row, number] = result
                if best:
                    rows = [(ids[row].as_py(), items[n].item_id, *result) for (row, n), result in best.items()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                at = to

    return words.mapInArrow(search, "doc_id long, item_id long, covered double, answered boolean")


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, all columns kept; ids may be null or repeated.

    What a text contains does not depend on its id, so leaks are told by the
    text's hash. Few texts hold an item, so that a clean one shares a leak's hash
    is as good as impossible.
    """
    key = F.xxhash64("text")
    found = find_items(docs.select(key.alias("doc_id"), "text"), benchmark)
    leaks = found.select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, key == F.col("_leak"), "left_anti")
