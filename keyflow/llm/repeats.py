"""Removing long strings that occur more than once.

All suffixes of all texts would be far too many to sort. So the suffixes at the
positions of a difference cover come first: a few per cent of all, placed so
that wherever two long strings are equal, both hold a cover position at the same
distance from their start. Ranked against all others, they show where something
recurs at all. Only the suffixes that begin just before a recurring cover
position can begin a repeated string; these are dealt into buckets, and each
bucket is sorted on its own. A suffix is compared by a fingerprint of the bytes
that matter, so memory depends neither on the length nor the number of ties.

Texts are written once to files on shared storage, which each pass reads again
instead of sending the texts through shuffles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Generator, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.files import create, open_stream
from keyflow.operators.store import stored
from keyflow.session import work_dir

#: Difference covers by period: for any two positions there is a distance at which both are in the cover.
COVERS = {
    1: (0,),
    7: (0, 1, 3),
    31: (0, 1, 3, 8, 12, 18),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
}
#: Bytes and documents in one file of texts.
FILE_BYTES, FILE_DOCS = 1 << 23, 1 << 15
#: Bytes of text whose suffixes share a bucket, on average.
BUCKET_BYTES = 1 << 24
#: Positions fingerprinted at once.
TILE = 1 << 16
#: Bytes kept of a fingerprint, by pass; the first pass only narrows the search, so equal remainders do no harm.
KEPT = (4, 8)
ANSWER = "struct<turn int, bucket long, flags binary>"


@lru_cache(maxsize=4)
def _powers(seed: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the 256 bytes, powers of an odd base and their inverses, all modulo 2**64."""
    pick = np.random.default_rng(seed)
    base = int(pick.integers(0, 1 << 63)) * 2 + 1
    runs = []
    for factor in (base, pow(base, -1, 1 << 64)):
        run = np.full(size, factor, np.uint64)
        run[0] = 1
        runs.append(np.cumprod(run, dtype=np.uint64))
    return pick.integers(0, 1 << 64, 256, np.uint64), *runs


def fingerprints(data: np.ndarray, at: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Fingerprint of the ``width`` bytes from each of the ascending positions ``at``."""
    values, powers, inverse = _powers(seed, TILE + width)
    out = np.empty(len(at), np.uint64)
    edges = np.searchsorted(at, np.arange(0, len(data) + TILE, TILE))
    sums = np.zeros(TILE + width + 1, np.uint64)
    for tile, (low, high) in enumerate(zip(edges, edges[1:])):
        if low < high:
            part = data[tile * TILE : (tile + 1) * TILE + width]
            np.cumsum(values[part] * powers[: len(part)], out=sums[1 : len(part) + 1])
            here = at[low:high] - tile * TILE
            out[low:high] = (sums[here + width] - sums[here]) * inverse[here]
    # The low bits of such sums are weak; mix the high ones in.
    out ^= out >> np.uint64(31)
    out *= np.uint64(0x9E3779B97F4A7C15)
    return out ^ (out >> np.uint64(29))


def examine(texts: list[bytes], length: int) -> Generator[tuple[np.ndarray, np.ndarray, int], np.ndarray, np.ndarray]:
    """Bytes of the joined texts that a repeated string covers.

    Yields suffixes to compare with those of all other files, as the joined
    texts, ascending positions and a width, and is sent which of them recur.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)

    def whole(at: np.ndarray, width: int) -> np.ndarray:
        """Those positions whose string lies in one text."""
        return at[at + width <= ends[np.searchsorted(ends, at, side="right")]]

    period = max(v for v in COVERS if 2 * v <= length + 1)
    pattern = np.zeros(period, bool)
    pattern[list(COVERS[period])] = True
    # Counted from the start of each text, so that copies have the same cover positions.
    pattern = np.resize(pattern, int(sizes.max(initial=0)))
    samples = np.flatnonzero(np.concatenate([pattern[:n] for n in sizes])) if len(data) else np.zeros(0, np.int64)
    samples = whole(samples, length - period + 1)
    samples = samples[(yield data, samples, length - period + 1)]
    # A repeated string has a recurring cover position among its first ``period``.
    begins = np.maximum(samples - period + 1, (ends - sizes)[np.searchsorted(ends, samples, side="right")])
    suffixes = whole(np.flatnonzero(_covered(begins, samples + 1, len(data))), length)
    suffixes = suffixes[(yield data, suffixes, length)]
    return _covered(suffixes, suffixes + length, len(data))


def _covered(begins: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the spans."""
    steps = np.bincount(begins, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


class Question:
    """The suffixes of one file that are compared with all others, each distinct string once."""

    def __init__(self, data: np.ndarray, at: np.ndarray, width: int, turn: int, buckets: int) -> None:
        keys = fingerprints(data, at, width, 11).astype(f"<u{KEPT[turn]}")
        bucket = (fingerprints(data, at, width, 12) % np.uint64(buckets)).astype(np.uint16 if buckets <= 1 << 16 else np.int64)
        order = np.argsort(keys)
        self.order = order[np.argsort(bucket[order], kind="stable")]
        keys, bucket = keys[self.order], bucket[self.order]
        first = np.ones(len(keys), bool)
        first[1:] = (keys[1:] != keys[:-1]) | (bucket[1:] != bucket[:-1])
        self.number = np.cumsum(first) - 1
        self.keys, self.bucket = keys[first], bucket[first]

    def parts(self) -> Iterator[tuple[int, bytes]]:
        """The sorted keys of each bucket."""
        begins = np.flatnonzero(np.diff(self.bucket.astype(np.int64), prepend=-1))
        for low, high in zip(begins, [*begins[1:], len(self.keys)]):
            yield int(self.bucket[low]), self.keys[low:high].tobytes()

    def recur(self, answers: dict[int, bytes]) -> np.ndarray:
        """Which suffixes recur, here or, by the answers of the buckets, in other files."""
        found = np.bincount(self.number, minlength=len(self.keys)) > 1
        begins = np.flatnonzero(np.diff(self.bucket.astype(np.int64), prepend=-1))
        for low, high in zip(begins, [*begins[1:], len(self.keys)]):
            flags = np.frombuffer(answers[int(self.bucket[low])], np.uint8)
            found[low:high] |= np.unpackbits(flags, count=high - low).view(bool)
        out = np.empty(len(self.order), bool)
        out[self.order] = found[self.number]
        return out


def _write_texts(docs: DataFrame, folder: str) -> DataFrame:
    """Write the texts to files; returns the stored list of documents with their place there."""
    schema = pa.schema([("file", pa.string()), ("place", pa.int32()), ("digest", pa.binary()), ("n_bytes", pa.int64())])
    in_file = pa.schema([("doc_id", pa.int64()), ("text", pa.large_binary())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0

        def flush() -> pa.RecordBatch:
            uri, out = create(folder, ".texts")
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), in_file)], schema=in_file)
            with out, pa.ipc.new_stream(out, in_file, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(batch)
            texts = [t for _, t in rows]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([uri] * len(rows)),
                    pa.array(range(len(rows)), pa.int32()),
                    pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                    pa.array([len(t) for t in texts], pa.int64()),
                ],
                schema=schema,
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.append((doc_id, text.as_py() or b""))
                held += len(rows[-1][1])
                if held >= FILE_BYTES or len(rows) == FILE_DOCS:
                    yield flush()
                    rows, held = [], 0
        if rows:
            yield flush()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return stored(texts.mapInArrow(write, "file string, place int, digest binary, n_bytes long"), "repeats")


def _read_texts(uri: str) -> tuple[list, list[bytes]]:
    with open_stream(uri) as source, pa.ipc.open_stream(source) as stream:
        table = stream.read_all()
    return table.column(0).to_pylist(), table.column(1).to_pylist()


def _replay(row: dict, texts: list[bytes], length: int, buckets: int):
    """Go through the passes that have answers; returns the next question, or the covered bytes."""
    answers: dict[int, dict[int, bytes]] = {}
    for a in row["answers"] or []:
        answers.setdefault(a["turn"], {})[a["bucket"]] = a["flags"]
    silent = set(row["silent"] or [])
    steps, sent = examine([b"" if i in silent else t for i, t in enumerate(texts)], length), None
    for turn in range(len(KEPT) + 1):
        try:
            question = Question(*steps.send(sent), turn, buckets)
        except StopIteration as end:
            return end.value
        if turn == row["turn"]:
            return question
        sent = question.recur(answers.get(turn, {}))


def _compare(files: DataFrame, length: int, buckets: int, turn: int) -> DataFrame:
    """Answers of one pass: per file and bucket, which of its strings other files hold too."""
    asked = pa.schema([("file", pa.string()), ("bucket", pa.int64()), ("keys", pa.large_binary())])
    answered = pa.schema([("file", pa.string()), ("turn", pa.int32()), ("bucket", pa.int64()), ("flags", pa.binary())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                question = _replay(row | {"turn": turn}, _read_texts(row["file"])[1], length, buckets)
                for bucket, keys in question.parts():
                    yield pa.RecordBatch.from_pylist([{"file": row["file"], "bucket": bucket, "keys": keys}], asked)

    def answer(bucket: pa.Table) -> pa.Table:
        lists = [np.frombuffer(k.as_py(), f"<u{KEPT[turn]}") for k in bucket.column("keys")]
        ordered = np.sort(np.concatenate(lists))
        # A file names a string once, so one that is there twice is in two files.
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        flags = [np.packbits(np.isin(keys, shared, assume_unique=True)).tobytes() for keys in lists]
        size = len(lists)
        columns = [bucket.column("file").combine_chunks(), pa.array([turn] * size, pa.int32()), bucket.column("bucket").combine_chunks(), pa.array(flags, pa.binary())]
        return pa.Table.from_arrays(columns, schema=answered)

    questions = files.mapInArrow(ask, "file string, bucket long, keys binary")
    answers = questions.groupBy("bucket").applyInArrow(answer, "file string, turn int, bucket long, flags binary")
    return stored(answers, "repeats")


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts count as
    UTF-8 bytes, null ones as empty. Strings do not reach from one text into
    another, but may recur, or overlap, within one. Returns one row per
    document: ``doc_id``, ``n_bytes``, ``removed`` (the longest runs removed, each with
    ``begin`` and ``end``) and ``kept``, the remaining bytes. Rows with equal or
    null ids are separate documents. An empty table gives an empty result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    spark = docs.sparkSession
    places = _write_texts(docs, work_dir(spark, "repeats-texts"))
    buckets = max(1, -(-(places.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES))
    # Of equal texts, one stands for all when strings are compared; the others stay silent.
    where = F.struct("file", "place")
    copies = places.filter(F.col("n_bytes") >= length).groupBy("digest").agg(F.min(where).alias("_first"), F.count("*").alias("_copies"))
    # Stored, so that the join can split a text of very many copies over tasks.
    copied = stored(copies.filter("_copies > 1"), "repeats")
    again = places.join(copied, "digest").select("file", "place", (where != F.col("_first")).alias("silent"))
    marked = again.groupBy("file").agg(
        F.collect_list("place").alias("copied"), F.collect_list(F.when(F.col("silent"), F.col("place"))).alias("silent")
    )
    files = stored(places.select("file").distinct().join(marked, "file", "left"), "repeats")
    answers = spark.createDataFrame([], f"file string, {ANSWER[7:-1]}")
    for turn in range(len(KEPT)):
        answers = answers.unionByName(_compare(_with_answers(files, answers), length, buckets, turn))

    span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, texts = _read_texts(row["file"])
                covered = _replay(row | {"turn": None}, texts, length, buckets)
                copied, silent, at, rows, held = set(row["copied"] or []), set(row["silent"] or []), 0, [], 0
                for place, (doc_id, text) in enumerate(zip(ids, texts)):
                    mask = np.ones(len(text), bool) if place in copied else covered[at : at + len(text)]
                    at += 0 if place in silent else len(text)
                    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
                    spans = [{"begin": b, "end": e} for b, e in zip(edges[::2], edges[1::2])]
                    kept = np.frombuffer(text, np.uint8)[~mask].tobytes() if spans else text
                    rows.append({"doc_id": doc_id, "n_bytes": len(text), "removed": spans, "kept": kept})
                    held += len(kept)
                    if held > 1 << 22 or place == len(ids) - 1:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0

    return _with_answers(files, answers).mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<begin long, end long>>, kept binary"
    )


def _with_answers(files: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per file, with what the passes so far have found for it; about one file per task."""
    per_file = answers.groupBy("file").agg(F.collect_list(F.struct("turn", "bucket", "flags")).alias("answers"))
    return files.join(per_file, "file", "left").repartitionByRange(max(1, files.count()), "file")
