"""Toxicity scores from character n-grams.

A word's vector is the mean of its n-grams' vectors, a passage's vector the
mean of its words', and a linear softmax over it tells toxic from clean. All
vectors and the softmax are trained together in numpy. A misspelt word shares
most n-grams with the word it comes from, so it need not have been seen. A
text scores as its most toxic passage, so length does not dilute an insult.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words per passage; few, so that one insult stands out among them.
PASSAGE = 5
SIZES = (3, 4, 5)
EDGES = ".,;:!?\"'()[]{}<>*-_"
BUCKETS = 1 << 17
#: Training texts that must hold an n-gram for it to be learnt; one of a single text would only mark that text.
LEAST_TEXTS = 5
WIDTH = 12
#: Learning rates of the n-gram vectors and of the softmax.
RATE, SOFTMAX_RATE = 150.0, 0.5
#: Steps per turn.
STEPS = 4
#: Words whose margins a task remembers.
REMEMBERED = 250_000
#: Words of texts scored together.
AT_ONCE = 200_000


def subwords(word: str) -> list[int]:
    """Buckets of a word's n-grams and of the whole word; case and outer punctuation don't matter."""
    core = word.lower().strip(EDGES)
    marked = f"<{core}>".encode()
    grams = [marked[i : i + n] for n in SIZES for i in range(len(marked) - n + 1)]
    return [zlib.crc32(g) % BUCKETS for g in (*grams, b"=" + marked)]


def _crc_table() -> np.ndarray:
    """CRC-32 of every byte value, to be continued byte by byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = _crc_table()


def word_margins(words: list[str], margins: np.ndarray) -> np.ndarray:
    """Mean of ``margins`` over the ``subwords`` of each word, for many words at once."""
    marked = [f"<{w.lower().strip(EDGES)}>".encode() for w in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    ends = np.cumsum(sizes)
    whole = margins[np.fromiter((zlib.crc32(b"=" + m) % BUCKETS for m in marked), np.int64, len(marked))]
    text = np.frombuffer(b"".join(marked) + bytes(max(SIZES)), np.uint8)
    left = np.repeat(ends, sizes) - np.arange(ends[-1])
    sums, state = np.zeros(len(left)), np.full(len(left), 0xFFFFFFFF, np.uint32)
    # The n-grams that begin at every byte, all grown by one byte per turn.
    for n in range(1, max(SIZES) + 1):
        state = CRC[(state ^ text[n - 1 : n - 1 + len(left)]) & 255] ^ state >> 8
        if n in SIZES:
            sums += np.where(left >= n, margins[~state % BUCKETS], 0.0)
    grams = sum(np.maximum(0, sizes - n + 1) for n in SIZES)
    return (np.add.reduceat(sums, ends - sizes) + whole) / (grams + 1)


def _inside(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of the runs that begin at ``starts``, one run after another."""
    shift = (starts - (np.cumsum(sizes) - sizes)).astype(np.int32)
    return np.repeat(shift, sizes) + np.arange(sizes.sum(), dtype=np.int32)


@dataclass
class Model:
    """``vectors`` per n-gram bucket, softmax ``weights`` and ``bias`` for clean (0) and toxic (1)."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def gram_margins(self) -> np.ndarray:
        """What each n-gram adds to toxic over clean; the margin of a mean is the mean of margins."""
        return self.vectors @ (self.weights[:, 1] - self.weights[:, 0])


def _grouped(lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the lists in one array, and the lists' lengths; holds one list at a time."""
    values, lengths = array("i"), array("i")
    for numbers in lists:
        values.extend(numbers)
        lengths.append(len(numbers))
    return np.frombuffer(values, np.int32) if values else np.zeros(0, np.int32), np.array(lengths, np.int64)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values``; runs may be empty."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def train(texts: list[str | None], toxic: list[int], rate: float, turns: int = 40, seed: int = 3) -> Model:
    """Fit a model to labelled texts.

    ``rate`` is the share of toxic texts where the model will be used; the
    bias is shifted from the sample's share to it. The first turn learns from all
    passages of a text, each later one from those that decided the scores then.
    Steps follow the gradient itself, so n-grams that many toxic texts share
    move first. Without both labels the model returns ``rate`` for every text.
    """
    pick = np.random.default_rng(seed)
    # N-grams that no text teaches stay at zero and say nothing.
    model = Model(np.zeros((BUCKETS, WIDTH)), pick.normal(0, 0.3, (WIDTH, 2)), np.zeros(2))
    labels = np.array(toxic, np.float64)
    rate = min(max(rate, 1e-4), 1 - 1e-4)
    if not 0 < labels.sum() < len(labels):
        model.vectors[:] = 0
        model.bias = np.array([np.log(1 - rate), np.log(rate)])
        return model
    number: dict[str, int] = {}
    words, counts = _grouped([number.setdefault(w, len(number)) for w in (t or "").split()] for t in texts)
    grams, gram_counts = _grouped(subwords(w) for w in number)
    gram_starts = np.cumsum(gram_counts) - gram_counts
    # Texts per n-gram: those of the words that hold it.
    text_at = np.repeat(np.arange(len(texts)), counts)
    texts_of = np.bincount(np.unique(text_at * len(number) + words) % max(1, len(number)), minlength=len(number))
    common = np.bincount(grams, np.repeat(texts_of, gram_counts), BUCKETS) >= LEAST_TEXTS
    # A text without words has one empty passage.
    per_text = np.maximum(1, -(-counts // PASSAGE))
    text_of = np.repeat(np.arange(len(texts)), per_text)
    first = np.cumsum(per_text) - per_text
    known = np.clip(counts[text_of] - (np.arange(len(text_of)) - first[text_of]) * PASSAGE, 0, PASSAGE)
    lengths = np.maximum(1, known)
    starts = np.cumsum(known) - known
    balance = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))
    moving = np.zeros_like(model.vectors)
    for turn in range(turns):
        if turn == 0:
            chosen, share = np.arange(len(text_of)), 1 / per_text[text_of]
        else:
            gram_margin = model.gram_margins().astype(np.float32)
            word_margin = np.add.reduceat(gram_margin[grams], gram_starts) / gram_counts
            passage = _sums(word_margin[words], known) / lengths
            at_best = np.flatnonzero(passage == np.maximum.reduceat(passage, first)[text_of])
            chosen, share = at_best[np.unique(text_of[at_best], return_index=True)[1]], 1.0
        inside, label = _inside(starts[chosen], known[chosen]), labels[text_of[chosen]]
        used, word_at = np.unique(words[inside], return_inverse=True)
        gram_at, sizes = grams[_inside(gram_starts[used], gram_counts[used])], gram_counts[used]
        gram_from, weight = np.cumsum(sizes) - sizes, balance[text_of[chosen]] * share
        for _ in range(STEPS):
            margin = model.weights[:, 1] - model.weights[:, 0]
            word_margin = np.add.reduceat((model.vectors @ margin)[gram_at], gram_from) / sizes
            logit = _sums(word_margin[word_at], known[chosen]) / lengths[chosen] + model.bias[1] - model.bias[0]
            error = (1 / (1 + np.exp(-np.clip(logit, -40, 40))) - label) * weight
            # A passage's error goes to its words, and theirs to their n-grams, in equal shares.
            per_word = np.bincount(word_at, np.repeat(error / lengths[chosen], known[chosen]), len(used))
            per_gram = np.bincount(gram_at, np.repeat(per_word / sizes, sizes), BUCKETS) * common
            pull = model.vectors.T @ per_gram
            moving = 0.9 * moving - RATE * np.outer(per_gram, margin)
            model.vectors += moving
            model.weights -= SOFTMAX_RATE * np.stack([-pull, pull], 1)
            model.bias -= SOFTMAX_RATE * np.array([-error.sum(), error.sum()])
    # Training saw both labels equally often.
    model.bias = model.bias + np.array([np.log(1 - rate), np.log(rate)])
    return model


class Scorer:
    """Scores texts with a trained model, remembering words."""

    def __init__(self, margins: np.ndarray, bias: float) -> None:
        self._margins, self._bias, self._known = margins, bias, {}

    def _learn(self, words: set[str]) -> None:
        """Look up the margins of words that are not known yet."""
        known = self._known
        if len(known) + len(words) > REMEMBERED:
            # Frequent words turn up early, so the later half is the rarer one.
            for word in list(known)[REMEMBERED // 2 :]:
                if word not in words:
                    del known[word]
        new = [w for w in words if w not in known]
        for at in range(0, len(new), 50_000):
            some = new[at : at + 50_000]
            known.update(zip(some, word_margins(some, self._margins).tolist()))

    def _score(self, words: list[str]) -> float:
        best = 0.0
        if words:
            values = np.fromiter(map(self._known.__getitem__, words), np.float64, len(words))
            starts = np.arange(0, len(values), PASSAGE)
            lengths = np.minimum(PASSAGE, len(values) - starts)
            best = float((np.add.reduceat(values, starts) / lengths).max())
        return float(1 / (1 + np.exp(-np.clip(best + self._bias, -40, 40))))

    def __call__(self, texts: Iterable[str | None]) -> list[float]:
        """Probability of toxic for each text; one without words gets that of the bias alone."""
        scores: list[float] = []
        waiting: list[list[str]] = []
        held = 0

        def finish() -> None:
            self._learn(set().union(*waiting))
            scores.extend(map(self._score, waiting))
            waiting.clear()

        for text in texts:
            waiting.append((text or "").split())
            held += len(waiting[-1])
            if held >= AT_ONCE:
                finish()
                held = 0
        finish()
        return scores


def labelled_sample(docs: DataFrame, labels: DataFrame, most_toxic: int, most_clean: int) -> tuple[list, list, float]:
    """Texts and labels to train on, and the share of toxic among all labelled rows.

    Takes the rows with the smallest id hashes of each label, at most so many.
    """
    marked = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = marked.filter("toxic = 1").orderBy(order, "doc_id").limit(most_toxic).union(
        marked.filter("toxic = 0").orderBy(order, "doc_id").limit(most_clean)
    )
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # At most most_toxic + most_clean rows, also where documents repeat an id.
    rows = known.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).orderBy("doc_id", "toxic").collect()
    rate = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    return [r.text for r in rows], [r.toxic for r in rows], rate


def _fitted(docs: DataFrame, labels: DataFrame, most_toxic: int, most_clean: int) -> tuple[np.ndarray, float]:
    """What a scorer needs of a model trained on labelled documents."""
    model = train(*labelled_sample(docs, labels, most_toxic, most_clean))
    return model.gram_margins(), float(model.bias[1] - model.bias[0])


def toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 1000, most_clean: int = 2000) -> DataFrame:
    """Toxicity of every document: ``doc_id`` and ``score`` from 0 to 1.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0
    or 1; other rows don't count) and may cover only some documents. Trains on
    at most ``most_toxic`` and ``most_clean`` of them, then scores whole texts.
    Null texts score as empty ones.
    """
    fitted = _fitted(docs, labels, most_toxic, most_clean)
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*fitted)
        for batch in batches:
            values = pa.array(scorer(t.as_py() for t in batch.column(1)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def held_out() -> F.Column:
    """True for the quarter of ids that is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def without_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, most_toxic: int = 1000, most_clean: int = 2000
) -> DataFrame:
    """The documents that score below the threshold, all columns kept; ids may be null or repeated.

    Rejected rows are dropped in the pass that scores them.
    """
    fitted = _fitted(docs, labels.filter(~held_out()), most_toxic, most_clean)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*fitted)
        for batch in batches:
            scores = scorer(t.as_py() for t in batch.column(at))
            yield batch.filter(pa.array([s < threshold for s in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
