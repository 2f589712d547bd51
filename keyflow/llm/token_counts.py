"""Token counts that follow edits without encoding whole texts again.

A document's text is kept in leaves of whole words, each with its number of
characters and tokens; a segment tree adds both up. An edit finds its leaves by
position, encodes only them again, with the leaf before where the change
reaches its edge, and updates the sums above.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.encoding import ChunkEncoder, chunks, load_vocabulary, worker_encoder

#: Characters that a leaf holds at least, and at which an edited one is split again.
LEAF, GROWN = 256, 2048
TREES = "doc_id long, text string, leaf_chars array<int>, leaf_tokens array<int>, n_tokens long"


def cut(text: str) -> list[str]:
    """Leaves of a text; every one but the first starts where tokens never join."""
    leaves, held, size = [], [], 0
    for chunk in chunks(text):
        held.append(chunk)
        size += len(chunk)
        if size >= LEAF:
            leaves.append("".join(held))
            held, size = [], 0
    if held or not leaves:
        leaves.append("".join(held))
    return leaves


class TokenTree:
    """Segment tree over the leaves of one text."""

    def __init__(self, leaves: list[str], tokens: list[int], encoder: ChunkEncoder) -> None:
        self._encoder = encoder
        self._build(leaves, tokens)

    def _build(self, leaves: list[str], tokens: list[int]) -> None:
        self.leaves = leaves
        self._width = 1 << max(0, (len(leaves) - 1).bit_length())
        blank = [0] * (self._width - len(leaves))
        self._chars = [0] * self._width + [len(x) for x in leaves] + blank
        self._tokens = [0] * self._width + tokens + blank
        for node in range(self._width - 1, 0, -1):
            self._chars[node] = self._chars[2 * node] + self._chars[2 * node + 1]
            self._tokens[node] = self._tokens[2 * node] + self._tokens[2 * node + 1]

    @property
    def n_chars(self) -> int:
        return self._chars[1]

    @property
    def n_tokens(self) -> int:
        return self._tokens[1]

    def leaf_tokens(self) -> list[int]:
        return self._tokens[self._width : self._width + len(self.leaves)]

    def _find(self, position: int) -> tuple[int, int]:
        """Leaf that holds a character position, and the place within it."""
        node = 1
        while node < self._width:
            node *= 2
            if position >= self._chars[node] and self._chars[node + 1]:
                position -= self._chars[node]
                node += 1
        return node - self._width, position

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = leaf + self._width
        chars, tokens = len(text) - self._chars[node], tokens - self._tokens[node]
        while node:
            self._chars[node] += chars
            self._tokens[node] += tokens
            node //= 2

    def edit(self, position: int, removed: int, inserted: str) -> int:
        """Replace ``removed`` characters at ``position``; returns how many characters were encoded.

        Positions outside the text count as its nearest end.
        """
        position = min(max(0, position), self.n_chars)
        removed = min(max(0, removed), self.n_chars - position)
        first, at = self._find(position)
        last, end = self._find(position + removed)
        text = self.leaves[first][:at] + inserted + self.leaves[last][end:]
        # A leaf must start with a space and a word, not a special token; else its tokens may join with what precedes.
        while first and text and not (text[0] == " " and text[1:2].strip(" <").strip()):
            first -= 1
            text = self.leaves[first] + text
        if len(text) > GROWN:
            parts = cut(text)
            counts = [self._encoder.count(p) for p in parts]
            tokens = self.leaf_tokens()
            self._build(self.leaves[:first] + parts + self.leaves[last + 1 :], tokens[:first] + counts + tokens[last + 1 :])
            return len(text)
        for leaf in range(first + 1, last + 1):
            self._set(leaf, "", 0)
        self._set(first, text, self._encoder.count(text))
        return len(text)

    def apply(self, edits: Iterable[dict]) -> int:
        """Apply edits one after another; null fields count as 0 or an empty text."""
        return sum(self.edit(e["position"] or 0, e["removed"] or 0, e["inserted"] or "") for e in edits if e)


def _row(doc_id, tree: TokenTree) -> tuple:
    return doc_id, "".join(tree.leaves), [len(x) for x in tree.leaves], tree.leaf_tokens(), tree.n_tokens


def _fields() -> list[tuple]:
    numbers = pa.list_(pa.int32())
    return [("doc_id", pa.int64()), ("text", pa.string()), ("leaf_chars", numbers), ("leaf_tokens", numbers), ("n_tokens", pa.int64())]


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Batches of about so many characters of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[1]) + 100
        if size >= most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def token_trees(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Count the tokens of every text and keep the leaves of its tree.

    Returns ``doc_id``, ``text`` (null: empty), ``leaf_chars``, ``leaf_tokens`` and
    ``n_tokens``: a table to store and to hand to ``edit_trees`` when texts change.
    """
    vocabulary, schema = vocabulary or load_vocabulary(), pa.schema(_fields())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    leaves = cut(text.as_py() or "")
                    yield _row(doc_id.as_py(), TokenTree(leaves, [encoder.count(x) for x in leaves], encoder))

        yield from _in_batches(rows(), schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, TREES)


def edit_trees(trees: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Apply edits to texts and bring their token counts up to date.

    ``trees`` has the columns of ``token_trees`` and ``edits``, an array of structs
    ``position``, ``removed`` and ``inserted`` in characters, applied in order; null
    means none. Returns the columns of ``token_trees`` after the edits,
    ``tokens_before`` and ``encoded_chars``, the characters encoded again.
    """
    vocabulary = vocabulary or load_vocabulary()
    schema = pa.schema([*_fields(), ("tokens_before", pa.int64()), ("encoded_chars", pa.int64())])

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text, sizes, tokens, edits in zip(*batch.columns):
                    text, leaves, at = text.as_py(), [], 0
                    for size in sizes.as_py():
                        leaves.append(text[at : at + size])
                        at += size
                    tree = TokenTree(leaves, tokens.as_py(), encoder)
                    before = tree.n_tokens
                    encoded = tree.apply(edits.as_py() or [])
                    yield (*_row(doc_id.as_py(), tree), before, encoded)

        yield from _in_batches(rows(), schema)

    columns = trees.select("doc_id", "text", "leaf_chars", "leaf_tokens", "edits")
    return columns.mapInArrow(change, f"{TREES}, tokens_before long, encoded_chars long")
