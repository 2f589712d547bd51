"""Token-id files that can be read one document at a time.

A file holds one zstandard frame per document, followed by two skippable
frames: the document ids, and a seek table in the layout of zstandard's
seekable format (compressed size, plain size and checksum of each frame). Any
zstandard reader can decompress the whole file; a reader that knows the seek
table fetches and decompresses only the documents it wants.

    frame*  ids: magic, size, (int64 id, uint8 present)*  seek table
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.encoding import load_vocabulary, worker_encoder
from keyflow.llm.files import create, one_task_each, open_random
from keyflow.operators.store import stored
from keyflow.session import work_dir

IDS_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Seek table flag: entries carry checksums.
CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
DOCUMENT = np.dtype([("id", "<i8"), ("present", "u1")])
MANIFEST = "file string, first_id long, docs long, tokens long"


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFile:
    """Reads single documents of a token file."""

    def __init__(self, uri: str) -> None:
        self._file = open_random(uri)
        size = self._file.size()
        count, flags, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC or not flags & CHECKSUMS:
            raise ValueError(f"not a token file: {uri}")
        table = size - 9 - count * ENTRY.itemsize
        self.entries = np.frombuffer(self._file.read_at(count * ENTRY.itemsize, table), ENTRY)
        ids = table - 8 - count * DOCUMENT.itemsize
        self.documents = np.frombuffer(self._file.read_at(count * DOCUMENT.itemsize, ids), DOCUMENT)
        ends = np.cumsum(self.entries["packed"], dtype=np.int64)
        self._starts = ends - self.entries["packed"]
        self._unpack = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.entries)

    def ids(self, position: int) -> np.ndarray:
        """Token ids of the document at a position; raises if its checksum is off."""
        entry = self.entries[position]
        packed = self._file.read_at(int(entry["packed"]), int(self._starts[position]))
        plain = self._unpack.decompress(packed, max_output_size=int(entry["plain"]))
        if _checksum(plain) != entry["checksum"]:
            raise ValueError(f"document {position} is damaged")
        return np.frombuffer(plain, "<u4")

    def find(self, doc_id: int) -> int | None:
        """Position of the first document with an id, or None."""
        at = np.flatnonzero((self.documents["id"] == doc_id) & (self.documents["present"] == 1))
        return int(at[0]) if len(at) else None

    def close(self) -> None:
        self._file.close()


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int = 2, files: int | None = None
) -> DataFrame:
    """Encode every text and write the ids in ascending ``doc_id`` order.

    Null texts count as empty; null ids come first. Rows with the same id are
    all written, ordered by text. ``files`` defaults to the session's shuffle
    partitions. Returns the files' stored manifest, one row per file; files
    hold ascending ranges of ids, equal ids together.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pack = worker_encoder(vocabulary), zstandard.ZstdCompressor(level=1)
        end = struct.pack("<I", end_id)
        entries, documents, tokens, out, uri = [], [], 0, None, None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if out is None:
                    uri, out = create(folder, ".ids.zst")
                plain = encoder.encode(text.as_py() or "") + end
                packed = pack.compress(plain)
                out.write(packed)
                entries.append((len(packed), len(plain), _checksum(plain)))
                documents.append((doc_id or 0, doc_id is not None))
                tokens += len(plain) // 4
        if out is None:
            return
        ids, table = np.array(documents, DOCUMENT).tobytes(), np.array(entries, ENTRY).tobytes()
        out.write(struct.pack("<II", IDS_MAGIC, len(ids)) + ids)
        out.write(struct.pack("<II", TABLE_MAGIC, len(table) + 9) + table)
        out.write(struct.pack("<IBI", len(entries), CHECKSUMS, SEEKABLE_MAGIC))
        out.close()
        first = documents[0][0] if documents[0][1] else None
        yield pa.RecordBatch.from_pydict(
            {"file": [uri], "first_id": [first], "docs": [len(entries)], "tokens": [tokens]},
            pa.schema([("file", pa.string()), ("first_id", pa.int64()), ("docs", pa.int64()), ("tokens", pa.int64())]),
        )

    parts = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return stored(ordered.mapInArrow(write, MANIFEST), "token-files")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document, read back from the files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``, the checksum of the ids as little-endian unsigned 32-bit
    integers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file, rows = TokenFile(uri), []
                for at in range(len(file)):
                    ids, doc = file.ids(at), file.documents[at]
                    rows.append((int(doc["id"]) if doc["present"] else None, start, len(ids), zlib.crc32(ids)))
                    start += len(ids)
                    if len(rows) == 10_000 or at == len(file) - 1:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)
                        rows = []
                file.close()

    # One row per file: a handful beside the documents.
    in_order = Window.orderBy(F.col("first_id").asc_nulls_first())
    started = manifest.select("file", (F.sum("tokens").over(in_order) - F.col("tokens")).alias("start"))
    return one_task_each(started).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(docs: DataFrame, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and return their documents as read back."""
    folder = work_dir(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder, vocabulary or load_vocabulary(), end_id))
