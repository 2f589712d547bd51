"""Web archives as tables of payload chunks.

Payloads are written as WARC records, one gzip member per record, and read
back as rows of a record id and a chunk number. Each chunk carries the length
and SHA-256 of the payload up to its end, so the last chunk of a record has
those of the whole payload, and no record is ever held in memory as a whole.
Copies of a payload are revisit records that refer to one response.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.files import create, one_task_each, open_stream
from keyflow.operators.store import stored
from keyflow.session import work_dir

CHUNK_BYTES = 1 << 20
#: Payloads below this size are always stored, never referred to.
LEAST_SHARED = 100
NO_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = (
    "record_id string, chunk_no int, record_type string, target_uri string, refers_to string, "
    "data binary, payload_bytes long, payload_digest string, is_last boolean"
)


def plan_records(payloads: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Decide which payloads are stored and which refer to an equal one.

    ``payloads`` has ``record_id`` (any orderable type, unique), ``target_uri``
    and ``payload`` (string or binary; null: empty). Adds ``payload_bytes``,
    ``payload_digest`` and ``refers_to``: among equal payloads of at least
    ``least_shared`` bytes the smallest id is stored and the others refer to
    it. A payload that refers to another is null.
    """
    body = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    measured = payloads.select(
        "record_id",
        "target_uri",
        body.alias("payload"),
        F.octet_length(body).cast("long").alias("payload_bytes"),
        F.sha2(body, 256).alias("payload_digest"),
    )
    first = (
        payloads.select("record_id", body.alias("payload"))
        .filter(F.octet_length("payload") >= least_shared)
        .groupBy(F.sha2("payload", 256).alias("payload_digest"))
        .agg(F.min("record_id").alias("_first"), F.count("*").alias("_copies"))
        .filter("_copies > 1")
        .drop("_copies")
    )
    shared = measured.join(first, "payload_digest", "left")
    refers = F.when(F.col("_first") != F.col("record_id"), F.col("_first"))
    return shared.withColumn("refers_to", refers).withColumn("payload", F.when(refers.isNull(), F.col("payload"))).drop("_first")


def _line(text: str) -> str:
    """A header value: line breaks and other control characters percent-encoded."""
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in text)


def write_archives(records: DataFrame, folder: str, date: str = NO_DATE) -> DataFrame:
    """Write planned records to archives, one per task; returns the stored manifest (``file``, ``records``).

    Revisit records have no content; an extension field gives the payload's length.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out, count = None, None, 0
        for batch in batches:
            for record_id, target, payload, size, digest, refers in zip(*batch.columns):
                if out is None:
                    uri, out = create(folder, ".warc.gz")
                head = [
                    "WARC/1.1",
                    f"WARC-Type: {'revisit' if refers.is_valid else 'response'}",
                    f"WARC-Record-ID: <urn:record:{_line(record_id.as_py())}>",
                    f"WARC-Date: {date}",
                    f"WARC-Payload-Digest: sha256:{digest}",
                    f"X-Payload-Length: {size}",
                ]
                if target.is_valid:
                    head.append(f"WARC-Target-URI: {_line(target.as_py())}")
                if refers.is_valid:
                    head += [f"WARC-Refers-To: <urn:record:{_line(refers.as_py())}>", f"WARC-Profile: {REVISIT_PROFILE}"]
                body = memoryview(payload.as_buffer()) if payload.is_valid else memoryview(b"")
                head.append(f"Content-Length: {len(body)}")
                pack = zlib.compressobj(1, wbits=31)
                out.write(pack.compress("\r\n".join([*head, "", ""]).encode()))
                for at in range(0, len(body), CHUNK_BYTES):
                    out.write(pack.compress(body[at : at + CHUNK_BYTES]))
                out.write(pack.compress(b"\r\n\r\n") + pack.flush())
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [uri], "records": pa.array([count], pa.int64())})

    columns = [F.col(c).cast("string") for c in ("record_id", "target_uri")]
    return stored(
        records.select(
            *columns, "payload", "payload_bytes", "payload_digest", F.col("refers_to").cast("string")
        ).mapInArrow(write, "file string, records long"),
        "archives",
    )


class _Plain:
    """The decompressed bytes of a multi-member gzip file, a bounded piece at a time."""

    def __init__(self, raw) -> None:
        self._raw, self._packed, self._unpack, self._held = raw, b"", zlib.decompressobj(31), b""

    def _more(self) -> bool:
        while True:
            if self._unpack.eof:
                self._packed, self._unpack = self._unpack.unused_data, zlib.decompressobj(31)
            if not self._packed:
                self._packed = self._raw.read(CHUNK_BYTES)
                if not self._packed:
                    return False
            piece = self._unpack.decompress(self._packed, CHUNK_BYTES)
            self._packed = self._unpack.unconsumed_tail
            if piece:
                self._held += piece
                return True

    def line(self) -> bytes | None:
        """The next line without its end, or None at the end of the file."""
        while b"\r\n" not in self._held:
            if not self._more():
                return None
        line, self._held = self._held.split(b"\r\n", 1)
        return line

    def some(self, most: int) -> bytes:
        """Exactly ``most`` bytes; raises if the file ends before."""
        while len(self._held) < most:
            if not self._more():
                raise ValueError("the archive ends within a record")
        piece, self._held = self._held[:most], self._held[most:]
        return piece


def archive_chunks(raw, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Chunk rows of one archive; an empty payload has one empty chunk.

    Raises ValueError if a stored payload does not match its record's digest.
    """
    plain = _Plain(raw)
    while (line := plain.line()) is not None:
        if not line:
            continue
        fields = {}
        while line := plain.line():
            name, _, value = line.decode().partition(": ")
            fields[name.lower()] = value
        record = fields["warc-record-id"][len("<urn:record:") : -1]
        refers = fields.get("warc-refers-to")
        about = (fields["warc-type"], fields.get("warc-target-uri"), refers and refers[len("<urn:record:") : -1])
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        left = int(fields["content-length"])
        if about[0] == "revisit":
            yield record, 0, *about, None, int(fields["x-payload-length"]), digest, True
            continue
        so_far, size, number = hashlib.sha256(), 0, 0
        while True:
            data = plain.some(min(chunk_bytes, left))
            so_far.update(data)
            size, left = size + len(data), left - len(data)
            if not left and so_far.hexdigest() != digest:
                raise ValueError(f"the payload of record {record} is damaged")
            yield record, number, *about, data, size, so_far.hexdigest(), not left
            if not left:
                break
            number += 1


def read_archives(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The chunked record table of the archives in a manifest.

    Rows: ``record_id``, ``chunk_no`` (from 0), ``record_type``, ``target_uri``,
    ``refers_to``, ``data``, then length and digest of the payload up to the end of
    this chunk, and ``is_last``. Revisit records are one row without data that
    has the length and digest of the payload they refer to. ``with_data=False``
    leaves ``data`` null when only lengths and digests are wanted.
    """
    schema = pa.schema(
        [
            ("record_id", pa.string()),
            ("chunk_no", pa.int32()),
            ("record_type", pa.string()),
            ("target_uri", pa.string()),
            ("refers_to", pa.string()),
            ("data", pa.binary()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("is_last", pa.bool_()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for uri in batch.column(0).to_pylist():
                rows, held = [], 0
                with open_stream(uri) as raw:
                    for row in archive_chunks(raw, chunk_bytes):
                        if not with_data:
                            row = (*row[:5], None, *row[6:])
                        rows.append(row)
                        held += len(row[5] or b"")
                        if len(rows) == 5_000 or held >= 8 * CHUNK_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return one_task_each(manifest.select("file")).mapInArrow(read, CHUNKS)


def archived(payloads: DataFrame, with_data: bool = False) -> DataFrame:
    """Write payloads to archives in the shared folder and read them back as chunks."""
    folder = work_dir(payloads.sparkSession, "archives")
    return read_archives(write_archives(plan_records(payloads), folder), with_data=with_data)
