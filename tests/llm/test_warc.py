"""Archives: an exact round trip in chunks."""

import gzip
import hashlib

import pytest

from keyflow.llm.files import open_stream
from keyflow.llm.warc import archive_chunks, archived, plan_records, read_archives, write_archives

SCHEMA = "record_id long, target_uri string, payload string, refers_to string"
LONG = "naïve \r\n\r\nWARC/1.1\r\n " * 60_000
ROWS = [
    (5, "http://a.example/", "x" * 100),
    (3, "http://b.example/\r\nInjected: yes", "x" * 100),
    (4, None, "x" * 100),
    (1, "http://c.example/", "y" * 99),
    (2, "http://c.example/", "y" * 99),
    (6, None, None),
    (7, "", ""),
    (8, "http://d.example/ü", LONG),
]


def test_payloads_come_back_in_chunks(spark, tmp_path):
    payloads = spark.createDataFrame([(*r, "clash") for r in ROWS], SCHEMA)
    manifest = write_archives(plan_records(payloads), str(tmp_path))
    rows = read_archives(manifest, chunk_bytes=100_000).collect()
    parts = {}
    for r in sorted(rows, key=lambda r: r.chunk_no):
        parts.setdefault(int(r.record_id), []).append(r)
    for record_id, target, text in ROWS:
        body, chunks = (text or "").encode(), parts[record_id]
        last = chunks[-1]
        assert [c.chunk_no for c in chunks] == list(range(len(chunks)))
        assert [c.is_last for c in chunks] == [False] * (len(chunks) - 1) + [True]
        assert (last.payload_bytes, last.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (last.target_uri is None) == (target is None)
        if record_id in (4, 5):
            assert (last.record_type, last.refers_to, last.data) == ("revisit", "3", None)
            continue
        assert (last.record_type, last.refers_to) == ("response", None)
        so_far = b""
        for c in chunks:
            so_far += bytes(c.data)
            assert len(c.data) <= 100_000 and c.payload_digest == hashlib.sha256(so_far).hexdigest()
        assert so_far == body
    assert len(parts[8]) > 10


def test_archives_are_ordinary_gzip_and_damage_is_found(spark, tmp_path):
    payloads = spark.createDataFrame([(1, "http://a.example/", "some text", None)], SCHEMA)
    [uri] = [r.file for r in write_archives(plan_records(payloads), str(tmp_path)).collect()]
    with open_stream(uri) as raw:
        plain = gzip.decompress(raw.read())
    assert plain.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and plain.endswith(b"\r\n\r\nsome text\r\n\r\n")
    (tmp_path / "bad").write_bytes(gzip.compress(plain.replace(b"some text", b"same text")))
    with pytest.raises(ValueError, match="damaged"), open_stream(str(tmp_path / "bad")) as raw:
        list(archive_chunks(raw))


def test_no_payloads(spark):
    assert archived(spark.createDataFrame([], SCHEMA)).collect() == []
