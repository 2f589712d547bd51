"""Token files: an exact round trip, and chunked encoding against encoding whole texts."""

import os
import zlib

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyflow.llm.encoding import ChunkEncoder, chunks, load_vocabulary, pieces
from keyflow.llm.files import open_stream
from keyflow.llm.token_files import TokenFile, read_token_files, token_files, write_token_files

ODD_TEXTS = ["", None, " ", "a  b\n\n c \n d\t e", "x" * 5000, "don't <|endoftext|> stop", "naïve  çà 123 45", "a b " * 3000]
WHOLE = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
FORGETFUL = ChunkEncoder(load_vocabulary(), 50)


@pytest.fixture
def whole():
    return lambda text: WHOLE.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=" \n\t\r  \x85\x1cab'sé1!<|中", max_size=40))
def test_chunks_encode_like_the_whole_text(text):
    assert "".join(chunks(text)) == text
    assert np.frombuffer(FORGETFUL.encode(text), "<u4").tolist() == WHOLE.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([" ", "  ", "\n", "a", "it's", "<", "<|endoftext|>"]), max_size=12).map("".join))
def test_special_tokens_get_their_own_id(text):
    ids = np.frombuffer(FORGETFUL.encode(text), "<u4").tolist()
    assert ids == WHOLE.encode(text, add_special_tokens=False).ids
    assert ids.count(50256) == text.count("<|endoftext|>")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([" a", "it's", "½", "42", "é", ".", ",", "$$", "_", "\n", "\n\n", "'", "|", "\0", "e\u0301"]), max_size=14).map("".join))
def test_marks_and_lines_behind_words_encode_like_the_whole_text(text):
    assert "".join(pieces(text)) == text
    assert np.frombuffer(FORGETFUL.encode(text), "<u4").tolist() == WHOLE.encode(text, add_special_tokens=False).ids


def test_known_words_are_not_encoded_again_for_the_marks_behind_them():
    encoder = ChunkEncoder(load_vocabulary())
    encoder.encode("moss fern")
    known = len(encoder._ids)
    for text in ("moss, fern.", "moss. fern,", "moss.\nfern,\nmoss"):
        encoder.encode(text)
    # Only the marks, the line end and the words at the start of a line or text are new.
    assert set(list(encoder._ids)[known:]) <= {",", ".", ".\n", ",\n", "fern"}


def test_documents_come_back_in_order(spark, whole):
    rows = [(i * 3 - 5, ODD_TEXTS[i % len(ODD_TEXTS)], "x") for i in range(40)] + [(None, "no id", "x"), (4, "twin", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    got = token_files(docs).collect()
    start = 0
    expected = []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = np.array([*whole(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected


def test_one_document_is_read_alone_and_damage_is_found(spark, tmp_path, whole):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(9)], "doc_id long, text string")
    manifest = write_token_files(docs, str(tmp_path), load_vocabulary(), files=1)
    [uri] = [r.file for r in manifest.collect()]
    file = TokenFile(uri)
    assert file.ids(file.find(7)).tolist() == [*whole("text number 7"), 2] and file.find(70) is None
    with open_stream(uri) as raw:
        plain = zstandard.ZstdDecompressor().stream_reader(raw.read(), read_across_frames=True).read()
    assert plain == b"".join(file.ids(i).tobytes() for i in range(9))
    data = bytearray((tmp_path / uri.rsplit("/", 1)[1]).read_bytes())
    data[12] ^= 1
    (tmp_path / "damaged").write_bytes(data)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        TokenFile(str(tmp_path / "damaged")).ids(0)


def test_no_documents(spark):
    assert token_files(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert read_token_files(spark.createDataFrame([], "file string, first_id long, docs long, tokens long")).collect() == []
