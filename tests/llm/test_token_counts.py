"""Token counts after edits against encoding the edited text."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyflow.llm.encoding import ChunkEncoder, load_vocabulary
from keyflow.llm.token_counts import TokenTree, cut, edit_trees, token_trees

ENCODER = ChunkEncoder(load_vocabulary())
WHOLE = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def count(text):
    return len(WHOLE.encode(text, add_special_tokens=False).ids)


PIECES = st.text(alphabet=" \n  ab'sé1!", max_size=25)
EDITS = st.lists(st.tuples(st.integers(-3, 4000), st.integers(-1, 900), PIECES), max_size=8)


@settings(max_examples=150, deadline=None)
@given(PIECES, st.integers(0, 150), EDITS)
def test_edits(piece, times, edits):
    text = (piece + "word ") * times
    leaves = cut(text)
    tree = TokenTree(leaves, [ENCODER.count(x) for x in leaves], ENCODER)
    assert tree.n_tokens == count(text)
    for position, removed, inserted in edits:
        at = min(max(0, position), len(text))
        text = text[:at] + inserted + text[at + max(0, removed) :]
        tree.edit(position, removed, inserted)
        assert "".join(tree.leaves) == text and tree.n_chars == len(text)
        assert tree.n_tokens == count(text)


def test_only_the_touched_region_is_encoded(spark):
    texts = ["some words here " * 5000, None, "", "short"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    edits = F.expr("array(named_struct('position', 40000, 'removed', 3, 'inserted', 'X'), null, named_struct('position', null, 'removed', null, 'inserted', null))")
    trees = token_trees(docs).withColumn("edits", F.when(F.col("doc_id") != 3, edits))
    got = {r.doc_id: r for r in edit_trees(trees).collect()}
    expected = [texts[0][:40000] + "X" + texts[0][40003:], "X", "X", "short"]
    assert {i: r.text for i, r in got.items()} == dict(enumerate(expected))
    assert all(r.n_tokens == count(r.text) == sum(r.leaf_tokens) for r in got.values())
    assert got[0].tokens_before == count(texts[0]) and got[0].encoded_chars < 1500
