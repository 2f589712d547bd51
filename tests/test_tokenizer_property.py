"""The Spark tokenizer agrees with a plain Python statement of the token rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.functions.text import tokenize

# Letters, digits, separators and characters whose lower case is special.
ALPHABET = "aZ_9 .,'\t\r\n!-éİKßΣς\U0001F600Ｆﬁ"


def python_tokens(line: str) -> list[str]:
    low = line.lower()
    if low == "":
        return [""]
    parts = re.split(r"[^a-z0-9_]+", low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=200, max_size=200))
def test_tokenizer_matches_python_rules(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", tokenize(F.col("line")).alias("t")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == python_tokens(line), repr(line)
