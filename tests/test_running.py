"""The skew-split running scan equals a plain per-key scan, for any chunking."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyflow.operators.running import Running, order_chunks, running_aggregates


def brute(rows):
    df = pd.DataFrame(rows, columns=["k", "o", "p", "v"]).sort_values(["o", "p"])
    out = {}
    for k, g in df.groupby("k"):
        s, mx, last = 0, None, None
        for r in g.itertuples():
            prior_max = mx
            s += r.v
            mx = r.v if mx is None else max(mx, r.v)
            out[(r.o, r.p)] = (s, mx, prior_max, last)
            last = r.v
    return out


@pytest.mark.parametrize("chunks", [1, 3, 17])
def test_running_matches_brute_force(spark, chunks):
    rng = random.Random(chunks)
    # One key holds about a third of the rows, as a hot key would.
    rows = [
        ("hot" if rng.random() < 0.34 else f"k{rng.randrange(20)}", o, rng.randrange(3), rng.randrange(-50, 100))
        for o in range(600)
    ]
    df = spark.createDataFrame(rows, "k string, o long, p int, v long")
    chunked = order_chunks(df, ["o", "p"], num_chunks=chunks)
    got = running_aggregates(
        chunked,
        ["k"],
        ["o", "p"],
        [
            Running("s", "sum", F.col("v")),
            Running("mx", "max", F.col("v")),
            Running("pmx", "max", F.col("v"), inclusive=False),
            Running("prev", "last", F.col("v"), inclusive=False),
        ],
    ).collect()
    want = brute(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.s, r.mx, r.pmx, r.prev) == want[(r.o, r.p)]
