"""The command-line runner finds the batch and stream jobs."""

from __future__ import annotations

import os
import tempfile

from keyflow.__main__ import jobs
from tests.conftest import data_dir


def test_runner_job_writes_a_table(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="keyflow-cli-"), "tally")
    jobs()["colour_tally"](spark, data_dir("sf0.001")).write.parquet(out)
    assert spark.read.parquet(out).count() == 3
