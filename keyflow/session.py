"""Session-level helpers: where jobs keep stored tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Uses the context's checkpoint directory, else ``spark.checkpoint.dir`` from
    the session configuration. Only when neither is set and the session is
    local (as in tests) does it create a private temporary folder and
    register it; a cluster session without the setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to shared storage: "
                "stored tables and stream checkpoints must be visible to every executor"
            )
        configured = tempfile.mkdtemp(prefix="keyflow-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``.

    Stored tables, streaming checkpoints and sink outputs of that run live
    beneath it; every run takes a new folder so runs never share state by
    accident.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/keyflow/{job}/{uuid.uuid4().hex}"

