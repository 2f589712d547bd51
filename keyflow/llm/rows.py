"""Telling rows apart, whatever their ids are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.store import stored


def numbered(df: DataFrame, job: str) -> DataFrame:
    """``df``, stored with ``_row``: a number of each row, never null and never repeated, whatever its ids are."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), job)
