"""Jobs that read or print times give the same answer in any session time zone."""

from __future__ import annotations

import pytest

from keyflow.plans import balances, shared_tables
from tests.conftest import data_dir, spark_rows


ANSI_SENSITIVE = [
    balances.transaction_parse,
    balances.transaction_rejects,
    shared_tables.event_account_balances,
    shared_tables.document_word_count,
]


@pytest.mark.parametrize("job", ANSI_SENSITIVE, ids=lambda j: j.__name__)
def test_same_result_without_ansi_mode(spark, job):
    """Casts and lookups use try_ and get forms, so ANSI mode changes nothing."""
    tables = data_dir("odd")
    strict = spark_rows(job(spark, tables))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        lenient = spark_rows(job(spark, tables))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert lenient == strict
