"""Physical plans stay JVM-side, partitioned and pruned.

Batch jobs must not evaluate Python, must not run a window without a
partition key (except over an already limited top-k result), and must push
cutoff filters and column selection into the Parquet scan.
"""

from __future__ import annotations

import importlib
import inspect
import re

import pytest

from tests.conftest import data_dir

BATCH_MODULES = [
    "keyflow.plans.words",
    "keyflow.plans.colours",
    "keyflow.plans.balances",
    "keyflow.plans.profiles",
    "keyflow.plans.enrichment",
    "keyflow.plans.shared_tables",
    "keyflow.plans.audit",
    "keyflow.plans.upkeep",
]
PYTHON_NODES = ["EvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF", "FlatMapCoGroupsInPandas"]
TOP_K = {"top_words", "top_balances"}


def batch_jobs():
    for m in BATCH_MODULES:
        mod = importlib.import_module(m)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != m or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and not extra_required:
                yield name, fn


# A window whose definition starts with an order has no partition columns.
UNPARTITIONED = re.compile(r"windowspecdefinition\([^,]* (ASC|DESC) ")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", sorted(batch_jobs()), ids=lambda v: v if isinstance(v, str) else "")
def test_batch_plan_is_jvm_side(spark, name, fn):
    plan = plan_text(fn(spark, data_dir("sf0.001")))
    for node in PYTHON_NODES:
        assert node not in plan, f"{name} evaluates Python ({node})"
    assert name in TOP_K or not UNPARTITIONED.search(plan), f"{name} has an unpartitioned window"


def test_unpartitioned_windows_are_found(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = spark.range(5).withColumn("half", F.col("id") % 2)
    rank = F.row_number()
    assert UNPARTITIONED.search(plan_text(rows.withColumn("n", rank.over(Window.orderBy("id")))))
    assert not UNPARTITIONED.search(plan_text(rows.withColumn("n", rank.over(Window.partitionBy("half").orderBy("id")))))


def test_cutoff_reaches_the_scan(spark):
    from keyflow.plans import balances

    plan = plan_text(balances.account_balances_as_of(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(record_ts", plan)


def test_word_count_reads_only_needed_columns(spark):
    from keyflow.plans import words

    plan = plan_text(words.word_counts(words.lines(spark, data_dir("sf0.001"))))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("record_key" not in s and "record_ts" not in s for s in schemas)


@pytest.mark.parametrize(
    "job", ["transaction_parse", "transaction_rejects", "transaction_name_mismatch", "account_balances_as_of", "top_balances"]
)
def test_payload_parsed_once(spark, job):
    """Filters on decoded fields must not be pushed into the scan as repeated JSON parsing."""
    from keyflow.plans import balances

    df = getattr(balances, job)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") <= 2, f"{job} parses payloads {plan.count('parseJson')} times"


@pytest.mark.parametrize("job", ["word_count_by_source", "line_tokens", "distinct_words_approx", "top_words"])
def test_lines_split_once(spark, job):
    """No inferred filter may re-tokenize lines inside the scan."""
    from keyflow.plans import words

    df = getattr(words, job)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1, f"{job} splits lines {plan.count('split(')} times"
