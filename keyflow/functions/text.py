"""Word tokenising for the word counts.

A line is lower-cased with Spark's locale-independent full Unicode case
mapping (``İ`` becomes ``i`` plus U+0307, the Kelvin sign becomes ``k``),
then split at every maximal run of characters other than ASCII letters,
digits and underscore. Like a regex split that drops trailing empty strings:
trailing separators give no token, a leading separator gives a leading empty
token, an empty line gives the single token ``""`` and a line of separators
only gives no token at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that separate words once the line is lower-cased.
SEPARATOR_RUN = "[^a-z0-9_]+"


def lower_full(text: Column) -> Column:
    """Locale-independent full Unicode lower-casing."""
    return F.lower(text)


def _from_split(parts: Column) -> Column:
    """Token list from a split at maximal separator runs.

    Because runs are maximal, such a split has at most one trailing empty
    string (dropped here), and a line of separators only splits into exactly
    two empty strings (no token). An empty line splits into ``[""]``, which
    is kept.
    """
    n = F.size(parts)
    only_separators = (n == 2) & (F.get(parts, 0) == "") & (F.get(parts, 1) == "")
    trailing_empty = (n > 1) & (F.get(parts, n - 1) == "")
    return (
        F.when(only_separators, F.array().cast("array<string>"))
        .when(trailing_empty, F.slice(parts, 1, n - 1))
        .otherwise(parts)
    )


def with_tokens(df: DataFrame, line: str, out: str, separators: str = SEPARATOR_RUN) -> DataFrame:
    """Add ``out``, the token array of column ``line``.

    The line is lower-cased and split once (projected as a column, so it is
    computed once per row); the split is then trimmed to the token rules
    with array operations instead of a second pass over the text.
    """
    parts = f"_{out}_parts"
    staged = df.withColumn(parts, F.split(lower_full(F.col(line)), separators))
    return staged.withColumn(out, _from_split(F.col(parts))).drop(parts)


def explode_tokens(df: DataFrame, line: str, keep: list[str], position: str | None = None) -> DataFrame:
    """One row per token of column ``line`` (``word``; ``position`` if named).

    The outer explode plus a null filter is deliberate: a plain explode makes
    the optimizer infer a "non-empty array" filter and push it into the scan,
    tokenizing every line again. Tokens are never null, so the result is the
    same.
    """
    tokens = with_tokens(df, line, "_tokens")
    if position:
        out = tokens.select(*keep, F.posexplode_outer("_tokens").alias(position, "word"))
    else:
        out = tokens.select(*keep, F.explode_outer("_tokens").alias("word"))
    return out.filter(F.col("word").isNotNull())


def tokenize(line: Column, separators: str = SEPARATOR_RUN) -> Column:
    """array<string> of the line's lower-cased words, in order; null for null."""
    return _from_split(F.split(lower_full(line), separators))
