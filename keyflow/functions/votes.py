"""Console preference lines ``user,colour``.

A line is split at every comma with no trimming or quoting. A valid choice
has a second field that, lower-cased, is exactly one of the allowed colours;
later fields are ignored and the user is the first field lower-cased
(possibly empty). Lines without a comma or with another colour are ignored.
A line with a comma but fewer than two fields once trailing empty fields are
dropped (``bob,``, ``,``) cannot be parsed and is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyflow.functions.text import lower_full

# Colours the preference tally accepts, lower-case.
ALLOWED_COLOURS = ["red", "green", "blue"]


def vote_user(line: Column) -> Column:
    return lower_full(F.get(F.split(line, ","), 0))


def vote_colour(line: Column) -> Column:
    return lower_full(F.get(F.split(line, ","), 1))


def is_valid_vote(line: Column, allowed: list[str] = ALLOWED_COLOURS) -> Column:
    return line.contains(",") & vote_colour(line).isin(*allowed)


def vote_reject_reason(line: Column) -> Column:
    """``null_line``, ``missing_field`` or null for a line that parses."""
    kept = F.regexp_replace(line, r",+\z", "")
    fields = F.when(kept == "", F.lit(0)).otherwise(F.size(F.split(kept, ",")))
    return F.when(line.isNull(), F.lit("null_line")).when(
        line.contains(",") & (fields < 2), F.lit("missing_field")
    )
