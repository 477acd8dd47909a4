"""Expressions over groups of key columns."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(keys: Sequence[str]) -> Column:
    """Check whether all key columns are non-null."""
    return reduce(operator.and_, (F.col(key).isNotNull() for key in keys), F.lit(True))


def count_non_null(keys: Sequence[str]) -> Column:
    """Count the non-null key columns in each row."""
    return reduce(
        operator.add, (F.col(key).isNotNull().cast("int") for key in keys), F.lit(0)
    )


def rollup_level(keys: Sequence[str]) -> Column:
    """Return the number of leading ``keys`` that a rollup row is grouped by."""
    return len(keys) - F.bit_count(F.grouping_id())


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"
