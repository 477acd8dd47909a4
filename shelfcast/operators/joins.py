"""Equi-joins without skew handling.

Use these for pre-aggregated tables. To join delivery-level rows, whose keys may be heavily
skewed, see :mod:`shelfcast.operators.lookups`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on ``keys``. Null keys match only if ``match_nulls`` enables null-safe equality."""
    require_keys(keys)
    if not match_nulls:
        return left.join(right, list(keys), how)
    aliases = {key: f"other_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, match_nulls: bool = False
) -> DataFrame:
    """Left join on ``keys``, appending the non-key columns of ``right`` (null if unmatched)."""
    joined = join_on(left, right, keys, "left", match_nulls=match_nulls)
    return joined.select(
        *left.columns, *(name for name in right.columns if name not in keys)
    )


def require_keys(keys: Sequence[str]) -> None:
    """Require a non-empty list of keys, since an empty one would produce a cross join."""
    if isinstance(keys, str) or not keys:
        raise ValueError(f"expected a non-empty list of key columns, got {keys!r}")
