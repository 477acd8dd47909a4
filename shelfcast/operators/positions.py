"""Exact-size slicing and sampling without a global sort or row numbering.

Positions in the sort order of a unique column are resolved to that column's values. Rows are then
selected with a simple filter, which avoids a shuffle and allows Parquet row group skipping.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.frames import create_literal_df

# Each table scan returns counts for about this many ranges, or 16 per unresolved position.
_RANGES_PER_PASS = 4096


@dataclass(frozen=True, order=True)
class _Range:
    """A bucket of ``n_rows`` values in ``[low, high]``, preceded by ``n_before`` smaller values."""

    n_before: int
    n_rows: int
    low: int
    high: int

    def holds(self, position: int) -> bool:
        return self.n_before < position <= self.n_before + self.n_rows

    def value_at(self, position: int) -> int | None:
        """Return the value at a position in this range if the bounds determine it, else ``None``."""
        offset = position - self.n_before - 1
        if offset == 0 or self.high - self.low + 1 == self.n_rows:
            return self.low + offset
        return self.high if offset == self.n_rows - 1 or self.low == self.high else None


class OrderedValues:
    """The values of a non-null integer column, indexed by 1-based position in sort order."""

    def __init__(self, rows: DataFrame, value: Column) -> None:
        self._values = rows.select(value.cast("bigint").alias("value"))
        self._whole = _Range(0, *self._values.agg(*self._extent()).first())

    @property
    def count(self) -> int:
        return self._whole.n_rows

    def at(self, positions: Iterable[int]) -> dict[int, int]:
        """Return the value at each position, omitting positions that are out of range.

        Each pass subdivides the ranges containing unresolved positions and counts their rows.
        Resolving one position among a trillion uniformly distributed values takes about four passes.
        """
        pending = {
            position: self._whole
            for position in positions
            if self._whole.holds(position)
        }
        resolved, shift = {}, None
        while True:
            for position, bucket in list(pending.items()):
                if (value := bucket.value_at(position)) is not None:
                    resolved[position] = value
                    del pending[position]
            if not pending:
                return resolved
            subranges, shift = self._cut(sorted(set(pending.values())), shift)
            offsets = [subrange.n_before for subrange in subranges]
            pending = {
                position: subranges[bisect_left(offsets, position) - 1]
                for position in pending
            }

    def _cut(self, ranges: list[_Range], shift: int | None) -> tuple[list[_Range], int]:
        """Subdivide ranges, each with a common ``value >> shift`` prefix, using a smaller shift."""
        candidates = self._values.filter(
            F.col("value").between(ranges[0].low, ranges[-1].high)
        )
        if len(ranges) > 1:
            prefixes = _create_number_df(
                candidates, "prefix", [parent.low >> shift for parent in ranges]
            )
            candidates = candidates.withColumn("prefix", F.shiftright("value", shift))
            candidates = candidates.join(prefixes, "prefix", "left_semi")
        radix_bits = max(4, (_RANGES_PER_PASS // len(ranges)).bit_length() - 1)
        next_shift = max(
            0,
            max(parent.high - parent.low for parent in ranges).bit_length()
            - radix_bits,
        )
        histogram = candidates.groupBy(F.shiftright("value", next_shift)).agg(
            *self._extent()
        )

        subranges, n_before = [], 0
        parent_offsets = {parent.low: parent.n_before for parent in ranges}
        for _, n_rows, low, high in sorted(histogram.collect()):
            n_before = parent_offsets.get(low, n_before)
            subranges.append(_Range(n_before, n_rows, low, high))
            n_before += n_rows
        return subranges, next_shift

    @staticmethod
    def _extent() -> list[Column]:
        return [F.count("value"), F.min("value"), F.max("value")]


def slice_rows(
    rows: DataFrame,
    order_by: str,
    skip: int | Sequence[int] = 0,
    take: int | None = None,
) -> DataFrame:
    """Skip rows in the sort order of a unique column and return the next ``take`` (default: all).

    ``skip`` is either a number of leading rows or a list of 1-based positions.
    """
    offset, skip_positions = (
        (skip, []) if isinstance(skip, int) else (0, sorted(set(skip)))
    )
    if (
        offset < 0
        or (take is not None and take < 0)
        or (skip_positions and skip_positions[0] < 1)
    ):
        raise ValueError(
            "skip and take must not be negative, and positions count from 1"
        )
    if take == 0:
        return rows.limit(0)
    if not offset and not skip_positions and take is None:
        return rows

    order_col = F.col(order_by)
    ordered = OrderedValues(rows, order_col)
    if offset >= ordered.count:
        return rows.limit(0)
    last = ordered.count if take is None else offset + take
    for position in skip_positions:
        if position <= last:
            last += 1
    first, last = offset + 1, min(last, ordered.count)
    values = ordered.at([first, last, *skip_positions])
    sliced = rows.filter(order_col.between(values[first], values[last]))
    if skip_values := [
        values[position] for position in skip_positions if position in values
    ]:
        sliced = sliced.join(
            _create_number_df(rows, order_by, skip_values), order_by, "left_anti"
        )
    return sliced.select(*rows.columns)


def sample_exact(rows: DataFrame, id_col: str, percent: float, seed: int) -> DataFrame:
    """Sample exactly ``percent`` of the rows (rounded up), uniformly and without replacement.

    Each row's unique integer ID is hashed with the seed and the lowest hashes are selected, so the
    sample is independent of row order and partitioning. The hash is one-to-one on 64-bit IDs, so
    there are no collisions.
    """
    fraction = _percent_to_fraction(percent)
    row_hash = _seeded_hash(F.col(id_col).cast("bigint"), seed)
    ordered_hashes = OrderedValues(rows, row_hash)
    sample_size = math.ceil(fraction * ordered_hashes.count)
    if sample_size == 0:
        return rows.limit(0)
    return rows.filter(row_hash <= ordered_hashes.at([sample_size])[sample_size])


def sample_keys(rows: DataFrame, key: str, percent: float, seed: int) -> DataFrame:
    """Sample approximately ``percent`` of the non-null keys and return all their rows.

    Selection depends only on the key and the seed, so it is consistent across tables.
    """
    fraction = _percent_to_fraction(percent)
    if fraction == 0:
        return rows.limit(0)
    max_hash = math.ceil(fraction * 2**64) - 2**63 - 1
    return rows.filter(
        F.col(key).isNotNull() & (_seeded_hash(F.col(key), seed) <= max_hash)
    )


def _create_number_df(df: DataFrame, name: str, numbers: Iterable[int]) -> DataFrame:
    return create_literal_df(df.sparkSession, zip(numbers), f"{name} bigint")


def _seeded_hash(column: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), column)


def _percent_to_fraction(percent: float) -> Fraction:
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, got {percent}")
    return Fraction(str(percent)) / 100
