"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def exclude_column_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the ``names`` not in ``excluded``, comparing case-insensitively as Spark does."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def pack_row_struct(rows: DataFrame, **keys: Column) -> DataFrame:
    """Select ``keys`` and pack all input columns into a ``row`` struct to avoid name collisions."""
    return rows.select(
        *(key.alias(name) for name, key in keys.items()), F.struct("*").alias("row")
    )


def unpack_row_struct(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Restore the columns packed by :func:`pack_row_struct` and append ``extra_cols``."""
    keep_cols = exclude_column_names(rows.schema["row"].dataType.names, extra_cols)
    projected_df = rows.select(
        "row", *(value.alias(name) for name, value in extra_cols.items())
    )
    return projected_df.select(
        *(F.col("row")[name].alias(name) for name in keep_cols), *extra_cols
    )


def total_span_length(spans: Column, start: str = "start", end: str = "end") -> Column:
    """Sum the lengths of an array of disjoint half-open spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span[end] - span[start]
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove sorted, disjoint byte ``spans`` from ``data``. ``start`` and ``end`` are 0-based."""

    def concat_gaps(content: Column) -> Column:
        def get_gap_before(index: Column) -> Column:
            start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(spans, index)["start"], F.length(content))
            return F.substring(
                content, (start + 1).cast("int"), (end - start).cast("int")
            )

        gaps = F.transform(F.sequence(F.lit(0), F.size(spans)), get_gap_before)
        # Casting between binary and string preserves the bytes, even if they are not valid UTF-8.
        return F.array_join(gaps.cast("array<string>"), "").cast("binary")

    return let(data, concat_gaps)
