"""Strict reader for input tables stored as CSV files with headers.

Any violation of the declared schema fails the job. For files that are expected to contain
malformed lines, see :mod:`shelfcast.sources.deliveries`.

Files are read as text lines, so even a single file is split across tasks. The first parsing pass
assumes that all files share the first file's header and that there are no multiline records. It
also verifies these assumptions, and the files are reparsed only if one does not hold.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import csv_fields
from shelfcast.operators.frames import end_code_block, create_literal_df
from shelfcast.operators.joins import left_join
from shelfcast.operators.lookups import Lookup
from shelfcast.sources.line_numbers import (
    add_preceding_count,
    add_line_numbers,
    tag_origin,
)
from shelfcast.sources.schemas import LINE_NO, Field, SchemaError, Table
from shelfcast.sources.scratch import ScratchTable, materialize

_ORIGIN = ("file_path", "split_start", "row_tag")


def read_csv_table(
    spark: SparkSession, path: str, table: Table, *, count_lines: bool = True
) -> DataFrame:
    """Read a CSV file or directory into a DataFrame with English column names.

    Columns are matched by name, ignoring order and case, and extra columns are dropped. Parsing
    and validation are eager; the result is backed by a columnar copy. If the table declares
    ``line_no`` and the files lack it, the data rows are numbered unless ``count_lines`` is false.
    """
    required = table.without(LINE_NO) if count_lines else table
    lines = tag_origin(spark.read.text(path, lineSep="\n"))
    first_line = _drop_blank_lines(lines).first()
    if first_line is None:
        raise SchemaError(f"{path} has no header")
    assumed_layout = F.lit(_resolve_layout(first_line.text, table))
    attempt = _ParseAttempt(lines.withColumn("layout", assumed_layout), table, required)
    if attempt.has_open_quote():
        lines = _join_quoted_lines(materialize(lines))
        attempt = attempt.again(lines.withColumn("layout", assumed_layout))

    headers = attempt.headers()
    for header, file_path in headers.items():
        required.require_columns(_parse_column_names(header), file_path)
    layouts = {header: _resolve_layout(header, table) for header in headers}
    if any(
        layout != _resolve_layout(first_line.text, table) for layout in layouts.values()
    ):
        header_layouts = create_literal_df(
            spark, layouts.items(), "text string, layout array<int>"
        )
        file_layouts = materialize(
            attempt.heads.join(header_layouts, "text").select("file_path", "layout")
        )
        attempt = attempt.again(Lookup(["file_path"], file_layouts).apply(lines))

    valid_df = attempt.checked_rows()
    has_line_numbers = all(
        LINE_NO.source in _parse_column_names(header) for header in headers
    )
    if required != table and not has_line_numbers:
        valid_df = add_line_numbers(valid_df, per_file=False)
    return valid_df.select(*table.names)


class _ParseAttempt:
    """One parsing pass using each record's ``layout``. Invalid records retain their raw text.

    Headers fail numeric casts, so they count as invalid. ``heads`` holds each file's first record.
    """

    def __init__(self, records: DataFrame, table: Table, required: Table) -> None:
        self._tables = table, required
        self._stored = ScratchTable(_parse(_drop_blank_lines(records), table, required))
        parsed_df = self._stored.rows
        self._misfits = parsed_df.filter("fault is not null").select(
            *_ORIGIN, "fault", "text"
        )
        first_splits = parsed_df.filter("split_start = 0").groupBy(
            "file_path", "split_start"
        )
        header_positions = first_splits.agg(F.min("row_tag").alias("row_tag"))
        self.heads = materialize(
            left_join(header_positions, self._misfits.drop("fault"), _ORIGIN)
        )

    def again(self, records: DataFrame) -> _ParseAttempt:
        self._stored.remove()
        return _ParseAttempt(records, *self._tables)

    def has_open_quote(self) -> bool:
        return not self._misfits.filter(_has_odd_quotes("text")).isEmpty()

    def headers(self) -> dict[str, str]:
        """Map each distinct header to the path of one file that uses it."""
        return dict(
            self.heads.fillna("").groupBy("text").agg(F.min("file_path")).collect()
        )

    def checked_rows(self) -> DataFrame:
        errors = self._misfits.join(self.heads, list(_ORIGIN), "left_anti")
        if error := errors.orderBy(*_ORIGIN).select("file_path", "fault").first():
            raise SchemaError(f"{error.file_path}: {error.fault}")
        return self._stored.rows.filter("fault is null")


def _parse_column_names(header: str) -> list[str]:
    return [name.strip().lower() for name in next(csv.reader(header.splitlines()), [])]


def _resolve_layout(header: str, table: Table) -> list[int]:
    """Return the column count, followed by each declared column's index (-1 if missing)."""
    names = _parse_column_names(header)
    source_names = (field.source.lower() for field in table.fields)
    return [
        len(names),
        *(names.index(name) if name in names else -1 for name in source_names),
    ]


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    cleaned_df = lines.withColumn("text", csv_fields.strip_bom_and_cr(F.col("value")))
    return cleaned_df.filter(F.col("text") != "")


def _has_odd_quotes(column: str) -> Column:
    return F.regexp_count(column, F.lit('"')) % 2 == 1


def _join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge the lines of each quoted multiline record into one row, even across file splits."""
    has_odd_quotes = _has_odd_quotes("value")
    unclosed = (
        lines.filter(has_odd_quotes)
        .groupBy("file_path")
        .count()
        .filter("count % 2 = 1")
        .first()
    )
    if unclosed:
        raise SchemaError(f"{unclosed.file_path}: a quote is never closed")
    counted_df = materialize(add_preceding_count(lines, has_odd_quotes, "n_odd"))
    is_multiline = has_odd_quotes | (F.col("n_odd") % 2 == 1)
    parts = F.sort_array(F.collect_list(F.struct("split_start", "row_tag", "value")))
    merged_df = (
        counted_df.filter(is_multiline)
        .groupBy("file_path", F.floor(F.col("n_odd") / 2))
        .agg(parts[0].alias("first"), F.array_join(parts["value"], "\n").alias("value"))
        .select("file_path", "first.split_start", "first.row_tag", "value")
    )
    return counted_df.filter(~is_multiline).drop("n_odd").unionByName(merged_df)


def _parse(records: DataFrame, table: Table, required: Table) -> DataFrame:
    """Split, unquote, cast and validate in separate steps, so each is evaluated once per value."""
    text = F.col("text")
    cells = F.col("cells")
    layout = F.col("layout")
    text_cols, typed_cols, value_errors = {}, {}, []
    for index, field in enumerate(table.fields, start=1):
        raw_value = csv_fields.unquote(F.get(cells, layout[index]))
        if field.dtype == "string":
            typed_cols[field.name] = F.nullif(raw_value, F.lit(""))
            continue
        text_cols[f"{field.name}_text"] = csv_fields.clean_numeric_text(raw_value)
        typed_cols[field.name] = F.col(f"{field.name}_text").try_cast(field.dtype)
        should_validate = F.lit(field in required.fields) | (layout[index] >= 0)
        value_errors.append(F.when(should_validate, _value_error(field)))
    count_error = F.format_string(
        "a line has %d fields instead of %d", F.size(cells), layout[0]
    )
    shape_error = F.when(
        ~csv_fields.is_fully_parsed(cells, text), "a line has broken quoting"
    ).when(F.size(cells) != layout[0], count_error)
    return (
        records.withColumn("cells", csv_fields.split_fields(text))
        .withColumns(text_cols)
        .transform(end_code_block)
        .withColumns(typed_cols)
        .withColumn("fault", F.coalesce(shape_error, *value_errors))
        .withColumn("text", F.when(F.col("fault").isNotNull(), text))
        .select(*_ORIGIN, *table.names, "fault", "text")
    )


def _value_error(field: Field) -> Column:
    text = F.col(f"{field.name}_text")
    value = F.col(field.name)
    is_valid = value.isNotNull()
    if field.dtype == "double":
        is_valid &= csv_fields.is_float_literal(text) & (F.abs(value) < float("inf"))
    if field.non_negative:
        is_valid &= value >= 0
    if not field.required:
        is_valid |= text.isNull()
    message_suffix = f"' in column {field.source} is not a valid {field.expected}"
    return F.when(~is_valid, F.concat_ws("", F.lit("'"), text, F.lit(message_suffix)))
