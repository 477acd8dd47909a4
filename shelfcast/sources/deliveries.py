"""Line-level validation and loading of delivered CSV files, with a quarantine for invalid lines.

The input is a DataFrame of lines: ``file_name``, ``feed``, ``line_no`` and ``line_text``. Each line
is validated independently against its file's header, so large files are processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import WEEK
from shelfcast.functions import csv_fields
from shelfcast.operators.frames import end_code_block, union_by_name
from shelfcast.operators.lookups import Lookup
from shelfcast.operators.ranking import first_per_key
from shelfcast.sources.line_numbers import add_line_numbers, tag_origin
from shelfcast.sources.schemas import CLIENTS, HISTORY, LINE_NO, REQUESTS, Field
from shelfcast.sources.scratch import materialize, with_known_size
from shelfcast.sources.stored import StoredTable

# Required columns for each feed's files.
FEEDS = {
    "history": HISTORY.without(LINE_NO),
    "request": REQUESTS,
    "client": CLIENTS.without(LINE_NO),
}

# Quarantine reasons, in order of precedence.
BAD_HEADER = "bad_header"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
DUPLICATE_ID = "repeated_id"

POSITION = ("file_name", "line_no")
HEADER_LINE = 1


def read_delivered_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a directory of text files as a DataFrame of lines. ``file_name`` holds the file path."""
    tagged_df = materialize(tag_origin(spark.read.text(path, lineSep="\n")))
    return add_line_numbers(tagged_df, per_file=True).select(
        F.col("file_path").alias("file_name"),
        F.lit(feed).alias("feed"),
        "line_no",
        F.col("value").alias("line_text"),
    )


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the header line of each file."""
    return lines.filter(F.col("line_no") == HEADER_LINE)


def validate_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Parse and validate the non-empty data lines of one feed.

    Each line retains its position and raw text, and gains typed columns with English names.
    Invalid lines also get a ``reason`` code and a ``detail`` message describing what to fix.
    """
    fields = FEEDS[feed].fields
    lines = lines.filter(F.col("feed") == feed).withColumn(
        "text", csv_fields.strip_bom_and_cr(F.coalesce("line_text", F.lit("")))
    )
    cells = csv_fields.split_fields(F.col("text"))
    data_lines = lines.filter((F.col("line_no") > HEADER_LINE) & (F.col("text") != ""))
    layouts = with_known_size(
        _resolve_layouts(get_header_lines(lines).withColumn("cells", cells), fields)
    )
    parsed_df = (
        Lookup(["file_name"], layouts)
        .apply(data_lines)
        .withColumn("cells", cells)
        .withColumns({field.name: _typed_value(field) for field in fields})
        .transform(end_code_block)
    )
    numeric_fields = [field for field in fields if field.dtype != "string"]
    errors = {
        BAD_HEADER: F.col("header_fault"),
        BAD_SHAPE: _shape_error(),
        BAD_VALUE: F.coalesce(*map(_value_error, numeric_fields)),
    }
    return parsed_df.withColumns(errors).select(
        *POSITION,
        *FEEDS[feed].names,
        "line_text",
        F.coalesce(*(F.when(F.col(name).isNotNull(), name) for name in errors)).alias(
            "reason"
        ),
        F.coalesce(*errors).alias("detail"),
    )


class FeedStore:
    """Storage for one feed's accepted rows, quarantined lines and list of loaded files.

    All three are updated in a single commit, so each file is loaded atomically and exactly once.
    """

    def __init__(self, spark: SparkSession, path: str, feed: str) -> None:
        self._feed = feed
        self._values = FEEDS[feed].names
        partition_by = ["status", WEEK] if WEEK in self._values else ["status"]
        self._table = StoredTable(spark, path, partition_by)

    def load(self, lines: DataFrame) -> None:
        """Load this feed's files incrementally, skipping any that are already loaded."""
        lines = lines.filter(F.col("feed") == self._feed)
        if self._table.exists():
            lines = Lookup(["file_name"], with_known_size(self.files())).not_matching(
                lines
            )
            if get_header_lines(lines).isEmpty():
                return
        validated_df = validate_lines(lines, self._feed)
        has_ids = "id" in self._values
        is_accepted = F.col("reason").isNull()
        rejected_status = F.lit("quarantined")
        if has_ids:
            validated_df = self._reject_repeated_ids(materialize(validated_df))
            rejected_status = F.when(F.col("was_accepted"), "displaced").otherwise(
                rejected_status
            )
        classified_df = validated_df.withColumns(
            {
                "status": F.when(is_accepted, "accepted").otherwise(rejected_status),
                # Keep the raw text of lines with ids: a later load may quarantine them as duplicates.
                "line_text": F.when(~is_accepted | F.lit(has_ids), F.col("line_text")),
                **{name: F.when(is_accepted, F.col(name)) for name in self._values},
            }
        )
        headers = get_header_lines(lines).select(*POSITION, "line_text")
        batch_df = union_by_name(
            [
                classified_df.drop("was_accepted"),
                headers.withColumn("status", F.lit("header")),
            ]
        )
        self._table.append(batch_df.withColumn("loaded_in", F.lit(self.version + 1)))

    @property
    def version(self) -> int:
        """The current table version, which increases with every load."""
        return self._table.head.version

    def accepted(self, after_version: int = 0) -> DataFrame:
        """Return the accepted rows, optionally only those loaded after ``after_version``."""
        accepted_df = self._standing().filter(F.col("loaded_in") > after_version)
        return accepted_df.select(*POSITION, *self._values)

    def quarantined(self) -> DataFrame:
        rejected_df = self._with_status("quarantined", "displaced")
        return rejected_df.select(*POSITION, "line_text", "reason", "detail")

    def clashing(self, ids: DataFrame, source_name: str) -> DataFrame:
        """Return accepted lines whose id is used in ``source_name``, in the quarantine schema."""
        error_cols = {
            "reason": F.lit(DUPLICATE_ID),
            "detail": F.lit(f"id first used in {source_name}"),
        }
        conflicts = self._standing().join(ids, "id", "left_semi")
        return conflicts.select(*POSITION, "line_text").withColumns(error_cols)

    def files(self) -> DataFrame:
        return self._with_status("header").select("file_name")

    def _with_status(self, *statuses: str) -> DataFrame:
        return self._table.read().filter(F.col("status").isin(*statuses))

    def _standing(self) -> DataFrame:
        accepted_df = self._with_status("accepted")
        if "id" not in self._values:
            return accepted_df
        displaced_df = self._with_status("displaced").select(*POSITION)
        return accepted_df.join(displaced_df, list(POSITION), "left_anti")

    def _reject_repeated_ids(self, validated_df: DataFrame) -> DataFrame:
        """Flag all but each id's first valid line by file name, regardless of arrival order.

        Returns the new lines plus any stored lines they supersede, marked with ``was_accepted``.
        """
        is_valid = F.col("reason").isNull()
        lines = validated_df.withColumn("was_accepted", F.lit(False))
        if self._table.exists():
            incoming_ids = validated_df.filter(is_valid).select("id").distinct()
            conflicts = (
                self._standing()
                .join(incoming_ids, "id", "left_semi")
                .select(*validated_df.columns)
            )
            lines = union_by_name(
                [lines, materialize(conflicts).withColumn("was_accepted", F.lit(True))]
            )
        first_occurrences = first_per_key(
            lines.filter(is_valid), ["id"], POSITION
        ).select("id", F.struct(*POSITION).alias("owner"))
        is_duplicate = is_valid & (F.struct(*POSITION) != F.col("owner"))
        detail = F.format_string(
            "id first used in %s, line %d", "owner.file_name", "owner.line_no"
        )
        error_cols = {
            "reason": F.when(is_duplicate, DUPLICATE_ID).otherwise(F.col("reason")),
            "detail": F.when(is_duplicate, detail).otherwise(F.col("detail")),
        }
        changes = (
            Lookup(["id"], first_occurrences)
            .apply(lines)
            .filter(is_duplicate | ~F.col("was_accepted"))
        )
        return changes.withColumns(error_cols).drop("owner")


def _resolve_layouts(headers: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """Return each file's column count, expected column indexes and header error, if any."""
    names = F.transform("cells", csv_fields.column_name)
    positions = {
        f"{field.name}_at": F.array_position("names", field.source.lower()).cast("int")
        - 1
        for field in fields
    }
    missing_exprs = (
        F.when(F.col(f"{field.name}_at") < 0, field.source) for field in fields
    )
    missing_names = F.concat_ws(", ", *missing_exprs)
    header_error = F.when(~_is_well_quoted(), "broken quoting in the header").when(
        missing_names != "", F.concat(F.lit("header lacks "), missing_names)
    )
    return (
        headers.withColumn("names", names)
        .withColumns(positions)
        .withColumns({"width": F.size("cells"), "header_fault": header_error})
        .select("file_name", "width", *positions, "header_fault")
    )


def _is_well_quoted() -> Column:
    return csv_fields.is_fully_parsed(F.col("cells"), F.col("text"))


def _shape_error() -> Column:
    count_error = F.format_string("%d fields instead of %d", F.size("cells"), "width")
    return F.when(~_is_well_quoted(), "broken quoting").when(
        F.size("cells") != F.col("width"), count_error
    )


def _cell(field: Field) -> Column:
    return F.get("cells", F.col(f"{field.name}_at"))


def _typed_value(field: Field) -> Column:
    """Cast a cell to its field's type. Missing values, non-plain numbers and bad casts are null."""
    if field.dtype == "string":
        return F.nullif(csv_fields.unquote(_cell(field)), F.lit(""))
    numeric_text = csv_fields.extract_plain_number(
        _cell(field), fraction=field.dtype == "double"
    )
    return numeric_text.try_cast(field.dtype)


def _value_error(field: Field) -> Column:
    value = F.col(field.name)
    is_invalid = value.isNull()
    if not field.required:
        is_invalid &= ~csv_fields.is_missing_number(_cell(field))
    if field.dtype == "double":
        is_invalid |= F.abs(value) == float("inf")
    if field.non_negative:
        is_invalid |= value < 0
    return F.when(is_invalid, f"{field.source} is not a valid {field.expected}")
