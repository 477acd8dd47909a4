"""Distributed line numbering for text files, without forcing a whole file through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import left_join
from shelfcast.sources.scratch import materialize, with_known_size

_SPLIT = ("file_path", "split_start")


def tag_origin(scan_df: DataFrame) -> DataFrame:
    """Tag each scanned row with its file, split offset and row id for :func:`add_line_numbers`."""
    return scan_df.withColumns(
        {
            "file_path": F.col("_metadata.file_path"),
            "split_start": F.col("_metadata.file_block_start"),
            "row_tag": F.monotonically_increasing_id(),
        }
    )


def add_preceding_count(
    tagged_df: DataFrame, condition: Column, output_col: str
) -> DataFrame:
    """Add a count of the preceding rows in the same file that match ``condition``.

    The input must be tagged by :func:`tag_origin` and materialized.
    """
    match_flag = condition.cast("long")
    split_window = Window.partitionBy(*_SPLIT).orderBy("row_tag")
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    split_offsets = (
        tagged_df.groupBy(*_SPLIT)
        .agg(F.sum(match_flag).alias("n_met"))
        .select(
            *_SPLIT,
            (F.sum("n_met").over(file_window) - F.col("n_met")).alias(output_col),
        )
    )
    joined_df = left_join(tagged_df, with_known_size(split_offsets), _SPLIT)
    return joined_df.withColumn(
        output_col,
        F.col(output_col) + F.sum(match_flag).over(split_window) - match_flag,
    )


def add_line_numbers(tagged_df: DataFrame, *, per_file: bool) -> DataFrame:
    """Convert origin tags into ``file_path`` and a 1-based ``line_no``.

    With ``per_file``, numbering restarts in each file; otherwise it continues across files in path
    order. Each task numbers the rows of its own splits, and only the per-split row counts are
    summed in a single partition. The input must be materialized first, because Spark may split
    the files differently on the next read.
    """
    offset_window = Window.partitionBy(*(["file_path"] if per_file else [])).orderBy(
        *_SPLIT
    )
    n_rows = F.count("*")
    tag_span = F.max("row_tag") - F.min("row_tag") + 1
    split_stats = materialize(
        tagged_df.groupBy(*_SPLIT)
        .agg(n_rows, F.min("row_tag"), tag_span > n_rows)
        .toDF(*_SPLIT, "n", "first_tag", "gaps")
        .withColumn("n_before", F.sum("n").over(offset_window) - F.col("n"))
    )
    # Tags are consecutive within a split, so a sort is only needed if dropped rows left gaps.
    row_in_split = F.col("row_tag") - F.col("first_tag") + 1
    if not split_stats.filter("gaps").isEmpty():
        row_in_split = F.row_number().over(
            Window.partitionBy(*_SPLIT).orderBy("row_tag")
        )
    joined_df = left_join(tagged_df, split_stats.drop("n", "gaps"), _SPLIT)
    numbered_df = joined_df.withColumn("line_no", F.col("n_before") + row_in_split)
    return numbered_df.drop("split_start", "row_tag", "first_tag", "n_before")
