"""Utilities for running this package's Python code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

import shelfcast
from shelfcast.functions.keys import quoted
from shelfcast.llm.expressions import exclude_column_names
from shelfcast.sources.filesystem import Location
from shelfcast.sources.scratch import create_scratch_folder

BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]

# One list, NumPy array or Arrow array per output column.
Columns = Sequence[object]

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and cast its output to ``schema``."""
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                (
                    values.cast(field.type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, field.type)
                )
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def annotate(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., Columns],
    added_ddl: str,
    *,
    keep: Sequence[str] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the ``added_ddl`` columns to the ``keep`` columns (default: all) without a shuffle.

    ``func`` computes the new columns from one Arrow array per input column. The first input must
    be binary, and each call receives about ``batch_bytes`` of it.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_names = exclude_column_names(
        df.columns if keep is None else keep, added_schema.names
    )
    selected_cols = [*input_cols, *(F.col(quoted(name)) for name in passthrough_names)]
    input_df = df.select(
        *(column.alias(f"column_{i}") for i, column in enumerate(selected_cols))
    )
    n_inputs = len(input_cols)
    passthrough_types = [field.dataType for field in input_df.schema.fields[n_inputs:]]

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, batch_bytes):
            yield [*batch.columns[n_inputs:], *func(*batch.columns[:n_inputs])]

    return map_batches(
        input_df,
        process_partition,
        StructType(
            [
                *map(StructField, passthrough_names, passthrough_types),
                *added_schema.fields,
            ]
        ),
    )


def split_batches_by_bytes(batches: Batches, max_bytes: int) -> Batches:
    """Yield slices with at most ``max_bytes`` in the first column, or a single oversized row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch.column(0)).to_numpy())
        start = 0
        while start < len(batch):
            limit = max_bytes + (cumulative_bytes[start - 1] if start else 0)
            end = max(start + 1, int(np.searchsorted(cumulative_bytes, limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def build_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build a list array of structs in which row ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    structs = pa.StructArray.from_arrays(
        [pa.array(f) for f in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(shelfcast.__file__).parent
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for module in sorted(package_dir.rglob("*.py")):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        target = Location(spark, create_scratch_folder(spark)) / "shelfcast-tasks.zip"
        target.publish_bytes(archive.getvalue())
        sc.addPyFile(target.uri())
        _shipped_app_ids.add(sc.applicationId)
