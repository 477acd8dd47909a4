"""Test helpers for comparing tables, running SQL on input data and overriding Spark config."""

import itertools
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.operators import frames
from shelfcast.sources.filesystem import Location

# Treat every lookup table as too large to broadcast, so small data exercises large-table code paths.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def run_sql(data_dir, sql, **extra_tables):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def table(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def rows_of(frame):
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    return sorted(
        map(tuple, frame.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a tolerance because summation order can vary.
    """
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if _is_exact(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
        else:
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            actual_col, expected_col = (
                np.array(col.to_pylist(), dtype=float)
                for col in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-10, err_msg=name
            )


def assert_matches_sql(frame, data_dir, sql):
    assert_same_table(frame, run_sql(data_dir, sql))


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def rows_per_task(n_rows):
    """Simulate large inputs by making small tables require more tasks than there are cores."""
    with mock.patch.object(frames, "_ROWS_PER_TASK", n_rows):
        with mock.patch.object(SparkContext, "defaultParallelism", 2):
            yield


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_commit(inside="", after=0):
    """Fail a job after it writes its data but before it writes the commit file.

    Only commits with ``inside`` in their path are affected, and the first ``after`` of them succeed.
    """
    original_publish = Location.publish_text
    commit_counter = itertools.count()

    def publish_or_fail(location, text):
        if inside in location.path and next(commit_counter) >= after:
            raise SimulatedJobFailure(location.path)
        original_publish(location, text)

    with mock.patch.object(Location, "publish_text", publish_or_fail):
        yield


def get_physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_writes():
    """Record the session and physical plan of every Parquet or CSV write, from any thread."""
    writes = []

    def wrap_write(write):
        def record_and_write(writer, *args, **kwargs):
            writes.append((writer._spark, get_physical_plan(writer._df)))
            write(writer, *args, **kwargs)

        return record_and_write

    patched_methods = {
        name: wrap_write(getattr(DataFrameWriter, name)) for name in ("parquet", "csv")
    }
    with mock.patch.multiple(DataFrameWriter, **patched_methods):
        yield writes


def get_records_read(spark):
    """Return the total number of rows the application's tasks have read from files so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    source = context.env().metricsSystem().getSourcesByName("executor").head()
    return source.metricRegistry().counter("recordsRead").getCount()


def list_data_files(directory):
    return {path for path in Path(directory).rglob("part-*") if path.is_file()}


def _normalize_table(table):
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = {
        name: table[name].cast(_normalize_type(table[name].type))
        for name in table.column_names
    }
    sort_keys = [
        (name, "ascending")
        for name, column in columns.items()
        if _is_exact(column.type)
    ]
    return pa.table(columns).sort_by(sort_keys)


def _normalize_type(dtype):
    """Normalize Arrow types that Spark and DuckDB represent differently."""
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us")
    if pa.types.is_list(dtype):
        return pa.list_(dtype.value_type)
    return dtype


def _is_exact(dtype):
    return not (pa.types.is_floating(dtype) or pa.types.is_list(dtype))
