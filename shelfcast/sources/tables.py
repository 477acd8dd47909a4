"""Locate input tables in a folder and read them with English column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.csv_input import read_csv_table
from shelfcast.sources.filesystem import Location
from shelfcast.sources.schemas import Field, SchemaError, Table

# The source types accepted for each declared type. Casting from any other type would lose data.
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": (*_INTEGER_TYPES, "float", "double", "decimal"),
    "string": ("string",),
    "timestamp": ("timestamp", "timestamp_ntz"),
}


def table_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return the path of the ``<name>.parquet`` file or folder, falling back to ``<name>.csv``."""
    for extension in ("parquet", "csv"):
        location = Location(spark, f"{data_dir}/{table.name}.{extension}")
        if location.exists():
            return location.path
    raise FileNotFoundError(
        f"{data_dir} has neither {table.name}.parquet nor {table.name}.csv"
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table from Parquet or CSV with its declared columns and types."""
    path = table_path(spark, data_dir, table)
    if path.endswith(".csv"):
        return read_csv_table(spark, path, table)
    return conform_to_schema(spark.read.parquet(path), table, path)


def conform_to_schema(stored: DataFrame, table: Table, path: str) -> DataFrame:
    """Validate the columns and types read from ``path``, then apply :func:`normalize_columns`."""
    table.require_columns(stored.columns, path)
    _require_types(stored, table, path)
    return normalize_columns(stored, table)


def normalize_columns(df: DataFrame, table: Table) -> DataFrame:
    """Select, cast and rename the declared columns of ``table``, replacing NaN with null."""
    return df.select(*map(_normalize_column, table.fields))


def _normalize_column(field: Field) -> Column:
    column = F.col(field.source).cast(field.dtype)
    if field.dtype == "double":
        column = F.nanvl(column, F.lit(None))
    return column.alias(field.name)


def _require_types(stored: DataFrame, table: Table, path: str) -> None:
    dtypes = {name.lower(): dtype.split("(")[0] for name, dtype in stored.dtypes}
    for field in table.fields:
        actual_type = dtypes[field.source.lower()]
        if actual_type not in _COMPATIBLE_TYPES[field.dtype]:
            raise SchemaError(
                f"{path}: column {field.source} is {actual_type}, not {field.dtype}"
            )
