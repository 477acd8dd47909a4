"""The output folder that a job writes its results to and downstream jobs read from."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.keys import quoted
from shelfcast.operators.frames import create_empty_df
from shelfcast.sources.filesystem import Location
from shelfcast.sources.partitioned import unsorted_writes
from shelfcast.sources.scratch import create_scratch_folder

# The forecast file header that downstream consumers expect.
FORECAST_UNITS = "Demanda_uni_equil"
FORECAST_SCHEMA = f"id bigint, {FORECAST_UNITS} double"

# RFC 4180, preserving whitespace. By default, Spark escapes with a backslash and trims on write.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Preserves the column order of a partitioned table and the schema of an empty one.
_SCHEMA_FILE = "_schema.json"


class OutputFolder:
    """Named outputs, one per subfolder. Writing to an existing name overwrites only that output."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self._folder = Location(
            spark, create_scratch_folder(spark) if path is None else path
        )

    def path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def subfolder(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, self.path(name))

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: object,
    ) -> DataFrame:
        """Write ``rows`` as a plain Parquet table and return a DataFrame that reads it back."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        with unsorted_writes(rows.sparkSession):
            writer.options(**options).partitionBy(*partition_by).parquet(
                self.path(name)
            )
        self._schema_file(name).publish_text(rows.schema.json())
        return self.read(name)

    def has(self, name: str) -> bool:
        """Return whether :meth:`write` has completed for the table."""
        return self._schema_file(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read a table written by :meth:`write`. Raise if it is missing or partially written."""
        schema = self._schema(name)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*map(quoted, schema.names))

    def read_partitions(
        self, name: str, column: str, values: Iterable[object]
    ) -> list[DataFrame]:
        """Read the given partitions as separate DataFrames, so each has its own size estimate."""
        schema = StructType(
            [field for field in self._schema(name) if field.name != column]
        )
        existing_partitions = (self._folder / name).names()
        return [
            (
                self.spark.read.schema(schema).parquet(
                    self.path(f"{name}/{column}={value}")
                )
                if f"{column}={value}" in existing_partitions
                else create_empty_df(self.spark, schema)
            )
            for value in values
        ]

    def write_csv(self, name: str, rows: DataFrame) -> None:
        """Write ``rows`` as UTF-8 CSV files with a header, one file per task."""
        rows.write.mode("overwrite").options(**_CSV_DIALECT).csv(self.path(name))

    def read_csv(
        self,
        name: str,
        schema: StructType | str | None = None,
        *,
        has_text: bool = True,
    ) -> DataFrame:
        """Read :meth:`write_csv` output. Empty strings become null; other values are unchanged.

        Without a ``schema``, types are inferred, which costs an extra pass over the files.
        Strings may contain line breaks, so files are splittable only if ``has_text`` is false.
        """
        reader = self.spark.read.options(
            **_CSV_DIALECT, multiLine=has_text, mode="FAILFAST"
        )
        return reader.csv(
            self.path(name),
            schema=schema,
            inferSchema=schema is None,
            enforceSchema=False,
        )

    def write_forecast(self, name: str, forecast_df: DataFrame) -> None:
        """Write a forecast as CSV files with two columns: request ID and forecast units."""
        units = F.col("demanda_uni_equil").alias(FORECAST_UNITS)
        self.write_csv(name, forecast_df.select("id", units))

    def read_forecast(self, name: str) -> DataFrame:
        return self.read_csv(name, FORECAST_SCHEMA, has_text=False).toDF(
            "id", "demanda_uni_equil"
        )

    def _schema(self, name: str) -> StructType:
        if not self.has(name):
            raise FileNotFoundError(
                f"{self.path(name)} is missing or was not written to its end"
            )
        return StructType.fromJson(json.loads(self._schema_file(name).read_text()))

    def _schema_file(self, name: str) -> Location:
        return self._folder / f"{name}/{_SCHEMA_FILE}"
