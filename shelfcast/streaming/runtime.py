"""Read input tables as streams and write streams to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.frames import add_up, create_empty_df
from shelfcast.sources.filesystem import Location
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import Table
from shelfcast.sources.stored import KeyedTable, StoredTable
from shelfcast.sources.tables import read_table, normalize_columns

# Keys never expire, so keep state off-heap in RocksDB unless the session is configured otherwise.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    ``files_per_batch`` limits how much is reprocessed after a failed batch. If ``poll_seconds`` is
    set, the query polls for new files until stopped instead of terminating once it has caught up.
    """

    files_per_batch: int = 1_000
    poll_seconds: int | None = None


class StreamRun:
    """A single run of a streaming job. Its table and checkpoint are stored in the output folder."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        trigger: TriggerConfig,
    ) -> None:
        self.folder = OutputFolder(spark, output_dir)
        self.table_path = self.folder.path(name)
        self._spark = spark
        self._pace = trigger

    def read(self, data_dir: str, table: Table) -> DataFrame:
        """Stream an input table's Parquet files with declared types and English column names."""
        source = Location(self._spark, f"{data_dir}/{table.name}.parquet")
        if source.names():
            # Validate first: with an explicit schema, a missing column is silently read as null.
            read_table(self._spark, data_dir, table)
        # The file source requires a directory or a glob, so pass a single file as a glob.
        path = (
            f"{data_dir}/{{{table.name}.parquet}}" if source.is_file() else source.path
        )
        schema = ", ".join(
            f"{field.source.lower()} {field.dtype}" for field in table.fields
        )
        reader = self._spark.readStream.option(
            "maxFilesPerTrigger", self._pace.files_per_batch
        )
        return normalize_columns(reader.schema(schema).parquet(path), table)

    def append(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append each transformed micro-batch to the table exactly once, and return the table.

        ``transform`` receives a static DataFrame, so its lookups can detect and salt hot keys.
        """
        table = StoredTable(self._spark, self.table_path, partition_by)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.append(transform(batch_df), batch_id)

        self.for_each_batch(stream_df, append_batch)
        if not table.exists():
            return transform(create_empty_df(self._spark, stream_df.schema))
        return table.read()

    def upsert(self, aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert a streaming aggregation into the table by ``keys``, and return the table.

        Each micro-batch writes only the keys that it changed.
        """
        table = KeyedTable(self._spark, self.table_path, keys)
        table.create_if_missing(aggregated_df.schema)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                # Already committed, but the state store only advances if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_df, batch_id)

        self.for_each_batch(aggregated_df, upsert_batch, output_mode="update")
        return table.read()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID. A restart may replay the last one."""
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(handler)
        if self._pace.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self._pace.poll_seconds} seconds")
        with _session_defaults(self._spark, _STATE_SETTINGS):
            query = writer.start(checkpointLocation=f"{self.table_path}_checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()


def add_to_totals(
    totals: StoredTable, deltas_df: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a micro-batch's deltas to the stored totals, unless that batch is already committed."""
    combined_df = deltas_df.unionByName(totals.read())
    totals.replace(add_up(combined_df, keys, deltas_df.drop(*keys).columns), batch_id)


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a query inherits them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
