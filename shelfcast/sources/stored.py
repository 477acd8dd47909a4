"""Mutable Parquet tables with atomic, crash-safe commits.

Spark cannot overwrite a folder that it is reading, and an interrupted append or overwrite leaves
a mix of old and new files. Each change is therefore written to a new folder and becomes visible
only once a small commit file references it. A table supports one writer at a time.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.frames import create_empty_df
from shelfcast.operators.ranking import first_per_key
from shelfcast.sources.filesystem import Location, TempFolder
from shelfcast.sources.partitioned import unsorted_writes

# Repeated in a folder's name once for each compaction that its rows have been through.
_COMPACTED_SUFFIX = "-merged"


@dataclass(frozen=True)
class Commit:
    """A table snapshot, listing its data folders and the last committed micro-batch ID."""

    version: int = 0
    batch_id: int = -1
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)


class StoredTable:
    """A table that supports appends, partition overwrites and full overwrites.

    Writes with a micro-batch ID are idempotent: a replayed batch is skipped.
    Compaction is tiered: every ``compact_after`` writes in a tier become one write in the next.
    Both the folder count and the number of rewrites per row therefore grow only logarithmically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        compact_after: int | None = 16,
    ) -> None:
        self._spark = spark
        self._compact_after = compact_after
        self._partition_by = list(partition_by)
        self._data = Location(spark, path) / "data"
        self._commits = Location(spark, path) / "commits"
        self._own_writes: list[TempFolder] = []
        filenames = self._commits.names()
        latest_commit = (
            json.loads((self._commits / filenames[-1]).read_text()) if filenames else {}
        )
        self.head = Commit(**latest_commit)

    def exists(self) -> bool:
        return self.head.schema is not None

    def create_if_missing(self, schema: StructType) -> None:
        if not self.exists():
            self._publish(schema, [], None)

    def has_batch(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self.head.batch_id

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(
                f"nothing has been committed to {self._commits.path}"
            )
        return self._read(self.head.folders)

    def n_writes(self) -> int:
        """Return the number of distinct writes in the current snapshot."""
        return len(_get_write_ids(self.head.folders))

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self._write(rows, self.head.folders, batch_id)
        for tier in itertools.count():
            in_tier = [
                folder
                for folder in self.head.folders
                if folder.count(_COMPACTED_SUFFIX) == tier
            ]
            if (
                self._compact_after is None
                or len(_get_write_ids(in_tier)) < self._compact_after
            ):
                return
            retained = [
                folder
                for folder in self.head.folders
                if folder.count(_COMPACTED_SUFFIX) != tier
            ]
            self._write(self._read(in_tier), retained, None, tier + 1)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self._write(rows, [], batch_id)

    def replace_partitions(self, rows: DataFrame, values: Iterable[int]) -> None:
        """Overwrite the partitions in ``values`` with ``rows``, leaving other files untouched."""
        suffixes = tuple(f"/{self._partition_by[0]}={value}" for value in values)
        retained = [
            folder for folder in self.head.folders if not folder.endswith(suffixes)
        ]
        self._write(rows, retained, None)

    def _read(self, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.head.schema)
        if not folders:
            return create_empty_df(self._spark, schema)
        paths = [f"{self._data.path}/{folder}" for folder in folders]
        reader = self._spark.read.schema(schema).option("basePath", self._data.path)
        return reader.parquet(*paths).select(*schema.names)

    def _write(
        self, rows: DataFrame, retained: list[str], batch_id: int | None, tier: int = 0
    ) -> None:
        if self.has_batch(batch_id):
            return
        target = self._data.new_folder(
            f"write=v{self.head.version + 1}{_COMPACTED_SUFFIX * tier}-"
        )
        with unsorted_writes(rows.sparkSession):
            rows.write.partitionBy(*self._partition_by).parquet(target.path)
        if self._partition_by:
            added = [f"{target.name}/{partition}" for partition in target.names()]
        else:
            added = [target.name]
        # Keep the previous snapshot's folders, since readers may still be using them.
        in_use = self.head.folders + added
        self._publish(rows.schema, retained + added, batch_id)
        self._own_writes.append(target)
        self._remove_own_writes(but=_get_write_ids(in_use))

    def _publish(
        self, schema: StructType, folders: list[str], batch_id: int | None
    ) -> None:
        last_batch_id = self.head.batch_id if batch_id is None else batch_id
        commit = Commit(
            self.head.version + 1, last_batch_id, schema.jsonValue(), folders
        )
        (self._commits / f"{commit.version:012d}.json").publish_text(
            json.dumps(asdict(commit))
        )
        self.head = commit

    def _remove_own_writes(self, but: set[str]) -> None:
        for folder in [write for write in self._own_writes if write.name not in but]:
            folder.remove()
            self._own_writes.remove(folder)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert appends only the incoming rows, and reads deduplicate to the latest row per key.
    Once ``merge_after`` writes have accumulated, they are compacted into one. Filters on the
    partition keys benefit from partition pruning.
    """

    _VERSION = "written_in"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge_after: int = 16,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._table = StoredTable(spark, path, partition_by, compact_after=None)
        self._keys = list(keys)
        self._merge_after = merge_after

    def exists(self) -> bool:
        return self._table.exists()

    def has_batch(self, batch_id: int) -> bool:
        return self._table.has_batch(batch_id)

    def create_if_missing(self, schema: StructType) -> None:
        self._table.create_if_missing(
            StructType(list(schema)).add(self._VERSION, "long")
        )

    def read(self) -> DataFrame:
        df = self._table.read()
        if self._table.n_writes() > 1:
            df = self._newest(df)
        return df.drop(self._VERSION)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace rows by key. ``rows`` must contain at most one row per key."""
        version = F.lit(self._table.head.version + 1).cast("long")
        updates_df = rows.withColumn(self._VERSION, version)
        if self._table.n_writes() < self._merge_after:
            self._table.append(updates_df, batch_id)
        else:
            self._table.replace(
                self._newest(self._table.read().unionByName(updates_df)), batch_id
            )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self._keys, [F.desc(self._VERSION)])


def _get_write_ids(folders: Iterable[str]) -> set[str]:
    return {folder.partition("/")[0] for folder in folders}
