"""Persisted history table that supports upserting revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import KEYS, MEASURES, WEEK
from shelfcast.operators.joins import left_join
from shelfcast.operators.periods import list_periods
from shelfcast.operators.revisions import (
    build_revised_key_lookup,
    get_superseding_revisions,
)
from shelfcast.sources.deliveries import FeedStore
from shelfcast.sources.scratch import materialize
from shelfcast.sources.stored import StoredTable

DELIVERED = "delivered"
REVISED = ("updated", "inserted")


class BookedHistory:
    """History table partitioned by week. Each row has an ``outcome`` and a ``row_id``.

    Rows from the initial load (``kept``) or a feed file (``delivered``) use their line number as
    ``row_id``. Rows from a revision use the revision number, and are ``updated`` if they replaced
    existing rows or ``inserted`` otherwise.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, partition_by=[WEEK])

    def exists(self) -> bool:
        return self._table.exists()

    def book(self, history: DataFrame) -> None:
        """Overwrite the table with unrevised history."""
        self._table.replace(_to_booked_rows(history, "kept"))

    def add_deliveries(self, feed: FeedStore) -> None:
        """Append, exactly once, the rows that a feed has accepted since the last call.

        A revision also supersedes later-arriving rows with the same key, so those are skipped.
        """
        if not self._table.has_batch(feed.version):
            revised_keys = build_revised_key_lookup(
                self._table.read().filter(F.col("outcome").isin(*REVISED))
            )
            new_df = revised_keys.not_matching(
                feed.accepted(after_version=self._table.head.batch_id)
            )
            self._table.append(_to_booked_rows(new_df, DELIVERED), feed.version)

    def read(self) -> DataFrame:
        return self._table.read().drop("issued_at")

    def apply(self, revisions: DataFrame) -> list[int]:
        """Upsert revisions in a single commit and return the weeks that were rewritten.

        Revisions may arrive in any order or batching: duplicate and stale ones are ignored.
        """
        stored = self._table.read()
        revised_df = stored.filter(F.col("outcome").isin(*REVISED))
        applied_revisions = revised_df.select(
            *KEYS, "issued_at", F.col("row_id").alias("revision_no"), "outcome"
        )
        changes = materialize(get_superseding_revisions(revisions, applied_revisions))
        weeks = list_periods(changes)
        if weeks:
            affected_df = stored.filter(F.col(WEEK).isin(weeks))
            unchanged_df = build_revised_key_lookup(changes).not_matching(affected_df)
            merged_df = unchanged_df.unionByName(_to_stored_rows(changes, affected_df))
            self._table.replace_partitions(merged_df, weeks)
        return weeks


def _to_booked_rows(df: DataFrame, outcome: str) -> DataFrame:
    return df.select(
        F.lit(outcome).alias("outcome"),
        F.col("line_no").alias("row_id"),
        F.lit(None).cast("timestamp").alias("issued_at"),
        *KEYS,
        *MEASURES,
    )


def _to_stored_rows(changes: DataFrame, stored: DataFrame) -> DataFrame:
    existing_keys = (
        build_revised_key_lookup(changes).matching(stored.select(*KEYS)).distinct()
    )
    flagged_df = left_join(
        changes,
        existing_keys.withColumn("is_present", F.lit(True)),
        KEYS,
        match_nulls=True,
    )
    initial_outcome = F.when(F.col("is_present"), "updated").otherwise("inserted")
    return flagged_df.select(
        F.coalesce("replaced.outcome", initial_outcome).alias("outcome"),
        F.col("revision_no").alias("row_id"),
        "issued_at",
        *KEYS,
        *MEASURES,
    )
