"""Tables updated incrementally from revisions, which may be late, duplicated or out of order."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import DEMAND, KEYS, MEASURES, WEEK
from shelfcast.operators.frames import add_up, union_by_name
from shelfcast.operators.lookups import aggregate_in_parts
from shelfcast.operators.periods import list_periods
from shelfcast.operators.revisions import (
    build_revised_key_lookup,
    get_superseding_revisions,
)
from shelfcast.sources.filesystem import Location
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import HISTORY, REVISIONS
from shelfcast.sources.scratch import ScratchTable
from shelfcast.sources.stored import KeyedTable, StoredTable
from shelfcast.sources.tables import read_table
from shelfcast.streaming.runtime import TriggerConfig, StreamRun, add_to_totals

_SECONDS_PER_DAY = 86_400

# Revisions are numbered in order of first arrival, so a batch touches only a few range buckets.
_NUMBERS_PER_BUCKET = 10_000_000

_DEPOT_DAY = ("issue_date", "depot_id")
_DEPOT_WEEK = (WEEK, "depot_id")
_UNIT_TOTALS = {
    "sales_units": "sales_units",
    "returns_units": "returns_units",
    "demand_units": DEMAND,
}
_TOTALS = ("n_rows", "n_revised", *_UNIT_TOTALS)

_BUCKET = "bucket"
_MAX_BUCKETS_PER_WEEK = 4096

# Buckets are aggregated in slices of about this size. Each task gets several, which limits skew.
_ROWS_PER_SLICE = 62_500


def stream_latest_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest revision for each history key into ``latest_revisions``."""
    run = StreamRun(spark, output_dir, "latest_revisions", pace)
    latest_df = (
        run.read(data_dir, REVISIONS)
        .groupBy(*KEYS)
        .agg(F.max(F.struct("issued_at", "revision_no", *MEASURES)).alias("newest"))
        .select(*KEYS, "newest.*")
        .select(*REVISIONS.names)
    )
    return run.upsert(latest_df, KEYS)


def stream_daily_revision_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count distinct revisions per depot and UTC day in ``daily_revision_counts``.

    Duplicates can arrive arbitrarily late, so seen revision numbers never expire. They are kept in
    the ``counted_revisions`` table, not the state store, and each batch reads only its own buckets.
    """
    run = StreamRun(spark, output_dir, "daily_revision_counts", pace)
    bucket_expr = F.floor(F.col("revision_no") / _NUMBERS_PER_BUCKET)
    revisions_df = run.read(data_dir, REVISIONS).withColumn(_BUCKET, bucket_expr)
    dedup_keys = [_BUCKET, "revision_no"]
    seen_table = StoredTable(spark, run.folder.path("counted_revisions"), [_BUCKET])
    seen_table.create_if_missing(revisions_df.select(*dedup_keys).schema)
    counts_table = KeyedTable(spark, run.table_path, _DEPOT_DAY)
    counts_table.create_if_missing(_compute_daily_counts(revisions_df).schema)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        seen_df = seen_table.read().filter(
            F.col(_BUCKET).isin(list_periods(batch_df, _BUCKET))
        )
        with ScratchTable(
            batch_df.dropDuplicates(dedup_keys).join(seen_df, dedup_keys, "left_anti")
        ) as new_df:
            deltas_df = _compute_daily_counts(new_df)
            current_df = counts_table.read().join(
                deltas_df, list(_DEPOT_DAY), "left_semi"
            )
            # Commit counts first: a replay finds the same unseen revisions and skips the upsert.
            counts_table.upsert(
                _merge_daily_counts(union_by_name([deltas_df, current_df])), batch_id
            )
            seen_table.append(new_df.select(*dedup_keys), batch_id)

    run.for_each_batch(revisions_df, update_counts)
    return counts_table.read()


def _compute_daily_counts(revisions_df: DataFrame) -> DataFrame:
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds("issued_at") / _SECONDS_PER_DAY).cast("int")
    )
    row_metrics = {
        "n_revisions": F.lit(1),
        "oldest_week": F.col(WEEK),
        "newest_week": F.col(WEEK),
    }
    return _merge_daily_counts(
        revisions_df.withColumns({"issue_date": day, **row_metrics})
    )


def _merge_daily_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(*_DEPOT_DAY).agg(
        F.sum("n_revisions").alias("n_revisions"),
        F.min("oldest_week").alias("oldest_week"),
        F.max("newest_week").alias("newest_week"),
    )


def stream_revised_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows_per_bucket: int = 1_000_000,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Apply incoming revisions to the weekly depot totals in ``revised_totals``.

    Totals are initialized from history. Each revision adds its own units and subtracts those it
    replaces: the original history rows for a key's first revision, otherwise the previous revision.

    History is read only on the first run, which stores its per-key totals in buckets of about
    ``rows_per_bucket`` rows. Each batch reads only the buckets that contain its keys.
    """
    run = StreamRun(spark, output_dir, "revised_totals", pace)
    booked_df, bucket_expr = _get_booked_totals(run.folder, data_dir, rows_per_bucket)
    revisions_df = run.read(data_dir, REVISIONS).withColumn(_BUCKET, bucket_expr)
    applied_path = run.folder.path("applied_revisions")
    applied_table = KeyedTable(
        spark, applied_path, [_BUCKET, *KEYS], partition_by=[_BUCKET]
    )
    applied_table.create_if_missing(revisions_df.schema)
    totals_table = StoredTable(spark, run.table_path)
    if not totals_table.exists():
        totals_table.replace(add_up(booked_df, _DEPOT_WEEK, _TOTALS))

    def apply_revisions(batch_df: DataFrame, batch_id: int) -> None:
        bucket_filter = F.col(_BUCKET).isin(list_periods(batch_df, _BUCKET))
        key_lookup = build_revised_key_lookup(batch_df.select(*KEYS).distinct())
        current_df = key_lookup.matching(applied_table.read().filter(bucket_filter))
        with ScratchTable(
            get_superseding_revisions(batch_df, current_df)
        ) as updates_df:
            # Commit totals first. If the job fails between the two commits, the batch is replayed
            # against the same applied revisions, and the totals table skips it by batch ID.
            add_to_totals(
                totals_table,
                _compute_deltas(updates_df, booked_df.filter(bucket_filter)),
                _DEPOT_WEEK,
                batch_id,
            )
            applied_table.upsert(updates_df.drop("replaced"), batch_id)

    run.for_each_batch(revisions_df, apply_revisions)
    return totals_table.read()


def _get_booked_totals(
    folder: OutputFolder, data_dir: str, rows_per_bucket: int
) -> tuple[DataFrame, Column]:
    """Return the per-key history totals, written on first use, and their bucket expression."""

    def get_bucket_expr(buckets_per_week: int) -> Column:
        return F.col(WEEK).cast("long") * buckets_per_week + F.pmod(
            F.xxhash64(*KEYS), buckets_per_week
        )

    layout_file = Location(folder.spark, folder.path("booked_totals/_buckets_per_week"))
    if not layout_file.exists():
        history_df = read_table(folder.spark, data_dir, HISTORY)
        max_week_rows = (
            history_df.groupBy(WEEK).count().agg(F.max("count")).first()[0] or 1
        )
        buckets_per_week = min(
            math.ceil(max_week_rows / rows_per_bucket), _MAX_BUCKETS_PER_WEEK
        )
        n_slices = math.ceil(max_week_rows / buckets_per_week / _ROWS_PER_SLICE)
        # Each slice belongs to one bucket, so the aggregation and the write share a single shuffle.
        sliced_df = _signed_contributions(history_df, +1, revised=False).withColumn(
            "slice", get_bucket_expr(buckets_per_week * n_slices)
        )
        sum_by_key = partial(add_up, keys=["slice", *KEYS], totals=_TOTALS)
        totals_df = union_by_name(
            aggregate_in_parts(sliced_df, ["slice"], sum_by_key)
        ).drop("slice")
        folder.write(
            "booked_totals",
            totals_df.withColumn(_BUCKET, get_bucket_expr(buckets_per_week)),
            [_BUCKET],
        )
        layout_file.publish_text(str(buckets_per_week))
    return folder.read("booked_totals"), get_bucket_expr(int(layout_file.read_text()))


def _compute_deltas(updates_df: DataFrame, booked_df: DataFrame) -> DataFrame:
    is_first_revision = F.col("replaced").isNull()
    replaced_df = build_revised_key_lookup(
        updates_df.filter(is_first_revision)
    ).matching(booked_df)
    superseded_df = updates_df.filter(~is_first_revision).select(*KEYS, "replaced.*")
    delta_dfs = [
        _signed_contributions(updates_df, +1, revised=True),
        _signed_contributions(superseded_df, -1, revised=True),
        replaced_df.withColumns({total: -F.col(total) for total in _TOTALS}),
    ]
    return union_by_name(delta_dfs).select(*_DEPOT_WEEK, *_TOTALS)


def _signed_contributions(df: DataFrame, sign: int, *, revised: bool) -> DataFrame:
    """Return each row's contribution to its weekly depot totals, multiplied by ``sign``."""

    def apply_sign(amount: Column) -> Column:
        return sign * amount.cast("bigint")

    return df.select(
        *KEYS,
        apply_sign(F.lit(1)).alias("n_rows"),
        apply_sign(F.lit(int(revised))).alias("n_revised"),
        *(
            apply_sign(F.col(measure)).alias(total)
            for total, measure in _UNIT_TOTALS.items()
        ),
    )
