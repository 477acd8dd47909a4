"""Skew-aware joins between a very large table and lookup tables with one row per key.

Lookups are never given a broadcast hint. Spark broadcasts those below
``spark.sql.autoBroadcastJoinThreshold``, in which case skew does not matter. Larger lookups use a
shuffle join with salting: hot keys are detected by sampling the large table, their rows are spread
across tasks in proportion to their frequency, and only their lookup rows are replicated per salt.
Sampling affects partitioning only, never the join result.

Adaptive query execution (AQE) alone is not enough. It does not split a skewed join whose lookup
was just aggregated by the same keys, and it detects skew by compressed size, which is tiny for
rows that share a key.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.columns import ROW_IDS
from shelfcast.functions.keys import all_not_null
from shelfcast.operators.frames import (
    end_code_block,
    union_by_name,
    estimate_task_count,
)
from shelfcast.operators.joins import join_on, require_keys
from shelfcast.operators.sketches import estimate_heavy_hitters
from shelfcast.sources.scratch import (
    get_broadcast_threshold,
    fits_broadcast,
    materialize,
)

_SAMPLE_FRACTION = 0.01
_SAMPLE_SEED = 1

# Keys with fewer sampled rows are never treated as hot, regardless of their share.
_MIN_SAMPLED_ROWS = 10

# A key is hot if its share of rows would fill a shuffle partition. These bounds clamp that threshold.
_HOT_SHARE_LIMITS = (0.00005, 0.02)

# Target size of a hot key's salt bucket, as a fraction of an average partition.
_SALT_SIZE = 0.25

_JOINS_PER_CODE_BLOCK = 8
_SALT = "salt"

# Bloom filter sizing: bytes per 64-bit word (including its index) and target keys per word.
_BYTES_PER_WORD = 16
_KEYS_PER_WORD = 4

# Maps each salt count to the hashes of the keys that use it.
_HotKeys = dict[int, list[int]]


@dataclass(frozen=True)
class Lookup:
    """A lookup ``table`` that is unique on ``keys``, with ``defaults`` for unmatched rows.

    Null keys match only if ``match_nulls`` is set. If provided, ``unpack`` runs right after the
    join to convert the table's non-key columns into the columns named in ``defaults``.
    """

    keys: Sequence[str]
    table: DataFrame
    defaults: Mapping[str, float | None] = field(default_factory=dict)
    match_nulls: bool = False
    unpack: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self) -> None:
        require_keys(self.keys)

    @property
    def appended(self) -> list[str]:
        """Names of the columns this lookup appends."""
        names = self.defaults if self.unpack else self.table.columns
        return [name for name in names if name not in self.keys]

    def apply(self, rows: DataFrame) -> DataFrame:
        """Append the lookup columns with a left join, preserving all input rows."""
        return apply_lookups(rows, [self])

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the lookup table (left semi join)."""
        return self._filter(rows, "left_semi")

    def not_matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the lookup table (left anti join)."""
        return self._filter(rows, "left_anti")

    def narrowed_to(self, rows: DataFrame, keys: Sequence[str]) -> Lookup:
        """Return the lookup pruned of most entries whose ``keys`` do not appear in ``rows``."""
        bloom_split = _split_by_bloom_filter(
            self.table, Lookup(keys, rows.select(*keys))
        )
        return self if bloom_split is None else replace(self, table=bloom_split[0])

    def _filter(self, rows: DataFrame, how: str) -> DataFrame:
        (hot_keys,) = _find_hot_keys(rows, [self])
        bloom_split = None if hot_keys is None else _split_by_bloom_filter(rows, self)
        if bloom_split is None:
            return _join_lookup(rows, self, how, hot_keys).select(*rows.columns)
        candidates, unmatched = bloom_split
        filtered = _join_lookup(candidates, self, how, hot_keys).select(*rows.columns)
        return filtered.unionByName(unmatched) if how == "left_anti" else filtered


def apply_lookups(
    rows: DataFrame, lookups: Sequence[Lookup], n_tasks: int | None = None
) -> DataFrame:
    """Apply multiple lookups, sampling for hot keys once. Columns are appended in lookup order.

    Shuffle joins run first, while the rows are still narrow. If set, ``n_tasks`` controls join
    parallelism, except for large lookups that use null-safe matching.
    """
    join_plans = list(zip(lookups, _find_hot_keys(rows, lookups, n_tasks)))
    joined = rows
    if n_tasks and all(hot_keys is None for _, hot_keys in join_plans):
        joined = rows.repartition(
            n_tasks, *(name for name in ROW_IDS if name in rows.columns)
        )
    for n_joined, (lookup, hot_keys) in enumerate(
        sorted(join_plans, key=lambda plan: plan[1] is None)
    ):
        if n_joined and n_joined % _JOINS_PER_CODE_BLOCK == 0:
            joined = end_code_block(joined)
        joined = _join_lookup(joined, lookup, "left", hot_keys, n_tasks)
        if lookup.unpack:
            joined = lookup.unpack(joined)
    return _with_defaults(rows, joined, lookups)


def apply_nested_lookups(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    keys: Sequence[str],
    n_tasks: int,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Apply lookups keyed by prefixes of ``keys``, like :func:`apply_lookups` but in one shuffle.

    The lookups must not use ``match_nulls`` or ``unpack``. Rows and lookup entries are sorted
    together so that each row follows its matching entries. A hot first key is salted by the second
    key, which avoids replicating deeper entries; only hot key pairs are salted per row. Pass
    ``keys_df`` to sample hot keys from a DataFrame with the same keys that is cheaper to scan.
    """
    sample_source = rows if keys_df is None else keys_df
    hot_first_keys, hot_pairs = _sample_hot_keys(
        sample_source, [keys[:1], keys[:2]], n_tasks
    )
    n_key_salts = _salt_count_column(rows, keys[:1], hot_first_keys)
    n_pair_salts = F.least(_salt_count_column(rows, keys[:2], hot_pairs), n_key_salts)
    pair_salt = (
        F.pmod(_key_hash(rows, keys[1:2]), n_key_salts) + F.col(_SALT)
    ) % n_key_salts
    salted = rows.withColumns(
        {_SALT: _row_salt(rows, keys, n_pair_salts), "is_row": F.lit(True)}
    )
    dfs = [salted.withColumn(_SALT, pair_salt)]
    latest_entries = {}
    lookup_cols = {}
    window = Window.partitionBy(keys[0], _SALT).orderBy(*keys[1:], "is_row")
    fill_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for i, lookup in enumerate(lookups):
        prefix, entry_col = keys[: len(lookup.keys)], f"entry_{i}"
        if set(prefix) != set(lookup.keys) or lookup.match_nulls or lookup.unpack:
            raise ValueError(
                f"expected a plain lookup by {prefix}, got one by {lookup.keys}"
            )
        salts = F.explode(
            F.sequence(F.lit(0), (n_pair_salts if prefix[1:] else n_key_salts) - 1)
        )
        values = F.struct(*lookup.appended).alias(entry_col)
        entries = lookup.table.filter(all_not_null(prefix)).select(
            *prefix, values, salts.alias(_SALT)
        )
        dfs.append(entries.withColumn(_SALT, pair_salt) if prefix[1:] else entries)
        entry = F.struct(
            F.struct(*prefix).alias("key"), F.col(entry_col).alias("values")
        )
        latest_entries[entry_col] = F.last(
            F.when(F.col(entry_col).isNotNull(), entry), True
        ).over(fill_window)
        is_match = F.col(entry_col)["key"] == F.struct(*prefix)
        lookup_cols |= {
            name: F.when(is_match, F.col(entry_col)["values"][name])
            for name in lookup.appended
        }
    merged = (
        union_by_name(dfs)
        .repartition(n_tasks, keys[0], _SALT)
        .withColumns(latest_entries)
    )
    key_casts = {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    return _with_defaults(
        rows, merged.filter("is_row").withColumns(lookup_cols | key_casts), lookups
    )


def _with_defaults(
    rows: DataFrame, joined: DataFrame, lookups: Sequence[Lookup]
) -> DataFrame:
    dtypes = dict(joined.dtypes)
    lookup_cols = [
        (
            F.coalesce(name, F.lit(lookup.defaults[name]).cast(dtypes[name])).alias(
                name
            )
            if name in lookup.defaults
            else name
        )
        for lookup in lookups
        for name in lookup.appended
    ]
    return joined.select(*rows.columns, *lookup_cols)


def combine_lookups(rows: DataFrame, lookups: Sequence[Lookup]) -> list[Lookup]:
    """Return lookups that append the same columns but shuffle ``rows`` at most once.

    Large lookups are merged into one table by joining them to just the distinct keys of ``rows``.
    """
    small_lookups, large_lookups = [], []
    for lookup in lookups:
        (small_lookups if fits_broadcast(lookup.table) else large_lookups).append(
            lookup
        )
    if len(large_lookups) < 2:
        return list(lookups)
    keys = list(dict.fromkeys(key for lookup in large_lookups for key in lookup.keys))
    combined = apply_lookups(materialize(rows.select(*keys).distinct()), large_lookups)
    return [*small_lookups, Lookup(keys, materialize(combined), match_nulls=True)]


def combine_by_id(
    rows: DataFrame, key: str, attributes: Sequence[str], lookups: Sequence[Lookup]
) -> list[Lookup]:
    """Combine lookups keyed by a non-null ID or by attributes of that ID.

    If each ID has a single set of attributes and no extra shuffle is needed, return one lookup
    keyed by ID that also appends the attributes, so rows need not carry them through shuffles.
    Otherwise, fall back to :func:`combine_lookups`.
    """
    dimension_df = materialize(rows.select(key, *attributes).distinct())
    if dimension_df.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        combined = materialize(apply_lookups(dimension_df, lookups))
        if fits_broadcast(combined) or not all(
            fits_broadcast(lookup.table) for lookup in lookups
        ):
            return [Lookup([key], combined)]
    return combine_lookups(rows, lookups)


def aggregate_in_parts(
    rows: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Run ``agg_fn``, which groups by ``keys`` and additional columns, with bounded task sizes.

    Each key appears in exactly one returned DataFrame, and each is partitioned by ``keys``. Hot
    keys are aggregated before the shuffle. Other keys would barely shrink, so are shuffled first.
    """
    n_tasks = estimate_task_count(rows)
    if n_tasks is None:
        return [agg_fn(rows).repartition(*keys)]
    (hot_keys,) = _sample_hot_keys(rows, [keys], n_tasks)
    is_hot = F.xxhash64(*keys).isin(
        [key_hash for hashes in hot_keys.values() for key_hash in hashes]
    )
    non_hot_df = agg_fn(rows.filter(~is_hot).repartition(n_tasks, *keys))
    return (
        [non_hot_df, agg_fn(rows.filter(is_hot)).repartition(*keys)]
        if hot_keys
        else [non_hot_df]
    )


def _join_lookup(
    rows: DataFrame,
    lookup: Lookup,
    how: str,
    hot_keys: _HotKeys | None,
    n_tasks: int | None = None,
) -> DataFrame:
    lookup_df, keys = lookup.table, list(lookup.keys)
    if hot_keys:
        n_salts = _salt_count_column(rows, keys, hot_keys)
        salt = _row_salt(rows, keys, n_salts)
        salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        rows = rows.withColumn(_SALT, salt)
        lookup_df = lookup_df.withColumn(_SALT, salts)
        keys.append(_SALT)
    if n_tasks and hot_keys is not None and not lookup.match_nulls:
        rows = rows.repartition(n_tasks, *keys)
    joined = join_on(rows, lookup_df, keys, how, match_nulls=lookup.match_nulls)
    return joined.drop(_SALT) if hot_keys else joined


def _salt_count_column(
    rows: DataFrame, keys: Sequence[str], hot_keys: _HotKeys
) -> Column:
    key_hash = _key_hash(rows, keys)
    return F.coalesce(
        *(F.when(key_hash.isin(hashes), n) for n, hashes in hot_keys.items()), F.lit(1)
    )


def _row_salt(rows: DataFrame, keys: Sequence[str], n_salts: Column) -> Column:
    # Unlike a random salt, row IDs and partition IDs are deterministic across task retries.
    id_cols = [name for name in ROW_IDS if name in rows.columns and name not in keys]
    return F.pmod(F.hash(*id_cols) if id_cols else F.spark_partition_id(), n_salts)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash ``keys`` cast to their types in ``rows``, so both join sides hash consistently."""
    dtypes = dict(rows.dtypes)
    return F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in keys))


def _split_by_bloom_filter(
    rows: DataFrame, lookup: Lookup
) -> tuple[DataFrame, DataFrame] | None:
    """Split ``rows`` into possible matches and definite non-matches without shuffling them.

    The Bloom filter is capped at the broadcast threshold, at the cost of more false positives.
    Return ``None`` if broadcasting is disabled or if the key types differ, since equal keys could
    then hash differently.
    """
    max_words = get_broadcast_threshold(rows.sparkSession) // _BYTES_PER_WORD
    if (
        max_words < 1
        or rows.select(*lookup.keys).dtypes != lookup.table.select(*lookup.keys).dtypes
    ):
        return None
    n_words = min(lookup.table.count() // _KEYS_PER_WORD + 1, max_words)
    hash_cols = {"key_hash": _key_hash(rows, lookup.keys)}
    word_index = F.shiftrightunsigned("key_hash", 12) % n_words
    bitmask = F.expr(
        "shiftleft(1L, int(key_hash & 63)) | shiftleft(1L, int(key_hash >> 6 & 63))"
    )
    grouped = lookup.table.withColumns(hash_cols).groupBy(word_index.alias("word_no"))
    bloom_filter = F.broadcast(grouped.agg(F.bit_or(bitmask).alias("word")))
    probed = rows.withColumns(hash_cols).join(
        bloom_filter, word_index == F.col("word_no"), "left"
    )
    might_match = F.coalesce("word", F.lit(0)).bitwiseAND(bitmask) == bitmask
    # The partition-dependent predicate stops Spark from pushing a semi or anti join below the filter.
    candidates = probed.filter(might_match & (F.spark_partition_id() >= 0))
    return candidates.select(*rows.columns), probed.filter(~might_match).select(
        *rows.columns
    )


def _find_hot_keys(
    rows: DataFrame, lookups: Sequence[Lookup], n_tasks: int | None = None
) -> list[_HotKeys | None]:
    """Return the hot keys for each lookup, or ``None`` for those small enough to broadcast."""
    shuffle_keys = {
        i: lookup.keys
        for i, lookup in enumerate(lookups)
        if not fits_broadcast(lookup.table)
    }
    hot_keys = dict(
        zip(shuffle_keys, _sample_hot_keys(rows, list(shuffle_keys.values()), n_tasks))
    )
    return [hot_keys.get(i) for i in range(len(lookups))]


def _sample_hot_keys(
    rows: DataFrame, key_lists: Sequence[Sequence[str]], n_tasks: int | None
) -> list[_HotKeys]:
    hot_keys: dict[str, _HotKeys] = {
        f"lookup_{i}": defaultdict(list) for i in range(len(key_lists))
    }
    if hot_keys:
        min_share, max_share = _HOT_SHARE_LIMITS
        n_partitions = n_tasks or _get_shuffle_partitions(rows.sparkSession)
        threshold = min(max(1 / n_partitions, min_share), max_share)
        hashes = (
            F.xxhash64(*keys).alias(name) for name, keys in zip(hot_keys, key_lists)
        )
        sample = rows.sample(_SAMPLE_FRACTION, _SAMPLE_SEED).select(*hashes)
        for row in estimate_heavy_hitters(
            sample, list(hot_keys), threshold, with_share=True
        ).collect():
            if row.est_rows >= _MIN_SAMPLED_ROWS:
                hot_keys[row.key_name][
                    compute_salt_count(row.est_share, n_partitions)
                ].append(row.key_id)
    return list(hot_keys.values())


def compute_salt_count(share: float, n_partitions: int) -> int:
    """Return the number of salts for a key with the given ``share`` of rows.

    Counts are rounded up to a power of two to limit distinct values, then capped at ``n_partitions``.
    """
    min_salts = max(share * n_partitions / _SALT_SIZE, 2)
    return min(2 ** math.ceil(math.log2(min_salts)), n_partitions)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
