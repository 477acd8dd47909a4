"""Features for the boosted model: historical log demand statistics joined to enriched rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    ATTRIBUTES,
    CLIENT_ATTRIBUTES,
    DEPOT_ATTRIBUTES,
    HIERARCHY,
    KEYS,
    LOG_DEMAND,
    PRODUCT_ATTRIBUTES,
    ROW_IDS,
)
from shelfcast.operators.encoders import (
    compute_hierarchy_statistics,
    build_level_lookup,
    build_pair_lookup,
)
from shelfcast.operators.frames import (
    SENTINEL,
    end_code_block,
    fill_sentinel,
    flag_sentinel,
    union_by_name,
    estimate_task_count,
)
from shelfcast.operators.lookups import (
    Lookup,
    aggregate_in_parts,
    apply_lookups,
    apply_nested_lookups,
    combine_by_id,
)
from shelfcast.operators.statistics import (
    FREQUENCY,
    VALUE,
    count_values,
    describe_counts,
)
from shelfcast.session import run_concurrently
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.scratch import fits_broadcast, materialize

# Categorical columns to target-encode, in model input order.
CATEGORIES = (
    "product_id",
    "client_id",
    "route_id",
    "depot_id",
    "town",
    "state",
    "client_name",
    "pieces",
    "brand",
    "weight",
    "short_name",
)
CATEGORY_STATISTICS = ("mean", "count", "median")

LEVEL_FEATURES = tuple(
    f"level{level}_{statistic}"
    for level in range(1, len(HIERARCHY) + 1)
    for statistic in ("mean", "median_week")
)
CATEGORY_FEATURES = tuple(
    f"{column}_{suffix}"
    for column in CATEGORIES
    for suffix in ("na", *CATEGORY_STATISTICS)
)
FEATURES = (*LEVEL_FEATURES, *CATEGORY_FEATURES)

# String columns are used only via their encodings. Sales and returns are unknown at forecast time.
MODEL_INPUTS = (*KEYS, "weight", "pieces", "weight_per_piece", *FEATURES)

# A constant-valued category, used to compute global statistics.
_OVERALL = "overall"

# Each ID with the categories that are functionally dependent on it. History is aggregated once per
# ID, and the dependent categories are rolled up from those counts.
_CATEGORY_GROUPS = (
    ("product_id", "pieces", "brand", "weight", "short_name"),
    ("client_id", "client_name"),
    ("route_id", _OVERALL),
    ("depot_id", "town", "state"),
)

_ATTRIBUTES_BY_ID = {
    "client_id": CLIENT_ATTRIBUTES,
    "product_id": PRODUCT_ATTRIBUTES,
    "depot_id": DEPOT_ATTRIBUTES,
}

# Categories whose cardinality grows with the data, and the hash bucket count used to write each.
_CLIENT_CATEGORIES = ("client_id", "client_name")
_CLIENT_BUCKETS = 4096

_LEVELS_OUTPUT = "hierarchy_statistics"
_CATEGORIES_OUTPUT = "category_statistics"


def save_hierarchy(history: DataFrame, folder: OutputFolder) -> DataFrame:
    """Compute all hierarchy statistics, write them partitioned by level and return them."""
    return folder.write(
        _LEVELS_OUTPUT, compute_hierarchy_statistics(history), ["level_no"]
    )


def load_hierarchy(folder: OutputFolder) -> list[Lookup]:
    """Load the saved hierarchy levels as lookups that add the :data:`LEVEL_FEATURES`."""
    depths = range(1, len(HIERARCHY) + 1)
    levels = folder.read_partitions(_LEVELS_OUTPUT, "level_no", depths)
    return [
        build_level_lookup(level, HIERARCHY[:depth])
        for level, depth in zip(levels, depths)
    ]


@dataclass(frozen=True)
class FeatureModel:
    """Saved historical statistics used to add features to any enriched DataFrame."""

    levels: list[Lookup]
    categories: dict[str, DataFrame]
    priors: dict[str, float | None]

    @classmethod
    def fit(cls, history: DataFrame, folder: OutputFolder) -> FeatureModel:
        """Compute all statistics from enriched history and write them to ``folder``."""
        run_concurrently(
            history.sparkSession,
            lambda: save_hierarchy(history, folder),
            lambda: folder.write(
                _CATEGORIES_OUTPUT, _compute_category_statistics(history), ["category"]
            ),
        )
        return cls.load(folder)

    @classmethod
    def load(cls, folder: OutputFolder) -> FeatureModel:
        category_names = (_OVERALL, *CATEGORIES)
        global_df, *category_dfs = folder.read_partitions(
            _CATEGORIES_OUTPUT, "category", category_names
        )
        mean, median = global_df.select("mean", "median").first() or (None, None)
        priors = {"mean": mean, "count": 0, "median": median}
        return cls(load_hierarchy(folder), dict(zip(CATEGORIES, category_dfs)), priors)

    def transform(
        self,
        df: DataFrame,
        stored: DataFrame | None = None,
        keep: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the ID, label, keys, attributes and :data:`FEATURES` of enriched rows.

        Missing keys, attributes and hierarchy statistics are filled with the sentinel. Unseen
        category values get the global mean and median, and a count of 0.

        Regardless of lookup size, the rows are shuffled at most twice: once for all deeper
        hierarchy levels, and once for client ID and name. For inputs that span many tasks, a single
        shuffle covers both. Attributes account for most of the row size, so they are dropped before
        the shuffle and joined back along with the statistics for their ID.

        Planning the joins scans the keys and attributes several times. If ``df`` is expensive to
        compute, pass the table those columns come from as ``stored``.

        Training reads its input many times, so for training pass a ``keep`` function that
        materializes a DataFrame to storage. The result then has no string columns and needs neither
        a shuffle nor this model's files. Large inputs are materialized before the broadcast
        lookups are applied, since those supply most of the features.
        """
        # Null is a valid category but not a valid hierarchy key, so levels join on raw key copies.
        raw_keys_df = df.withColumns(
            {_raw_key_name(key): F.col(key) for key in KEYS if key in HIERARCHY}
        )
        filled_df = fill_sentinel(raw_keys_df, (*KEYS, *ATTRIBUTES))
        dtypes = dict(df.dtypes)
        category_lookups = {
            name: self._category_lookup(name, dtypes[name]) for name in CATEGORIES
        }
        levels = [_with_raw_keys(level) for level in self.levels]
        lookups, deferred_lookups = [*levels, *category_lookups.values()], []
        if all(fits_broadcast(lookup.table) for lookup in lookups):
            encoded_df = apply_lookups(filled_df, lookups)
        else:
            source_df = (
                filled_df
                if stored is None
                else fill_sentinel(stored, (*KEYS, *ATTRIBUTES))
            )
            id_lookups = _combine_category_lookups(source_df, category_lookups)
            rejoined_cols = [
                name
                for lookup in id_lookups
                for name in lookup.appended
                if name in ATTRIBUTES
            ]
            large_tables = [
                level.table for level in levels[1:] if not fits_broadcast(level.table)
            ]
            pruned_df = filled_df.drop(*rejoined_cols)
            n_tasks = estimate_task_count(source_df, *large_tables)
            if n_tasks and large_tables:
                encoded_df, deferred_lookups = self._merge_by_client(
                    pruned_df, source_df, id_lookups, n_tasks
                )
            else:
                encoded_df = apply_lookups(
                    pruned_df,
                    _combine_level_lookups(levels, n_tasks) + id_lookups,
                    n_tasks,
                )
        passthrough_cols = [name for name in (*ROW_IDS, LOG_DEMAND) if name in dtypes]
        if deferred_lookups and keep:
            materialized_lookups = [
                replace(lookup, table=materialize(lookup.table))
                for lookup in deferred_lookups
            ]
            encoded_df = end_code_block(
                apply_lookups(end_code_block(keep(encoded_df)), materialized_lookups)
            )
        elif deferred_lookups:
            encoded_df = apply_lookups(end_code_block(encoded_df), deferred_lookups)
        flagged_df = flag_sentinel(encoded_df, CATEGORIES)
        if keep is None:
            return flagged_df.select(*passthrough_cols, *KEYS, *ATTRIBUTES, *FEATURES)
        inputs_df = flagged_df.select(*passthrough_cols, *MODEL_INPUTS)
        return inputs_df if deferred_lookups else keep(inputs_df)

    def _merge_by_client(
        self,
        df: DataFrame,
        source_df: DataFrame,
        id_lookups: list[Lookup],
        n_tasks: int,
    ) -> tuple[DataFrame, list[Lookup]]:
        """Join the statistics, using one shuffle for all lookups whose keys include the client.

        If the remaining lookups can all be broadcast, they are returned instead of being applied.
        """
        (top_level, *deeper_levels), (product_key, client_key, *network_keys) = (
            self.levels,
            HIERARCHY,
        )
        raw_keys = [_raw_key_name(key) for key in HIERARCHY]
        null_positions = (
            F.when(F.col(key).isNull(), n) for n, key in enumerate(raw_keys)
        )
        with_depth_df = df.withColumn(
            "n_known", F.coalesce(*null_positions, F.lit(len(HIERARCHY)))
        )
        if deeper_levels[0].table.count() > source_df.count():
            # Requests cover few of the historical pairs, so filter out the rest before the shuffle.
            deeper_levels = [
                level.narrowed_to(source_df, [product_key, client_key])
                for level in deeper_levels
            ]
        nested_lookups = deeper_levels + [
            lookup for lookup in id_lookups if lookup.keys == [client_key]
        ]
        join_keys = [client_key, product_key, *network_keys]
        joined_df = apply_nested_lookups(
            with_depth_df.drop(*raw_keys), nested_lookups, join_keys, n_tasks, source_df
        )
        n_known = F.col("n_known")
        masked_cols = {
            name: F.when(n_known >= len(level.keys), F.col(name)).otherwise(SENTINEL)
            for level in deeper_levels
            for name in level.appended
        }
        masked_cols[_raw_key_name(product_key)] = F.when(
            n_known > 0, F.col(product_key)
        )
        remaining_lookups = [
            _with_raw_keys(top_level),
            *(lookup for lookup in id_lookups if lookup.keys != [client_key]),
        ]
        if all(fits_broadcast(lookup.table) for lookup in remaining_lookups):
            return joined_df.withColumns(masked_cols), remaining_lookups
        return (
            apply_lookups(
                end_code_block(joined_df.withColumns(masked_cols)),
                remaining_lookups,
                n_tasks,
            ),
            [],
        )

    def _category_lookup(self, column: str, dtype: str) -> Lookup:
        stats_df = self.categories[column].select(
            F.col("member").cast(dtype).alias(column),
            *(F.col(name).alias(f"{column}_{name}") for name in CATEGORY_STATISTICS),
        )
        defaults = {f"{column}_{name}": prior for name, prior in self.priors.items()}
        return Lookup([column], stats_df, defaults)


def _raw_key_name(key: str) -> str:
    return f"unfilled_{key}"


def _with_raw_keys(level: Lookup) -> Lookup:
    aliases = {key: _raw_key_name(key) for key in level.keys}
    return replace(
        level,
        keys=list(aliases.values()),
        table=level.table.withColumnsRenamed(aliases),
    )


def _combine_level_lookups(levels: list[Lookup], n_tasks: int | None) -> list[Lookup]:
    top_level, *deeper_levels = levels
    n_large = sum(not fits_broadcast(level.table) for level in deeper_levels)
    return (
        levels
        if n_large < 2
        else [top_level, build_pair_lookup(deeper_levels, n_tasks)]
    )


def _combine_category_lookups(
    filled_df: DataFrame, category_lookups: dict[str, Lookup]
) -> list[Lookup]:
    remaining_lookups = dict(category_lookups)
    jobs = []
    for key, attributes in _ATTRIBUTES_BY_ID.items():
        group = [
            remaining_lookups.pop(name)
            for name in (key, *attributes)
            if name in category_lookups
        ]
        jobs.append(partial(combine_by_id, filled_df, key, attributes, group))
    combined_groups = run_concurrently(filled_df.sparkSession, *jobs)
    return [
        *(lookup for group in combined_groups for lookup in group),
        *remaining_lookups.values(),
    ]


def _compute_category_statistics(history: DataFrame) -> DataFrame:
    """Compute statistics per ``category`` and ``member`` (the category value as a string)."""
    filled_df = fill_sentinel(history, CATEGORIES).withColumn(_OVERALL, F.lit(""))
    high_cardinality_cols = _CLIENT_CATEGORIES if estimate_task_count(history) else ()
    members_df = union_by_name(
        _count_category_group_values(filled_df, group)
        for group in _CATEGORY_GROUPS
        if group != high_cardinality_cols
    )
    keys = ["category", "member"]
    counts_df = count_values(members_df, keys, VALUE, FREQUENCY)
    stats_df = describe_counts(counts_df, keys, CATEGORY_STATISTICS, few_values=True)
    stats_df = union_by_name(
        [
            stats_df,
            *(
                _compute_high_cardinality_statistics(filled_df, name)
                for name in high_cardinality_cols
            ),
        ]
    )
    # Colocate the rows of each small category; otherwise every task writes a tiny file for it.
    is_large = F.col("category").isin(*_CLIENT_CATEGORIES)
    bucketed_df = stats_df.withColumn(
        "part", F.when(is_large, F.pmod(F.hash("member"), _CLIENT_BUCKETS))
    )
    return bucketed_df.hint("rebalance", "category", "part").drop("part")


def _compute_high_cardinality_statistics(history: DataFrame, column: str) -> DataFrame:
    """Compute statistics in one shuffle, since per-client value counts barely reduce the data."""
    count_fn = partial(count_values, keys=[column], value=LOG_DEMAND)
    stats_df = union_by_name(
        describe_counts(counts_df, [column], CATEGORY_STATISTICS, few_values=True)
        for counts_df in aggregate_in_parts(
            history.select(column, LOG_DEMAND), [column], count_fn
        )
    )
    member = F.col(column).cast("string").alias("member")
    return stats_df.select(
        F.lit(column).alias("category"), member, *CATEGORY_STATISTICS
    )


def _count_category_group_values(
    history: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    counts_df = count_values(history, group_cols, LOG_DEMAND)
    cast_df = counts_df.withColumns(
        {name: F.col(name).cast("string") for name in group_cols}
    )
    return cast_df.unpivot([VALUE, FREQUENCY], list(group_cols), "category", "member")
