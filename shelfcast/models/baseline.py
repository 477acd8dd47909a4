"""Baseline model that predicts the mean log demand of the most specific matching group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import PAIR, PREDICTION
from shelfcast.functions.demand import to_log, to_units
from shelfcast.functions.keys import all_not_null
from shelfcast.operators.frames import union_by_name
from shelfcast.operators.lookups import Lookup, apply_lookups
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.scratch import with_known_size

# Grain names for levels 0, 1 and 2 of the default product-client model.
GRAINS = ("global", "product", "pair")

_STATISTICS = ("n_rows", "log_demand_mean")


def grain_name() -> Column:
    """Map ``level_no`` to its grain name in the product-client model."""
    return F.get(F.lit(list(GRAINS)), F.col("level_no"))


@dataclass(frozen=True)
class BaselineModel:
    """Mean log demand for every prefix of ``keys``: level N groups by N keys, level 0 is global."""

    keys: tuple[str, ...]
    levels: tuple[DataFrame, ...]
    tallies: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls, history: DataFrame, keys: Sequence[str] = PAIR, **count_conditions: Column
    ) -> BaselineModel:
        """Aggregate history by level. A row with a null key counts only at levels before that key.

        For each entry in ``count_conditions``, :meth:`predict` adds a column of that name counting
        the history rows in the matched group that meet the condition. These counts are not saved.
        """
        agg_exprs = [
            F.count("*").alias("n_rows"),
            F.avg(to_log()).alias("log_demand_mean"),
        ]
        agg_exprs += (
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
        top_level_df = with_known_size(history.groupBy(keys[0]).agg(*agg_exprs))
        deeper_dfs = [
            history.groupBy(*keys[:n]).agg(*agg_exprs) for n in range(2, len(keys) + 1)
        ]
        log_demand_sum = F.sum(F.col("n_rows") * F.col("log_demand_mean"))
        global_df = top_level_df.agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("n_rows", *count_conditions)
            ),
            (log_demand_sum / F.sum("n_rows")).alias("log_demand_mean"),
        )
        levels = enumerate([global_df, top_level_df, *deeper_dfs])
        non_null_levels = tuple(
            level.filter(all_not_null(keys[:n])) for n, level in levels
        )
        return cls(tuple(keys), non_null_levels, tuple(count_conditions))

    @property
    def table(self) -> DataFrame:
        """The union of all levels. Keys beyond a row's ``level_no`` are null."""
        level_dfs = (
            level.withColumn("level_no", F.lit(n))
            for n, level in enumerate(self.levels)
        )
        return union_by_name(level_dfs).select("level_no", *self.keys, *_STATISTICS)

    def save(self, folder: OutputFolder, name: str = "baseline_model") -> BaselineModel:
        """Write the model partitioned by level and return a reloaded copy independent of history."""
        folder.write(name, self.table, ["level_no"])
        return self.load(folder, name)

    @classmethod
    def load(cls, folder: OutputFolder, name: str = "baseline_model") -> BaselineModel:
        keys = folder.read(name).drop("level_no", *_STATISTICS).columns
        levels = folder.read_partitions(name, "level_no", range(len(keys) + 1))
        return cls(tuple(keys), tuple(levels))

    def with_levels(
        self, df: DataFrame, extra_lookups: Sequence[Lookup] = ()
    ) -> DataFrame:
        """Add ``level<N>_rows`` and ``level<N>_mean`` for every level; null where unmatched.

        ``extra_lookups`` are applied together with the level lookups.
        """
        lookups = [self._lookup(depth) for depth in range(1, len(self.keys) + 1)]
        global_stats = self.levels[0].select(F.struct(*self._names_at(0))).scalar()
        return apply_lookups(df, [*lookups, *extra_lookups]).withColumns(
            {alias: global_stats[name] for name, alias in self._names_at(0).items()}
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Predict each row from the deepest level that matches its keys, without smoothing.

        Adds the matched ``level_no``, the group's row count ``n_rows`` and the ``prediction``.
        """
        deepest_first = range(len(self.keys), -1, -1)
        matched_levels = (
            F.when(F.col(f"level{n}_rows").isNotNull(), n) for n in deepest_first
        )
        return self.with_levels(df).select(
            *df.columns,
            F.coalesce(*matched_levels).alias("level_no"),
            F.coalesce(*(f"level{n}_rows" for n in deepest_first)).alias("n_rows"),
            F.coalesce(*(f"level{n}_mean" for n in deepest_first)).alias(PREDICTION),
            *(
                F.coalesce(*(f"level{n}_{name}" for n in deepest_first)).alias(name)
                for name in self.tallies
            ),
        )

    def forecast(self, requests_df: DataFrame) -> DataFrame:
        """Forecast units per request ``id``; ``answered_by`` is the matched :data:`GRAINS` entry."""
        if self.keys != PAIR:
            raise ValueError(
                f"only the levels of a model by {PAIR} have names; use predict"
            )
        return self.predict(requests_df).select(
            "id",
            to_units().alias("demanda_uni_equil"),
            grain_name().alias("answered_by"),
        )

    def _lookup(self, depth: int) -> Lookup:
        keys = self.keys[:depth]
        aliases = self._names_at(depth)
        return Lookup(
            keys, self.levels[depth].select(*keys, *aliases).withColumnsRenamed(aliases)
        )

    def _names_at(self, depth: int) -> dict[str, str]:
        suffixes = {"n_rows": "rows", "log_demand_mean": "mean"} | {
            name: name for name in self.tallies
        }
        return {name: f"level{depth}_{suffix}" for name, suffix in suffixes.items()}
