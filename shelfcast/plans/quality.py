"""Data quality checks on the input tables, to review before relying on a forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import DEMAND, HIERARCHY, KEYS, LOOKUP_KEYS, MEASURES, WEEK
from shelfcast.functions.keys import all_not_null
from shelfcast.functions.text import normalize_whitespace
from shelfcast.operators.frames import union_by_name, union_history_and_requests
from shelfcast.operators.lookups import Lookup, apply_lookups
from shelfcast.operators.periods import with_all_periods
from shelfcast.operators.ranking import top_per_key
from shelfcast.sources.schemas import CLIENTS, DEPOTS, HISTORY, PRODUCTS, REQUESTS
from shelfcast.sources.scratch import with_known_size
from shelfcast.sources.tables import read_table


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per week and lookup, the requests whose keys are seen in history, unseen or null."""
    history_keys = with_known_size(
        read_table(spark, data_dir, HISTORY.only(HIERARCHY)).distinct()
    )
    lookups, count_structs = [], []
    for name, keys in LOOKUP_KEYS.items():
        seen_keys = (
            history_keys.select(*keys)
            .distinct()
            .withColumn(f"{name}_seen", F.lit(True))
        )
        lookups.append(Lookup(keys, seen_keys))
        n_seen = F.count(f"{name}_seen")
        n_non_null = F.count_if(all_not_null(keys))
        count_structs.append(
            F.struct(
                F.lit(name).alias("lookup"),
                n_seen.alias("n_seen"),
                (n_non_null - n_seen).alias("n_unseen"),
                (F.count("*") - n_non_null).alias("n_null_key"),
            )
        )
    requests = apply_lookups(read_table(spark, data_dir, REQUESTS), lookups[::-1])
    weekly_counts = requests.groupBy(WEEK).agg(F.array(*count_structs).alias("counts"))
    return weekly_counts.select(WEEK, F.inline("counts"))


def unmatched_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List referenced product, depot and client ids missing from their dimension tables."""
    facts = union_history_and_requests(
        read_table(spark, data_dir, HISTORY), read_table(spark, data_dir, REQUESTS)
    )
    unmatched_dfs = []
    for key, table in (
        ("product_id", PRODUCTS),
        ("depot_id", DEPOTS),
        ("client_id", CLIENTS),
    ):
        usage = (
            facts.filter(F.col(key).isNotNull())
            .groupBy(F.lit(key).alias("key_name"), key)
            .agg(
                F.count_if(F.col("side") == "history").alias("n_history"),
                F.count_if(F.col("side") == "request").alias("n_requests"),
                F.coalesce(F.sum(DEMAND), F.lit(0)).alias("demand_units"),
            )
        )
        dim_keys = read_table(spark, data_dir, table).select(key).distinct()
        unmatched_dfs.append(
            usage.join(dim_keys, key, "left_anti").withColumnRenamed(key, "key_id")
        )
    return union_by_name(unmatched_dfs).select(
        "key_name", "key_id", "n_history", "n_requests", "demand_units"
    )


def client_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List clients with conflicting names, showing the retained and first discarded name."""
    names = (
        read_table(spark, data_dir, CLIENTS)
        .groupBy("client_id", normalize_whitespace("client_name").alias("name"))
        .agg(F.count("*").alias("n_entries"), F.min("line_no").alias("first_line"))
    )
    conflicts = (
        names.groupBy("client_id")
        .agg(F.sum("n_entries").alias("n_entries"), F.count("*").alias("n_names"))
        .filter(F.col("n_names") > 1)
    )
    first_two_names = (
        top_per_key(names, ["client_id"], ["first_line"], 2)
        .groupBy("client_id")
        .agg(
            F.min_by("name", "place").alias("kept_name"),
            F.max_by("name", "place").alias("other_name"),
        )
    )
    history_counts = read_table(spark, data_dir, HISTORY).groupBy("client_id").count()
    return (
        conflicts.join(first_two_names, "client_id")
        .join(
            history_counts.withColumnRenamed("count", "n_history"), "client_id", "left"
        )
        .fillna({"n_history": 0})
    )


def history_quality_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates, late-arriving rows and demand label mismatches per week."""
    history = read_table(spark, data_dir, HISTORY)
    net_units = F.col("sales_units").cast("bigint") - F.col("returns_units")
    issue_counts = (
        _build_later_weeks_start_lookup(history)
        .apply(history)
        .groupBy(WEEK)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~all_not_null(KEYS)).alias("n_null_key"),
            F.count_if(~all_not_null(["sales_pesos", "returns_pesos"])).alias(
                "n_null_money"
            ),
            F.count_if(F.col("line_no") > F.col("later_weeks_start")).alias("n_late"),
            F.count_if(F.col(DEMAND) != F.greatest(net_units, F.lit(0))).alias(
                "n_demand_mismatch"
            ),
        )
    )
    distinct_counts = (
        history.select(*KEYS, *MEASURES)
        .distinct()
        .groupBy(*KEYS)
        .count()
        .groupBy(WEEK)
        .agg(
            F.count("*").alias("n_distinct_keys"),
            F.sum("count").alias("n_distinct_rows"),
        )
    )
    return issue_counts.join(distinct_counts, WEEK).select(
        WEEK,
        "n_rows",
        "n_null_key",
        "n_null_money",
        (F.col("n_rows") - F.col("n_distinct_keys")).alias("n_repeated_key"),
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeated_row"),
        "n_late",
        "n_demand_mismatch",
    )


def _build_later_weeks_start_lookup(history: DataFrame) -> Lookup:
    def is_later_week(period: Column) -> Column:
        return period[WEEK] > F.col(WEEK)

    week_starts = with_known_size(
        history.groupBy(WEEK).agg(F.min("line_no").alias("start"))
    )
    later_start = F.array_min(F.filter("periods", is_later_week)["start"]).alias(
        "later_weeks_start"
    )
    return Lookup([WEEK], with_all_periods(week_starts).select(WEEK, later_start))
