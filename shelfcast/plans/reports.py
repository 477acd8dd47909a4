"""Sales, demand and returns reports. History is aggregated by id before joining dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.columns import DEMAND, MEASURES, WEEK
from shelfcast.functions.keys import rollup_level
from shelfcast.functions.text import GRAMS_PER_KILOGRAM
from shelfcast.operators.dimensions import PRODUCT_DEFAULTS
from shelfcast.operators.frames import add_up
from shelfcast.operators.joins import left_join
from shelfcast.operators.ranking import top_per_key
from shelfcast.operators.summary import summarize
from shelfcast.plans.inputs import ALL_ROWS, RowRange, read_products
from shelfcast.sources.schemas import DEPOTS, HISTORY
from shelfcast.sources.tables import read_table


def weekly_product_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = MEASURES,
    rows: RowRange = ALL_ROWS,
) -> DataFrame:
    """Compute the count, sum, min, max, median and mean of each measure per week and product.

    Only the selected measures are read. They can be specified by English or source column name;
    the result uses the source names.
    """
    table = HISTORY.only([WEEK, "product_id", *measures])
    week_col, product_col, *measure_cols = (
        field.source.lower() for field in table.fields
    )
    history = rows.read(spark, data_dir, table).toDF(
        week_col, product_col, *measure_cols
    )
    return summarize(history, [week_col, product_col], measure_cols)


def demand_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly demand, revenue and active clients by depot, town, state and in total."""
    client_totals = (
        read_table(spark, data_dir, HISTORY)
        .groupBy(WEEK, "depot_id", "client_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(DEMAND).alias("demand_units"),
            F.sum("sales_pesos").alias("sales_pesos"),
        )
    )
    geo_cols = ["state", "town", "depot_id"]
    grains = ["all", "state", "town", "depot"]
    grouping_sets = [[WEEK, *geo_cols[:depth]] for depth in range(len(grains))]
    return (
        left_join(client_totals, read_table(spark, data_dir, DEPOTS), ["depot_id"])
        .groupingSets(grouping_sets, WEEK, *geo_cols)
        .agg(
            F.get(F.lit(grains), rollup_level(geo_cols)).alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("client_id").alias("n_clients"),
            F.sum("demand_units").alias("demand_units"),
            F.sum("sales_pesos").alias("sales_pesos"),
        )
        .select(
            WEEK,
            "grain",
            *geo_cols,
            "n_rows",
            "n_clients",
            "demand_units",
            "sales_pesos",
        )
    )


def brand_weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's weekly demand in units, kilograms and pieces, with prior-week units."""
    weekly_demand = add_up(
        read_table(spark, data_dir, HISTORY), [WEEK, "product_id"], [DEMAND]
    )
    units, weight = F.col(DEMAND), F.col("weight")
    volumes = (
        left_join(weekly_demand, read_products(spark, data_dir), ["product_id"])
        .fillna(PRODUCT_DEFAULTS)
        .groupBy(WEEK, "brand")
        .agg(
            F.sum(units).alias("demand_units"),
            (F.sum(units * weight) / GRAMS_PER_KILOGRAM).alias("demand_kg"),
            F.sum(units * F.col("pieces")).alias("demand_pieces"),
            F.sum(F.when(weight == 0, units).otherwise(0)).alias("unweighed_units"),
        )
    )
    brand_window = Window.partitionBy("brand").orderBy(F.col(WEEK).cast("bigint"))
    previous_units = F.sum("demand_units").over(brand_window.rangeBetween(-1, -1))
    return volumes.withColumn("previous_units", previous_units)


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unit return rate per depot and product, with the product's overall rate."""
    measures = ["sales_units", "returns_units", "returns_pesos"]
    totals = add_up(
        read_table(spark, data_dir, HISTORY), ["depot_id", "product_id"], measures
    )
    # After aggregation each window partition has one row per depot, regardless of delivery count.
    window = Window.partitionBy("product_id")
    returned = F.sum("returns_units").over(window)
    sold = F.sum("sales_units").over(window)
    return totals.withColumns(
        {
            "return_rate": F.try_divide("returns_units", "sales_units"),
            "product_return_rate": F.try_divide(returned, sold),
        }
    )


def top_products_per_state(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Rank the top product lines by demand in each state, with their share of state demand."""
    totals = add_up(
        read_table(spark, data_dir, HISTORY), ["depot_id", "product_id"], [DEMAND]
    )
    totals = left_join(totals, read_table(spark, data_dir, DEPOTS), ["depot_id"])
    totals = left_join(totals, read_products(spark, data_dir), ["product_id"])
    product_lines = totals.groupBy("state", "short_name").agg(
        F.sum(DEMAND).alias("demand_units")
    )
    # Each window partition now has one row per product line, regardless of delivery count.
    state_demand = F.sum("demand_units").over(Window.partitionBy("state"))
    shares = product_lines.withColumn(
        "demand_share", F.try_divide("demand_units", state_demand)
    )
    order_by = [F.desc("demand_units"), F.asc_nulls_last("short_name")]
    top_products = top_per_key(shares, ["state"], order_by, count)
    return top_products.select(
        "state", "place", "short_name", "demand_units", "demand_share"
    )
