"""Clean the product, depot and client dimension tables and join their attributes to deliveries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import DEMAND, LOG_DEMAND
from shelfcast.functions import text
from shelfcast.functions.demand import to_log
from shelfcast.operators.lookups import Lookup, apply_lookups
from shelfcast.operators.ranking import first_per_key

# Defaults for attributes that cannot be parsed from the product name.
PRODUCT_DEFAULTS = {"weight": 0.0, "pieces": 1.0}


def parse_products(catalog: DataFrame) -> DataFrame:
    """Replace each product name with the attributes parsed from it."""
    parsed_df = catalog.select(
        "product_id",
        text.short_name("product_name").alias("short_name"),
        text.brand("product_name").alias("brand"),
        text.extract_weight_grams("product_name").alias("weight"),
        text.extract_piece_count("product_name").alias("pieces"),
    )
    filled_df = parsed_df.fillna(PRODUCT_DEFAULTS)
    return filled_df.withColumn("weight_per_piece", F.try_divide("weight", "pieces"))


def first_client_names(
    entries: DataFrame, order: tuple[str, ...] = ("line_no",)
) -> DataFrame:
    """Keep the first record per client, even if its name is missing, and normalize whitespace."""
    deduplicated_df = first_per_key(entries, ["client_id"], order)
    return deduplicated_df.withColumn(
        "client_name", text.normalize_whitespace("client_name")
    )


@dataclass(frozen=True)
class Dimensions:
    """The product, depot and client dimension tables, with one row per ID.

    Text is parsed and cleaned here, once per entity rather than once per delivery.
    """

    products: DataFrame
    depots: DataFrame
    clients: DataFrame

    @classmethod
    def from_raw(
        cls, catalog: DataFrame, depots_df: DataFrame, raw_clients_df: DataFrame
    ) -> Dimensions:
        clients_df = first_client_names(raw_clients_df).select(
            "client_id", "client_name"
        )
        return cls(parse_products(catalog), depots_df, clients_df)

    def enrich(self, df: DataFrame, n_tasks: int | None = None) -> DataFrame:
        """Join all attributes, using ``n_tasks`` tasks if set. Null or unmatched IDs get nulls."""
        tables = {
            "product_id": self.products,
            "depot_id": self.depots,
            "client_id": self.clients,
        }
        return apply_lookups(
            df, [Lookup([key], table) for key, table in tables.items()], n_tasks
        )

    def enrich_history(
        self, history: DataFrame, n_tasks: int | None = None
    ) -> DataFrame:
        """Join all attributes and replace unit demand with log demand."""
        enriched_df = self.enrich(history.drop(LOG_DEMAND), n_tasks)
        return enriched_df.withColumn(LOG_DEMAND, to_log()).drop(DEMAND)
