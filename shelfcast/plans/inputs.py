"""Input readers shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import (
    CLIENT_ATTRIBUTES,
    DEPOT_ATTRIBUTES,
    LOG_DEMAND,
    PRODUCT_ATTRIBUTES,
)
from shelfcast.functions.demand import to_log
from shelfcast.operators.dimensions import (
    Dimensions,
    first_client_names,
    parse_products,
)
from shelfcast.operators.frames import union_by_name
from shelfcast.operators.lookups import Lookup
from shelfcast.operators.positions import slice_rows
from shelfcast.sources.deliveries import FEEDS, read_delivered_files
from shelfcast.sources.filesystem import Location
from shelfcast.sources.schemas import (
    CLIENTS,
    DELIVERED_LINES,
    DEPOTS,
    HISTORY,
    LINE_NO,
    PRODUCTS,
    REQUESTS,
    Table,
)
from shelfcast.sources.scratch import with_known_size
from shelfcast.sources.tables import read_table


@dataclass(frozen=True)
class RowRange:
    """The subset of history and request rows to read in a trial run. Defaults to all rows.

    ``skip`` is a number of leading rows or a list of 1-based row positions. History is in file
    order, and requests are ordered by id.
    """

    skip: int | Sequence[int] = 0
    take: int | None = None

    def read(self, spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
        if self == ALL_ROWS:
            return read_table(spark, data_dir, table)
        order_by = "id" if table == REQUESTS else LINE_NO.name
        source = table if order_by in table.names else table.with_field(LINE_NO)
        sliced = slice_rows(
            read_table(spark, data_dir, source), order_by, self.skip, self.take
        )
        return sliced.select(*table.names)


ALL_ROWS = RowRange()


def read_labelled_history(
    spark: SparkSession, data_dir: str, row_range: RowRange = ALL_ROWS
) -> DataFrame:
    """Read history and add the log demand label column."""
    return row_range.read(spark, data_dir, HISTORY).withColumn(LOG_DEMAND, to_log())


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalog and parse each product's attributes."""
    return parse_products(read_table(spark, data_dir, PRODUCTS))


def read_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    """Read and clean the product, depot and client dimension tables."""
    raw_dfs = (
        read_table(spark, data_dir, table) for table in (PRODUCTS, DEPOTS, CLIENTS)
    )
    return Dimensions.from_raw(*raw_dfs)


def read_attribute_lookups(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> list[Lookup]:
    """Build lookups for the attributes in ``columns``, reading only the dimension tables needed."""
    dimensions = {
        "product_id": (PRODUCT_ATTRIBUTES, PRODUCTS, parse_products),
        "depot_id": (DEPOT_ATTRIBUTES, DEPOTS, lambda depots: depots),
        "client_id": (CLIENT_ATTRIBUTES, CLIENTS, first_client_names),
    }
    lookups = []
    for key, (attributes, table, clean_fn) in dimensions.items():
        if selected_cols := [name for name in attributes if name in columns]:
            cleaned = clean_fn(read_table(spark, data_dir, table)).select(
                key, *selected_cols
            )
            lookups.append(Lookup([key], with_known_size(cleaned)))
    return lookups


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines from ``deliveries/<feed>/``, or from ``DELIVERED_LINES`` if no feed has files."""
    landing = Location(spark, data_dir) / "deliveries"
    feeds = [feed for feed in FEEDS if (landing / feed).names()]
    if not feeds:
        return read_table(spark, data_dir, DELIVERED_LINES)
    return union_by_name(
        read_delivered_files(spark, (landing / feed).path, feed) for feed in feeds
    )
