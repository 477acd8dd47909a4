"""Incremental ingestion of delivered CSV files, which may contain malformed lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.dimensions import first_client_names
from shelfcast.operators.frames import union_by_name
from shelfcast.operators.joins import left_join, join_on
from shelfcast.plans.inputs import read_delivered_lines
from shelfcast.session import run_concurrently
from shelfcast.sources.deliveries import (
    BAD_HEADER,
    BAD_SHAPE,
    BAD_VALUE,
    FEEDS,
    POSITION,
    FeedStore,
    validate_lines,
    get_header_lines,
)
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import CLIENTS, REQUESTS
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import read_table


def ingest_history_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new history files into ``delivered_history`` and return all accepted rows.

    The table is partitioned by week.
    """
    lines = read_delivered_lines(spark, data_dir)
    return load_feed(lines, "history", OutputFolder(spark, output_dir)).accepted()


def ingest_requests_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new request files into ``delivered_request`` and return one accepted row per id."""
    lines = read_delivered_lines(spark, data_dir)
    accepted = load_feed(lines, "request", OutputFolder(spark, output_dir)).accepted()
    return accepted.select(*REQUESTS.names, *POSITION)


def ingest_clients_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new client files into ``delivered_client`` and return all accepted names unchanged."""
    lines = read_delivered_lines(spark, data_dir)
    return load_feed(lines, "client", OutputFolder(spark, output_dir)).accepted()


def quarantined_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all three feeds and return the quarantined lines with their rejection reasons."""
    lines = read_delivered_lines(spark, data_dir)
    folder = OutputFolder(spark, output_dir)
    stores = run_concurrently(
        spark, *(partial(load_feed, lines, feed, folder) for feed in FEEDS)
    )
    return union_by_name(
        store.quarantined().select(F.lit(feed).alias("feed"), "*")
        for feed, store in zip(FEEDS, stores)
    )


def csv_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's valid lines and its rejections by reason, without loading it."""
    lines = read_delivered_lines(spark, data_dir).filter(F.col("feed").isin(*FEEDS))
    validated = union_by_name(
        validate_lines(lines, feed).select("file_name", "reason") for feed in FEEDS
    )
    reason = F.col("reason")
    error_codes = (BAD_HEADER, BAD_SHAPE, BAD_VALUE)
    counts = validated.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *(F.count_if(reason == code).alias(f"n_{code}") for code in error_codes),
        F.count_if(reason.isNull()).alias("n_valid"),
    )
    return left_join(
        get_header_lines(lines).select("file_name", "feed"), counts, ["file_name"]
    ).fillna(0)


def merge_new_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new clients from delivered files into ``clients`` without updating existing rows."""
    folder = OutputFolder(spark, output_dir)
    clients = StoredTable(spark, folder.path("clients"))
    if not clients.exists():
        initial_clients = first_client_names(read_table(spark, data_dir, CLIENTS))
        clients.append(_with_origin(initial_clients, "directory"))
    store = load_feed(read_delivered_lines(spark, data_dir), "client", folder)
    incoming = first_client_names(store.accepted(), order=POSITION)
    new_clients = join_on(
        incoming, clients.read().select("client_id"), ["client_id"], "left_anti"
    )
    clients.append(_with_origin(new_clients, "file"))
    return clients.read()


def load_feed(lines: DataFrame, feed: str, folder: OutputFolder) -> FeedStore:
    """Load a feed's new files into its store in ``folder`` and return the store."""
    store = FeedStore(folder.spark, folder.path(f"delivered_{feed}"), feed)
    store.load(lines)
    return store


def _with_origin(clients: DataFrame, origin: str) -> DataFrame:
    return clients.select("client_id", "client_name", F.lit(origin).alias("origin"))
