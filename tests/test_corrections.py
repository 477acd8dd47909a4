"""Tests that incremental updates to stored state match a full recomputation."""

from datetime import datetime

import pytest

from shelfcast.models.key_statistics import KeyStatistics
from shelfcast.plans import corrections, corrections_sql, encoding_sql
from shelfcast.plans.delivery_run import deliveries_to_forecast
from shelfcast.plans.delivery_run_sql import FORECAST_AFTER_DELIVERIES
from shelfcast.plans.encoding import refresh_key_statistics
from shelfcast.sources.booked_history import BookedHistory
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import HISTORY, REVISIONS
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import read_table
from shelfcast.streaming.revisions import stream_revised_totals
from shelfcast.streaming.revisions_sql import REVISED_TOTALS
from tests import made_up
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_same_table,
    list_data_files,
    get_records_read,
    rows_of,
    stop_before_commit,
)


def test_applying_revisions_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    revisions_df = read_table(spark, awkward_dir, REVISIONS)
    BookedHistory(spark, str(tmp_path)).book(read_table(spark, awkward_dir, HISTORY))
    unrevised_files = {
        path for path in list_data_files(tmp_path) if path.parent.name == "week_num=4"
    }

    BookedHistory(spark, str(tmp_path)).apply(revisions_df.filter("revision_no >= 100"))
    with stop_before_commit(), pytest.raises(SimulatedJobFailure):
        BookedHistory(spark, str(tmp_path)).apply(revisions_df)
    history = BookedHistory(spark, str(tmp_path))
    history.apply(revisions_df.filter("revision_no < 40"))
    history.apply(revisions_df.filter("revision_no BETWEEN 30 AND 110"))

    assert history.apply(revisions_df) == []
    assert_matches_sql(history.read(), awkward_dir, corrections_sql.REVISED_HISTORY)
    assert unrevised_files
    assert unrevised_files == {
        p for p in list_data_files(tmp_path) if p.parent.name == "week_num=4"
    }


def test_reforecast_with_same_revisions_writes_no_rows(spark, awkward_dir, tmp_path):
    def count_written_rows():
        return StoredTable(spark, str(tmp_path / "published_forecast")).read().count()

    corrections.reforecast_after_revisions(spark, awkward_dir, str(tmp_path))
    initial_count = count_written_rows()
    rerun_df = corrections.reforecast_after_revisions(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, awkward_dir, corrections_sql.FORECAST_BEFORE_AND_AFTER)
    assert count_written_rows() == initial_count


def test_weeks_can_be_added_in_any_order_and_replaced(spark, small_dir, tmp_path):
    history_df = read_table(spark, small_dir, HISTORY)
    KeyStatistics(spark, str(tmp_path)).add_week(history_df.filter("adj_demand > 5"), 6)
    with stop_before_commit(), pytest.raises(SimulatedJobFailure):
        KeyStatistics(spark, str(tmp_path)).add_week(history_df, 9)
    statistics = KeyStatistics(spark, str(tmp_path))
    for week in (9, 4, 6, 3, 8, 5, 7):
        statistics.add_week(history_df, week)
    assert_matches_sql(statistics.read(), small_dir, encoding_sql.KEY_STATISTICS)


def test_reforecast_reflects_inserted_updated_and_deleted_requests(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    data_dir = made_up.write_tables(tmp_path / "in", tables)
    corrections.reforecast_after_revisions(spark, data_dir, output_dir)
    _, to_update, *unchanged = tables["demand_requests"]
    requests = [
        *unchanged,
        (to_update[0], 10, 1, 1, 1, 88, 88),
        (77, 10, 1, 1, 1, 6, 1),
    ]
    made_up.write_tables(data_dir, {"demand_requests": requests})
    rerun_df = corrections.reforecast_after_revisions(spark, data_dir, output_dir)
    assert_matches_sql(rerun_df, data_dir, corrections_sql.FORECAST_BEFORE_AND_AFTER)


def test_deliveries_and_revisions_load_incrementally(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    late_lines = ["4,1,1,1,6,1,9,1.0,0,0.0,9", "3,1,1,1,6,1,9,1.0,0,0.0,9"]
    tables["csv_lines"] += made_up.make_line_rows(
        "late", "history", made_up.HISTORY_HEADER, *late_lines
    )
    tables["csv_lines"] += made_up.make_line_rows(
        "r", "request", made_up.REQUEST_HEADER, "0,10,1,,,,1"
    )
    first_batch = {
        "csv_lines": [line for line in tables["csv_lines"] if line[0] in ("h2", "b")],
        "history_revisions": [
            row for row in tables["history_revisions"] if row[0] >= 60
        ],
    }
    deliveries_to_forecast(
        spark, made_up.write_tables(tmp_path / "a", tables | first_batch), output_dir
    )
    data_dir = made_up.write_tables(tmp_path / "b", tables)
    with stop_before_commit("booked_history"), pytest.raises(SimulatedJobFailure):
        deliveries_to_forecast(spark, data_dir, output_dir)
    for _ in range(2):
        forecast_df = deliveries_to_forecast(spark, data_dir, output_dir)
        assert_matches_sql(forecast_df, data_dir, FORECAST_AFTER_DELIVERIES)

    folder = OutputFolder(spark, output_dir)
    assert_same_table(
        folder.read_forecast("forecast"), forecast_df.select("id", "demanda_uni_equil")
    )
    duplicates_df = folder.read("quarantine").filter("reason = 'repeated_id'")
    assert rows_of(duplicates_df.select("file_name", "line_no")) == [
        ("b", 2),
        ("b", 4),
        ("r", 2),
    ]


def test_small_revision_batch_reads_only_affected_bucket(spark, tmp_path):
    def ingest_revision(revision_no, client):
        revision = (
            revision_no,
            datetime(2024, 3, 1),
            3,
            1,
            1,
            1,
            client,
            1,
            9,
            1.0,
            0,
            0.0,
            9,
        )
        path = tmp_path / "history_revisions.parquet" / f"{revision_no}.parquet"
        made_up.write_rows(path, "history_revisions", [revision])
        return stream_revised_totals(
            spark, data_dir, str(tmp_path / "out"), rows_per_bucket=1000
        )

    history = [(n, 3, 1, 1, 1, n, 1, 2, 1.0, 0, 0.0, 2) for n in range(16_000)]
    data_dir = made_up.write_tables(tmp_path, {"demand_history": history})
    ingest_revision(1, client=5)
    records_read_before = get_records_read(spark)
    totals_df = ingest_revision(2, client=6)
    assert 800 < get_records_read(spark) - records_read_before < 2500
    assert_matches_sql(totals_df, data_dir, REVISED_TOTALS)


def test_multi_week_refresh_avoids_full_scan_per_week(spark, tmp_path):
    history = [(n, n % 8, 1, 1, 1, 1, 1, 2, 1.0, 0, 0.0, 2) for n in range(8000)]
    data_dir = made_up.write_tables(tmp_path, {"demand_history": history})
    records_read_before = get_records_read(spark)
    refresh_key_statistics(spark, data_dir, weeks=range(8))
    assert get_records_read(spark) - records_read_before < 2.1 * len(history)
