"""Tests for incremental ingestion of deliveries. All lines, valid and malformed, are synthetic."""

import pytest

from shelfcast.plans import ingestion, ingestion_sql
from shelfcast.sources.deliveries import FeedStore
from tests.made_up import BOM, HISTORY_HEADER, REQUEST_HEADER, make_line_rows
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    list_data_files,
    rows_of,
    run_sql,
    stop_before_commit,
    table,
)

DELIVERY_LINE = "3,1,1,1,6,1,2,20.5,0,0.0,2"


def make_lines_df(spark, *files):
    rows = [line for lines in files for line in lines]
    return table(
        spark, rows, "file_name string, feed string, line_no bigint, line_text string"
    )


def test_quarantines_invalid_lines_with_raw_text_and_reason(spark, tmp_path):
    invalid_lines = [
        DELIVERY_LINE + ",1",
        f'"{DELIVERY_LINE}',
        DELIVERY_LINE[:-1] + "-2",
        HISTORY_HEADER,
    ]
    store = FeedStore(spark, str(tmp_path), "history")
    store.load(
        make_lines_df(
            spark,
            make_line_rows(
                "a", "history", HISTORY_HEADER, DELIVERY_LINE, "", *invalid_lines
            ),
            make_line_rows(
                "b", "history", HISTORY_HEADER.replace("Semana", "Week"), DELIVERY_LINE
            ),
        )
    )
    assert rows_of(store.accepted()) == [("a", 2, 3, 1, 1, 1, 6, 1, 2, 20.5, 0, 0.0, 2)]
    assert rows_of(store.quarantined()) == [
        ("a", 4, invalid_lines[0], "bad_shape", "12 fields instead of 11"),
        ("a", 5, invalid_lines[1], "bad_shape", "broken quoting"),
        (
            "a",
            6,
            invalid_lines[2],
            "bad_value",
            "Demanda_uni_equil is not a valid non-negative int",
        ),
        ("a", 7, invalid_lines[3], "bad_value", "Semana is not a valid int"),
        ("b", 2, DELIVERY_LINE, "bad_header", "header lacks Semana"),
    ]
    assert any(path.parent.name == "week_num=3" for path in list_data_files(tmp_path))


def test_file_is_loaded_exactly_once_after_job_failure(spark, tmp_path):
    first_file = make_line_rows(
        "a", "history", HISTORY_HEADER, DELIVERY_LINE, DELIVERY_LINE, "x"
    )
    second_file = make_line_rows("b", "history", HISTORY_HEADER, DELIVERY_LINE)

    def load_and_count(*files):
        store = FeedStore(spark, str(tmp_path), "history")
        store.load(make_lines_df(spark, *files))
        return store.accepted().count(), store.quarantined().count()

    assert load_and_count(first_file) == (2, 1)
    with stop_before_commit(), pytest.raises(SimulatedJobFailure):
        load_and_count(first_file, second_file)
    assert load_and_count(first_file, second_file) == (3, 1)
    written_files = list_data_files(tmp_path)
    assert load_and_count(first_file, second_file) == (3, 1)
    assert list_data_files(tmp_path) == written_files


@pytest.mark.parametrize("loads", [["ab"], ["b", "ab"], ["a", "b"]])
def test_request_id_deduplication_keeps_first_line_regardless_of_load_order(
    spark, tmp_path, loads
):
    earlier_lines = [f"{n},11,1,1,1,1,1" for n in (1, 2, "02")]
    files = {
        "a": make_line_rows("a", "request", REQUEST_HEADER, *earlier_lines),
        "b": make_line_rows(
            "b", "request", REQUEST_HEADER, "1,10,1,1,1,1,1", "3,10,1,1,1,1,1"
        ),
    }
    store = FeedStore(spark, str(tmp_path), "request")
    for file_names in loads:
        store.load(make_lines_df(spark, *(files[name] for name in file_names)))
    assert rows_of(store.accepted().select("id", "week_num")) == [
        (1, 11),
        (2, 11),
        (3, 10),
    ]
    assert rows_of(store.quarantined()) == [
        ("a", 4, "02,11,1,1,1,1,1", "repeated_id", "id first used in a, line 3"),
        ("b", 2, "1,10,1,1,1,1,1", "repeated_id", "id first used in a, line 2"),
    ]


def test_every_line_is_either_accepted_or_quarantined(spark, awkward_dir):
    queries = [
        ingestion_sql.ACCEPTED_HISTORY,
        ingestion_sql.ACCEPTED_REQUESTS,
        ingestion_sql.ACCEPTED_CLIENTS,
    ]
    accepted_sql = " UNION ALL ".join(
        f"SELECT file_name, line_no FROM ({sql})" for sql in queries
    )
    rejected_sql = f"""
        SELECT feed, file_name, line_no, line_text
        FROM csv_lines ANTI JOIN ({accepted_sql}) USING (file_name, line_no)
        WHERE line_no > 1 AND line_text NOT IN ('', chr(13)) AND feed <> 'notes'"""
    rejected_df = ingestion.quarantined_lines(spark, awkward_dir)
    assert run_sql(awkward_dir, rejected_sql).num_rows > 50
    assert_matches_sql(rejected_df.drop("reason", "detail"), awkward_dir, rejected_sql)
    assert rejected_df.filter("reason IS NULL OR detail IS NULL").isEmpty()


def test_ingests_deliveries_from_raw_csv_files(spark, tmp_path):
    landing_dir = tmp_path / "deliveries" / "client"
    landing_dir.mkdir(parents=True)
    (landing_dir / "a.csv").write_bytes(
        f'{BOM}Cliente_ID,NombreCliente\r\n\r\n5,"A\rB"\r\nx,C'.encode()
    )
    (landing_dir / "b.csv").write_bytes(b"NombreCliente,Cliente_ID\nD,6\n")
    accepted_df = ingestion.ingest_clients_csv(spark, str(tmp_path))
    assert [(name[-5:], *rest) for name, *rest in rows_of(accepted_df)] == [
        ("a.csv", 3, 5, "A\rB"),
        ("b.csv", 2, 6, "D"),
    ]


def test_merge_new_clients_is_idempotent(spark, awkward_dir, tmp_path):
    ingestion.merge_new_clients(spark, awkward_dir, str(tmp_path))
    rerun_df = ingestion.merge_new_clients(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, awkward_dir, ingestion_sql.MERGED_CLIENTS)
