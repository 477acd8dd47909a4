"""Tests for outputs, stored tables and scratch space under reruns, batch replays and failures."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfcast.sources.filesystem import Location
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.receipts import run_unless_done
from shelfcast.sources.scratch import materialize, get_scratch_root
from shelfcast.sources.stored import KeyedTable, StoredTable
from tests.made_up import EDGE_CASE_NAMES, HUGE_ID
from tests.support import (
    SimulatedJobFailure,
    list_data_files,
    rows_of,
    stop_before_commit,
    table,
)


def make_weekly_df(spark, *rows):
    return table(spark, rows, "week_num int, name string")


def test_overwrite_replaces_only_target_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    folder = OutputFolder(spark, str(tmp_path))
    folder.write("rows", make_weekly_df(spark, (3, "a"), (4, "b")), ["week_num"])
    assert rows_of(
        folder.write("rows", make_weekly_df(spark, (5, "c")), ["week_num"])
    ) == [(5, "c")]
    assert folder.write("rows", make_weekly_df(spark), ["week_num"]).columns == [
        "week_num",
        "name",
    ]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_partitions_can_be_read_individually(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    folder.write("rows", make_weekly_df(spark, (3, "a"), (4, "b")), ["week_num"])
    assert list(map(rows_of, folder.read_partitions("rows", "week_num", [4, 5]))) == [
        [("b",)],
        [],
    ]


def test_reading_incomplete_output_fails(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    with stop_before_commit(), pytest.raises(SimulatedJobFailure):
        folder.write("rows", make_weekly_df(spark, (3, "a")))
    with pytest.raises(FileNotFoundError, match="not written to its end"):
        folder.read("rows")


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    rows = [
        (HUGE_ID + n, n / 3e7, name)
        for n, name in enumerate([*EDGE_CASE_NAMES, "A\r", " B "])
    ]
    df = table(spark, rows, "id bigint, share double, name string")
    folder = OutputFolder(spark, str(tmp_path))
    for _ in range(2):
        folder.write_csv("rows", df)
    expected = [(row_id, share, name or None) for row_id, share, name in rows]
    assert rows_of(folder.read_csv("rows", df.schema)) == expected
    assert rows_of(folder.read_csv("rows")) == expected


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).append(make_weekly_df(spark, (3, "a")))
    with stop_before_commit(), pytest.raises(SimulatedJobFailure):
        StoredTable(spark, str(tmp_path)).append(make_weekly_df(spark, (4, "b")))
    reopened_table = StoredTable(spark, str(tmp_path))
    assert rows_of(reopened_table.read()) == [(3, "a")]
    reopened_table.append(make_weekly_df(spark, (4, "b")))
    assert rows_of(reopened_table.read()) == [(3, "a"), (4, "b")]


def test_batch_replay_is_idempotent(spark, tmp_path):
    for batch_id in (0, 1, 1):
        StoredTable(spark, str(tmp_path)).append(
            make_weekly_df(spark, (batch_id, "a")), batch_id
        )
    assert rows_of(StoredTable(spark, str(tmp_path)).read()) == [(0, "a"), (1, "a")]


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    second_writer = StoredTable(spark, str(tmp_path))
    first_writer.append(make_weekly_df(spark, (3, "a")))
    with pytest.raises(FileExistsError):
        second_writer.append(make_weekly_df(spark, (4, "b")))


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, tmp_path
):
    stored_table = StoredTable(spark, str(tmp_path), ["week_num"])
    stored_table.append(make_weekly_df(spark, (1, "a"), (2, "b"), (11, "c")))
    stored_table.replace_partitions(make_weekly_df(spark, (1, "new")), [1, 2])
    assert rows_of(stored_table.read()) == [(1, "new"), (11, "c")]


def test_writer_deletes_only_its_own_stale_files(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(make_weekly_df(spark, (0, "earlier run")))
    previous_run_files = list_data_files(tmp_path)
    stored_table = StoredTable(spark, str(tmp_path))
    for week in range(1, 6):
        stored_table.replace(make_weekly_df(spark, (week, "a")))
    assert previous_run_files < list_data_files(tmp_path)
    assert len(list((tmp_path / "data").iterdir())) == 3


def test_appends_are_compacted_in_tiers(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), ["week_num"], compact_after=2)
    write_counts = []
    for batch_id in range(7):
        stored_table.append(
            make_weekly_df(spark, (batch_id % 2, f"row {batch_id}")), batch_id
        )
        write_counts.append(stored_table.n_writes())
    stored_table.append(make_weekly_df(spark, (0, "replayed")), 6)
    assert write_counts == [1, 1, 2, 1, 2, 2, 3]
    assert rows_of(stored_table.read()) == sorted((n % 2, f"row {n}") for n in range(7))


def test_upserts_keep_latest_row_per_key_across_merges(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["week_num"], merge_after=2)
    expected = {}
    for step in range(5):
        changes = {None: f"null {step}", step // 2: f"step {step}"}
        keyed_table.upsert(make_weekly_df(spark, *changes.items()))
        expected |= changes
        assert sorted(keyed_table.read().collect(), key=str) == sorted(
            make_weekly_df(spark, *expected.items()).collect(), key=str
        )


def test_step_reruns_when_settings_inputs_or_outputs_change(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path / "out"))
    source = tmp_path / "in.txt"

    def run_or_skip(settings):
        def copy_source():
            folder.write("copy", spark.read.text(str(source)))

        return run_unless_done(
            folder, "copy", copy_source, [str(source)], [folder.path("copy")], settings
        )

    source.write_text("one")
    assert [run_or_skip("a"), run_or_skip("a"), run_or_skip("b"), run_or_skip("a")] == [
        False,
        True,
        False,
        False,
    ]
    source.write_text("another")
    assert [run_or_skip("a"), run_or_skip("a")] == [False, True]
    list_data_files(tmp_path / "out").pop().write_bytes(b"cut short")
    assert [run_or_skip("a"), run_or_skip("a")] == [False, True]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3).select(F.col("id") * 2))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_published_file_cannot_be_overwritten(spark, tmp_path):
    location = Location(spark, str(tmp_path)) / "note.json"
    location.publish_text("señal")
    with pytest.raises(FileExistsError):
        location.publish_text("other")
    assert location.read_text() == "señal"
