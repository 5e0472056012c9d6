"""Tests for file-backed tables, database tables and the shared folder."""

import random
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import rows
from tests.odd_tables import create_df
from tillwind.sinks import table as table_module
from tillwind.sinks.compaction import compact_files, file_sizes
from tillwind.sinks.export import read_with_positions, write_sorted
from tillwind.sinks.keyed import KeyedTable
from tillwind.sinks.table import Partitioning, Table
from tillwind.sinks.views import publish_view
from tillwind.workspace import get_shared_folder

BY_TENS = Partitioning("tens", "key DIV 10")


@pytest.fixture
def frame(spark):
    return lambda *pairs: create_df(spark, list(pairs), "key bigint, amount bigint")


def test_replace_and_append(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame((1, 1)))
    table.replace(frame((2, 2)))
    table.append(frame((2, 2)))
    for _ in range(2):
        table.append(frame((3, 3)), batch="monday")
        table.compact()
    assert rows(Table(spark, str(tmp_path)).read()) == [(2, 2), (2, 2), (3, 3)]
    assert len(table.folders()) == 1
    with pytest.raises(ValueError, match="differ from those stored"):
        table.append(frame((4, 4)).drop("amount"))


def test_micro_batch_appends_are_idempotent_across_table_instances(
    spark, frame, tmp_path
):
    for batch_id in [0, 0, 1, 2, 2, 3, 4, 5, 1]:
        Table(spark, str(tmp_path)).append(frame((batch_id, 1)), batch_id)
    assert rows(Table(spark, str(tmp_path)).read()) == [
        (batch_id, 1) for batch_id in range(6)
    ]


def test_replace_retains_files_and_reports_superseded_folders(spark, frame, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    table = Table(spark, str(tmp_path), BY_TENS)
    table.replace(frame((1, 1)))
    snapshot_df = table.read()
    files_before = set(tmp_path.rglob("*"))
    table.replace(frame())
    assert files_before <= set(tmp_path.rglob("*"))
    assert (rows(snapshot_df), rows(table.read())) == ([(1, 1, 0)], [])
    assert len(table.superseded_folders()) == 2


def test_merge_rewrites_only_affected_partitions(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), BY_TENS)
    table.accumulate(frame((1, 1), (11, 1), (None, 1)), ["key"], "first")
    unaffected_folders = table.folders({"tens=1"})
    table.accumulate(frame((1, 5), (2, 5), (None, 5)), ["key"], "second")
    assert rows(table.read()) == [(1, 6, 0), (11, 1, 1), (2, 5, 0), (None, 6, None)]
    assert table.folders({"tens=1"}) == unaffected_folders


def test_interrupted_merge_preserves_last_committed_state(
    spark, frame, tmp_path, stop_before
):
    def open_table():
        return Table(spark, f"{tmp_path}/sums", BY_TENS)

    open_table().accumulate(frame((1, 1)), ["key"], "first")
    with stop_before("sums", 2):
        open_table().accumulate(frame((1, 2), (11, 2)), ["key"], "second")
    assert rows(open_table().read()) == [(1, 1, 0)]
    for _ in range(2):
        open_table().accumulate(frame((1, 2), (11, 2)), ["key"], "second")
    assert rows(open_table().read()) == [(1, 3, 0), (11, 2, 1)]


def test_table_keeps_stored_partitioning_and_rejects_stale_writer(
    spark, frame, tmp_path
):
    stale_writer = Table(spark, str(tmp_path))
    Table(spark, str(tmp_path), BY_TENS).append(frame((1, 1)))
    assert (
        Table(spark, str(tmp_path), Partitioning("tens", "key DIV 7")).partitioning
        == BY_TENS
    )
    with pytest.raises(FileExistsError):
        stale_writer.append(frame((2, 2)))


def test_commit_size_stays_bounded_and_large_appends_are_not_rewritten(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_CHANGES", 3)
    table = Table(spark, str(tmp_path))
    table.append(spark.range(100, 50_000).selectExpr("id AS key", "0L AS amount"))
    (backfill_folder,) = table.folders()
    for batch_id in [*range(12), 0, 5]:
        Table(spark, str(tmp_path)).append(frame((batch_id, 1)), f"delivery {batch_id}")
    table = Table(spark, str(tmp_path))
    assert rows(table.read().selectExpr("count(*)", "sum(amount)")) == [(49_912, 12)]
    assert backfill_folder in table.folders() and len(table.folders()) <= 3
    commit_sizes = [
        path.stat().st_size for path in sorted(tmp_path.glob("commits/*.json"))
    ]
    assert max(commit_sizes) <= commit_sizes[3] + 2


def test_keyed_table_applies_inserts_updates_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_CHANGES", 2)
    rng, expected = random.Random(1), []
    for batch_id in range(6):
        owners = rng.sample(range(5), 3)
        new_rows = [
            (owner, part, rng.choice([1, None]))
            for owner in owners
            for part in range(4)
            if rng.random() < 0.6
        ]
        expected = [row for row in expected if row[0] not in owners] + new_rows
        keyed_table = KeyedTable(spark, str(tmp_path), ["owner", "part"], buckets=2)
        versions = keyed_table.versions_of(
            create_df(spark, [(owner,) for owner in owners], "owner bigint")
        )
        keyed_table.revise(
            versions,
            create_df(spark, new_rows, "owner bigint, part int, value int"),
            batch_id,
        )
        assert rows(keyed_table.read()) == sorted(expected)


def test_replace_owners_preserves_other_owners_for_small_and_large_batches(
    spark, tmp_path
):
    rng, expected = random.Random(2), []
    for batch_id, owners in enumerate([range(10), [0, 1], range(1, 12), [5], []]):
        new_rows = [
            (owner, part, rng.choice([1, None]))
            for owner in owners
            for part in range(4)
            if rng.random() < 0.6
        ]
        expected = [row for row in expected if row[0] not in owners] + new_rows
        keyed_table = KeyedTable(spark, str(tmp_path), ["owner", "part"], buckets=1)
        owners_df = create_df(spark, [(owner,) for owner in owners], "owner bigint")
        keyed_table.replace_owners(
            owners_df,
            create_df(spark, new_rows, "owner bigint, part int, value int"),
            batch_id,
        )
        assert sorted(rows(keyed_table.read())) == sorted(expected)
    assert len(keyed_table.table.folders()) == 2


def test_compaction_preserves_rows_and_skips_compacted_partitions(
    spark, frame, tmp_path, stop_before
):
    def open_table():
        return Table(spark, f"{tmp_path}/sums", BY_TENS)

    open_table().append(frame((11, 0)))
    for _ in range(3):
        open_table().append(frame((1, 1), (None, 1)))
    open_table().append(
        spark.range(0, 30_000, 1, 8).selectExpr("20L AS key", "xxhash64(id) AS amount")
    )
    rows_before = rows(open_table().read())
    compacted_folders = open_table().folders({"tens=1"})
    with stop_before("sums", 6):
        compact_files(open_table(), 100_000)
    assert len(compact_files(open_table(), 100_000)) == 3
    assert [len(sizes) for sizes in file_sizes(open_table()).values()] == [1, 1, 3, 1]
    assert (
        rows(open_table().read()) == rows_before
        and open_table().folders({"tens=1"}) == compacted_folders
    )
    assert compact_files(open_table(), 100_000) == []


def test_published_view_exposes_only_current_rows(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), BY_TENS)
    table.accumulate(frame((1, 1), (11, 1), (None, 1)), ["key"])
    table.accumulate(frame((None, 5)), ["key"])
    table.accumulate(frame((1, 5)), ["key"])
    publish_view(table, "published", "sums")
    assert rows(spark.sql("SELECT * FROM published.sums")) == [
        (1, 6, 0),
        (11, 1, 1),
        (None, 6, None),
    ]
    table.replace(frame())
    assert rows(publish_view(table, "published", "sums")) == []


@pytest.mark.parametrize("source", ["computed", "json"])
def test_sorted_export_supports_non_parquet_sources(spark, frame, tmp_path, source):
    df = frame((2, 0), (1, 0), (2, 0))
    if source == "json":
        df.write.json(f"{tmp_path}/lines")
        df = spark.read.schema(df.schema).json(f"{tmp_path}/lines")
    table = Table(spark, f"{tmp_path}/export")
    write_sorted(df, ["key"], table)
    assert rows(read_with_positions(table)) == [(1, 1, 0), (2, 2, 0), (3, 2, 0)]


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert (
        get_shared_folder(make_fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert Path(get_shared_folder(make_fake_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", None))
