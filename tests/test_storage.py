"""Tests for output folders, shared scratch space and versioned tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from leadfunnel.operators import joins
from leadfunnel.sources import folders
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import create_scratch_folder, shared_root, work_folder
from leadfunnel.sources.versioned import VersionedTable
from tests.comparison import collect_tuples
from tests.faults import stopped_while_writing

SCHEMA = "name STRING, amount INT"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA).coalesce(1)


def make_stub_session(master: str, checkpoint_dir: str | None):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_root_uses_configured_checkpoint_dir():
    assert shared_root(make_stub_session("yarn", "hdfs:///shared")) == "hdfs:///shared"


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(shared_root(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_stub_session("yarn", None))


def test_scratch_folder_is_unique_per_run(spark):
    assert (
        create_scratch_folder(spark, "job").root
        != create_scratch_folder(spark, "job").root
    )


def test_work_folder_is_removed_on_job_failure(spark, rows):
    other_folder = create_scratch_folder(spark, "job")
    other_folder.write("kept", rows(("a", 1)))
    with pytest.raises(KeyError), work_folder(spark) as work:
        work.write("staged", rows(("b", 2)))
        raise KeyError
    assert work.names() == [] and other_folder.has("kept")


def test_overwrite_replaces_dataset_and_archives_previous_files(
    spark, output, rows, tmp_path
):
    output.write("report", rows(("old", 1)))
    assert collect_tuples(output.write("report", rows(("new", 2)))) == [("new", 2)]
    assert output.names() == ["report"]
    (archived_path,) = (tmp_path / "output" / "_replaced").iterdir()
    assert collect_tuples(spark.read.parquet(str(archived_path))) == [("old", 1)]


def test_failed_overwrite_preserves_previous_dataset(output, rows):
    output.write("report", rows(("old", 1)))
    with pytest.raises(Exception, match="bad row"):
        output.write(
            "report", rows(("new", 2)).filter("raise_error('bad row') IS NULL")
        )
    assert collect_tuples(output.read("report")) == [("old", 1)]


@pytest.mark.parametrize("moves_made", [0, 1])
def test_crash_during_file_move_leaves_new_dataset_readable(
    output, rows, monkeypatch, moves_made
):
    output.write("report", rows(("old", 1)))
    allowed_moves = [Folder._move] * moves_made
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(Folder, "_move", lambda *args: allowed_moves.pop()(*args))
        output.write("report", rows(("new", 2)))
    assert output.names() == ["report"] and collect_tuples(output.read("report")) == [
        ("new", 2)
    ]
    assert collect_tuples(output.write("report", rows(("newest", 3)))) == [
        ("newest", 3)
    ]
    assert output.location("report") == output.path("report")


def test_object_store_writes_avoid_renames(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(folders, "_OBJECT_STORES", ("file",))
    monkeypatch.setattr(Folder, "_move", pytest.fail)
    output = Folder(spark, str(tmp_path))
    for amount in range(3):
        output.write("report", rows(("a", amount)))
        assert collect_tuples(output.read("report")) == [("a", amount)]


def test_write_once_rewrites_only_incomplete_datasets(output, rows):
    with stopped_while_writing("/step"):
        output.write_once("step", lambda: rows(("partial", 0)))
    assert collect_tuples(output.write_once("step", lambda: rows(("whole", 1)))) == [
        ("whole", 1)
    ]
    assert collect_tuples(output.write_once("step", pytest.fail)) == [("whole", 1)]


@pytest.mark.parametrize(("compacted", "broadcast_bytes"), [(False, 10**6), (True, -1)])
def test_upserts_and_deletes_match_reference_dict(
    spark, output, rows, monkeypatch, compacted, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    table, expected, snapshots = VersionedTable(output, SCHEMA, ["name"]), {}, []
    batches = [
        {"a": 1, None: 2, "gone": 0},
        {"a": 0, "b": 3},
        {None: 4},
        {"a": 5, "b": 0},
        {},
    ]
    for version, batch in enumerate(batches):
        table.upsert(rows(*batch.items()), version, delete_where="amount = 0")
        expected = {
            name: amount for name, amount in (expected | batch).items() if amount
        }
        snapshots.append(sorted(expected.items(), key=str))
        if compacted:
            table.compact()
            assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2
    assert [
        sorted(collect_tuples(table.read(version)), key=str)
        for version in range(len(batches))
    ] == snapshots
    assert sorted(collect_tuples(spark.sql(table.as_sql())), key=str) == snapshots[-1]


def test_small_upserts_do_not_rewrite_or_shuffle_unchanged_rows(
    spark, output, rows, plan_of
):
    table = VersionedTable(output, SCHEMA, ["name"])
    table.replace(spark.range(1000).selectExpr("string(id) AS name", "0 AS amount"), 0)
    for version in range(1, 21):
        table.upsert(rows((str(version), version)), version)
    assert not table.compact()
    assert spark.read.parquet(*map(output.path, output.names())).count() == 1020
    assert collect_tuples(table.read().selectExpr("count(*)", "sum(amount)")) == [
        (1000, 210)
    ]
    plan = plan_of(table.read())
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("compacted", [False, True])
def test_latest_upsert_can_be_overwritten(output, rows, compacted):
    table = VersionedTable(output, SCHEMA, ["name"])
    for version, row in enumerate([("a", 0), ("a", 1), ("b", 2)]):
        table.upsert(rows(row), version)
    assert not compacted or table.compact()
    table.upsert(rows(("c", 3)), 2)
    assert sorted(collect_tuples(table.read())) == [("a", 1), ("c", 3)]


def test_superseded_excludes_versions_needed_to_retry_latest_write(output, rows):
    table = VersionedTable(output, SCHEMA, ["name"])
    for version in range(4):
        assert table.superseded() == []
        table.upsert(rows(("a", version)), version)
    assert table.compact() and not table.compact()
    assert table.superseded() == [output.path(name) for name in output.names()[:-2]]
    assert output.names()[-2:] == ["000000000002-full", "000000000003-changes"]


def test_append_is_atomic_and_idempotent_per_version(output, rows):
    table = VersionedTable(output, SCHEMA)
    assert table.latest_version() is None and table.read().isEmpty()
    table.append(rows(("a", 1)), 0)
    with stopped_while_writing("1-changes"):
        table.append(rows(("b", 2)), 1)
    assert table.latest_version() == 0 and collect_tuples(table.read()) == [("a", 1)]
    table.append(rows(("b", 2)), 1)
    table.append(rows(("b", 2)), 1)
    assert sorted(collect_tuples(table.read())) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError, match="can't go back"):
        table.append(rows(("c", 3)), 0)
