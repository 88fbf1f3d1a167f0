"""Tests for the workspace, versioned folders, keyed tables and date-partitioned tables."""

from contextvars import Context
from types import SimpleNamespace

import pytest

from pedalflow.storage import dated, filesystem, keyed
from pedalflow.storage.versions import VersionedFolder
from pedalflow.storage.workspace import disposable_workspace, materialize, workspace
from tests.rows import tuples


def test_disposable_workspace_deletes_only_its_materialized_files(spark):
    retained_df = materialize(spark.range(3))
    with disposable_workspace(spark):
        paths = materialize(spark.range(5)).inputFiles()
    assert paths and all(
        workspace(spark).removeprefix("file:") in path for path in paths
    )
    assert not any(filesystem.exists(spark, path) for path in paths)
    assert retained_df.count() == 3


@pytest.mark.parametrize(
    "settings, folder",
    [
        ({"spark.checkpoint.dir": "hdfs:/shared"}, "hdfs:/shared"),
        ({}, "hdfs:/tables/_workspace"),
    ],
)
def test_workspace_uses_checkpoint_dir_or_falls_back_to_warehouse(settings, folder):
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:/tables/", **settings},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    assert Context().run(workspace, session) == folder


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "neighbour").touch()
    with filesystem.temporary_folder(spark, str(tmp_path), "scratch") as folder:
        filesystem.make_folder(spark, f"{folder}/inner")
    assert filesystem.list_names(spark, str(tmp_path)) == ["neighbour"]


def test_version_writes_are_atomic_and_idempotent(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path), "id bigint")
    with pytest.raises(RuntimeError), folder.writing() as path:
        spark.range(9).write.parquet(path)
        raise RuntimeError("stopped")
    assert folder.versions() == [] and folder.latest().count() == 0

    folder.write(spark.range(1))
    folder.write(spark.range(9), version=0)
    folder.write(spark.range(2))
    assert tuples(folder.read(), "version", "id") == [(0, 0), (1, 0), (1, 1)]
    assert folder.latest().count() == 2 and folder.latest(before=1).count() == 1


@pytest.mark.parametrize(
    "kind, earlier, final",
    [
        (keyed.UpsertTable, [(0, 1), (1, 2), (2, 2)], [(0, 4), (1, 5), (2, 5), (3, 3)]),
        (keyed.SumTable, [(0, 1), (1, 3), (2, 2)], [(0, 5), (1, 12), (2, 10), (3, 3)]),
    ],
)
def test_keyed_tables_merge_changes_across_full_snapshots(
    spark, tmp_path, monkeypatch, kind, earlier, final
):
    monkeypatch.setattr(keyed, "FULL_COPY_EVERY", 3)
    table = kind(spark, str(tmp_path), ["id"], "id bigint, n bigint")
    for version in range(5):
        table.commit(
            spark.range(version % 3, version % 3 + 2).selectExpr(
                "id", f"{version + 1}L AS n"
            )
        )
    assert tuples(table.read(before=2)) == earlier
    assert tuples(table.read()) == final
    assert tuples(table.read(where="id = 1")) == [final[1]]
    assert not any("version=2" in path for path in table.read().inputFiles())


@pytest.mark.parametrize(
    "fold, amounts",
    [
        (dated.keep_all, [0, 1, 2, 3]),
        (dated.upsert_by_key(["id"]), [3]),
        (dated.sum_by_key(["id"], "n"), [6]),
    ],
)
def test_date_partitioned_table_compacts_only_frequently_updated_weeks(
    spark, tmp_path, monkeypatch, fold, amounts
):
    monkeypatch.setattr(dated, "MAX_PIECES", 2)
    table = dated.DatePartitionedTable(
        spark, str(tmp_path), "id bigint, date date, n bigint", fold
    )
    for version in [0, 1, 2, 2, 3]:
        days_df = spark.range(-1, 0 if version else 200, 100, 1)
        table.commit(
            days_df.selectExpr(
                "id", "date_from_unix_date(id) AS date", f"{version}L AS n"
            ),
            version,
        )
    updated_df = table.read_days([-1], before=4)
    unchanged_df = table.read_days([99], before=4)
    assert (
        tuples(updated_df, "n") == list(zip(amounts))
        and len(updated_df.inputFiles()) == 2
    )
    assert ["version=0" in path for path in unchanged_df.inputFiles()] == [True]
    assert tuples(table.read_days([-1], before=1), "n") == [(0,)]
    assert table.read().count() == len(amounts) + 2
