"""Tests for scratch storage and versioned tables."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from askmill.session import setting
from askmill.sources import storage, versioned
from tests.support import count_scanned_rows, create_df, collect_sorted_tuples

SCHEMA = "key int, value string"


@pytest.fixture
def keyed(spark, tmp_path):
    return versioned.VersionedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(storage.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert storage.create_scratch_folder(spark, "job").startswith(
        f"{storage.qualify_path(spark, checkpoint_dir)}/job-"
    )


def test_scratch_tables_are_deleted_after_result_is_materialized(spark):
    files = []

    @storage.frees_scratch
    def double_ids():
        scratch_df = storage.materialize(spark.range(3))
        files.extend(
            Path(file.removeprefix("file:")) for file in scratch_df.inputFiles()
        )
        assert all(file.exists() for file in files)
        return scratch_df.selectExpr("2 * id AS id")

    assert (
        collect_sorted_tuples(double_ids()) == [(0,), (2,), (4,)]
        and files
        and not any(file.exists() for file in files)
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=storage.CHECKPOINT_SETTING):
        storage.get_checkpoint_folder(cluster_session)


def test_add_upserts_rows_by_key(spark, keyed):
    assert collect_sorted_tuples(keyed.read()) == []
    for rows in ([(1, "a"), (2, "a")], [(2, "b"), (3, "b")], [(3, None)]):
        keyed.add(create_df(spark, SCHEMA, rows))
    assert collect_sorted_tuples(keyed.read()) == [(1, "a"), (2, "b"), (3, None)]
    assert collect_sorted_tuples(keyed.read(before=2)) == [(1, "a"), (2, "b"), (3, "b")]
    with pytest.raises(ValueError, match="no longer"):
        keyed.read(before=1)
    assert collect_sorted_tuples(
        keyed.lookup(create_df(spark, "key int", [(2,), (2,), (9,)]))
    ) == [(2, "b")]


def test_count_scans_only_files_without_manifest_row_counts(spark, keyed):
    assert keyed.count() == 0
    keyed.add(create_df(spark, SCHEMA, [(1, "a"), (2, None)]))
    assert keyed.count() == 2 and count_scanned_rows(spark, keyed.count) == 0

    manifest_path = Path(keyed.path, "files-0.json")
    manifest = json.loads(manifest_path.read_text())
    storage.write_json(
        spark,
        str(manifest_path),
        manifest | {"files": [file[:4] for file in manifest["files"]]},
    )
    keyed.append(create_df(spark, SCHEMA, [(3, "b")]))
    assert keyed.count() == 3 and count_scanned_rows(spark, keyed.count) == 2


def test_add_is_idempotent_per_version(spark, tmp_path):
    table = versioned.VersionedTable(spark, str(tmp_path), SCHEMA)
    for version in (0, 4, 4):
        table.add(create_df(spark, SCHEMA, [(1, "a")]), version)
    assert table.read().count() == 2


def test_failed_write_leaves_table_unchanged(spark, keyed):
    keyed.add(create_df(spark, SCHEMA, [(1, "a")]))
    failing_col = F.when(
        F.col("id") == 7, F.raise_error(F.lit("stopped midway"))
    ).otherwise("b")
    with pytest.raises(Exception, match="stopped midway"):
        keyed.add(
            spark.range(8).select(
                F.col("id").cast("int").alias("key"), failing_col.alias("value")
            )
        )
    assert collect_sorted_tuples(keyed.read()) == [(1, "a")]
    assert keyed.add(create_df(spark, SCHEMA, [(1, "c")])) == 1
    assert collect_sorted_tuples(keyed.read()) == [(1, "c")]


def test_interrupted_manifest_write_leaves_table_unchanged(spark, keyed):
    keyed.add(create_df(spark, SCHEMA, [(1, "a")]))
    Path(keyed.path, "files-1.json").write_text('{"version": 1, "files": [["cut short')
    assert (
        collect_sorted_tuples(keyed.read()) == [(1, "a")]
        and keyed.add(create_df(spark, SCHEMA, [(1, "b")])) == 1
    )
    assert collect_sorted_tuples(keyed.read()) == [(1, "b")]


def test_upsert_reads_and_rewrites_only_affected_files(
    spark, keyed, monkeypatch, capsys
):
    monkeypatch.setattr(versioned, "ROWS_PER_FILE", 10)
    keyed.add(create_df(spark, SCHEMA, [(key, "old") for key in range(200)]))
    files_before = set(keyed.read().inputFiles())
    updates_df = create_df(spark, SCHEMA, [(0, "new"), (199, "new"), (500, "new")])
    assert (len(files_before), len(keyed.near(updates_df).inputFiles())) == (20, 2)
    assert collect_sorted_tuples(
        keyed.near(create_df(spark, SCHEMA, [(100, "")]), reach=1), "key"
    ) == [(key,) for key in range(90, 110)]

    keyed.add(updates_df)
    assert len(files_before - set(keyed.read().inputFiles())) == 2
    assert (
        collect_sorted_tuples(keyed.read().filter("value = 'new'"))
        == collect_sorted_tuples(updates_df)
        and keyed.read().count() == 201
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        keyed.read().explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("keys", [["key"], []])
def test_folder_count_stays_bounded_across_writes(spark, tmp_path, monkeypatch, keys):
    monkeypatch.setattr(versioned, "MAX_SMALL_FILES", 2)
    versioned.VersionedTable(spark, str(tmp_path), SCHEMA, keys).add(
        create_df(spark, SCHEMA, [(0, "a")])
    )
    (previous_run_dir,) = tmp_path.glob("step-*")
    table = versioned.VersionedTable(spark, str(tmp_path), SCHEMA, keys)
    for n in range(1, 10):
        table.add(create_df(spark, SCHEMA, [(n, "a")]))
        assert len(list(tmp_path.glob("step-*"))) <= 5
    assert collect_sorted_tuples(table.read()) == [(n, "a") for n in range(10)]
    assert table.superseded_folders() == [str(previous_run_dir)]
