"""Test loading snapshots into the typed archive. All files, including their malformed records, are synthetic."""

import os

import pytest

from askmill.jobs.archive import load_archive
from askmill.sources.versioned import VersionedTable
from tests.support import (
    parse_utc_datetime,
    write_snapshot_files,
    to_epoch_seconds,
    collect_sorted_tuples,
)

EARLY_FILES = {
    "raw_3_20260102_0900.csv": "question_id,owner\n1.0,{'user_id': 7}\n\n2,too,long\n1,{'user_id': 8\n",
    "data/raw_0_20260231_0900.csv": "",
}
LATE_FILES = {
    "data/raw_parts.csv/part-0.csv": "last_activity_date\n5\nx\n",
    "data/raw_parts.csv/part-1.csv": 'owner\n"{""user_id"": 9}"\n',
}
LANDED = "2026-03-01 12:00"
SAVED = parse_utc_datetime("2026-01-02 09:00")


def test_load_is_incremental_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    def write_and_load(files):
        roots = write_snapshot_files(tmp_path / "top", files)
        for name in files:
            os.utime(tmp_path / "top" / name, (0, to_epoch_seconds(LANDED)))
        return load_archive(spark, roots, folder=str(tmp_path / "archive"))

    original_append = VersionedTable.append

    def fail_on_manifest_append(table, rows, version):
        if table.path.endswith("manifest"):
            raise InterruptedError
        return original_append(table, rows, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "append", fail_on_manifest_append)
        write_and_load(EARLY_FILES)
    write_and_load(LATE_FILES)
    archive = write_and_load({})

    assert collect_sorted_tuples(archive.manifest.read()) == [
        (1, 0, "raw_3_20260102_0900.csv", SAVED, parse_utc_datetime(LANDED)),
        (2, 1, "raw_0_20260231_0900.csv", None, parse_utc_datetime(LANDED)),
        (3, 1, "raw_parts.csv", None, parse_utc_datetime(LANDED)),
    ]
    columns = (
        "snapshot_id",
        "row_pos",
        "fetched_at",
        "question_id",
        "last_activity_date",
        "owner_id",
    )
    assert collect_sorted_tuples(archive.rows.read(), *columns) == [
        (1, 1, SAVED, 1, None, 7),
        (1, 3, SAVED, 1, None, None),
        (3, 1, parse_utc_datetime(LANDED), None, 5, None),
        (3, 2, parse_utc_datetime(LANDED), None, None, None),
        (3, 3, parse_utc_datetime(LANDED), None, None, 9),
    ]
    assert collect_sorted_tuples(archive.quarantine.read(), "record_no", "cells") == [
        (2, ["2", "too", "long"])
    ]
