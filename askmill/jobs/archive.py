"""Load newly landed CSV snapshots into the typed archive that the history, upsert and audit jobs read."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.functions.cells import parse_integer
from askmill.functions.names import saved_at
from askmill.functions.owners import with_owner
from askmill.operators.running import sum_before, with_row_number, with_window_measures
from askmill.operators.skew import lookup_join
from askmill.schema import QUESTION_COLUMNS, SNAPSHOT_PATTERN, TABLE_SCHEMAS
from askmill.sources.csv_records import (
    get_cell,
    read_csv_records,
    has_extra_cells,
    is_valid_record,
    typed_cell,
)
from askmill.sources.snapshots import SnapshotSet, with_logged_arrival_times
from askmill.sources.storage import checkpoint, temporary_table
from askmill.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_SNAPSHOT_KEY = ["root_rank", "file_name"]


class Archive:
    """The tables in an archive folder: the ``rows`` of all snapshots, their ``manifest`` and a ``quarantine``.

    ``loading`` acts as a write-ahead log: a load records its files there first and commits them to the manifest
    last, all under one version. After an interruption, the next load finishes those files before discovering new ones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        manifest_schema = TABLE_SCHEMAS["snapshot_manifest"]
        quarantine_schema = "file_path string, record_no bigint, header array<string>, cells array<string>"
        self.manifest = VersionedTable(
            spark, f"{folder}/manifest", manifest_schema, ["snapshot_id"]
        )
        self.rows = VersionedTable(
            spark, f"{folder}/rows", TABLE_SCHEMAS["snapshot_rows"]
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", quarantine_schema
        )
        self.loading = VersionedTable(
            spark,
            f"{folder}/loading",
            f"{manifest_schema}, file_path string, size bigint",
        )


def load_archive(
    spark: SparkSession,
    roots: Sequence[str],
    pattern: str = SNAPSHOT_PATTERN,
    *,
    folder: str,
    landing_log: DataFrame | None = None,
) -> Archive:
    """Load the snapshots missing from the manifest, including empty ones, assigning each a new, stable ``snapshot_id``.

    A snapshot is identified by its root's position in ``roots`` and its name. Its arrival time is its modification
    time, unless ``landing_log`` has a ``landed_at`` for its ``file_path``, relative to the first root.
    """
    archive = Archive(spark, folder)
    if archive.loading.next_version() > archive.manifest.next_version():
        _commit_load(archive)
    files = with_logged_arrival_times(
        SnapshotSet(spark, roots, pattern).files, landing_log, roots[0]
    )
    manifest = archive.manifest.read()
    files = checkpoint(
        files.withColumnRenamed("snapshot", "file_name").join(
            manifest, _SNAPSHOT_KEY, "left_anti"
        )
    )
    if not files.isEmpty():
        last_id = manifest.agg(F.max("snapshot_id")).first()[0] or 0
        snapshots = files.groupBy(_SNAPSHOT_KEY).agg(
            F.max("landed_at").alias("landed_at")
        )
        snapshots = with_row_number(
            snapshots, "arrival", ["landed_at", *_SNAPSHOT_KEY], sample_from=files
        ).withColumns(
            {
                "snapshot_id": F.col("arrival") + last_id,
                "saved_at": saved_at("file_name"),
            }
        )
        archive.loading.replace(files.drop("landed_at").join(snapshots, _SNAPSHOT_KEY))
        _commit_load(archive)
    return archive


def _commit_load(archive: Archive) -> None:
    version = archive.manifest.next_version()
    files = archive.loading.read()
    fetched_at = F.coalesce("saved_at", "landed_at").alias("fetched_at")
    with temporary_table(
        read_csv_records(files.select("snapshot_id", fetched_at, "file_path", "size"))
    ) as records:
        archive.quarantine.append(records.filter(has_extra_cells()), version)
        # Number the records of a multi-part snapshot consecutively across its part files.
        parts = records.groupBy("snapshot_id", "file_path").agg(
            F.max("record_no").alias("n_records")
        )
        parts = with_window_measures(
            parts,
            ["snapshot_id"],
            ["file_path"],
            files,
            rows_before=sum_before("n_records"),
        )
        part_offsets = checkpoint(
            parts.filter("rows_before > 0").select("file_path", "rows_before")
        )
        valid_records = lookup_join(
            records.filter(is_valid_record()),
            part_offsets,
            ["file_path"],
            ["record_no"],
            "left",
            records,
        )
        valid_records = with_owner(valid_records, get_cell("owner")).select(
            "snapshot_id",
            (F.zeroifnull("rows_before") + F.col("record_no")).alias("row_pos"),
            "fetched_at",
            *map(typed_cell, QUESTION_COLUMNS),
            parse_integer(get_cell("last_activity_date")).alias("last_activity_date"),
            F.col("owner.user_id").alias("owner_id"),
        )
        archive.rows.append(valid_records, version)
    archive.manifest.append(files.drop("file_path", "size").distinct(), version)
    log.info("finished load %d of the archive at %s", version, archive.rows.path)
