"""Incremental merge of incoming CSV snapshots."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.operators.dedupe import dedupe_by_key
from askmill.schema import QUESTION_COLUMNS, QUESTION_SCHEMA, SNAPSHOT_PATTERN
from askmill.sources import storage
from askmill.sources.csv_records import (
    read_csv_records,
    has_extra_cells,
    is_valid_record,
    typed_cell,
)
from askmill.sources.folder_watch import FolderWatchDataSource
from askmill.sources.listing import FILE_SCHEMA
from askmill.sources.snapshots import with_relative_paths, with_logged_arrival_times
from askmill.streaming.job import StreamJob


class SnapshotMerger(StreamJob):
    """Watch snapshot folders and append the first occurrence of each question to the dataset.

    Snapshots are discovered and parsed exactly as in a batch merge, so a writer should give a file a matching
    name only once it is complete. Files are ordered by arrival time (from ``landing_log`` if available,
    otherwise the modification time), then by path. ``subfolders`` are relative to ``top_folder``, as is
    ``file_path`` in both the log and the stored rows.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        top_folder: str,
        folder: str,
        pattern: str = SNAPSHOT_PATTERN,
        subfolders: Sequence[str] = ("data",),
        landing_log: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self.top_folder = storage.qualify_path(spark, top_folder)
        self.roots = [
            self.top_folder,
            *(f"{self.top_folder}/{name}" for name in subfolders),
        ]
        self.pattern = pattern
        self.landing_log = landing_log
        lineage_ddl = "file_path string, record_no bigint"
        self.files = self._table("files", f"{FILE_SCHEMA}, batch_id bigint")
        self.dataset = self._table(
            "dataset",
            f"{lineage_ddl}, {QUESTION_SCHEMA}",
            order="coalesce(question_id, 0)",
        )
        self.quarantine = self._table(
            "quarantine", f"{lineage_ddl}, header array<string>, cells array<string>"
        )

    def stream(self) -> DataFrame:
        self.spark.dataSource.register(FolderWatchDataSource)
        return self.spark.readStream.format(FolderWatchDataSource.name()).load(
            roots=json.dumps(self.roots), pattern=self.pattern
        )

    def run(self, interval: str | None = None) -> None:
        if interval:
            super().run(interval)
            return
        # With availableNow, Spark runs only one batch for this source, which after a restart may be just the replay.
        query = self.start("0 seconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # Persist the new file list first so that a replay processes the same files, even if more have arrived since.
        new_files_df = batch_df.join(
            self.files.read(before=batch_id), "file_path", "left_anti"
        )
        new_files_df = with_logged_arrival_times(
            new_files_df, self.landing_log, self.top_folder
        )
        self.files.add(new_files_df.withColumn("batch_id", F.lit(batch_id)), batch_id)
        files_df = (
            self.files.read()
            .filter(F.col("batch_id") == batch_id)
            .select("file_path", "size", "landed_at")
        )

        with storage.temporary_table(
            with_relative_paths(read_csv_records(files_df), self.top_folder)
        ) as records_df:
            self.quarantine.add(records_df.filter(has_extra_cells()), batch_id)

            arrival_order = ["landed_at", "file_path", "record_no"]
            valid_df = records_df.filter(is_valid_record()).select(
                *arrival_order, *map(typed_cell, QUESTION_COLUMNS)
            )
            existing_df = self.dataset.near(valid_df, before=batch_id).select(
                F.col("question_id").alias("stored_id")
            )
            deduped_df = dedupe_by_key(valid_df, ["question_id"], arrival_order)
            self.dataset.add(
                deduped_df.join(
                    existing_df, F.expr("question_id <=> stored_id"), "left_anti"
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.dataset.read()
