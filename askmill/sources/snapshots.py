"""Discover, read and write CSV snapshots.

A snapshot is a file, or a directory of part files, that sits directly under a root directory and matches
a name pattern. Only the pattern applies: no leading character, such as ``_`` or ``.``, hides a snapshot.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.functions.cells import parse_text
from askmill.functions.columns import deduplicate_column_names, nulls_last
from askmill.functions.names import name_stamp, snapshot_name
from askmill.operators.running import with_row_number
from askmill.operators.skew import repartition_if_small
from askmill.operators.tabular import get_ordered_column_names
from askmill.schema import SNAPSHOT_PATTERN, SNAPSHOT_PREFIX
from askmill.sources import storage
from askmill.sources.csv_records import (
    get_cell,
    read_csv_records,
    is_header,
    is_valid_record,
    get_file_stats,
    parse_csv_records,
)
from askmill.sources.dataset import write_csv
from askmill.sources.listing import list_files


def get_default_roots(base_dir: str) -> list[str]:
    """Return the collector's snapshot directories in merge order."""
    return [base_dir, f"{base_dir}/data"]


def with_relative_paths(df: DataFrame, folder: str) -> DataFrame:
    """Make each ``file_path`` relative to ``folder``."""
    prefix = storage.qualify_path(df.sparkSession, folder) + "/"
    return df.withColumn("file_path", F.substr("file_path", F.lit(len(prefix) + 1)))


def merge_order() -> list[Column]:
    """Return the snapshot sort keys: root, then the timestamp in the name (nulls last), then name."""
    return [F.col("root_rank"), *nulls_last(name_stamp("snapshot")), F.col("snapshot")]


class SnapshotSet:
    """The snapshots under a set of root directories. A root that is missing or has no matches is treated as empty."""

    def __init__(
        self, spark: SparkSession, roots: Sequence[str], pattern: str = SNAPSHOT_PATTERN
    ):
        if not roots or "/" in pattern:
            raise ValueError(
                "snapshots need at least one root folder and a pattern without folders"
            )
        self.spark = spark
        self.roots = list(
            dict.fromkeys(storage.qualify_path(spark, root) for root in roots)
        )
        self.files = storage.checkpoint(list_files(spark, self.roots, pattern))
        self._measured = get_file_stats(self.files)

    def is_empty(self) -> bool:
        return not self._measured.n_files

    def manifest(self) -> DataFrame:
        """Return ``root_rank``, ``snapshot``, ``file_path`` and ``file_rank`` for each snapshot, including empty ones."""
        path = F.concat_ws("/", F.get(F.lit(self.roots), "root_rank"), "snapshot")
        snapshots = self.files.select(
            "root_rank", "snapshot", path.alias("file_path")
        ).distinct()
        n_files = self._measured.n_files
        return with_row_number(
            snapshots,
            "file_rank",
            merge_order(),
            sample_from=self.files,
            known_size=n_files,
        )

    def records(self) -> DataFrame:
        """Read all snapshots into a record table, with each record's ``root_rank`` and ``snapshot``."""
        return read_csv_records(self.files.drop("landed_at"), self._measured)


def with_logged_arrival_times(
    files: DataFrame, landing_log: DataFrame | None, base_dir: str
) -> DataFrame:
    """Override ``landed_at`` for files found in the landing log, which is keyed by relative ``file_path``.

    ``landed_at`` defaults to the file's modification time, which changes when a directory is copied or restored.
    """
    if landing_log is None:
        return files
    path = F.concat_ws(
        "/", F.lit(storage.qualify_path(files.sparkSession, base_dir)), "file_path"
    ).alias("file_path")
    arrival_times = landing_log.groupBy(path).agg(F.min("landed_at").alias("logged_at"))
    landed_at = F.coalesce("logged_at", "landed_at")
    return (
        files.join(arrival_times, "file_path", "left")
        .withColumn("landed_at", landed_at)
        .select(files.columns)
    )


def parse_packed_snapshots(
    files: DataFrame, pattern: str = SNAPSHOT_PATTERN
) -> DataFrame:
    """Parse a DataFrame of relative ``file_path`` and ``file_text``, like ``SnapshotSet.records`` for the default roots."""
    name = F.substring_index("file_path", "/", -1)
    # The end-of-input regex anchor is \Z in Python but \z in Java.
    is_snapshot = name.rlike(rf"\A{fnmatch.translate(pattern)}\z") & F.col(
        "file_path"
    ).rlike(r"\A(?:data/)?[^/]*\z")
    return parse_csv_records(
        repartition_if_small(files.filter(is_snapshot), "file_path").select(
            F.col("file_path").contains("/").cast("int").alias("root_rank"),
            name.alias("snapshot"),
            "file_path",
            "file_text",
        )
    )


def union_snapshot_records(records: DataFrame) -> DataFrame:
    """Union the valid snapshot records, with one string column per header name in first-seen order.

    Overlong records are excluded; use ``quarantine_overlong_records`` to keep them.
    """
    lineage_cols = ["file_path", "record_no"]
    column_names = get_ordered_column_names(
        records.filter(is_header()), "header", [*merge_order(), "file_path"]
    )
    valid_df = records.filter(is_valid_record()).select(
        *lineage_cols, *[parse_text(get_cell(name)) for name in column_names]
    )
    return valid_df.toDF(*deduplicate_column_names([*lineage_cols, *column_names]))


def write_snapshot(
    df: DataFrame, root: str, saved_at: datetime, prefix: str = SNAPSHOT_PREFIX
) -> str:
    """Write any DataFrame as a new snapshot of part files, preserving row order, and return the snapshot's path."""
    spark = df.sparkSession
    name = df.agg(snapshot_name(prefix, F.count("*"), F.lit(saved_at))).first()[0]
    path = f"{storage.qualify_path(spark, root)}/{name}"
    if storage.exists(spark, path):
        raise FileExistsError(f"the snapshot {path} exists already")
    with storage.staging_folder(spark, root) as staging_dir:
        write_csv(df, f"{staging_dir}/{name}")
        storage.rename(spark, f"{staging_dir}/{name}", path)
    return path
