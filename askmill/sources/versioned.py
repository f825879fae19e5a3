"""A versioned Parquet table with atomic commits.

A manifest lists the data files, each covering one range of the sort key. Reads are plain scans, and an
upsert reads and rewrites only the files whose range it overlaps. A version is committed once its manifest is
written, so an interrupted write leaves the table unchanged. Writing a committed version again is a no-op,
which makes micro-batch replays idempotent. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import posixpath
from bisect import bisect_left
from collections.abc import Collection, Sequence
from contextlib import nullcontext, suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from askmill.session import setting
from askmill.sources import storage
from askmill.sources.tables import empty_table

# Compact small files once there are more than MAX_SMALL_FILES, with at least COMPACTION_TASK_BYTES per task.
SMALL_FILE_BYTES = 8 << 20
MAX_SMALL_FILES = 32
COMPACTION_TASK_BYTES = 128 << 20
ROWS_PER_FILE = 1_000_000

_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


class _DataFile(NamedTuple):
    path: str
    size: int
    low: int | str | None
    high: int | str | None
    n_rows: int | None = None


class _TableState(NamedTuple):
    """The manifest of one version. Commits alternate between two slots, so a write cannot corrupt the current one."""

    version: int
    slot: int
    files: list[_DataFile]


class VersionedTable:
    """A table that upserts added rows on ``keys``, which must be non-null, or appends them if it has no keys.

    ``order`` is the sort key, a non-null integer or string SQL expression that defaults to the first key.
    It should cluster rows that are updated together. In a keyed table it must be determined by the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        order: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._order = order or next(iter(keys), None)
        self._own_folders: dict[str, storage.UniqueFolder] = {}

    def next_version(self) -> int:
        return self._state().version + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current version, or the latest one preceding ``before``. Only the last two are retained."""
        return self._scan(self._state(before).files)

    def count(self) -> int:
        """Return the row count from the manifest, scanning only files that have no recorded count."""
        files = self._state().files
        uncounted = [file for file in files if file.n_rows is None]
        return sum(file.n_rows or 0 for file in files) + (
            self._scan(uncounted).count() if uncounted else 0
        )

    def near(
        self,
        df: DataFrame,
        before: int | None = None,
        reach: int = 0,
        known_bytes: int = 0,
    ) -> DataFrame:
        """Scan the files that may contain rows whose sort key is within ``reach`` of a sort key in ``df``.

        File pruning requires a pass over ``df``. If its size, ``known_bytes``, is at least half the table's,
        pruning would cost about as much as it could save, so the full table is returned.
        """
        files = self._state(before).files
        if 2 * known_bytes >= sum(file.size for file in files):
            return self._scan(files)
        return self._scan(self._touched(files, df, reach))

    def lookup(self, wanted: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of a keyed table whose key appears in ``wanted``."""
        return self.near(wanted, before).join(
            wanted.select(*self.keys).distinct(), self.keys, "left_semi"
        )

    def replace(self, df: DataFrame, version: int | None = None) -> int:
        """Overwrite the table with ``df`` and return the commit version."""
        return self._commit(df, version, kept=[])

    def append(self, df: DataFrame, version: int | None = None) -> int:
        """Append rows whose keys, if any, must be new. Existing data files are read only for compaction."""
        return self._commit(df, version, self._state().files)

    def add(
        self, df: DataFrame, version: int | None = None, staged: bool = False
    ) -> int:
        """Append ``df``, or upsert it into a keyed table, and return the commit version.

        An upsert reads ``df`` several times, so it is materialized first unless it is already ``staged`` in files.
        """
        files = self._state().files
        if (
            not self.keys
            or not files
            or version is not None
            and version < self.next_version()
        ):
            return self.append(df, version)
        df = df.to(self.schema)
        with nullcontext(df) if staged else storage.temporary_table(df) as updates_df:
            touched_files = self._touched(files, updates_df)
            unchanged_df = self._scan(touched_files).join(
                updates_df, self.keys, "left_anti"
            )
            retained_files = [file for file in files if file not in touched_files]
            return self._commit(
                unchanged_df.unionByName(updates_df), version, retained_files
            )

    def superseded_folders(self) -> list[str]:
        """Return the data folders no longer needed for reads or for replaying the last commit.

        A writer deletes only the folders it created. Folders from earlier runs are left to a retention job.
        """
        names = {
            name
            for name in storage.list_folder(self.spark, self.path)
            if name.startswith("step-")
        }
        return [
            f"{self.path}/{name}" for name in sorted(names - self._needed_folders())
        ]

    def _slot_path(self, slot: int) -> str:
        return f"{self.path}/files-{slot}.json"

    def _states(self) -> list[_TableState]:
        states = [_TableState(-1, 1, [])]
        for slot in (0, 1):
            # Ignore a manifest truncated by an interrupted write: its version was never committed.
            with suppress(json.JSONDecodeError):
                if storage.exists(self.spark, self._slot_path(slot)):
                    manifest = storage.read_json(self.spark, self._slot_path(slot))
                    states.append(
                        _TableState(
                            manifest["version"],
                            slot,
                            [_DataFile(*file) for file in manifest["files"]],
                        )
                    )
        return sorted(states)[-2:]

    def _state(self, before: int | None = None) -> _TableState:
        states = [
            state
            for state in self._states()
            if before is None or state.version < before
        ]
        if not states:
            raise ValueError(
                f"{self.path} no longer has its state before version {before}"
            )
        return states[-1]

    def _needed_folders(self) -> set[str]:
        return {
            posixpath.dirname(file.path)
            for state in self._states()
            for file in state.files
        }

    def _scan(self, files: Collection[_DataFile]) -> DataFrame:
        paths = sorted(
            storage.escape_glob(f"{self.path}/{file.path}") for file in files
        )
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_table(self.spark, self.schema)
        )

    def _touched(
        self, files: Sequence[_DataFile], df: DataFrame, reach: int = 0
    ) -> set[_DataFile]:
        """Return the files within ``reach`` of ``df``, using its min/max sort key per bucket between file bounds."""
        if len(files) < 2:
            return set(files)
        values_df = df.select(F.expr(self._order).alias("value")).dropna()
        bounds = sorted({bound for file in files for bound in (file.low, file.high)})
        bounds_array = F.from_json(
            F.lit(json.dumps(bounds)), ArrayType(values_df.schema[0].dataType)
        )
        search_steps = F.lit(
            [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
        )
        bucket = F.aggregate(
            search_steps,
            F.lit(0),
            lambda i, step: F.when(
                F.get(bounds_array, i + step - 1) <= values_df.value, i + step
            ).otherwise(i),
        )
        key_ranges = sorted(
            row[1:]
            for row in values_df.groupBy(bucket)
            .agg(F.min("value"), F.max("value"))
            .collect()
        )
        if reach:
            key_ranges = [(low - reach, high + reach) for low, high in key_ranges]
        range_indices = {
            file: bisect_left(key_ranges, file.low, key=lambda key_range: key_range[1])
            for file in files
        }
        return {
            file
            for file, i in range_indices.items()
            if i < len(key_ranges) and key_ranges[i][0] <= file.high
        }

    def _write(self, df: DataFrame, version: int) -> list[_DataFile]:
        folder = storage.UniqueFolder(self.spark, self.path, f"step-{version:09d}")
        name = posixpath.basename(folder.path)
        self._own_folders[name] = folder
        if self._order:
            # Break ties by hash so that a skewed sort key is spread across tasks.
            df = df.orderBy(F.expr(self._order), F.xxhash64(*(self.keys or df.columns)))
        df.write.mode("append").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            folder.path
        )
        sizes = storage.list_folder(self.spark, folder.path)
        file_stats = [
            (part, None, None, None) for part in sizes if part.startswith("part-")
        ]
        if self._order:
            written_df = self.spark.read.schema(self.schema).parquet(
                storage.escape_glob(folder.path)
            )
            min_max_aggs = F.min(F.expr(self._order)), F.max(F.expr(self._order))
            file_stats = (
                written_df.groupBy("_metadata.file_name")
                .agg(*min_max_aggs, F.count("*"))
                .collect()
            )
        return [
            _DataFile(f"{name}/{part}", sizes[part], low, high, n_rows)
            for part, low, high, n_rows in file_stats
        ]

    def _commit(
        self, df: DataFrame, version: int | None, kept: Sequence[_DataFile]
    ) -> int:
        state = self._state()
        version = state.version + 1 if version is None else version
        if version <= state.version:
            return version
        df = df.to(self.schema)
        small_files = {file for file in kept if file.size < SMALL_FILE_BYTES}
        if len(small_files) > MAX_SMALL_FILES:
            df, kept = df.unionByName(self._scan(small_files)), [
                file for file in kept if file not in small_files
            ]
            with setting(
                df.sparkSession, _MIN_PARTITION_SIZE_SETTING, COMPACTION_TASK_BYTES
            ):
                new_files = self._write(
                    df if self._order else df.hint("rebalance"), version
                )
        else:
            new_files = self._write(df, version)
        files = [*kept, *new_files]
        storage.write_json(
            self.spark,
            self._slot_path(1 - state.slot),
            {"version": version, "files": files},
        )
        for name in self._own_folders.keys() - self._needed_folders():
            self._own_folders.pop(name).remove()
        return version
