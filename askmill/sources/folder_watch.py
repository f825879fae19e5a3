"""A streaming source that uses the same file discovery rule as the batch jobs."""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from askmill.sources.listing import FILE_SCHEMA, list_root, list_matching_entries

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _FolderStreamReader(DataSourceStreamReader):
    def __init__(self, roots: list[str], pattern: str):
        self.roots, self.pattern = roots, pattern

    def initialOffset(self) -> dict:
        return {"names": ""}

    def latestOffset(self) -> dict:
        paths = sorted(
            entry.path
            for root in self.roots
            for entry in list_matching_entries(root, self.pattern)
        )
        return {"names": hashlib.sha256(json.dumps(paths).encode()).hexdigest()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(rank) for rank in range(len(self.roots))]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield from list_root(partition.value, self.roots[partition.value], self.pattern)


class FolderWatchDataSource(DataSource):
    """Emit a micro-batch of all matching files whenever the set of names changes. Consumers must track processed files.

    The options are ``roots``, a JSON list of fully qualified directories, and ``pattern``.
    """

    @classmethod
    def name(cls) -> str:
        return "askmill_folder_watch"

    def schema(self) -> str:
        return FILE_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _FolderStreamReader(
            json.loads(self.options["roots"]), self.options["pattern"]
        )
