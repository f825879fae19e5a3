"""List files by name and read their text on the executors.

Spark's file sources skip names that start with ``_`` or ``.``, fail on names containing ``:``, omit empty
files, and hold the full listing on the driver. Here the listing is a DataFrame, and the only inclusion
rule is that the name matches the pattern.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.sources.named_files import UNFINISHED_SUFFIX, resolve_filesystem

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_SCHEMA = (
    "root_rank int, snapshot string, file_path string, size bigint, landed_at timestamp"
)
# Compression codecs by file extension.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}

_FILE_FIELDS = {
    "root_rank": pa.int32(),
    "snapshot": pa.string(),
    "file_path": pa.string(),
    "size": pa.int64(),
    "landed_at": pa.timestamp("us", "UTC"),
}
_LOOK_AHEAD_BYTES = 1 << 16


def list_matching_entries(root: str, pattern: str) -> list[pafs.FileInfo]:
    """List the matching files and directories directly under ``root``, excluding those marked as unfinished."""
    file_system, root_path = resolve_filesystem(root)
    if file_system.get_file_info(root_path).type != pafs.FileType.Directory:
        return []
    entries = {
        entry.base_name: entry
        for entry in file_system.get_file_info(pafs.FileSelector(root_path))
    }
    finished_names = (
        name for name in entries if name + UNFINISHED_SUFFIX not in entries
    )
    return [
        entries[name]
        for name in finished_names
        if fnmatchcase(name, pattern) and not name.endswith(UNFINISHED_SUFFIX)
    ]


def list_root(root_rank: int, root: str, pattern: str) -> list[pa.RecordBatch]:
    """List one root's files as ``FILE_SCHEMA`` rows. Matching directories expand to their parts, skipping Spark's marker files."""
    file_system, root_path = resolve_filesystem(root)
    rows = []
    for entry in list_matching_entries(root, pattern):
        children = (
            []
            if entry.is_file
            else file_system.get_file_info(pafs.FileSelector(entry.path))
        )
        for file in [
            entry,
            *(part for part in children if not part.base_name.startswith(("_", "."))),
        ]:
            if file.is_file:
                row = (
                    root_rank,
                    entry.base_name,
                    root + file.path.removeprefix(root_path),
                    file.size,
                    file.mtime,
                )
                rows.append(dict(zip(_FILE_FIELDS, row)))
    return pa.Table.from_pylist(rows, pa.schema(_FILE_FIELDS)).to_batches(10_000)


def list_files(spark: SparkSession, roots: Sequence[str], pattern: str) -> DataFrame:
    """List the matching files in fully qualified root directories, using one task per root."""

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rank in (rank for batch in batches for rank in batch["id"].to_pylist()):
            yield from list_root(rank, roots[rank], pattern)

    return spark.range(0, len(roots), numPartitions=len(roots)).mapInArrow(
        list_partition, FILE_SCHEMA
    )


def _find_line_start(file: pa.NativeFile, offset: int, size: int) -> int:
    """Return the offset of the first line starting at or after ``offset``, or the file size if there is none."""
    while 0 < offset < size:
        line_end = file.read_at(
            min(_LOOK_AHEAD_BYTES, size - offset + 1), offset - 1
        ).find(b"\n")
        if line_end >= 0:
            return offset + line_end
        offset += _LOOK_AHEAD_BYTES
    return min(offset, size)


def is_compressed() -> Column:
    return F.substring_index("file_path", ".", -1).isin(*CODECS)


def _read_chunks(file: pa.NativeFile, split: dict) -> Iterator[tuple[int, bytes]]:
    """Yield a split's start offset and complete lines. For a compressed file, yield all its splits in order."""
    if codec := CODECS.get(split["file_path"].rpartition(".")[2]):
        stream = io.BufferedReader(pa.CompressedInputStream(file, codec))
        start = 0
        while lines := stream.read(split["end"] - split["start"]) + stream.readline():
            yield start, lines
            start += len(lines)
    else:
        start, end = (
            _find_line_start(file, split[bound], split["size"])
            for bound in ("start", "end")
        )
        yield split["start"], file.read_at(end - start, start)


def _read_partition(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    fs_cache = {}
    for batch in batches:
        for row_index, split in enumerate(
            batch.select(["file_path", "size", "start", "end"]).to_pylist()
        ):
            folder, name = split["file_path"].rsplit("/", 1)
            if folder not in fs_cache:
                fs_cache = {folder: resolve_filesystem(folder)}
            file_system, parent = fs_cache[folder]
            with file_system.open_input_file(f"{parent}/{name}") as file:
                for start, lines in _read_chunks(file, split):
                    split_row = batch.slice(row_index, 1).set_column(
                        batch.schema.get_field_index("start"), "start", [start]
                    )
                    yield split_row.append_column(
                        column, pa.array([lines.decode(errors="replace")])
                    )


def with_text(splits: DataFrame, column: str) -> DataFrame:
    """Add ``column`` with the complete lines that begin in byte range [``start``, ``end``), given ``file_path`` and ``size``.

    Compressed files are not seekable, so the first split reads the whole file and expands to one row per split.
    """
    return splits.mapInArrow(
        partial(_read_partition, column=column),
        f"{splits.schema.toDDL()}, {column} string",
    )
