"""Write text files whose names come from the data.

Spark's writers choose their own file names, and renaming their output one file at a time does not
scale to a file per collection run. Here the executors write and move the files through ``pyarrow.fs``.
A file is moved to its final path only once it is complete, so task failures and retries are safe.
"""

from __future__ import annotations

import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.sources import storage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An empty marker file with this suffix hides the corresponding file or directory from listings.
UNFINISHED_SUFFIX = ".unfinished"


def resolve_filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and the path within it."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri.removeprefix("file:")
    return pafs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_filesystem(folder)
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    written_files = []
    for path, file_chunks in groupby(chunks, key=lambda chunk: chunk["path"]):
        target_path = posixpath.normpath(f"{root}/{path}")
        if not target_path.startswith(f"{root}/"):
            raise ValueError(f"the path {path!r} leaves the output folder")
        parent = posixpath.dirname(target_path)
        temp_path = f"{parent}/_writing-{uuid.uuid4().hex}"
        file_system.create_dir(parent)
        n_rows = 0
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            for index, chunk in enumerate(file_chunks):
                stream.write(
                    chunk["text"] if index else chunk["header"] + chunk["text"]
                )
                n_rows += chunk["n_rows"]
        file_system.move(temp_path, target_path)
        written_files.append({"path": path, "n_rows": n_rows})
    if written_files:
        yield pa.RecordBatch.from_pylist(written_files)


def write_files(chunks: DataFrame, folder: str) -> DataFrame:
    """Write each ``path`` under ``folder``: its ``header``, then its ``text`` chunks ordered by ``position``.

    Return one row per written file, with the sum of its chunks' ``n_rows``.
    """
    folder = storage.qualify_path(chunks.sparkSession, folder)
    sorted_df = chunks.repartition("path").sortWithinPartitions("path", "position")
    encoded_df = sorted_df.select(
        "path", "n_rows", F.col("header").cast("binary"), F.col("text").cast("binary")
    )
    written_files = encoded_df.mapInArrow(
        lambda batches: _write_partition(batches, folder), "path string, n_rows bigint"
    )
    return storage.checkpoint(written_files)


def _for_each_path(
    paths: DataFrame, folder: str, func: Callable[[pafs.FileSystem, str, str], None]
) -> None:
    """Resolve ``folder`` on the executors and call ``func(file_system, root, path)`` for each row of single-column ``paths``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(folder)
        for batch in batches:
            for path in batch[0].to_pylist():
                func(file_system, root, path)
            yield batch

    paths.mapInArrow(process_partition, paths.schema).write.format("noop").mode(
        "append"
    ).save()


def move_into_place(files: DataFrame, staging_dir: str, folder: str) -> None:
    """Move each ``path`` into ``folder`` from a staging directory directly under it.

    A path is a top-level file or a part file in a top-level directory; ``leads`` is true for one path per entry.
    Object stores cannot rename a directory, so files move one by one while a marker hides the entry from readers.
    """
    folder = storage.qualify_path(files.sparkSession, folder)
    staging_name = posixpath.basename(staging_dir)
    markers = files.filter("leads").select(
        F.concat(F.substring_index("path", "/", 1), F.lit(UNFINISHED_SUFFIX))
    )

    def move_file(file_system: pafs.FileSystem, root: str, path: str) -> None:
        # On a task retry, some files may have been moved already.
        if file_system.get_file_info(f"{root}/{staging_name}/{path}").is_file:
            file_system.create_dir(posixpath.dirname(f"{root}/{path}"))
            file_system.move(f"{root}/{staging_name}/{path}", f"{root}/{path}")

    markers = markers.toDF("mark")
    _for_each_path(
        markers,
        folder,
        lambda file_system, root, mark: file_system.open_output_stream(
            f"{root}/{mark}"
        ).close(),
    )
    _for_each_path(files.select("path"), folder, move_file)
    _for_each_path(markers, folder, _clear_mark)


def _clear_mark(file_system: pafs.FileSystem, root: str, mark: str) -> None:
    if file_system.get_file_info(f"{root}/{mark}").is_file:
        file_system.delete_file(f"{root}/{mark}")


def unpack_files(files: DataFrame, folder: str) -> None:
    """Restore a directory tree from a DataFrame of ``file_path`` and ``file_text``."""
    chunks = files.selectExpr(
        "file_path AS path",
        "0 AS position",
        "'' AS header",
        "file_text AS text",
        "0 AS n_rows",
    )
    write_files(chunks, folder)
