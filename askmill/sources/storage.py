"""Shared intermediate storage and file system utilities.

Data that must survive executor loss is stored under ``spark.checkpoint.dir``.
Only scratch folders created by this module are ever deleted. Replaced outputs are moved to a backup folder.
"""

from __future__ import annotations

import json
import logging
import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.askmill.outputDir"
REPLACED_FOLDER = "_replaced"

# Entries expected in the output folder of a table, a monthly dataset or a model.
_SPARK_OUTPUT_PATTERN = re.compile(
    rf"part-.*|_SUCCESS|_temporary|{REPLACED_FOLDER}|\..*\.crc|month=.*|metadata|stages|owners"
)
_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

log = logging.getLogger(__name__)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_folder(spark: SparkSession, path: str) -> dict[str, int]:
    """Map each entry's name to its size in bytes. Return an empty dict if ``path`` is not a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path)
        if file_system.isDirectory(hadoop_path)
        else ()
    )
    return {status.getPath().getName(): status.getLen() for status in statuses}


def get_stored_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of a full file scan, or 0 for other plans, whose size Spark can only estimate."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    return (
        int(str(plan.stats().sizeInBytes()))
        if plan.nodeName() == "LogicalRelation"
        else 0
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small document to a single JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(json.dumps(document).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def _unique_name(label: str) -> str:
    return f"{label}-{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:16]}"


class UniqueFolder:
    """A uniquely named folder under ``parent``. It holds no pre-existing data, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._file_system, self._location = _resolve_hadoop_path(
            spark, f"{parent}/{_unique_name(label)}"
        )
        self._file_system.mkdirs(self._location)
        self.path = self._file_system.makeQualified(self._location).toString()

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a hidden temporary folder under ``parent`` for staging files before they are moved into place."""
    folder = UniqueFolder(spark, parent, "_staging")
    try:
        yield folder.path
    finally:
        folder.remove()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, fall back to a temporary folder in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="askmill-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder on shared storage, deleted when the application or a ``frees_scratch`` call ends."""
    folder = UniqueFolder(spark, get_checkpoint_folder(spark), label)
    if scope := _scratch_scope.get():
        scope.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return folder.path


def create_output_folder(spark: SparkSession, label: str) -> str:
    """Create a persistent folder for the side outputs of a named query.

    It is created under ``spark.askmill.outputDir``, or under the checkpoint folder if that is not set.
    """
    path = UniqueFolder(
        spark,
        spark.conf.get(OUTPUT_SETTING, None) or get_checkpoint_folder(spark),
        label,
    ).path
    log.info("writing %s to %s", label, path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` is a folder containing anything other than previous Spark output."""
    if unexpected := [
        name
        for name in list_folder(spark, path)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} is not overwritten, because {unexpected[0]} is not part of an earlier output"
        )


def commit_output(spark: SparkSession, source: str, target: str) -> None:
    """Move completed output to ``target``, backing up any existing output to a sibling ``_replaced`` folder."""
    if exists(spark, target):
        parent, name = posixpath.split(target)
        rename(spark, target, f"{parent}/{REPLACED_FOLDER}/{_unique_name(name)}")
    rename(spark, source, target)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` only if the ``with`` block succeeds."""
    path = qualify_path(spark, path)
    check_replaceable(spark, path)
    with staging_folder(spark, posixpath.dirname(path)) as staging_path:
        yield f"{staging_path}/output"
        commit_output(spark, f"{staging_path}/output", path)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to ``path`` as Parquet, replacing any existing table, and read it back."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
    return _read_back(rows, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet to enable column pruning and accurate size statistics for joins."""
    path = f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(path)
    return _read_back(rows, path)


def frees_scratch(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result, then delete the intermediate tables it materialized."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        with ExitStack() as scope:
            token = _scratch_scope.set(scope)
            try:
                result_df = compute(*args, **kwargs)
            finally:
                _scratch_scope.reset(token)
            return materialize(result_df)

    return wrapper


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the ``with`` block exits. Use for large intermediates."""
    with staging_folder(
        rows.sparkSession, get_checkpoint_folder(rows.sparkSession)
    ) as folder:
        rows.write.parquet(f"{folder}/rows")
        yield _read_back(rows, f"{folder}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a ``with`` block. Lost blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
