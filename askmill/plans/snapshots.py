"""Named queries over the collector's CSV snapshot directory, which is packed into the ``snapshot_files`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.analytics import snapshot_files
from askmill.functions.columns import named
from askmill.jobs import merge, validate
from askmill.operators import feed, tabular
from askmill.schema import QUESTION_COLUMNS, QUESTION_TYPES, REQUIRED_COLUMNS
from askmill.sources.csv_records import (
    is_valid_record,
    quarantine_overlong_records,
    typed_cell,
)
from askmill.sources.named_files import unpack_files
from askmill.sources.snapshots import (
    SnapshotSet,
    parse_packed_snapshots,
    with_relative_paths,
    union_snapshot_records,
    get_default_roots,
)
from askmill.sources.storage import (
    materialize,
    create_output_folder,
    create_scratch_folder,
)
from askmill.sources.tables import read_table


def _restore_folder(spark: SparkSession, data_dir: str) -> str:
    base_dir = create_scratch_folder(spark, "collector")
    unpack_files(read_table(spark, data_dir, "snapshot_files"), base_dir)
    return base_dir


def _read_packed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_packed_snapshots(read_table(spark, data_dir, "snapshot_files"))


def _quarantine_overlong_records(records: DataFrame) -> DataFrame:
    """Quarantine overlong records and return all records, materialized so they are parsed only once."""
    records = materialize(records)
    quarantine_overlong_records(
        records, f"{create_output_folder(records.sparkSession, 'quarantine')}/overlong"
    )
    return records


def merge_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshot files into the final CSV dataset, then read it back with rows numbered newest first."""
    roots = get_default_roots(_restore_folder(spark, data_dir))
    report = merge.merge_snapshots(
        spark, roots, output=f"{create_output_folder(spark, 'merge')}/dataset.csv"
    )
    numbered_df = feed.number_newest_first(
        report.dataset, report.keys, report.n_questions
    )
    return numbered_df.select("sort_pos", *QUESTION_COLUMNS)


def merge_typed_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshot files into a fully typed Parquet dataset, then read it back as one row per cell."""
    roots = get_default_roots(_restore_folder(spark, data_dir))
    path = f"{create_output_folder(spark, 'merge')}/dataset.parquet"
    report = merge.merge_snapshots(
        spark,
        roots,
        output=path,
        file_format="parquet",
        na_in_text=True,
        infer_types=True,
    )
    cells = tabular.typed_cells(
        report.dataset,
        {name: named(stored_name) for name, stored_name in report.columns.items()},
    )
    numbered_df = feed.number_newest_first(
        report.dataset.select(*REQUIRED_COLUMNS, cells.alias("cells")), report.keys
    )
    unpivoted_df = numbered_df.select("sort_pos", "question_id", F.inline("cells"))
    return unpivoted_df.select(
        "sort_pos", "column_name", "question_id", *unpivoted_df.columns[3:]
    )


def quarantine_snapshot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the snapshot files and return one row per rejected record and violated rule."""
    base_dir = _restore_folder(spark, data_dir)
    snapshots = SnapshotSet(spark, get_default_roots(base_dir))
    report = validate.validate_snapshots(
        snapshots, create_output_folder(spark, "validation")
    )
    return with_relative_paths(report.rejected, base_dir).select(
        "file_path", "record_no", F.explode("rules").alias("rule")
    )


def snapshot_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the merge's input files in merge order, with their actual and declared row counts."""
    base_dir = _restore_folder(spark, data_dir)
    snapshots = SnapshotSet(spark, get_default_roots(base_dir))
    return with_relative_paths(
        snapshot_files.snapshot_counts(snapshots.manifest(), snapshots.records()),
        base_dir,
    )


def infer_union_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names, order and types of the union of all snapshots."""
    return snapshot_files.union_schema(_read_packed_records(spark, data_dir))


def extract_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the askers from the snapshots' ``owner`` column."""
    return snapshot_files.extract_owners(_read_packed_records(spark, data_dir))


def discover_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshot files in the two root directories, ranked in merge order."""
    base_dir = _restore_folder(spark, data_dir)
    return with_relative_paths(
        SnapshotSet(spark, get_default_roots(base_dir)).manifest(), base_dir
    )


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documented columns of each snapshot file using its own header. Overlong records are quarantined."""
    base_dir = _restore_folder(spark, data_dir)
    records = _quarantine_overlong_records(
        with_relative_paths(
            SnapshotSet(spark, get_default_roots(base_dir)).records(), base_dir
        )
    )
    return records.filter(is_valid_record()).select(
        "file_path", "record_no", *map(typed_cell, QUESTION_COLUMNS)
    )


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all snapshots by column name as strings, keeping duplicates. Overlong records are quarantined."""
    return union_snapshot_records(
        _quarantine_overlong_records(_read_packed_records(spark, data_dir))
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the unioned snapshots to the documented types, inferring types for the other columns."""
    return tabular.coerce_types(union_snapshots(spark, data_dir), QUESTION_TYPES)
