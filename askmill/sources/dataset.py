"""Read and write the final dataset: one row per question, newest first, as CSV or Parquet."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from askmill.functions.columns import source_file
from askmill.functions.tags import parse_tags
from askmill.functions.times import creation_timestamp
from askmill.operators.feed import sort_newest_first
from askmill.operators.tabular import coerce_types, encode_nested, require_columns
from askmill.schema import QUESTION_TYPES
from askmill.sources import storage
from askmill.sources.named_files import resolve_filesystem

# Multi-line CSV files are not splittable, so the part file size bounds the input of a read task.
ROWS_PER_CSV_PART = 200_000

# Include a header, escape quotes by doubling them, treat backslashes literally and preserve whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FORMATS = ("csv", "parquet")


def write_csv(df: DataFrame, path: str, rows_per_part: int = ROWS_PER_CSV_PART) -> None:
    """Write a new directory of CSV part files whose names sort in row order. ``rows_per_part=0`` means no limit."""
    writer = encode_nested(df).write.options(
        **_CSV_DIALECT, emptyValue="", maxRecordsPerFile=rows_per_part
    )
    writer.csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or a directory of part files as string columns.

    Reading fails if the part files have different headers, or if a row has too many or too few cells.
    """
    escaped_path = storage.escape_glob(path)
    schema = spark.read.options(**_CSV_DIALECT).csv(escaped_path).schema
    # Unless charToEscapeQuoteEscaping is set, the parser uses NUL for it and drops some NUL characters.
    options = {
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "charToEscapeQuoteEscaping": '"',
    }
    return (
        spark.read.schema(schema)
        .options(**options, mode="FAILFAST", columnPruning=False)
        .csv(escaped_path)
    )


def _check_format(file_format: str) -> None:
    if file_format not in _FORMATS:
        raise ValueError(f"the format must be one of {_FORMATS}, not {file_format!r}")


def _write_parts(
    df: DataFrame, path: str, file_format: str, rows_per_csv_part: int
) -> None:
    if file_format == "csv":
        write_csv(df, path, rows_per_csv_part)
    else:
        df.write.parquet(path)


def write_dataset(
    questions: DataFrame, path: str, file_format: str = "csv", single_file: bool = False
) -> None:
    """Overwrite the dataset at ``path`` with the questions, newest first.

    The dataset is a directory of ordered part files. ``single_file`` writes one plain file instead. That
    runs in a single task, so it suits datasets intended for a single machine.
    Either layout can overwrite either layout. The output is staged until complete, so a failure keeps the old dataset.
    """
    _check_format(file_format)
    require_columns(questions.columns, "the questions")
    spark = questions.sparkSession
    sorted_df = sort_newest_first(questions)
    with storage.replacing(spark, path) as staging_path:
        if single_file:
            _write_parts(
                sorted_df.coalesce(1),
                f"{staging_path}.parts",
                file_format,
                rows_per_csv_part=0,
            )
            (part_name,) = [
                name
                for name in storage.list_folder(spark, f"{staging_path}.parts")
                if name.startswith("part-")
            ]
            # A Hadoop rename would also move the checksum file, making reads fail after any edit to the dataset.
            file_system, target_path = resolve_filesystem(staging_path)
            file_system.move(f"{target_path}.parts/{part_name}", target_path)
        else:
            _write_parts(sorted_df, staging_path, file_format, ROWS_PER_CSV_PART)


def read_stored_dataset(
    spark: SparkSession, path: str, file_format: str = "csv", infer_types: bool = False
) -> DataFrame:
    """Read the dataset with its documented integer columns typed and ``tags`` left as stored.

    Undocumented CSV columns remain strings unless ``infer_types`` is set, which costs an extra pass.
    """
    _check_format(file_format)
    if file_format == "parquet":
        df = spark.read.parquet(storage.escape_glob(path))
    else:
        raw_df = read_csv(spark, path)
        default_types = {} if infer_types else dict.fromkeys(raw_df.columns, "string")
        df = coerce_types(raw_df, default_types | QUESTION_TYPES)
    require_columns(df.columns, f"the dataset {path}")
    return df


def count_rows_per_part(stored_df: DataFrame) -> dict[str, int]:
    """Return the row count of each non-empty file in a stored dataset, keyed by path in part order."""
    row_counts = dict(stored_df.groupBy(source_file(stored_df)).count().collect())
    # Sort numerically because part numbers can exceed their zero-padded width.
    paths = sorted(
        row_counts,
        key=lambda path: [int(digits) for digits in re.findall("[0-9]+", path)],
    )
    return {path: row_counts[path] for path in paths}


def with_analysis_types(questions: DataFrame) -> DataFrame:
    """Parse ``tags`` into an array and add ``created_at``, the creation time as a timestamp."""
    if ("tags", "string") in questions.dtypes:
        questions = questions.withColumn("tags", parse_tags())
    return questions.withColumn("created_at", creation_timestamp())


def read_dataset(
    spark: SparkSession, path: str, file_format: str = "csv", infer_types: bool = False
) -> DataFrame:
    """Read the dataset as a typed DataFrame for analysis. Undocumented columns pass through."""
    return with_analysis_types(
        read_stored_dataset(spark, path, file_format, infer_types)
    )
