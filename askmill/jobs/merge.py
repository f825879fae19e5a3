"""Merge overlapping CSV snapshots into the final dataset: one row per question, newest first."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.analytics.snapshot_files import snapshot_counts, summarise_files
from askmill.functions.cells import infer_type
from askmill.functions.columns import deduplicate_column_names
from askmill.operators.dedupe import dedupe_by_key
from askmill.operators.feed import preview
from askmill.operators.tabular import get_ordered_column_names
from askmill.schema import QUESTION_COLUMNS, REQUIRED_COLUMNS, SNAPSHOT_PATTERN
from askmill.sources import storage
from askmill.sources.csv_records import (
    get_cell,
    is_valid_record,
    quarantine_overlong_records,
    typed_cell,
)
from askmill.sources.dataset import read_stored_dataset, write_dataset
from askmill.sources.snapshots import SnapshotSet, merge_order

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Summary of a merge's inputs and outputs.

    ``files`` lists the snapshots in merge order with their row counts. ``columns`` maps each header name to its
    output column name. ``keys`` holds only the dataset's ids and dates, which are much cheaper to scan once
    materialized.
    """

    n_files: int
    n_records: int
    n_questions: int
    files: DataFrame
    dataset: DataFrame
    first_rows: DataFrame
    quarantined: DataFrame
    columns: dict[str, str]
    keys: DataFrame


def merge_snapshots(
    spark: SparkSession,
    roots: Sequence[str],
    pattern: str = SNAPSHOT_PATTERN,
    *,
    output: str,
    quarantine: str | None = None,
    file_format: str = "csv",
    single_file: bool = False,
    na_in_text: bool = False,
    infer_types: bool = False,
    order: Sequence[Column] | None = None,
    lineage: Mapping[str, Column] | None = None,
    copy_keys: bool = True,
) -> MergeReport:
    """Deduplicate the snapshots by ``question_id``, keeping the first valid record, and overwrite ``output``.

    The output schema is the union of all headers in first-seen order, followed by any missing
    ``QUESTION_COLUMNS``. Records with more cells than their header go to ``quarantine`` (by default next to
    the output). ``order`` overrides ``merge_order``, and ``lineage`` adds columns; both are expressions over
    ``root_rank``, ``snapshot`` and ``file_path``.

    With ``na_in_text``, null markers such as ``NA`` become null in string columns too. With ``infer_types``,
    each column outside ``QUESTION_COLUMNS`` gets the first of boolean, integer, double and string that fits
    all its values before deduplication; columns without values default to double. Disabling ``copy_keys``
    saves a pass over the data, and the report's ``keys`` then read from the dataset directly.
    """
    snapshots = SnapshotSet(spark, roots, pattern)
    quarantine = quarantine or f"{storage.qualify_path(spark, output)}.quarantine"
    for path in (output, quarantine):
        _validate_output_path(
            storage.qualify_path(spark, path), snapshots.roots, pattern
        )
    if snapshots.is_empty():
        raise FileNotFoundError(
            f"no snapshot matches {pattern!r} in {', '.join(snapshots.roots)}"
        )

    file_order = [*(merge_order() if order is None else order), "file_path"]
    precedence = [*file_order, "record_no"]
    lineage = lineage or {}
    with storage.temporary_table(snapshots.records()) as records:
        summaries = storage.checkpoint(summarise_files(records))
        no_overlong_records = summaries.filter(F.col("n_overlong") > 0).isEmpty()
        # Write the quarantine even when it is empty, to overwrite any left by a previous merge.
        quarantined = quarantine_overlong_records(
            records.limit(0) if no_overlong_records else records, quarantine
        )
        header_names = get_ordered_column_names(summaries, "header", file_order)
        column_names = [
            name
            for name in dict.fromkeys([*header_names, *QUESTION_COLUMNS])
            if name not in lineage
        ]
        output_names = dict(
            zip(
                [*column_names, *lineage],
                deduplicate_column_names([*column_names, *lineage]),
            )
        )
        valid_records = records.filter(is_valid_record())
        inferred_types = (
            _infer_types(valid_records, column_names) if infer_types else {}
        )

        deduplicated = dedupe_by_key(
            valid_records.select("*", typed_cell("question_id")),
            ["question_id"],
            precedence,
        )
        typed_columns = [
            typed_cell(name, na_in_text, inferred_types.get(name, "string"))
            for name in column_names
        ]
        with storage.temporary_table(
            deduplicated.select(*typed_columns, *lineage.values()).toDF(
                *output_names.values()
            )
        ) as output_df:
            write_dataset(output_df, output, file_format, single_file)
            n_questions = output_df.count()
            materialized_keys = (
                storage.materialize(output_df.select(*REQUIRED_COLUMNS))
                if copy_keys
                else None
            )

    files = storage.checkpoint(
        snapshot_counts(snapshots.manifest(), summaries, summarised=True)
    )
    n_files, n_records = files.agg(
        F.count("*"), F.zeroifnull(F.sum("n_records"))
    ).first()
    log.info(
        "merged %d records of %d files into %d questions at %s",
        n_records,
        n_files,
        n_questions,
        output,
    )
    dataset = read_stored_dataset(spark, output, file_format, infer_types)
    keys = materialized_keys if copy_keys else dataset.select(*REQUIRED_COLUMNS)
    column_mapping = {name: output_names[name] for name in header_names}
    return MergeReport(
        n_files,
        n_records,
        n_questions,
        files,
        dataset,
        preview(dataset),
        quarantined,
        column_mapping,
        keys,
    )


def _infer_types(records: DataFrame, column_names: Sequence[str]) -> dict[str, str]:
    extra_columns = [name for name in column_names if name not in QUESTION_COLUMNS]
    inferred_types = (
        records.agg(*[infer_type(get_cell(name)) for name in extra_columns]).first()
        if extra_columns
        else ()
    )
    return {
        name: data_type or "double"
        for name, data_type in zip(extra_columns, inferred_types)
    }


def _validate_output_path(path: str, roots: Sequence[str], pattern: str) -> None:
    """Reject an output path that would overwrite snapshots or be read as input by the next merge."""
    for root in roots:
        if f"{root}/".startswith(f"{path.rstrip('/')}/"):
            raise ValueError(
                f"writing {path} would overwrite the snapshot folder {root}"
            )
        if path.startswith(f"{root}/") and fnmatchcase(
            path.removeprefix(f"{root}/").split("/")[0], pattern
        ):
            raise ValueError(
                f"the output {path} would match the snapshot pattern {pattern!r}"
            )
