"""Run the full pipeline as one restartable job: collect snapshots, merge them and load the final dataset."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.functions.names import name_stamp, name_without_run, run_in_name
from askmill.jobs.collect import collect_snapshots
from askmill.jobs.load import load_dataset
from askmill.jobs.merge import merge_snapshots
from askmill.operators.pages import filter_site
from askmill.schema import MAIN_SITE, QUESTION_SCHEMA
from askmill.sources import storage
from askmill.sources.dataset import write_dataset
from askmill.sources.tables import empty_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageResult:
    """A stage's input and output row counts. ``ran`` is false if a previous attempt already completed it."""

    name: str
    rows_in: int
    rows_out: int
    ran: bool = True


@dataclass(frozen=True)
class RebuildResult:
    """The loaded dataset, the result of each stage and the row count of each part file."""

    questions: DataFrame
    stages: tuple[StageResult, ...]
    parts: dict[str, int]

    @property
    def n_questions(self) -> int:
        return self.stages[-1].rows_out


def rebuild_dataset(
    pages: DataFrame, runs: DataFrame, folder: str, site: str = MAIN_SITE
) -> RebuildResult:
    """Collect into ``<folder>/snapshots``, merge into ``<folder>/dataset.csv`` and load the result.

    Deduplication keeps each question's record from the run that finished first and stores that run in
    ``run_id``. Rerunning with the same folder resumes after the last completed stage.
    """
    spark = pages.sparkSession
    snapshots_path = f"{folder}/snapshots"
    dataset_path = f"{folder}/dataset.csv"

    def collect() -> tuple[int, int]:
        page_run_ids = storage.checkpoint(filter_site(pages, site).select("run_id"))
        report = collect_snapshots(
            pages, runs, snapshots_path, site, landed=page_run_ids
        )
        return page_run_ids.count(), _sum_column(report, "n_rows")

    def merge() -> tuple[int, int]:
        if not collect_result.rows_out:
            write_dataset(
                empty_table(spark, f"{QUESTION_SCHEMA}, run_id string"), dataset_path
            )
            return 0, 0
        run_id = run_in_name("snapshot")
        order = [name_stamp("snapshot"), name_without_run("snapshot"), run_id]
        lineage = {"run_id": run_id}
        report = merge_snapshots(
            spark,
            [snapshots_path],
            output=dataset_path,
            order=order,
            lineage=lineage,
            copy_keys=False,
        )
        return report.n_records, report.n_questions

    collect_result = _run_once(spark, folder, "collect", collect)
    merge_result = _run_once(spark, folder, "merge", merge)
    dataset = load_dataset(spark, dataset_path)
    stages = (
        collect_result,
        merge_result,
        StageResult("load", merge_result.rows_out, dataset.n_rows),
    )
    for stage in stages:
        log.info(
            "%s: %d rows in, %d rows out", stage.name, stage.rows_in, stage.rows_out
        )
    return RebuildResult(dataset.questions, stages, dataset.parts)


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.zeroifnull(F.sum(column))).first()[0]


def _run_once(
    spark: SparkSession, folder: str, name: str, work: Callable[[], tuple[int, int]]
) -> StageResult:
    """Run a stage unless its completion marker already exists."""
    marker_path = f"{folder}/stages/{name}.json"
    if storage.exists(spark, marker_path):
        return StageResult(name, **storage.read_json(spark, marker_path), ran=False)
    rows_in, rows_out = work()
    storage.write_json(
        spark, f"{marker_path}.tmp", {"rows_in": rows_in, "rows_out": rows_out}
    )
    storage.rename(spark, f"{marker_path}.tmp", marker_path)
    return StageResult(name, rows_in, rows_out)
