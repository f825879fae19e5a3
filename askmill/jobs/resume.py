"""Incremental collection that tracks run state in a ledger so that an interrupted job can resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.jobs.collect import runs_with_pages, save_snapshots
from askmill.operators.pages import (
    filter_site,
    find_skewed_runs,
    get_requested_pages,
    summarise_runs,
)
from askmill.schema import MAIN_SITE
from askmill.sources.storage import materialize
from askmill.sources.versioned import VersionedTable

LEDGER_SCHEMA = "run_id string, state string, rows_kept bigint, next_page bigint, rows_on_disk bigint"


def open_ledger(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, LEDGER_SCHEMA, keys=["run_id"])


def resume_collection(
    pages: DataFrame,
    runs: DataFrame,
    output: str,
    ledger_path: str,
    site: str = MAIN_SITE,
) -> DataFrame:
    """Process all pages landed so far, write snapshots for newly completed runs and return the ledger.

    A run is ``pending`` while it waits for ``next_page``, then becomes ``saved``, or ``empty`` if no items
    were accepted. Only new and pending runs are processed. Snapshots are committed before the ledger is
    updated; if the job fails between the two, the next call detects them and leaves them unchanged.
    """
    ledger = open_ledger(pages.sparkSession, ledger_path)
    pages = filter_site(pages, site)
    closed_runs = ledger.read().filter(F.col("state") != "pending")
    open_runs = materialize(
        runs_with_pages(runs.join(closed_runs, "run_id", "left_anti"), pages)
    )
    if open_runs.isEmpty():
        return ledger.read()

    hot_keys = find_skewed_runs(pages)
    open_pages = hot_keys.join(
        pages,
        open_runs.select("run_id"),
        ["run_id"],
        spread_by=["page"],
        how="left_semi",
    )
    requested_pages = materialize(
        get_requested_pages(open_pages, open_runs, sample_from=pages, hot=hot_keys)
    )
    summary = materialize(summarise_runs(requested_pages, open_runs))
    is_pending = F.col("stop_reason") == "missing_page"
    completed_runs = summary.filter(~is_pending).select("run_id")
    completed_run_pages = hot_keys.join(
        requested_pages, completed_runs, ["run_id"], spread_by=["page"], how="left_semi"
    )
    saved_snapshots = save_snapshots(
        open_pages, completed_run_pages, open_runs, hot_keys, output
    )

    ledger.add(
        summary.join(saved_snapshots, "run_id", "left").select(
            "run_id",
            F.when(is_pending, "pending")
            .when(F.col("rows_collected") > 0, "saved")
            .otherwise("empty")
            .alias("state"),
            F.col("rows_collected").alias("rows_kept"),
            F.when(is_pending, F.col("pages_requested") + 1).alias("next_page"),
            F.zeroifnull("n_rows").alias("rows_on_disk"),
        )
    )
    return ledger.read()
