"""Streaming jobs over raw API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.operators.pages import (
    PAGE_KEY,
    explode_items,
    filter_site,
    get_accepted_payloads,
    find_skewed_runs,
    request_failed,
    get_requested_pages,
    row_budget,
    summarise_runs,
)
from askmill.operators.skew import HotKeys
from askmill.schema import MAIN_SITE, TABLE_SCHEMAS
from askmill.sources.storage import checkpoint
from askmill.sources.tables import read_runs
from askmill.streaming.job import StreamJob, increment_counts, deduplicate_stream


class ApiHealth(StreamJob):
    """Count total, failed and throttled requests per site in ten-minute windows sliding every five minutes."""

    def __init__(self, spark: SparkSession, landing: str, folder: str, **options):
        super().__init__(spark, folder, **options)
        self.landing = landing
        schema = "site string, window_start timestamp, n_requests bigint, n_failed bigint, n_throttled bigint"
        self.windows = self._table(
            "windows",
            schema,
            ["site", "window_start"],
            order="unix_seconds(window_start)",
        )

    def stream(self) -> DataFrame:
        return deduplicate_stream(
            self._landed(self.landing, "api_responses").drop("payload"), PAGE_KEY
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        window_start = F.window("fetched_at", "10 minutes", "5 minutes")["start"].alias(
            "window_start"
        )
        increments_df = batch_df.groupBy("site", window_start).agg(
            F.count("*").alias("n_requests"),
            F.count_if(request_failed()).alias("n_failed"),
            F.count_if(F.col("status_code") == 429).alias("n_throttled"),
        )
        increment_counts(self.windows, increments_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


class PageCollector(StreamJob):
    """Emit a page's items once all preceding pages of its run have been accepted.

    ``positions`` tracks each run's progress. ``held`` buffers pages waiting for a missing earlier page or
    for their run to appear in ``runs_path``. Using tables rather than per-run streaming state lets the
    batch job's operators validate the pages of a very long run in parallel.
    """

    output_mode = "append"
    # Stale buffered pages are harmless, so they are only purged from ``held`` periodically.
    BATCHES_PER_PURGE = 32
    ITEM_SCHEMA = "question_id bigint, creation_date bigint, title string"

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        runs_path: str,
        folder: str,
        site: str = MAIN_SITE,
        **options,
    ):
        super().__init__(spark, folder, **options)
        self.landing = landing
        self.runs_path = runs_path
        self.site = site
        self.items = self._table(
            "items", f"run_id string, row_pos bigint, page bigint, {self.ITEM_SCHEMA}"
        )
        self.held = self._table("held", TABLE_SCHEMAS["api_responses"])
        position_ddl = "pages_done bigint, rows_done bigint"
        self.positions = self._table(
            "positions", f"run_id string, {position_ddl}, stopped boolean", ["run_id"]
        )
        self.advancing = self._table(
            "advancing", f"{TABLE_SCHEMAS['collect_runs']}, {position_ddl}"
        )

    def stream(self) -> DataFrame:
        return filter_site(self._landed(self.landing, "api_responses"), self.site)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        buffered_df = self.held.read(before=batch_id)
        pages_df = buffered_df.unionByName(batch_df)
        hot_keys = find_skewed_runs(pages_df)

        # Persist the runs first so that a replay processes the same set, even if more have been added since.
        self.advancing.replace(
            self._runs_to_advance(batch_df, buffered_df, batch_id), batch_id
        )
        runs_df = self.advancing.read()

        # Treat the remainder of each run as a new run, starting at page 1 with the remaining row limit.
        remaining_df = hot_keys.join(
            pages_df, runs_df, ["run_id"], ["page"]
        ).withColumn("page", F.col("page") - F.col("pages_done"))
        requested_df = checkpoint(
            get_requested_pages(remaining_df, runs_df, hot=hot_keys)
        )

        accepted_df = hot_keys.join(
            get_accepted_payloads(remaining_df, requested_df),
            runs_df,
            ["run_id"],
            ["page"],
        ).withColumns(
            {
                "page": F.col("page") + F.col("pages_done"),
                "rows_before": F.col("rows_before") + F.col("rows_done"),
            }
        )
        items_df = explode_items(accepted_df, f"struct<{self.ITEM_SCHEMA}>")
        self.items.add(items_df.select("*", "item.*"), batch_id)

        progress_df = summarise_runs(requested_df, runs_df).join(runs_df, "run_id")
        positions_df = progress_df.selectExpr(
            "run_id",
            "pages_done + pages_requested AS pages_done",
            "rows_done + rows_collected AS rows_done",
            "stop_reason != 'missing_page' AS stopped",
        )
        self.positions.add(positions_df, batch_id)

        if batch_id % self.BATCHES_PER_PURGE:
            self.held.add(self._still_waiting(batch_df, hot_keys), batch_id)
        else:
            self.held.replace(self._still_waiting(pages_df, hot_keys), batch_id)

    def _still_waiting(self, pages_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        joined_df = hot_keys.join(
            pages_df, self.positions.lookup(pages_df), ["run_id"], ["page"], "left"
        )
        return joined_df.filter(
            F.col("stopped").isNull()
            | (~F.col("stopped") & (F.col("page") > F.col("pages_done")))
        )

    def _runs_to_advance(
        self, batch_df: DataFrame, buffered_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return listed runs with new pages, or newly listed runs with buffered ones. Stopped runs get a limit of 0."""
        untracked_df = (
            buffered_df.select("run_id")
            .distinct()
            .join(self.positions.read(before=batch_id), "run_id", "left_anti")
        )
        run_ids_df = batch_df.select("run_id").union(untracked_df).distinct()
        return (
            read_runs(self.spark, self.runs_path)
            .join(run_ids_df, "run_id", "left_semi")
            .join(self.positions.lookup(run_ids_df, before=batch_id), "run_id", "left")
            .fillna(0, ["pages_done", "rows_done"])
            .withColumn(
                "max_rows",
                F.when(F.col("stopped"), 0).otherwise(
                    row_budget() - F.col("rows_done")
                ),
            )
        )

    def result(self) -> DataFrame:
        return self.items.read()
