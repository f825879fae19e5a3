"""Convert landed response pages into one CSV snapshot per collection run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.functions.cells import format_record
from askmill.functions.columns import floor_div
from askmill.functions.names import (
    name_with_run,
    name_without_run,
    rows_in_stored_name,
    run_in_name,
    snapshot_name,
)
from askmill.operators.pages import (
    filter_site,
    get_accepted_payloads,
    find_skewed_runs,
    get_requested_pages,
    summarise_runs,
)
from askmill.operators.skew import HotKeys
from askmill.schema import (
    MAIN_SITE,
    QUESTION_COLUMNS,
    REQUIRED_COLUMNS,
    SNAPSHOT_PREFIX,
)
from askmill.sources import storage
from askmill.sources.csv_records import is_header, typed_cell
from askmill.sources.listing import list_files
from askmill.sources.named_files import move_into_place, write_files
from askmill.sources.snapshots import SnapshotSet
from askmill.sources.tables import read_pages, read_runs

# A run with the standard row limit fits in one file. Larger runs are split into part files, written in parallel.
ROWS_PER_FILE = 25_000


def collect(
    spark: SparkSession,
    pages_path: str,
    runs_path: str,
    site: str,
    output: str,
    file_format: str = "parquet",
    prefix: str = SNAPSHOT_PREFIX,
) -> DataFrame:
    """Read pages and runs from landed files and write one site's snapshots; see ``collect_snapshots``."""
    pages = read_pages(spark, pages_path, file_format)
    runs = read_runs(spark, runs_path, file_format)
    return collect_snapshots(pages, runs, output, site, prefix)


def collect_snapshots(
    pages: DataFrame,
    runs: DataFrame,
    output: str,
    site: str = MAIN_SITE,
    prefix: str = SNAPSHOT_PREFIX,
    rows_per_file: int = ROWS_PER_FILE,
    landed: DataFrame | None = None,
) -> DataFrame:
    """Write each run's accepted items to a snapshot in ``output``.

    A run accepts whole pages from page 1 until a page is invalid or missing, or its row limit is reached.
    Returns a report with one row per run that has a response from the site: its ``snapshot`` (null if no
    items were accepted), ``n_rows``, ``n_columns`` and ``stop_reason``. Each run is written only once, so
    rows from late-arriving pages are omitted and counted in ``n_unsaved``; ``resume_collection`` waits for
    such pages instead. Callers that have already listed the site's pages can pass each page's ``run_id``
    in ``landed``.
    """
    pages = filter_site(pages, site)
    landed = pages if landed is None else landed
    hot_keys = find_skewed_runs(landed)
    requested_pages = storage.checkpoint(get_requested_pages(pages, runs, hot=hot_keys))
    saved_snapshots = save_snapshots(
        pages, requested_pages, runs, hot_keys, output, prefix, rows_per_file
    )
    site_runs = runs_with_pages(runs, landed)
    report = (
        summarise_runs(requested_pages, site_runs)
        .join(saved_snapshots, "run_id", "left")
        .fillna(0)
    )
    return report.selectExpr(
        "run_id",
        "snapshot",
        "n_rows",
        "n_columns",
        "stop_reason",
        "greatest(rows_collected - n_rows, 0) AS n_unsaved",
    )


def runs_with_pages(runs: DataFrame, pages: DataFrame) -> DataFrame:
    return runs.join(pages.select("run_id").distinct(), "run_id", "left_semi")


def save_snapshots(
    pages: DataFrame,
    requested_pages: DataFrame,
    runs: DataFrame,
    hot: HotKeys,
    output: str,
    prefix: str = SNAPSHOT_PREFIX,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write the accepted pages in ``requested_pages``; return ``run_id``, ``snapshot``, ``n_columns`` and ``n_rows``.

    Snapshots are written to a hidden staging folder and then moved, so each is committed atomically.
    Their names start with the run id. If a run already has a snapshot, it is left unchanged and reported as is.
    """
    parsed_pages = get_accepted_payloads(pages, requested_pages).select(
        "run_id", "rows_before", "n_items", _item_cells().alias("items")
    )
    spark = pages.sparkSession
    existing = list_files(spark, [storage.qualify_path(spark, output)], "*~*.csv")
    existing = existing.groupBy(run_in_name("snapshot").alias("run_id")).agg(
        F.min("snapshot").alias("saved_before")
    )
    with storage.temporary_table(parsed_pages) as parsed_pages, storage.staging_folder(
        spark, output
    ) as staging:
        layouts = storage.checkpoint(
            _build_snapshot_layouts(parsed_pages, runs, prefix).join(
                existing, "run_id", "left"
            )
        )
        pages_with_layout = hot.join(
            parsed_pages,
            layouts.filter("saved_before IS NULL"),
            ["run_id"],
            spread_by=["rows_before"],
        )
        files = write_files(
            _build_csv_chunks(pages_with_layout, rows_per_file), staging
        )
        move_into_place(
            files.withColumn("leads", ~F.col("path").rlike("/part-0*[1-9]")),
            staging,
            output,
        )
    snapshot = F.coalesce("saved_before", "snapshot")
    size_columns = F.size("columns").alias("n_columns"), rows_in_stored_name(
        snapshot
    ).alias("n_rows")
    return layouts.select("run_id", snapshot.alias("snapshot"), *size_columns)


def _item_cells() -> Column:
    """Parse a page's items into maps of field name to string value. Nested values become compact JSON."""
    return F.from_json("payload", "items array<map<string, string>>")["items"]


def _build_snapshot_layouts(
    parsed_pages: DataFrame, runs: DataFrame, prefix: str
) -> DataFrame:
    """Compute each run's row count, snapshot name and ``columns`` (its item fields in first-seen order)."""
    fields = F.flatten(F.transform(F.array_compact("items"), F.map_keys))
    page_fields = F.posexplode(
        F.array_union(fields, F.lit(list(REQUIRED_COLUMNS)))
    ).alias("pos", "name")
    return (
        parsed_pages.select(
            "run_id",
            "rows_before",
            (F.col("rows_before") + F.col("n_items")).alias("run_rows"),
            page_fields,
        )
        .groupBy("run_id", "name")
        .agg(
            F.min(F.struct("rows_before", "pos")).alias("first_seen"),
            F.max("run_rows").alias("run_rows"),
        )
        .groupBy("run_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("first_seen", "name")))["name"].alias(
                "columns"
            ),
            F.max("run_rows").alias("run_rows"),
        )
        .join(runs.select("run_id", "finished_at"), "run_id")
        .withColumn(
            "snapshot",
            name_with_run("run_id", snapshot_name(prefix, "run_rows", "finished_at")),
        )
    )


def _build_csv_chunks(pages_with_layout: DataFrame, rows_per_file: int) -> DataFrame:
    """Serialise each page to CSV, splitting at part file boundaries. Part files are named by their row offset."""
    start = F.col("rows_before")
    end = F.col("rows_before") + F.col("n_items")
    part_indices = F.sequence(
        floor_div(start, rows_per_file), floor_div(end - 1, rows_per_file)
    )
    chunk_start = F.greatest(start, F.col("part") * rows_per_file)
    n_rows = F.least(end, (F.col("part") + 1) * rows_per_file) - chunk_start
    items = F.slice("items", (chunk_start - start + 1).cast("int"), n_rows.cast("int"))
    lines = F.transform(
        items,
        lambda item: format_record(
            F.transform("columns", lambda name: _cell(item, name))
        ),
    )
    part_path = F.format_string(
        "%s/part-%015d.csv", "snapshot", F.col("part") * rows_per_file
    )
    return pages_with_layout.withColumn("part", F.explode(part_indices)).select(
        F.when(F.col("run_rows") > rows_per_file, part_path)
        .otherwise(F.col("snapshot"))
        .alias("path"),
        chunk_start.alias("position"),
        format_record("columns").alias("header"),
        F.array_join(lines, "").alias("text"),
        n_rows.alias("n_rows"),
    )


def _cell(item: Column, name: Column) -> Column:
    """Return an item's value for the given field.

    Tag strings do not support escapes, so the Unicode escapes that the JSON parser adds for emoji are decoded.
    """
    text = item[name]
    has_escaped_tags = (name == "tags") & text.contains("\\u")
    return F.when(
        has_escaped_tags, F.to_json(F.from_json(text, "array<string>"))
    ).otherwise(text)


def read_collected(spark: SparkSession, folder: str) -> DataFrame:
    """Read the question columns of all collected snapshots, plus ``run_id``, ``row_pos`` and ``file_name``."""
    row_offset = F.zeroifnull(
        F.regexp_extract("file_path", r"/part-([0-9]+)\.csv\z", 1).try_cast("bigint")
    )
    records = SnapshotSet(spark, [folder], "*.csv").records().filter(~is_header())
    return records.select(
        run_in_name("snapshot").alias("run_id"),
        (row_offset + F.col("record_no")).alias("row_pos"),
        name_without_run("snapshot").alias("file_name"),
        *map(typed_cell, QUESTION_COLUMNS),
    )
