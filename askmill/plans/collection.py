"""Named queries over the raw API responses and the collection runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.analytics import collection
from askmill.functions import names
from askmill.jobs import collect, rebuild
from askmill.operators import feed, pages, tabular
from askmill.schema import MAIN_SITE, QUESTION_COLUMNS, SNAPSHOT_PREFIX
from askmill.sources import tables
from askmill.sources.storage import materialize, create_output_folder, save_table
from askmill.sources.tables import read_table, read_tables, table_path


def collect_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV snapshot per run for the main site and read the rows back."""
    out_dir = create_output_folder(spark, "collection")
    pages_path = table_path(data_dir, "api_responses")
    runs_path = table_path(data_dir, "collect_runs")
    save_table(
        collect.collect(
            spark, pages_path, runs_path, MAIN_SITE, f"{out_dir}/snapshots"
        ),
        f"{out_dir}/report",
    )
    return collect.read_collected(spark, f"{out_dir}/snapshots")


def build_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV snapshot per run for the main site and report its rows, columns and stop reason."""
    responses, runs = read_tables(spark, data_dir, "api_responses", "collect_runs")
    return collect.collect_snapshots(
        responses, runs, create_output_folder(spark, "snapshots")
    )


def rebuild_dataset_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run collect, merge and load end to end, returning the dataset with each question's sort position and run ID."""
    responses, runs = read_tables(spark, data_dir, "api_responses", "collect_runs")
    rebuilt = rebuild.rebuild_dataset(
        responses, runs, create_output_folder(spark, "rebuild")
    )
    questions = tabular.encode_nested(rebuilt.questions)
    numbered_df = feed.number_newest_first(
        questions, known_size=rebuilt.n_questions, parts=rebuilt.parts
    )
    return numbered_df.select("sort_pos", "run_id", *QUESTION_COLUMNS)


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each response with the first validation check it fails, or ``ok``."""
    return pages.classify_pages(read_table(spark, data_dir, "api_responses"))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's progress and stop reason."""
    return collection.ingest_summary(
        *read_tables(spark, data_dir, "api_responses", "collect_runs")
    )


def discover_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field the API returns, with its types and frequency."""
    return collection.discover_record_fields(
        read_table(spark, data_dir, "api_responses")
    )


def page_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate questions and violations of newest-first order for each run."""
    return collection.page_drift(read_table(spark, data_dir, "api_responses"))


def api_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's requests with the daily quota and the per-minute rate limit."""
    return collection.quota_usage(read_table(spark, data_dir, "api_responses"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw response and return its page class and the creation time range of its items."""
    responses = tables.read_pages(spark, table_path(data_dir, "api_responses"))
    parsed_df = pages.check_pages(responses, "struct<creation_date: bigint>")
    time_range = [
        F.array_min("items.creation_date").alias("oldest"),
        F.array_max("items.creation_date").alias("newest"),
    ]
    return parsed_df.select(
        "run_id", "page", "fetched_at", "page_class", "n_items", *time_range
    )


def filter_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw responses for the main site, including duplicates."""
    return pages.filter_site(read_table(spark, data_dir, "api_responses"), MAIN_SITE)


def take_until_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's consecutive valid pages before its first failure, ignoring the row budget."""
    responses = read_table(spark, data_dir, "api_responses")
    progress = pages.with_page_progress(
        pages.classify_pages(responses), sample_from=responses
    )
    return pages.take_until_failure(progress).select(
        "run_id", "page", "n_items", "rows_before"
    )


def take_row_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's accepted pages within its row budget."""
    requested_pages = pages.get_requested_pages(
        *read_tables(spark, data_dir, "api_responses", "collect_runs")
    )
    return pages.take_until_failure(requested_pages).select(
        "run_id", "page", "n_items", "rows_before"
    )


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the accepted items of all runs into one JSON string per row, in collection order."""
    responses, runs = read_tables(spark, data_dir, "api_responses", "collect_runs")
    return pages.explode_items(
        pages.get_accepted_payloads(
            responses, pages.get_requested_pages(responses, runs)
        )
    )


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the accepted items into one typed column per observed field, encoding nested values as JSON."""
    return tabular.encode_nested(
        tabular.records_to_table(materialize(explode_items(spark, data_dir)))
    )


def snapshot_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's snapshot file name from its row count and finish time, to the minute."""
    responses, runs = read_tables(spark, data_dir, "api_responses", "collect_runs")
    nonempty_runs = (
        collection.ingest_summary(responses, runs)
        .filter(F.col("rows_collected") > 0)
        .join(runs, "run_id")
    )
    file_name = names.snapshot_name(SNAPSHOT_PREFIX, "rows_collected", "finished_at")
    return nonempty_runs.select("run_id", file_name.alias("file_name"))
