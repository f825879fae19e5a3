"""Named queries over the typed snapshot archive."""

from pyspark.sql import DataFrame, SparkSession

from askmill.analytics import archive, audits, history, sketches
from askmill.sources.storage import create_output_folder, save_table
from askmill.sources.tables import read_table, read_tables


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, keeping the first copy of each question."""
    return archive.get_first_copies(
        *read_tables(spark, data_dir, "snapshot_rows", "snapshot_manifest")
    )


def dedupe_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the final dataset from the archive, sorted newest first and with lineage."""
    return archive.dedupe_archive(
        *read_tables(spark, data_dir, "snapshot_rows", "snapshot_manifest")
    )


def snapshot_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's contribution to the merged dataset."""
    return archive.snapshot_contribution(
        *read_tables(spark, data_dir, "snapshot_rows", "snapshot_manifest")
    )


def stale_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions whose deduplicated record differs from the most recently fetched one."""
    return archive.find_stale_records(
        *read_tables(spark, data_dir, "snapshot_rows", "snapshot_manifest")
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot with the previously saved one."""
    return archive.snapshot_diff(
        *read_tables(spark, data_dir, "snapshot_rows", "snapshot_manifest")
    )


def question_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of every question and return the saved table."""
    versions = history.question_history(read_table(spark, data_dir, "snapshot_rows"))
    return save_table(versions, f"{create_output_folder(spark, 'history')}/versions")


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find creation time ranges that no snapshot covers."""
    return history.coverage_gaps(
        *read_tables(spark, data_dir, "snapshot_rows", "questions")
    )


def vanished_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions missing from later snapshots that should contain them."""
    return history.find_deleted_questions(read_table(spark, data_dir, "snapshot_rows"))


def view_growth_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view growth rate by question age."""
    return history.view_growth_by_age(read_table(spark, data_dir, "snapshot_rows"))


def approx_unique_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate monthly and cumulative distinct question counts."""
    monthly = sketches.monthly_question_sketches(
        read_table(spark, data_dir, "snapshot_rows")
    )
    return sketches.unique_question_estimates(
        save_table(monthly, f"{create_output_folder(spark, 'sketches')}/monthly")
    )


def tag_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tags are added to or removed from questions after posting."""
    return history.tag_edits(read_table(spark, data_dir, "snapshot_rows"))


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion latency for snapshots and answers."""
    return audits.landing_delays(
        *read_tables(spark, data_dir, "snapshot_manifest", "answer_posts")
    )
