"""Named queries that write, load, refresh, publish and profile the questions dataset."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.analytics import profile
from askmill.functions import tags, times
from askmill.jobs import load, publish, refresh
from askmill.operators import feed, tabular
from askmill.schema import QUESTION_COLUMNS
from askmill.sources import dataset, snapshots
from askmill.sources.storage import create_output_folder
from askmill.sources.tables import read_table, read_tables, table_path


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the questions as the final CSV dataset and load it back with parsed tags and timestamps."""
    path = f"{create_output_folder(spark, 'dataset')}/dataset.csv"
    dataset.write_dataset(read_table(spark, data_dir, "questions"), path)
    return load.load_dataset(spark, path).questions.select(
        "question_id",
        "title",
        "body",
        F.array_join("tags", "|").alias("tag_list"),
        F.array_size("tags").alias("tag_count"),
        "created_at",
        "score",
        "answer_count",
        "view_count",
        "favorite_count",
    )


def write_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the questions as the final Parquet dataset and read it back."""
    path = f"{create_output_folder(spark, 'dataset')}/dataset.parquet"
    dataset.write_dataset(read_table(spark, data_dir, "questions"), path, "parquet")
    return dataset.read_stored_dataset(spark, path, "parquet")


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the questions as a base snapshot for later merges and read it back."""
    questions = read_table(spark, data_dir, "questions")
    path = snapshots.write_snapshot(
        questions, create_output_folder(spark, "snapshot"), datetime.now(UTC)
    )
    return tabular.coerce_types(dataset.read_csv(spark, path), dict(questions.dtypes))


def append_unseen_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first archived copy of each question missing from the stored dataset and return the result."""
    questions, snapshot_rows, manifest = read_tables(
        spark, data_dir, "questions", "snapshot_rows", "snapshot_manifest"
    )
    out_dir = create_output_folder(spark, "append")
    store = refresh.create_store(questions, f"{out_dir}/dataset")
    return refresh.append_unseen(
        store, snapshot_rows, manifest, f"{out_dir}/quarantine"
    ).questions


def upsert_fresher_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert archived questions that are new or have later activity into the stored dataset and return the result."""
    questions, snapshot_rows = read_tables(
        spark, data_dir, "questions", "snapshot_rows"
    )
    out_dir = create_output_folder(spark, "upsert")
    store = refresh.create_store(questions, f"{out_dir}/dataset")
    return refresh.upsert_newer(
        store, snapshot_rows, f"{out_dir}/quarantine"
    ).questions.drop("source_snapshot_id")


def publish_monthly_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset as Parquet partitioned by month and return the manifest."""
    return publish.publish_monthly(
        read_table(spark, data_dir, "questions"),
        create_output_folder(spark, "published"),
    )


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns and distinct questions for the dataset and for the archive."""

    def get_shape(table_name: str) -> DataFrame:
        df = spark.read.parquet(table_path(data_dir, table_name))
        return tabular.dataset_shape(df).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    return get_shape("questions").unionByName(get_shape("snapshot_rows"))


def unique_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct questions across the dataset and the archive."""
    return tabular.count_distinct_keys(
        tabular.union_snapshots(
            read_tables(spark, data_dir, "questions", "snapshot_rows")
        )
    )


def sort_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all questions sorted newest first."""
    return feed.sort_newest_first(read_table(spark, data_dir, "questions"))


def newest_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of the newest-first feed."""
    return feed.newest_page(read_table(spark, data_dir, "questions"))


def paginate_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's page number and position in the newest-first feed."""
    paginated_df = feed.paginate(read_table(spark, data_dir, "questions"))
    return paginated_df.select(
        "question_id", "page", "page_pos", "creation_date", "title"
    )


def preview_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five newest questions."""
    return feed.preview(
        read_table(spark, data_dir, "questions").select(*QUESTION_COLUMNS)
    )


def parse_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each question's raw tags into one row per tag, with its 0-based position."""
    exploded_tags = F.posexplode(tags.parse_tags()).alias("tag_pos", "tag")
    return read_table(spark, data_dir, "questions").select("question_id", exploded_tags)


def encode_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each question's tag list as JSON for CSV output, regardless of its original quote style."""
    questions = read_table(spark, data_dir, "questions")
    return tabular.encode_nested(
        questions.select("question_id", tags.parse_tags().alias("tags"))
    )


def creation_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's creation time as a timestamp."""
    questions = read_table(spark, data_dir, "questions")
    return questions.select(
        "question_id", times.creation_timestamp().alias("created_at")
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and range of each documented column."""
    return profile.dataset_profile(read_table(spark, data_dir, "questions"))


def question_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up question, asker and view counts by day, month and year, with a grand total."""
    return profile.volume_rollup(read_table(spark, data_dir, "questions"))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between score, answers, views and favourites."""
    return profile.metric_correlations(read_table(spark, data_dir, "questions"))
