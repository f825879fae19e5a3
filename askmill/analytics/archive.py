"""Keep-first deduplication of the typed snapshot archive, and reports on its effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.columns import nulls_last, sort_key
from askmill.operators.dedupe import dedupe_by_key
from askmill.operators.feed import number_newest_first
from askmill.operators.running import previous_value, with_window_measures
from askmill.operators.skew import lookup_join
from askmill.sources.storage import materialize

ARCHIVE_ROW_KEY = ["snapshot_id", "row_pos"]
MERGE_ORDER = ("merge_rank", "row_pos")
FETCH_ORDER = ("fetched_at", "snapshot_id", "row_pos")
COMPARED_COLUMNS = ("title", "tags", "score", "answer_count", "view_count")


def with_merge_rank(
    df: DataFrame, manifest: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add ``merge_rank``, a sort key that orders snapshots by root, save time (nulls last), file name and id."""
    rank = sort_key("root_rank", *nulls_last("saved_at"), "file_name", "snapshot_id")
    ranks = manifest.select("snapshot_id", rank.alias("merge_rank"))
    return lookup_join(
        df, ranks, ["snapshot_id"], spread_by=["row_pos"], sample_from=sample_from
    )


def get_first_copy_keys(archive: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the row key of each question's first copy in merge order, ignoring snapshots not in the manifest."""
    ranked_keys = with_merge_rank(
        archive.select("question_id", *ARCHIVE_ROW_KEY), manifest
    )
    return dedupe_by_key(ranked_keys, ["question_id"], MERGE_ORDER).drop("merge_rank")


def get_rows_by_keys(archive: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return the full rows for the given keys. Selecting keys first means titles and bodies are shuffled only once."""
    return archive.join(row_keys, ARCHIVE_ROW_KEY, "left_semi").dropDuplicates(
        ARCHIVE_ROW_KEY
    )


def get_first_copies(archive: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the first copy of each question in merge order."""
    return get_rows_by_keys(archive, get_first_copy_keys(archive, manifest))


def dedupe_archive(archive: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rebuild the final dataset from the archive, numbered newest first, with each row's source key and copy count.

    Deduplication, counting and numbering run on a narrow projection, which is then joined back to the full rows.
    """
    row_keys = archive.select(
        "question_id", "creation_date", *ARCHIVE_ROW_KEY
    ).distinct()
    first_copy = F.min_by(
        F.struct("creation_date", *ARCHIVE_ROW_KEY), sort_key(*MERGE_ORDER)
    )
    deduped_keys = materialize(
        with_merge_rank(row_keys, manifest, sample_from=archive)
        .groupBy("question_id")
        .agg(first_copy.alias("first"), F.count("*").alias("n_copies"))
        .select("question_id", "first.*", "n_copies")
    )
    numbered = number_newest_first(deduped_keys).select(
        *ARCHIVE_ROW_KEY, "sort_pos", "n_copies"
    )
    value_columns = [name for name in archive.columns if name not in FETCH_ORDER]
    return (
        archive.join(numbered, ARCHIVE_ROW_KEY)
        .dropDuplicates(ARCHIVE_ROW_KEY)
        .select("sort_pos", *value_columns, *ARCHIVE_ROW_KEY, "n_copies")
    )


def snapshot_contribution(archive: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count the questions each snapshot contains, contributes to the merge and is the only source of.

    A snapshot that contributes none is flagged as redundant and could be retired.
    """
    snapshot_questions = archive.groupBy("snapshot_id", "question_id").agg(
        F.count_distinct("row_pos").alias("n_rows")
    )
    sizes = snapshot_questions.groupBy("snapshot_id").agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_ids")
    )
    contributions = (
        with_merge_rank(archive, manifest)
        .groupBy("question_id")
        .agg(
            F.min_by("snapshot_id", "merge_rank").alias("winner"),
            (F.min("snapshot_id") == F.max("snapshot_id")).alias("only_here"),
        )
        .groupBy(F.col("winner").alias("snapshot_id"))
        .agg(F.count("*").alias("n_won"), F.count_if("only_here").alias("n_only_here"))
    )
    return (
        manifest.select("snapshot_id")
        .join(sizes, "snapshot_id", "left")
        .join(contributions, "snapshot_id", "left")
        .fillna(0)
        .withColumn("redundant", F.col("n_won") == 0)
    )


def find_stale_records(archive: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the questions whose copy kept by deduplication differs from the most recently fetched one."""
    record = F.struct("snapshot_id", *COMPARED_COLUMNS)
    pairs = (
        with_merge_rank(archive, manifest)
        .filter(F.col("question_id").isNotNull())
        .groupBy("question_id")
        .agg(
            F.min_by(record, sort_key(*MERGE_ORDER)).alias("kept"),
            F.max_by(record, sort_key(*FETCH_ORDER)).alias("latest"),
        )
    )
    kept, latest = F.col("kept"), F.col("latest")
    changed_columns = [
        F.when(~kept[name].eqNullSafe(latest[name]), name) for name in COMPARED_COLUMNS
    ]
    return pairs.select(
        "question_id",
        kept["snapshot_id"].alias("kept_snapshot_id"),
        latest["snapshot_id"].alias("latest_snapshot_id"),
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
        (latest["view_count"] - kept["view_count"]).alias("views_missed"),
    ).filter(F.col("changed_columns") != "")


def snapshot_diff(archive: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count the questions added, dropped, changed and unchanged in each snapshot since the previously saved one."""
    dated_snapshots = manifest.filter(F.col("saved_at").isNotNull())
    pairs = with_window_measures(
        dated_snapshots,
        [],
        ["saved_at", "snapshot_id"],
        previous_snapshot_id=previous_value("snapshot_id"),
    )
    pairs = pairs.select("snapshot_id", "previous_snapshot_id").dropna()

    # Each row is used twice: as the new side of its own snapshot's diff and as the old side of the next snapshot's.
    new_rows = archive.filter(F.col("question_id").isNotNull()).select(
        "snapshot_id",
        "question_id",
        "row_pos",
        F.struct(*COMPARED_COLUMNS).alias("values"),
    )
    successors = pairs.toDF("successor", "snapshot_id")
    old_rows = lookup_join(
        new_rows,
        successors,
        ["snapshot_id"],
        spread_by=["row_pos"],
        sample_from=archive,
    ).select(
        F.col("successor").alias("snapshot_id"),
        "question_id",
        F.col("row_pos").alias("old_row_pos"),
        "values",
    )
    comparisons = (
        new_rows.unionByName(old_rows, allowMissingColumns=True)
        .groupBy("snapshot_id", "question_id")
        .agg(
            F.min_by("values", "row_pos").alias("new"),
            F.min_by("values", "old_row_pos").alias("old"),
        )
    )
    counts = comparisons.groupBy("snapshot_id").agg(
        F.count_if(F.col("old").isNull()).alias("n_added"),
        F.count_if(F.col("new").isNull()).alias("n_dropped"),
        F.count_if(F.col("new") != F.col("old")).alias("n_changed"),
        F.count_if(F.col("new") == F.col("old")).alias("n_unchanged"),
    )
    return pairs.join(counts, "snapshot_id", "left").fillna(0)
