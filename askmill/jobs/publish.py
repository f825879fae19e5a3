"""Publish the typed dataset as Parquet partitioned by creation month, with a manifest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.times import period_label, utc_day
from askmill.operators.feed import newest_first
from askmill.sources import storage
from askmill.sources.dataset import with_analysis_types


def publish_monthly(
    questions: DataFrame, folder: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Write ``<folder>/questions/month=<YYYY-MM or undated>``, newest first, and return ``<folder>/manifest``.

    If ``months`` is given, only those partitions are overwritten. The manifest is computed from the
    written files. Nothing is overwritten unless their row counts match the input.
    """
    typed_df = with_analysis_types(questions).withColumn(
        "month", period_label(utc_day("creation_date"), "yyyy-MM")
    )
    month_filter = F.lit(True) if months is None else F.col("month").isin(list(months))
    spark = questions.sparkSession
    output_path = storage.qualify_path(questions.sparkSession, f"{folder}/questions")
    storage.check_replaceable(spark, output_path)

    def compute_manifest(path: str) -> DataFrame:
        return _build_manifest(
            spark.read.schema(typed_df.schema).parquet(storage.escape_glob(path))
        )

    with storage.staging_folder(spark, folder) as staging:
        staged_path = f"{staging}/questions"
        # Range partitioning spreads a large month over many tasks while keeping its part files in order.
        typed_df.filter(month_filter).orderBy(
            "month", *newest_first()
        ).write.partitionBy("month").parquet(staged_path)
        staged_partitions = [
            name
            for name in storage.list_folder(spark, staged_path)
            if name.startswith("month=")
        ]
        manifest, is_partial_overwrite = compute_manifest(
            staged_path
        ), months is not None and storage.exists(spark, output_path)
        if is_partial_overwrite:
            manifest = manifest.union(
                compute_manifest(output_path).filter(
                    ~F.concat(F.lit("month="), "month").isin(staged_partitions)
                )
            )
        manifest = storage.checkpoint(manifest)
        _check_counts(typed_df.filter(month_filter), manifest.filter(month_filter))
        for suffix in (
            [f"/{name}" for name in staged_partitions] if is_partial_overwrite else [""]
        ):
            storage.commit_output(spark, staged_path + suffix, output_path + suffix)
    return storage.save_table(manifest, f"{folder}/manifest")


def _build_manifest(published_df: DataFrame) -> DataFrame:
    sort_key = F.struct("creation_date", "question_id")
    return published_df.groupBy("month").agg(
        F.count("*").alias("n_questions"),
        F.max(sort_key)["question_id"].alias("newest_id"),
        F.min(sort_key)["question_id"].alias("oldest_id"),
        F.zeroifnull(F.sum("view_count")).alias("total_views"),
        F.zeroifnull(F.sum(F.array_size("tags"))).alias("tag_uses"),
    )


def _check_counts(source: DataFrame, manifest: DataFrame) -> None:
    monthly_counts = source.groupBy("month").count().join(manifest, "month", "full")
    if mismatch := monthly_counts.filter(
        ~F.col("count").eqNullSafe(F.col("n_questions"))
    ).first():
        actual = mismatch["n_questions"] or 0
        expected = mismatch["count"] or 0
        raise RuntimeError(
            f"{mismatch.month} has {actual} published rows for {expected} questions"
        )
