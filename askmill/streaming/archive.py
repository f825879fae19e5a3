"""Streaming jobs over the snapshot archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.analytics.archive import ARCHIVE_ROW_KEY, FETCH_ORDER
from askmill.functions.tags import explode_tags
from askmill.functions.times import utc_day
from askmill.ml.posting_model import MARGIN_COL, PostingModel
from askmill.schema import COUNTER_COLUMNS
from askmill.streaming.job import StreamJob, increment_counts, deduplicate_stream


class LatestCounters(StreamJob):
    """Track each question's most recently fetched counters and first-seen timestamp."""

    COUNTERS = ("score", *COUNTER_COLUMNS)

    def __init__(self, spark: SparkSession, landing: str, folder: str, **options):
        super().__init__(spark, folder, **options)
        self.landing = landing
        counters_ddl = ", ".join(f"{name} bigint" for name in self.COUNTERS)
        schema = f"question_id bigint, snapshot_id bigint, fetched_at timestamp, first_seen_at timestamp, {counters_ddl}"
        self.counters = self._table("counters", schema, ["question_id"])

    def stream(self) -> DataFrame:
        return (
            self._landed(self.landing, "snapshot_rows")
            .filter(F.col("question_id").isNotNull())
            .groupBy("question_id")
            .agg(
                F.max(F.struct(*FETCH_ORDER, *self.COUNTERS)).alias("latest"),
                F.min("fetched_at").alias("first_seen_at"),
            )
            .select("question_id", "first_seen_at", "latest.*")
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counters.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counters.read()


class TagTrends(StreamJob):
    """Count distinct questions per creation date and tag, deduplicating across snapshots."""

    def __init__(self, spark: SparkSession, landing: str, folder: str, **options):
        super().__init__(spark, folder, **options)
        self.landing = landing
        schema = "day date, tag string, n_questions bigint"
        self.counts = self._table(
            "counts", schema, ["day", "tag"], order="unix_date(day)"
        )

    def stream(self) -> DataFrame:
        snapshots_df = self._landed(self.landing, "snapshot_rows").dropna(
            subset=["question_id", "creation_date"]
        )
        question_tags_df = snapshots_df.select(
            "question_id", utc_day("creation_date").alias("day"), explode_tags()
        )
        return deduplicate_stream(question_tags_df, question_tags_df.columns)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        increment_counts(
            self.counts,
            batch_df.groupBy("day", "tag").agg(F.count("*").alias("n_questions")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class QuestionScorer(StreamJob):
    """Predict answer probability per snapshot row with a saved ``PostingModel``, for ``creation_date >= since``."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        model_path: str,
        folder: str,
        since: int = 0,
        **options,
    ):
        super().__init__(spark, folder, **options)
        self.landing, self.since = landing, since
        self.model = PostingModel.load(model_path)
        schema = "snapshot_id bigint, row_pos bigint, question_id bigint, probability double, at_risk boolean"
        self.scores = self._table("scores", schema)

    def stream(self) -> DataFrame:
        snapshots_df = self._landed(self.landing, "snapshot_rows")
        recent_df = snapshots_df.filter(
            F.col("question_id").isNotNull() & (F.col("creation_date") >= self.since)
        )
        # Score before deduplicating to keep titles and bodies out of the shuffle and the state store.
        scored_df = self.model.with_margins(recent_df)
        return deduplicate_stream(
            scored_df.select(*ARCHIVE_ROW_KEY, "question_id", "owner_id", MARGIN_COL),
            ARCHIVE_ROW_KEY,
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = self.model.from_margins(
            batch_df, "probability", spread_by="row_pos"
        )
        self.scores.add(
            scored_df.withColumn("at_risk", F.col("probability") < 0.5), batch_id
        )

    def result(self) -> DataFrame:
        return self.scores.read()
