"""Incremental join of the question and answer streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.analytics.response_times import answer_delays
from askmill.functions.times import DAY
from askmill.sources.storage import checkpoint
from askmill.streaming.job import StreamJob

ANSWER_WINDOW_SECONDS = DAY


class FirstAnswers(StreamJob):
    """Track each dated question's answer count and first answer within one day, regardless of arrival order.

    Posts are persisted in a table. Each batch recomputes the affected questions, so a late-arriving answer
    updates the stored row. Only posts created within a day of a post in the batch are relevant, and other
    files are pruned, so a late-arriving old post does not trigger a scan of all subsequent history.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        question_landing: str,
        answer_landing: str,
        folder: str,
        **options,
    ):
        super().__init__(spark, folder, **options)
        self.question_landing = question_landing
        self.answer_landing = answer_landing
        post_schema = "question_id bigint, creation_date bigint, answer_id bigint"
        self.posts = self._table("posts", post_schema, order="creation_date")
        match_schema = "question_id bigint, n_timely bigint, first_answer_id bigint, wait_seconds bigint"
        self.matches = self._table("matches", match_schema, ["question_id"])

    def stream(self) -> DataFrame:
        questions_df = self._landed(self.question_landing, "questions").select(
            "question_id", "creation_date"
        )
        answers_df = self._landed(self.answer_landing, "answer_posts").select(
            "question_id", "creation_date", "answer_id"
        )
        return questions_df.unionByName(answers_df, allowMissingColumns=True).dropna(
            subset=["creation_date"]
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.posts.add(batch_df.distinct(), batch_id)

        posts_df = self.posts.near(batch_df, reach=ANSWER_WINDOW_SECONDS)
        is_answer = F.col("answer_id").isNotNull()
        # A question is affected only if the batch contains the question itself or an answer within its window.
        changes_df = answer_delays(
            posts_df.filter(~is_answer).distinct(), batch_df
        ).filter(F.col("delay") <= ANSWER_WINDOW_SECONDS)
        affected_df = changes_df.select(
            "question_id",
            (F.col("creation_date") - F.col("delay")).alias("creation_date"),
        )
        questions_df = checkpoint(affected_df.dropDuplicates(["question_id"]))

        first_answer = F.min(F.struct("delay", "answer_id"))
        answer_stats_df = (
            answer_delays(questions_df, posts_df.filter(is_answer))
            .filter(F.col("delay") <= ANSWER_WINDOW_SECONDS)
            .groupBy("question_id")
            .agg(
                F.count_distinct("answer_id").alias("n_timely"),
                first_answer["answer_id"].alias("first_answer_id"),
                first_answer["delay"].alias("wait_seconds"),
            )
        )
        self.matches.add(
            questions_df.join(answer_stats_df, "question_id", "left").fillna(
                0, ["n_timely"]
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.matches.read()
