"""Question features that are available at posting time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.analytics.response_times import with_wait_seconds
from askmill.analytics.tag_trends import filter_dated
from askmill.functions.tags import distinct_tags, explode_tags, first_tag
from askmill.functions.text import has_code, subject_terms
from askmill.functions.times import (
    WEEK,
    in_working_hours,
    is_weekend,
    utc_hour,
    utc_weekday,
)
from askmill.operators.running import sum_before, with_window_measures
from askmill.operators.skew import lookup_join, repartition_if_small
from askmill.sources.storage import materialize


def answered() -> Column:
    return (F.col("answer_count") > 0).alias("answered")


def posting_tokens() -> Column:
    """Tokenize a question into its title words, tags, and categorical text and time features."""
    features = {
        "lead": first_tag(),
        "asks": F.col("title").contains("?"),
        "title_size": F.floor(F.sqrt(F.length("title"))),
        "code": F.col("body").contains("<code>"),
        "body_size": F.floor(F.log1p(F.length("body"))),
        "day_part": F.floor(utc_hour("creation_date") / 3),
        "weekend": is_weekend("creation_date"),
        "at_work": in_working_hours("creation_date"),
    }
    tokens = [
        F.concat_ws(":", F.lit(f"trait:{name}"), value.cast("string"))
        for name, value in features.items()
    ]
    return F.concat(subject_terms(), F.array(*tokens))


def compute_tfidf_weights(questions: DataFrame) -> DataFrame:
    """Compute TF-IDF weights for each question's title words and tags. Terms are kept as strings, not hashed."""
    terms = repartition_if_small(questions, "question_id").select(
        "question_id", F.explode(subject_terms()).alias("term")
    )
    term_freqs = materialize(
        terms.groupBy("question_id", "term").agg(F.count("*").alias("tf"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))
    weight = F.col("tf") * F.log((questions.count() + 1) / (F.col("df") + 1))
    joined = lookup_join(term_freqs, doc_freqs, ["term"], spread_by=["question_id"])
    return joined.select("question_id", "term", "tf", "df", weight.alias("weight"))


def _point_in_time_totals(
    timeline: DataFrame, key: str, *counter_cols: str
) -> DataFrame:
    """For each query row in the timeline, sum the counters over strictly earlier events with the same key.

    Query rows and events (``is_event``) are sorted together per key, which avoids a range join.
    """
    totals = {f"{name}_before": sum_before(name) for name in counter_cols}
    cumulative = with_window_measures(
        timeline, [key], ["at", "is_event", "question_id"], **totals
    )
    return (
        cumulative.filter(~F.col("is_event"))
        .select("question_id", *totals)
        .toDF("question_id", *counter_cols)
    )


def _owner_history(questions: DataFrame, answers: DataFrame) -> DataFrame:
    owner_questions = questions.select(
        "question_id", "owner_id", "creation_date"
    ).dropna()
    stack_expr = """stack(3,
        creation_date, false, 0, 0,
        creation_date, true, 1, 0,
        creation_date + wait_seconds, true, 0, 1) AS (at, is_event, owner_questions, owner_answered)"""
    timeline = (
        materialize(with_wait_seconds(owner_questions, answers))
        .selectExpr("owner_id", "question_id", stack_expr)
        .dropna()
    )
    return _point_in_time_totals(
        timeline, "owner_id", "owner_questions", "owner_answered"
    )


def _tag_activity(questions: DataFrame) -> DataFrame:
    question_tags = materialize(
        filter_dated(questions).select("question_id", explode_tags(), "creation_date")
    )
    stack_expr = f"""stack(3,
        creation_date, false, 0,
        creation_date, true, 1,
        creation_date + {WEEK}, true, -1) AS (at, is_event, recent)"""
    recent_counts = _point_in_time_totals(
        question_tags.selectExpr("tag", "question_id", stack_expr), "tag", "recent"
    )
    return recent_counts.groupBy("question_id").agg(F.max("recent").alias("tag_recent"))


def build_posting_time_features(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Build a row per dated question: base features, asker history, highest trailing-week tag count, and label."""
    base_features = filter_dated(questions).select(
        "question_id",
        F.size(distinct_tags()).alias("n_tags"),
        F.zeroifnull(F.length("title")).alias("title_chars"),
        has_code().alias("has_code"),
        utc_weekday("creation_date").alias("weekday"),
        utc_hour("creation_date").alias("hour"),
        answered(),
    )
    return (
        base_features.join(_owner_history(questions, answers), "question_id", "left")
        .join(_tag_activity(questions), "question_id", "left")
        .fillna(0, ["tag_recent"])
        .select(
            *base_features.columns[:-1],
            "owner_questions",
            "owner_answered",
            "tag_recent",
            "answered",
        )
    )
