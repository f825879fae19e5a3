"""Tag suggestion from question text.

The model is a table of word-tag association strengths. Training and prediction both use joins,
so it scales to any number of words and tags.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.columns import share_where
from askmill.functions.tags import distinct_tags
from askmill.functions.text import plain_text, words
from askmill.ml.predictions import (
    CUTOFF,
    PredictionResult,
    report_metrics,
    split_by_cutoff,
)
from askmill.operators.dedupe import top_per_key
from askmill.operators.skew import lookup_join, repartition_if_small
from askmill.sources.storage import materialize, save_table

N_SUGGESTIONS = 3
# Pseudocount added to each word's question count, so that rare words do not produce strong associations.
SMOOTHING = 4
# Minimum strength to keep an association, where strength = (P(tag | word) - P(tag)) / (1 - P(tag)).
MIN_ASSOCIATION_STRENGTH = 0.1
# Added to every question and associated with the most frequent tags, so that there is always a suggestion.
DEFAULT_FEATURE = ""


def _explode_words() -> Column:
    return F.explode(
        F.array_union(words(plain_text()), F.lit([DEFAULT_FEATURE]))
    ).alias("word")


def fit_tag_associations(questions: DataFrame) -> DataFrame:
    """Learn associations from the tagged questions and return them as ``word``, ``tag`` and ``strength``."""
    tagged = questions.withColumn("tag_list", distinct_tags()).filter(
        F.size("tag_list") > 0
    )
    # The null tag yields the question count per word, and DEFAULT_FEATURE the question count per tag.
    occurrences = tagged.select(
        _explode_words(),
        F.array_append("tag_list", F.lit(None).cast("string")).alias("tag_list"),
    )
    counts = materialize(
        occurrences.select("word", F.explode("tag_list").alias("tag"))
        .groupBy("word", "tag")
        .count()
    )

    word_totals = counts.filter(F.col("tag").isNull()).select(
        "word", F.col("count").alias("n_word")
    )
    conditional_probs = lookup_join(
        counts.dropna(), word_totals, ["word"], spread_by=["tag"]
    ).select(
        "word", "tag", (F.col("count") / (F.col("n_word") + SMOOTHING)).alias("share")
    )
    base_rates = conditional_probs.filter(F.col("word") == DEFAULT_FEATURE)
    priors = base_rates.select("tag", F.col("share").alias("prior"))
    strength = (F.col("share") - F.col("prior")) / (1 - F.col("prior"))
    associations = lookup_join(
        conditional_probs, priors, ["tag"], spread_by=["word"], sample_from=counts
    ).filter(strength >= MIN_ASSOCIATION_STRENGTH)
    fallback_tags = base_rates.orderBy(F.desc("share"), "tag").limit(N_SUGGESTIONS)
    return associations.select("word", "tag", strength.alias("strength")).union(
        fallback_tags
    )


def predict_tags(questions: DataFrame, associations: DataFrame) -> DataFrame:
    """Return the top tags per question. Strengths are squared to favour strong ones, then combined by noisy-OR."""
    question_words = materialize(questions.select("question_id", _explode_words()))
    miss_prob = F.exp(F.sum(F.log1p(-F.col("strength") ** 2)))
    scores = lookup_join(
        question_words, associations, ["word"], spread_by=["question_id"]
    ).groupBy("question_id", "tag")
    scores = scores.agg(F.round(1 - miss_prob, 9).alias("confidence"))
    top_tags = top_per_key(
        scores,
        ["question_id"],
        [F.desc("confidence"), F.asc("tag")],
        N_SUGGESTIONS,
        "place",
    )
    return top_tags.select("question_id", "place", "tag", "confidence")


def suggest_tags(
    questions: DataFrame, folder: str, cutoff: date = CUTOFF
) -> PredictionResult:
    """Suggest three tags per post-cutoff question. Writes ``model`` and ``predictions`` under ``folder``."""
    train, test = split_by_cutoff(
        repartition_if_small(questions, "question_id"), cutoff
    )
    associations = save_table(fit_tag_associations(train), f"{folder}/model")
    predictions = save_table(predict_tags(test, associations), f"{folder}/predictions")

    baseline_tags = (
        associations.filter(F.col("word") == DEFAULT_FEATURE)
        .agg(F.collect_list("tag"))
        .scalar()
    )
    suggested = predictions.groupBy("question_id").agg(
        F.collect_list("tag").alias("suggested")
    )
    labels = test.select(
        "question_id", distinct_tags().alias("own"), baseline_tags.alias("commonest")
    )
    metrics = (
        labels.filter(F.size("own") > 0)
        .join(suggested, "question_id")
        .agg(
            F.count("*").alias("n_questions"),
            share_where(F.arrays_overlap("own", "suggested")).alias("hit_rate"),
            share_where(F.arrays_overlap("own", "commonest")).alias(
                "baseline_hit_rate"
            ),
        )
    )
    return report_metrics(predictions, metrics.first().asDict(), folder)
