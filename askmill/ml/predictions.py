"""Predict question outcomes, training on questions before a cutoff date and testing on the later ones."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.analytics.response_times import with_wait_seconds
from askmill.functions.columns import signed_log
from askmill.functions.tags import first_tag
from askmill.functions.times import epoch_seconds, utc_month
from askmill.ml.features import answered
from askmill.ml.metrics import (
    compute_classification_metrics,
    compute_regression_metrics,
)
from askmill.ml.posting_model import TOKENS_COL, PostingModel, with_tokens
from askmill.operators.running import sum_before, with_window_measures
from askmill.operators.skew import lookup_join
from askmill.session import run_concurrently
from askmill.sources.storage import checkpoint, materialize, save_table, write_json
from askmill.sources.tables import empty_table

log = logging.getLogger(__name__)

CUTOFF = date(2026, 3, 1)
BACKTEST_START = date(2026, 1, 1)

_MODEL_INPUTS = ("question_id", "creation_date", "owner_id", TOKENS_COL)


@dataclass(frozen=True)
class PredictionResult:
    """Saved test set predictions and their evaluation metrics."""

    rows: DataFrame
    quality: dict


def split_by_cutoff(questions: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split questions into those created before ``cutoff`` (UTC) and on or after it. Null dates are dropped."""
    is_before_cutoff = F.col("creation_date") < epoch_seconds(cutoff)
    return questions.filter(is_before_cutoff), questions.filter(~is_before_cutoff)


def train_and_save_model(
    questions: DataFrame, label: Column, path: str
) -> PostingModel:
    """Fit, save and reload a model, so that predictions come from the persisted version."""
    PostingModel.fit(questions, label).save(path)
    return PostingModel.load(path)


def report_metrics(
    predictions: DataFrame, metrics: dict, folder: str
) -> PredictionResult:
    """Log the quality of some predictions and keep it in ``<folder>/quality.json``."""
    log.info("quality of the predictions in %s: %s", folder, metrics)
    write_json(predictions.sparkSession, f"{folder}/quality.json", metrics)
    return PredictionResult(predictions, metrics)


def evaluate_answered_baseline(
    questions: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Evaluate, per test month, a baseline that predicts the smoothed historical answer rate of the first tag."""
    labelled = questions.dropna(subset=["answer_count"]).select(
        "question_id",
        "creation_date",
        F.struct(first_tag().alias("tag")).alias("group"),
        answered(),
    )
    train_df, test_df = split_by_cutoff(labelled, cutoff)
    rates = train_df.groupBy("group").agg(
        ((F.count_if("answered") + 1) / (F.count("*") + 2)).alias("probability")
    )
    scored = lookup_join(
        test_df, rates, ["group"], spread_by=["question_id"], how="left"
    )
    predictions = scored.fillna(0.5, ["probability"])
    return compute_classification_metrics(
        predictions.withColumn("month", utc_month("creation_date")), ["month"]
    )


def predict_answered(
    questions: DataFrame, folder: str, cutoff: date = CUTOFF
) -> PredictionResult:
    """Predict each test question's answer probability. Writes ``model`` and ``predictions`` under ``folder``."""
    train_df, test_df = split_by_cutoff(questions, cutoff)
    scored = train_and_save_model(train_df, answered(), f"{folder}/model").predict(
        test_df, "probability"
    )
    predictions = scored.select(
        "question_id",
        answered(),
        "probability",
        (F.col("probability") >= 0.5).alias("predicted"),
    )
    predictions = save_table(predictions, f"{folder}/predictions")
    return report_metrics(
        predictions,
        compute_classification_metrics(predictions).first().asDict(),
        folder,
    )


def backtest_answered(
    questions: DataFrame, folder: str, start: date = BACKTEST_START
) -> DataFrame:
    """Backtest the answer model for each month from ``start``, training on an expanding window of earlier months.

    Every month's predictions are written to ``<folder>/predictions``.
    """
    labelled = questions.withColumn("month", utc_month("creation_date")).dropna(
        subset=["month", "answer_count"]
    )
    labelled = materialize(
        with_tokens(labelled).select(*_MODEL_INPUTS, "month", "answer_count")
    )
    monthly_counts = checkpoint(
        labelled.groupBy("month").agg(
            F.count("*").alias("n"), F.count_if(answered()).alias("yes")
        )
    )
    folds = with_window_measures(
        monthly_counts,
        [],
        ["month"],
        n_train=sum_before("n"),
        yes_before=sum_before("yes"),
    )
    folds = folds.filter((F.col("month") >= start) & (F.col("n_train") > 0))

    def predict_month(month: date) -> DataFrame:
        train_df, test_df = split_by_cutoff(labelled, month)
        scored = PostingModel.fit(train_df, answered()).predict(
            test_df.filter(F.col("month") == month), "probability"
        )
        return scored.select("month", "question_id", answered(), "probability")

    monthly_dfs = run_concurrently(
        questions.sparkSession, predict_month, [fold.month for fold in folds.collect()]
    )
    schema = "month date, question_id bigint, answered boolean, probability double"
    empty_df = empty_table(questions.sparkSession, schema)
    predictions = save_table(
        reduce(DataFrame.unionByName, monthly_dfs, empty_df), f"{folder}/predictions"
    )
    return folds.join(
        compute_classification_metrics(predictions, ["month"]), "month"
    ).select(
        "month",
        "n_train",
        F.col("n").alias("n_test"),
        (F.col("yes_before") / F.col("n_train")).alias("train_rate"),
        (F.col("yes") / F.col("n")).alias("test_rate"),
        "auc",
        "brier",
    )


def predict_popularity(
    questions: DataFrame, folder: str, cutoff: date = CUTOFF
) -> PredictionResult:
    """Predict the log view count and log score of each test question, with one model per target."""
    train_df, test_df = split_by_cutoff(questions, cutoff)
    targets = {
        "log_views": F.when(F.col("view_count") >= 0, F.log1p("view_count")),
        "log_score": signed_log("score"),
    }

    def predict_target(name: str) -> tuple[DataFrame, dict]:
        scored = train_and_save_model(
            train_df, targets[name], f"{folder}/{name}/model"
        ).predict(test_df, "prediction")
        predictions = scored.select(
            "question_id",
            F.lit(name).alias("target"),
            targets[name].alias("actual"),
            "prediction",
        )
        predictions = save_table(predictions, f"{folder}/{name}/predictions")
        return predictions, compute_regression_metrics(
            predictions, train_df.agg(F.avg(targets[name])).first()[0]
        )

    prediction_dfs, metrics = zip(
        *run_concurrently(questions.sparkSession, predict_target, targets)
    )
    return report_metrics(
        reduce(DataFrame.unionByName, prediction_dfs),
        dict(zip(targets, metrics)),
        folder,
    )


def predict_response_time(
    questions: DataFrame, answers: DataFrame, folder: str, cutoff: date = CUTOFF
) -> PredictionResult:
    """Predict each test question's log response time, training only on questions answered before the cutoff."""
    train_df, test_df = split_by_cutoff(
        materialize(
            with_wait_seconds(with_tokens(questions).select(*_MODEL_INPUTS), answers)
        ),
        cutoff,
    )
    train_df = train_df.filter(
        F.col("creation_date") + F.col("wait_seconds") < epoch_seconds(cutoff)
    )
    log_wait = F.log1p("wait_seconds")
    scored = train_and_save_model(train_df, log_wait, f"{folder}/model").predict(
        test_df, "prediction"
    )
    clipped_prediction = F.greatest("prediction", F.lit(0.0))
    predictions = scored.select(
        "question_id", "wait_seconds", clipped_prediction.alias("predicted_log_wait")
    )
    predictions = save_table(predictions, f"{folder}/predictions")
    eval_df = predictions.select(
        log_wait.alias("actual"), F.col("predicted_log_wait").alias("prediction")
    )
    return report_metrics(
        predictions,
        compute_regression_metrics(eval_df, train_df.agg(F.avg(log_wait)).first()[0]),
        folder,
    )
