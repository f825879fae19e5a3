"""Exact evaluation metrics for predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.operators.running import sum_before, with_window_measures
from askmill.sources.storage import materialize


def compute_classification_metrics(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute log loss, Brier score and ROC AUC of ``probability`` against ``answered`` for each group.

    AUC counts concordant pairs using a running sum over the distinct probabilities. Ties count as half.
    """
    label_counts = materialize(
        predictions.filter(F.col("answered").isNotNull())
        .groupBy(*keys, "probability")
        .agg(
            F.count_if("answered").alias("yes"),
            F.count_if(~F.col("answered")).alias("no"),
        )
    )
    p = F.col("probability")
    n_pos = F.col("yes")
    n_neg = F.col("no")
    n = F.sum(n_pos + n_neg)

    def weighted_log_loss(count: Column, probability: Column) -> Column:
        return F.when(count == 0, 0.0).otherwise(
            count * F.coalesce(-F.log(probability), F.lit(float("inf")))
        )

    ranked = with_window_measures(
        label_counts, keys, ["probability"], no_below=sum_before("no")
    )
    return ranked.groupBy(*keys).agg(
        F.zeroifnull(n).alias("n_questions"),
        F.zeroifnull(F.sum(n_pos)).alias("n_answered"),
        (
            F.sum(weighted_log_loss(n_pos, p) + weighted_log_loss(n_neg, 1 - p)) / n
        ).alias("log_loss"),
        (F.sum(n_pos * (1 - p) ** 2 + n_neg * p**2) / n).alias("brier"),
        F.try_divide(
            F.sum(n_pos * (F.col("no_below") + n_neg / 2)),
            F.sum(n_pos).cast("double") * F.sum(n_neg),
        ).alias("auc"),
    )


def compute_regression_metrics(
    predictions: DataFrame, training_mean: float
) -> dict[str, float | None]:
    """Compute the RMSE of ``prediction`` against ``actual``, and of a baseline that predicts the training mean."""

    def rmse(predicted: Column | float) -> Column:
        return F.sqrt(F.avg((F.col("actual") - predicted) ** 2))

    metrics = predictions.agg(
        F.count("actual").alias("n_questions"),
        rmse(F.col("prediction")).alias("rmse"),
        rmse(training_mean).alias("baseline_rmse"),
    )
    return metrics.first().asDict()
