"""Linear models over question tokens, using only information available at posting time.

Owner ids are too high-cardinality to use as tokens. Per-owner offsets are instead joined in at prediction time.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.ml.features import posting_tokens
from askmill.ml.vocabulary import MIN_DOC_FREQ_DIVISOR, fit_vocabulary
from askmill.operators.skew import lookup_join
from askmill.sources.storage import escape_glob, materialize, replacing, temporary_table

log = logging.getLogger(__name__)

# Minimum document frequency. A token must also appear in at least 1 / MIN_DOC_FREQ_DIVISOR of the training rows.
MIN_TOKEN_QUESTIONS = 5
# L2 penalty in units of training rows. It shrinks the weights of rare tokens and weakens as the data grows.
PENALTY = 20.0
# L2 penalty for the per-owner offsets, in the same units.
OWNER_PENALTY = 10.0
MAX_ITERATIONS = 500
TOLERANCE = 1e-4
# Floating-point sums across partitions vary slightly between runs; rounding keeps predictions reproducible.
DIGITS = 6

TOKENS_COL = "_tokens"
MARGIN_COL = "_margin"

_COLUMN_PARAMS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "predictionCol": "_prediction",
}


def with_tokens(questions: DataFrame) -> DataFrame:
    """Add the tokens column if it is missing, so that several models can share one tokenization pass."""
    return (
        questions
        if TOKENS_COL in questions.columns
        else questions.withColumn(TOKENS_COL, posting_tokens())
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model, overwriting any existing one at ``path``."""
    with replacing(SparkSession.active(), path) as staging_path:
        model.save(staging_path)


class PostingModel:
    """A fitted logistic regression for a boolean label, or a ridge regression for a numeric label."""

    def __init__(self, pipeline: PipelineModel, owner_offsets: DataFrame | None = None):
        self._pipeline = pipeline
        self._owners = owner_offsets
        self._is_binary = isinstance(pipeline.stages[-1], LogisticRegressionModel)

    @classmethod
    def fit(cls, questions: DataFrame, label: Column) -> PostingModel:
        """Fit the model on the questions with a non-null label. Logs a warning if the fit does not converge."""
        labelled = questions.filter(label.isNotNull())
        is_binary = labelled.select(label).dtypes[0][1] == "boolean"
        columns = "owner_id", TOKENS_COL, label.cast("double").alias("_label")
        with temporary_table(with_tokens(labelled).select(*columns)) as train_df:
            n_rows = train_df.count()
            if not n_rows:
                raise ValueError("there is no labelled question to learn from")
            min_doc_freq = max(MIN_TOKEN_QUESTIONS, n_rows / MIN_DOC_FREQ_DIVISOR)
            vectorizer = fit_vocabulary(
                train_df, TOKENS_COL, "_features", min_doc_freq, binary=True
            )
            estimator = (
                LogisticRegression(probabilityCol="_chances")
                if is_binary
                else LinearRegression(solver="l-bfgs")
            )
            estimator.setParams(
                **_COLUMN_PARAMS,
                regParam=PENALTY / n_rows,
                standardization=False,
                maxIter=MAX_ITERATIONS,
                tol=TOLERANCE,
            )
            linear_model = estimator.fit(vectorizer.transform(train_df))
            if linear_model.summary.totalIterations >= MAX_ITERATIONS:
                log.warning(
                    "the model has not converged after %d iterations", MAX_ITERATIONS
                )
            pipeline = PipelineModel([vectorizer, linear_model])
            return cls(pipeline, materialize(cls(pipeline)._owner_offsets(train_df)))

    @classmethod
    def load(cls, path: str) -> PostingModel:
        reader = SparkSession.active().read.schema("owner_id bigint, _offset double")
        return cls(
            PipelineModel.load(path), reader.parquet(f"{escape_glob(path)}/owners")
        )

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing one at ``path``."""
        with replacing(self._owners.sparkSession, path) as staging_path:
            self._pipeline.save(staging_path)
            self._owners.write.parquet(f"{staging_path}/owners")

    def predict(self, questions: DataFrame, name: str) -> DataFrame:
        """Add the column ``name`` with the positive-class probability or the predicted value."""
        return self.from_margins(self.with_margins(questions), name).select(
            *questions.columns, name
        )

    def with_margins(self, questions: DataFrame) -> DataFrame:
        """Add the raw margin computed from the tokens (first step of ``predict``). Supports streaming DataFrames."""
        scored = self._pipeline.transform(with_tokens(questions))
        margin = (
            vector_to_array(F.col("rawPrediction"))[1]
            if self._is_binary
            else F.col("_prediction")
        )
        return scored.select(*questions.columns, margin.alias(MARGIN_COL))

    def from_margins(
        self, df: DataFrame, name: str, spread_by: str = "question_id"
    ) -> DataFrame:
        """Combine margins with owner offsets (second step of ``predict``). Unseen owners get an offset of zero."""
        df = lookup_join(df, self._owners, ["owner_id"], [spread_by], "left")
        prediction = self._expected_label(F.col(MARGIN_COL) + F.zeroifnull("_offset"))
        return df.withColumn(name, F.round(prediction, DIGITS)).drop(
            MARGIN_COL, "_offset"
        )

    def _expected_label(self, margin: Column) -> Column:
        return 1 / (1 + F.exp(-margin)) if self._is_binary else margin

    def _owner_offsets(self, train_df: DataFrame) -> DataFrame:
        """Estimate each owner's offset with one regularized Newton step on the token model's residuals."""
        expected = self._expected_label(F.col(MARGIN_COL))
        hessian = expected * (1 - expected) if self._is_binary else F.lit(1)
        offset = F.sum(F.col("_label") - expected) / (F.sum(hessian) + OWNER_PENALTY)
        return (
            self.with_margins(train_df.dropna(subset=["owner_id"]))
            .groupBy("owner_id")
            .agg(offset.alias("_offset"))
        )
