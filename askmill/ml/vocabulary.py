"""Exact vocabularies: each term gets its own feature, and terms are filtered only by document frequency."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame

# Requiring a term to appear in one in this many questions caps the vocabulary at this value times the mean
# terms per question, for any corpus size. That bounds the size of the models, which are sent to every task.
MIN_DOC_FREQ_DIVISOR = 100_000

_MAX_VOCAB_SIZE = 2**31 - 1


def fit_vocabulary(
    df: DataFrame,
    input_col: str,
    output_col: str,
    min_rows: float = 1,
    max_rows: float = 2**62,
    binary: bool = False,
) -> CountVectorizerModel:
    """Index the terms found in ``min_rows`` to ``max_rows`` rows. Uses one placeholder feature if none qualify."""
    params = {"inputCol": input_col, "outputCol": output_col, "binary": binary}
    min_rows = max(1.0, min_rows)
    vectorizer = CountVectorizer(
        **params,
        vocabSize=_MAX_VOCAB_SIZE,
        minDF=min_rows,
        maxDF=max(min_rows, max_rows),
    )
    model = vectorizer.fit(df)
    return (
        model
        if model.vocabulary
        else CountVectorizerModel.from_vocabulary([""], **params)
    )
