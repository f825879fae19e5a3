"""Training corpus pipeline: language filtering, near-deduplication, decontamination, source mixing, tokenization.

Each stage consumes the previous stage's output. All but the last only filter rows of ``documents``, so extra
columns pass through regardless of name and empty input yields empty output. Texts are never truncated.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.llm.decontamination import drop_contaminated
from askmill.llm.frames import pack, unpack
from askmill.llm.language_id import fit_language_model, keep_languages
from askmill.llm.mixing import MixTarget, mix_sources, word_count
from askmill.llm.queries import read_corpus_table, read_documents, store_tokens
from askmill.llm.simhash import drop_near_duplicates
from askmill.session import build_session
from askmill.sources.storage import OUTPUT_SETTING, frees_scratch

# Cap at one epoch so that mixing does not reintroduce duplicates after deduplication.
# Sources are downsampled only as the weights require, so sufficiently balanced ones are kept in full. budget_share is
# the minimum fraction retained: without it, balancing against one tiny source would discard nearly all of the others.
MIX = MixTarget(entropy=0.99, max_epochs=1, budget_share=0.8, grow_budget=True)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labeled rows and drop documents it cannot confidently classify.

    Null, empty and letterless texts are dropped. Classification uses only the text, so duplicate rows get the
    same result and a null ``lang`` is allowed. If no row has a language label, the result is empty.
    """
    return keep_languages(docs, fit_language_model(docs))


def keep_one_per_near_duplicate_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each SimHash group. Texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to ``MIX``. Null counts as a single source, and texts without words are excluded."""
    packed_df = pack(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), n_tokens=word_count()
    )
    return unpack(mix_sources(packed_df, MIX, tokens=F.col("n_tokens")))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token IDs and return their location and checksum. Null or empty text yields only the EOS ID."""
    return store_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_near_duplicate_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", balance_sources),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = frees_scratch(stage)(spark, docs, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and mix a corpus, and store its token ids."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder in which a new token store is made"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("askmill").setLevel(logging.INFO)
    token_index_df = run(
        build_session(settings={OUTPUT_SETTING: args.output}), args.data
    )
    print(
        "{} documents, {} tokens".format(
            *token_index_df.agg(F.count("*"), F.zeroifnull(F.sum("n_tokens"))).first()
        )
    )


if __name__ == "__main__":
    main()
