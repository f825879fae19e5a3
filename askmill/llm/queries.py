"""Queries that run the corpus operators on a directory of tables and return compact results for comparison."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.llm.additive import score_texts
from askmill.llm.decontamination import find_contamination
from askmill.llm.language_id import fit_language_model, identify_languages
from askmill.llm.line_dedup import drop_repeated_lines
from askmill.llm.mixing import MixTarget, mix_sources, word_count
from askmill.llm.pii import find_personal_data, fit_pii_model
from askmill.llm.pii_labels import weak_labels
from askmill.llm.pii_rules import RULE_ENTITY_TYPES
from askmill.llm.ppm import count_byte_ngrams, build_ppm_model
from askmill.llm.simhash import near_duplicate_groups
from askmill.llm.token_store import read_token_store, write_token_store
from askmill.llm.top_k import quantize, top_k_inner_products
from askmill.llm.toxicity import SeverityModel, fit_severity_model, score_severity
from askmill.llm.unigram import count_tokens, build_unigram_model
from askmill.operators.skew import repartition_if_small
from askmill.sources.storage import materialize, create_output_folder
from askmill.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and its component's minimum id (Hamming distance <= 3)."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit a severity model from ``toxic`` flags: 0 is non-toxic, 1 toxic, 2 toxic with 6+ distinct abusive words."""
    return fit_severity_model(
        docs, labels.select("doc_id", F.col("toxic").alias("grade")), escalate_at=[6]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected toxicity severity with an ordinal model trained on the labelled documents."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_severity(docs, model).select(
        "doc_id", "toxic", "toxic_probability", "expected_severity", "grade"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, quantizing vectors to steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return total and dropped line counts and the remaining text's SHA-256."""
    deduplicated = drop_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text"), min_chars=10
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word benchmark matches, and hash the matching item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = find_contamination(
        read_documents(spark, data_dir).select("doc_id", "text"),
        benchmark,
        window_words=10,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a near-uniform mix of sources with the same word count as the corpus, using up to four epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("n_tokens"))
    )
    return mix_sources(
        doc_sizes, MixTarget(entropy=0.99, max_epochs=4), tokens=F.col("n_tokens")
    )


def store_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    ``path`` defaults to a new output folder, and ``tokenizer_dir`` to the ``TOKENIZER_DIR`` environment variable.
    """
    path = path or create_output_folder(docs.sparkSession, "tokens")
    write_token_store(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    token_store = read_token_store(docs.sparkSession, path, packed=True)
    return token_store.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the token ids of all documents and return each document's offset and checksum from the written files."""
    return store_tokens(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability with byte-level PPM and a unigram baseline, holding out 1 of 7 folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(2, 7)
    token_counts = count_tokens(docs.filter(~is_held_out))
    ngram_counts = count_byte_ngrams(docs.filter(~is_held_out))
    return score_texts(
        docs, [build_unigram_model(token_counts), build_ppm_model(ngram_counts)]
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(token_counts.agg(F.sum("count")).first()[0] or 0)
        .cast("long")
        .alias("train_tokens"),
        F.col("unigram_log10").alias("base_score"),
        F.col("ppm_log10").alias("score"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of rule-based PII matches, plus all rule and model spans."""
    docs = read_documents(spark, data_dir)
    detections = find_personal_data(docs, fit_pii_model(weak_labels(docs)))
    rule_matches = F.filter("spans", lambda span: span["by_rule"])

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_rule_matches(kind: str) -> Column:
        return (
            F.size(F.filter(rule_matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(rule_matches), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_rule_matches, RULE_ENTITY_TYPES),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out 1 of 3 folds from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(1, 3)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
