"""Unsupervised clustering of questions by subject."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.tags import distinct_tags
from askmill.functions.text import prefixed, subject_terms
from askmill.ml.posting_model import save_model
from askmill.ml.vocabulary import MIN_DOC_FREQ_DIVISOR, fit_vocabulary
from askmill.operators.dedupe import top_per_key
from askmill.operators.skew import lookup_join, repartition_if_small
from askmill.session import run_concurrently
from askmill.sources.storage import cached, checkpoint, materialize, save_table

log = logging.getLogger(__name__)

N_CLUSTERS = 12
N_TOP_TERMS = 10
CLUSTER_COUNTS = (4, 8, 12, 16, 20)
SEED = 7

# K-means has converged when no centroid moves farther than this. Input vectors have unit length.
TOLERANCE = 0.01
MAX_ITERATIONS = 300
ROWS_PER_TRAINING_PARTITION = 250_000
MIN_TRAINING_PARTITIONS = 8


def _fit_clusterings(
    documents: DataFrame, cluster_counts: Sequence[int], min_share: float
) -> list[PipelineModel]:
    """Fit one k-means pipeline (``terms`` to ``cluster_id``) per cluster count on L2-normalized term counts.

    Each term that appears in at least ``min_share`` of the questions gets its own dimension.
    """
    n_documents = documents.count()
    vectorizer = fit_vocabulary(
        documents, "terms", "term_counts", min_rows=min_share * n_documents
    )
    normalizer = Normalizer(inputCol="term_counts", outputCol="features")
    # Seeded initialization depends on partitioning and row order, so partition and sort by id for determinism.
    n_partitions = max(
        MIN_TRAINING_PARTITIONS, n_documents // ROWS_PER_TRAINING_PARTITION
    )
    documents = documents.repartition(n_partitions, "question_id").sortWithinPartitions(
        "question_id"
    )
    vectors = normalizer.transform(vectorizer.transform(documents)).select("features")

    def fit(k: int) -> PipelineModel:
        estimator = KMeans(
            k=k, seed=SEED, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row"
        )
        model = estimator.setPredictionCol("cluster_id").fit(vectors)
        if model.summary.numIter >= MAX_ITERATIONS:
            log.warning(
                "k-means with k = %d has not converged after %d iterations",
                k,
                MAX_ITERATIONS,
            )
        return PipelineModel([vectorizer, normalizer, model])

    with cached(vectors):
        return run_concurrently(documents.sparkSession, fit, cluster_counts)


def cluster_questions(
    questions: DataFrame, folder: str, k: int = N_CLUSTERS
) -> DataFrame:
    """Assign each question to a subject cluster by its title and tags. The cluster is null if it has neither.

    Terms that appear in fewer than one in 100,000 questions are ignored. Writes ``model`` and ``clusters``
    (each cluster's size and top terms) under ``folder``.
    """
    # Tags get double weight: they are chosen to name the subject, while many title words are not.
    terms = F.concat(subject_terms(), prefixed(distinct_tags(), "tag:"))
    questions = repartition_if_small(questions, "question_id")
    documents = materialize(questions.select("question_id", terms.alias("terms")))
    has_terms = F.size("terms") > 0
    if documents.filter(has_terms).isEmpty():
        assignments = documents.withColumn("cluster_id", F.lit(0))
    else:
        (model,) = _fit_clusterings(
            documents.filter(has_terms), [k], min_share=1 / MIN_DOC_FREQ_DIVISOR
        )
        save_model(model, f"{folder}/model")
        assignments = model.transform(documents)
    save_table(_describe_clusters(assignments.filter(has_terms)), f"{folder}/clusters")
    cluster_id = F.when(has_terms, F.col("cluster_id"))
    return assignments.select(
        "question_id", has_terms.alias("clustered"), cluster_id.alias("cluster_id")
    )


def _describe_clusters(assignments: DataFrame) -> DataFrame:
    cluster_terms = assignments.select(
        "cluster_id", F.explode(F.array_distinct("terms")).alias("term")
    )
    counts = cluster_terms.groupBy("cluster_id", "term").count()
    top_terms = top_per_key(
        counts, ["cluster_id"], [F.desc("count"), F.asc("term")], N_TOP_TERMS, "place"
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    sizes = assignments.groupBy("cluster_id").agg(F.count("*").alias("n_questions"))
    return sizes.join(
        top_terms.groupBy("cluster_id").agg(sorted_terms.alias("leading_terms")),
        "cluster_id",
    )


def choose_cluster_count(
    questions: DataFrame, folder: str, cluster_counts: Sequence[int] = CLUSTER_COUNTS
) -> DataFrame:
    """Cluster the tagged questions once per ``k``, and flag the ``k`` with the best silhouette score as ``chosen``.

    Writes every question's cluster for each ``k`` to ``<folder>/assignments``.
    """
    documents = materialize(
        questions.select("question_id", F.sort_array(distinct_tags()).alias("terms"))
    )
    documents = documents.filter(F.size("terms") > 0)
    if documents.isEmpty():
        raise ValueError("there is no tagged question to cluster")
    assignments = documents
    for k, model in zip(
        cluster_counts, _fit_clusterings(documents, cluster_counts, min_share=0)
    ):
        assignments = model.transform(assignments).select(
            *assignments.columns, F.col("cluster_id").alias(str(k))
        )
    assignments = assignments.unpivot(["question_id", "terms"], None, "k", "cluster_id")
    assignments = assignments.select(
        F.col("k").cast("int"),
        "question_id",
        "cluster_id",
        F.col("terms").alias("tags"),
    )

    scores = checkpoint(
        score_clusterings(
            save_table(assignments, f"{folder}/assignments"), max(cluster_counts)
        )
    )
    best_k = scores.agg(F.min_by("k", F.struct(-F.col("silhouette"), "k"))).scalar()
    return scores.withColumn("chosen", F.col("k") == best_k)


def score_clusterings(assignments: DataFrame, max_clusters: int) -> DataFrame:
    """Compute the exact cost and mean silhouette per ``k``, using squared Euclidean distance on unit tag vectors.

    The mean squared distance from a unit vector x to a cluster of unit vectors with centroid m is
    2 - 2 * dot(x, m), so questions are compared with centroids and no pairwise distances are needed.
    """
    tag_sets = materialize(
        assignments.groupBy("k", "cluster_id", "tags").agg(F.count("*").alias("n"))
    )
    # Small enough to broadcast: one row per cluster.
    sizes = F.broadcast(
        tag_sets.groupBy("k", "cluster_id").agg(F.sum("n").alias("size"))
    )
    entry_cols = {"tag": F.explode("tags"), "x": F.size("tags") ** -0.5}
    vector_entries = tag_sets.join(sizes, ["k", "cluster_id"]).withColumns(entry_cols)

    clusters = range(max_clusters)
    means_sql = ", ".join(
        f"sum(if(cluster_id = {cluster}, n * x / size, 0))" for cluster in clusters
    )
    tag_stats = vector_entries.groupBy("k", "tag").agg(
        F.expr(f"array({means_sql}) AS means"), F.expr("sum(n * x) AS tag_sum")
    )
    dots_sql = ", ".join(f"sum(x * means[{cluster}])" for cluster in clusters)
    dot_products = (
        lookup_join(vector_entries, tag_stats, ["k", "tag"], spread_by=["tags"])
        .groupBy("k", "cluster_id", "size", "tags", "n")
        .agg(
            F.expr(f"array({dots_sql}) AS dots"),
            F.expr("sum(x * tag_sum) AS dot_with_all"),
        )
    )

    n = F.col("n")
    size = F.col("size")
    own_centroid_dot = F.get("dots", "cluster_id")
    intra_dist = F.try_divide((2 - 2 * own_centroid_dot) * size, size - 1)
    inter_dist = 2 - 2 * F.array_max(
        F.filter("dots", lambda _, cluster: cluster != F.col("cluster_id"))
    )
    silhouette = F.zeroifnull(
        F.try_divide(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist))
    )
    total_cost = F.greatest(
        F.sum(n) - F.sum(n * F.col("dot_with_all")) / F.sum(n), F.lit(0.0)
    )
    has_multiple_clusters = F.min("cluster_id") < F.max("cluster_id")
    return dot_products.groupBy("k").agg(
        F.sum(n).alias("n_questions"),
        total_cost.alias("total_cost"),
        F.least(
            F.greatest(F.sum(n * (1 - own_centroid_dot)), F.lit(0.0)), total_cost
        ).alias("cost"),
        F.when(
            has_multiple_clusters, F.least(F.sum(n * silhouette) / F.sum(n), F.lit(1.0))
        )
        .otherwise(0.0)
        .alias("silhouette"),
    )
