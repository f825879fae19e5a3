"""Tag graph analytics: co-occurrence, frequent itemsets, families, communities, centrality and transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.tags import distinct_tags
from askmill.operators import graph
from askmill.operators.running import previous_value, with_window_measures
from askmill.operators.skew import HotKeys, lookup_join
from askmill.sources.storage import materialize

FAMILY_MIN_QUESTIONS = 2
FAMILY_JACCARD_DENOMINATOR = 10
MIN_SUPPORT_DENOMINATOR = 500


def _count_baskets(questions: DataFrame) -> DataFrame:
    """Count questions (``n``) per sorted ``basket`` of tags, so identical tag lists are exploded only once."""
    return materialize(
        questions.groupBy(F.sort_array(distinct_tags()).alias("basket")).agg(
            F.count("*").alias("n")
        )
    )


def _tag_totals(baskets: DataFrame) -> DataFrame:
    return (
        baskets.select(F.explode("basket").alias("tag"), "n")
        .groupBy("tag")
        .agg(F.sum("n").alias("n"))
    )


def _with_pairs(df: DataFrame, tags_col: str, a_col: str, b_col: str) -> DataFrame:
    """Explode the sorted array of a single question's tags into one row per tag pair."""
    later_tags = F.slice(tags_col, F.col("pos") + 2, F.size(tags_col))
    return (
        df.select("*", F.posexplode(tags_col).alias("pos", a_col))
        .withColumn(b_col, F.explode(later_tags))
        .drop("pos")
    )


def _pair_totals(baskets: DataFrame) -> DataFrame:
    return (
        _with_pairs(baskets, "basket", "tag_a", "tag_b")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("n").alias("n_both"))
    )


def _pair_statistics(baskets: DataFrame) -> DataFrame:
    pairs = materialize(_pair_totals(baskets))
    totals = _tag_totals(baskets)
    hot_keys = HotKeys(graph.to_bidirectional_edges(pairs), ["src"])
    pairs = hot_keys.join(pairs, totals.toDF("tag_a", "n_a"), ["tag_a"], ["tag_b"])
    pairs = hot_keys.join(pairs, totals.toDF("tag_b", "n_b"), ["tag_b"], ["tag_a"])
    return pairs.select("tag_a", "tag_b", "n_both", "n_a", "n_b")


def _union_count() -> Column:
    return F.col("n_a") + F.col("n_b") - F.col("n_both")


def cooccurrence(questions: DataFrame) -> DataFrame:
    """Compute Jaccard similarity and lift for every pair of co-occurring tags."""
    baskets = _count_baskets(questions)
    n_tagged = baskets.filter(F.size("basket") > 0).agg(F.sum("n")).scalar()
    return _pair_statistics(baskets).withColumns(
        {
            "jaccard": F.col("n_both") / _union_count(),
            "lift": F.col("n_both") / F.col("n_a") * n_tagged / F.col("n_b"),
        }
    )


def find_tag_families(questions: DataFrame) -> DataFrame:
    """Group tags into connected components, linking pairs with >= 2 shared questions and Jaccard similarity >= 0.1."""
    baskets = _count_baskets(questions)
    is_strong = (F.col("n_both") >= FAMILY_MIN_QUESTIONS) & (
        F.col("n_both") * FAMILY_JACCARD_DENOMINATOR >= _union_count()
    )
    edges = materialize(
        graph.to_bidirectional_edges(
            _pair_statistics(baskets).filter(is_strong).drop("n_a", "n_b")
        )
    )
    return (
        _tag_totals(baskets)
        .join(
            graph.connected_components(edges).toDF("tag", "family", "family_size"),
            "tag",
            "left",
        )
        .join(edges.groupBy("src").count().toDF("tag", "n_links"), "tag", "left")
        .select(
            "tag", F.coalesce("family", "tag").alias("family"), "family_size", "n_links"
        )
        .fillna({"family_size": 1, "n_links": 0})
    )


def detect_communities(questions: DataFrame) -> DataFrame:
    """Cluster co-occurring tags into connected communities with high modularity."""
    edges = materialize(
        graph.to_bidirectional_edges(_pair_totals(_count_baskets(questions)))
    )
    strengths = edges.groupBy(F.col("src").alias("tag")).agg(
        F.sum("weight").alias("strength")
    )
    communities = (
        graph.communities(edges)
        .select("node", "group", "modularity")
        .toDF("tag", "community", "modularity")
    )
    return strengths.join(communities, "tag")


def centrality(questions: DataFrame) -> DataFrame:
    """Compute each tag's PageRank in the co-occurrence graph, weighting edges by shared question count."""
    baskets = _count_baskets(questions)
    edges = materialize(graph.to_bidirectional_edges(_pair_totals(baskets)))
    ranks = graph.pagerank(
        edges, _tag_totals(baskets).select(F.col("tag").alias("node"))
    ).toDF("tag", "centrality")
    degrees = edges.groupBy("src").count().toDF("tag", "n_neighbours")
    return (
        ranks.join(degrees, "tag", "left")
        .fillna(0, ["n_neighbours"])
        .select("tag", "n_neighbours", "centrality")
    )


def frequent_tag_sets(
    questions: DataFrame, support_denominator: int = MIN_SUPPORT_DENOMINATOR
) -> DataFrame:
    """Return exact counts for tag pairs and triples with support of at least ``1 / support_denominator``.

    As in the Apriori algorithm, pairs are only formed from frequent tags and triples from frequent pairs.
    """
    baskets = _count_baskets(questions)
    is_frequent = F.col("n") * support_denominator >= (
        baskets.agg(F.sum("n")).first()[0] or 0
    )

    tag_rows = baskets.withColumn("tag", F.explode("basket"))
    matched = HotKeys(tag_rows, ["tag"]).join(
        tag_rows,
        _tag_totals(baskets).filter(is_frequent).drop("n"),
        ["tag"],
        ["basket"],
    )
    pruned = matched.groupBy("basket", "n").agg(
        F.sort_array(F.collect_list("tag")).alias("tags")
    )

    pair_rows = materialize(_with_pairs(pruned, "tags", "a", "b").drop("tags"))
    pairs = pair_rows.groupBy("a", "b").agg(F.sum("n").alias("n")).filter(is_frequent)
    matched = HotKeys(pair_rows, ["a", "b"]).join(
        pair_rows, pairs.drop("n"), ["a", "b"], ["basket"]
    )
    prefix_groups = matched.groupBy("basket", "n", "a").agg(
        F.sort_array(F.collect_list("b")).alias("partners")
    )
    triple_rows = _with_pairs(prefix_groups, "partners", "b", "c")
    triples = (
        triple_rows.groupBy("a", "b", "c")
        .agg(F.sum("n").alias("n"))
        .filter(is_frequent)
    )

    tags = F.array_compact(F.array("a", "b", "c"))
    return pairs.unionByName(triples, allowMissingColumns=True).select(
        F.array_join(tags, "|").alias("tag_set"),
        F.size(tags).alias("set_size"),
        F.col("n").alias("est_count"),
    )


def tag_transitions(questions: DataFrame) -> DataFrame:
    """Count tag transitions between each asker's consecutive tagged questions.

    Each pair of consecutive questions contributes a transition from every removed tag to every added
    tag. ``share`` is the fraction of all transitions from ``from_tag``, and ``net_moves`` subtracts
    transitions in the reverse direction.
    """
    history = questions.select(
        "owner_id", "creation_date", "question_id", distinct_tags().alias("later")
    ).dropna()
    order_by = ["creation_date", "question_id"]
    lagged = with_window_measures(
        history.filter(F.size("later") > 0),
        ["owner_id"],
        order_by,
        history,
        earlier=previous_value("later"),
    )
    removed = lagged.selectExpr(
        "owner_id",
        "explode(array_except(earlier, later)) AS from_tag",
        "earlier",
        "later",
    )
    transitions = materialize(
        removed.selectExpr(
            "owner_id", "from_tag", "explode(array_except(later, earlier)) AS to_tag"
        )
        .groupBy("from_tag", "to_tag")
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("owner_id").alias("n_askers"),
        )
    )
    outgoing_totals = transitions.groupBy("from_tag").agg(
        F.sum("n_moves").alias("n_departures")
    )
    reverse_counts = transitions.selectExpr(
        "to_tag AS from_tag", "from_tag AS to_tag", "n_moves AS n_opposite"
    )
    return (
        lookup_join(transitions, outgoing_totals, ["from_tag"], spread_by=["to_tag"])
        .join(reverse_counts, ["from_tag", "to_tag"], "left")
        .selectExpr(
            *transitions.columns,
            "n_moves / n_departures AS share",
            "n_moves - zeroifnull(n_opposite) AS net_moves",
        )
    )
