"""Algorithms on undirected weighted graphs, given as ``src``, ``dst`` and ``weight`` with each edge in both directions.

Nodes and edges stay distributed throughout. Lineage is truncated by periodically checkpointing to shared
storage, and joins are salted on hub nodes.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.operators.skew import HotKeys, lookup_join
from askmill.sources.storage import checkpoint, frees_scratch, materialize

ITERATIONS_PER_CHECKPOINT = 5

# Takes a graph, its hubs and the iteration number. Returns each ``node`` with its merge ``target``, possibly itself.
MergeStrategy = Callable[[DataFrame, HotKeys, int], DataFrame]


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Expand (node, node, weight) rows, one per pair, into edges in both directions."""
    directions = F.array(
        F.expr("struct(a AS src, b AS dst)"), F.expr("struct(b AS src, a AS dst)")
    )
    return pairs.toDF("a", "b", "weight").select(F.inline(directions), "weight")


def _relabel(
    df: DataFrame, column: str, moves: DataFrame, hubs: HotKeys, spread_by: str
) -> DataFrame:
    joined = hubs.join(df, moves.toDF(column, "_moved"), [column], [spread_by])
    return joined.withColumn(column, F.col("_moved")).select(df.columns)


def _contract(edges: DataFrame, moves: DataFrame, hubs: HotKeys) -> DataFrame:
    """Contract the graph by merging each ``node`` into its ``target``. Internal edges become self-loops."""
    relabelled = _relabel(
        _relabel(edges, "src", moves, hubs, "dst"), "dst", moves, hubs, "src"
    )
    return relabelled.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _contract_until_converged(
    edges: DataFrame, merge_strategy: MergeStrategy
) -> tuple[DataFrame, DataFrame]:
    """Contract the graph until no node moves. Returns each ``node`` with its ``group``, and the contracted graph."""
    history, hubs = [], HotKeys(edges, ["src"])
    for iteration in count():
        moves = materialize(merge_strategy(edges, hubs, iteration))
        if moves.filter(F.col("node") != F.col("target")).isEmpty():
            break
        history.append((moves, hubs))
        edges = materialize(_contract(edges, moves, hubs))
        hubs = hubs if hubs.table_is_small else HotKeys(edges, ["src"])

    # In reverse order, each join is only as large as that iteration's graph, and only its hubs can be hot keys.
    members = edges.select("src", "src").toDF("node", "target").distinct()
    for moves, hubs in reversed(history):
        members = _relabel(moves, "target", members, hubs, "node")
    return materialize(members.toDF("node", "group")), edges


def _label_groups(members: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node of its group as ``group``, and the ``group_size``."""
    groups = members.groupBy("group").agg(
        F.min("node").alias("smallest"), F.count("*").alias("group_size")
    )
    labelled = lookup_join(members, groups, ["group"], spread_by=["node"])
    return labelled.select("node", F.col("smallest").alias("group"), "group_size")


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge, with its component's smallest node as ``group``, and the ``group_size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node takes the label of its neighbour
    with the lowest hash, which shrinks even a long chain by a constant factor per iteration. A node counts as
    its own neighbour only in every second iteration, so that in the others all leaves of a hub are merged.
    """

    def choose_moves(graph: DataFrame, _: HotKeys, iteration: int) -> DataFrame:
        src_key, dst_key = (
            F.struct(
                F.xxhash64(endpoint, F.lit(iteration)), F.col(endpoint).alias("node")
            )
            for endpoint in ("src", "dst")
        )
        candidates = (
            F.least(src_key, dst_key)
            if iteration % 2
            else F.when(F.col("src") != F.col("dst"), dst_key)
        )
        return (
            graph.groupBy("src")
            .agg(F.coalesce(F.min(candidates)["node"], "src"))
            .toDF("node", "target")
        )

    members, _ = _contract_until_converged(edges, choose_moves)
    return _label_groups(members)


@frees_scratch
def communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its community's smallest node as ``group``, ``group_size`` and overall ``modularity``.

    In each iteration, every community selects the neighbour with the highest modularity gain, and merges into
    it if that neighbour has the higher strength (weighted degree) and is not itself moving. A community that
    is a merge target proposes its own move in only half the iterations, chosen by hash, so even a long chain
    of proposals shrinks by a constant factor. Iteration stops when no merge improves modularity. Merges only
    follow edges, so every community is connected.
    """
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1

    def choose_moves(graph: DataFrame, hubs: HotKeys, iteration: int) -> DataFrame:
        strengths = graph.groupBy("src").agg(F.sum("weight").cast("double"))
        links = hubs.join(
            graph, strengths.toDF("src", "src_strength"), ["src"], ["dst"]
        )
        links = hubs.join(
            links, strengths.toDF("dst", "dst_strength"), ["dst"], ["src"]
        )
        gain = (
            F.col("weight")
            - F.col("src_strength") * F.col("dst_strength") / total_weight
        )
        best = F.max(
            F.when(
                (gain > 0) & (F.col("src") != F.col("dst")),
                F.struct(gain, "dst_strength", "dst"),
            )
        )
        target = F.expr(
            "if((best.dst_strength, best.dst) > (src_strength, src), best.dst, src)"
        )
        candidates = (
            links.groupBy("src", "src_strength")
            .agg(best.alias("best"))
            .select("src", target.alias("wish"))
        )
        endpoints = candidates.selectExpr(
            "stack(2, src, wish, false, wish, null, true) AS (src, wish, wanted)"
        )
        is_deferred = F.bool_or("wanted") & (
            F.xxhash64("src", F.lit(iteration)) % 2 == 0
        )
        proposals = checkpoint(
            endpoints.groupBy("src").agg(
                F.when(is_deferred, F.col("src")).otherwise(F.max("wish")).alias("wish")
            )
        )
        proposal_pairs = hubs.join(
            proposals, proposals.toDF("wish", "their_wish"), ["wish"], ["src"]
        )
        return proposal_pairs.selectExpr(
            "src AS node", "if(their_wish = wish, wish, src) AS target"
        )

    members, graph = _contract_until_converged(edges, choose_moves)
    internal_weight = F.sum(
        F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0)
    )
    terms = graph.groupBy("src").agg(
        (internal_weight / total_weight - (F.sum("weight") / total_weight) ** 2).alias(
            "term"
        )
    )
    return _label_groups(members).withColumn(
        "modularity", terms.agg(F.sum("term")).scalar()
    )


@frees_scratch
def pagerank(
    edges: DataFrame, nodes: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``rank`` of each ``node`` with a fixed number of synchronous iterations.

    Isolated nodes distribute their rank uniformly. They have no incoming edges, so they all have the same
    rank, which is derived from the node counts without an extra pass over the data.
    """
    hubs = HotKeys(edges, ["src"])
    strengths = materialize(edges.groupBy("src").agg(F.sum("weight").alias("strength")))
    transitions = hubs.join(edges, strengths, ["src"], ["dst"])
    transitions = materialize(
        transitions.select(
            "src", "dst", (F.col("weight") / F.col("strength")).alias("share")
        )
    )
    n_nodes = max(nodes.count(), 1)
    n_isolated = n_nodes - strengths.count()

    base_rank = 1 / n_nodes
    ranks = strengths.select("src", F.lit(base_rank).alias("rank"))
    for iteration in range(1, iterations + 1):
        base_rank = (1 - damping + damping * n_isolated * base_rank) / n_nodes
        contributions = hubs.join(transitions, ranks, ["src"], ["dst"]).groupBy("dst")
        ranks = contributions.agg(
            F.expr(f"{base_rank!r}D + {damping!r}D * sum(rank * share)")
        ).toDF("src", "rank")
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
    return nodes.join(ranks.toDF("node", "rank"), "node", "left").fillna(
        base_rank, ["rank"]
    )
