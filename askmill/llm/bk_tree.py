"""Link 64-bit fingerprints within a small Hamming distance, using sharded BK-trees.

If fingerprints are split into ``n_bands > radius`` bands, any two within the radius match in at least
``n_bands - radius`` bands. Each combination of that many bands, with their bit values, is the key of one BK-tree.
Trees are partitioned into bounded-size shards, built on the executors, and probed by fingerprints with the same key.

Large clusters of near-duplicates share keys and cause skew. The bits outside such a key are banded again in the
same way until every tree is small, so the cost per fingerprint does not grow with the size of its cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.llm.batches import run_starts
from askmill.llm.frames import join_lookup, fits_broadcast
from askmill.session import shuffle_partitions
from askmill.sources.storage import materialize

BITS = 64
SHARD_NODES = 8192
# Keys are extended until the expected tree size for unrelated fingerprints is at most this many nodes.
EXPECTED_TREE_NODES = 256
# A tree is split using longer keys once its size exceeds this many shards per replacement key.
OVERSIZED_TREE_SHARDS = 2
PROBES_PER_SEARCH = 128

_DISTANCES = BITS + 1
_BYTES_PER_NODE = 24


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class Forest(NamedTuple):
    """BK-trees stored in level order: the roots sorted by key, then all children sorted by ``edges``.

    A child's edge is encoded as ``parent * 65 + distance``, so children within a distance range are contiguous.
    """

    keys: np.ndarray
    nodes: np.ndarray
    edges: np.ndarray


def build_forest(keys: np.ndarray, fingerprints: np.ndarray) -> Forest:
    """Build one BK-tree per key. The smallest fingerprint on each edge becomes its node; the rest form its subtree."""
    pending, targets = np.arange(len(keys)), keys
    inserted = np.empty(0, np.int64)
    edges = np.empty(0, np.int64)
    while len(pending):
        order = np.lexsort((fingerprints[pending], targets))
        pending, targets = pending[order], targets[order]
        is_new_node = run_starts(targets)
        parents = (len(inserted) + np.cumsum(is_new_node) - 1)[~is_new_node]
        if len(inserted):
            edges = np.append(edges, targets[is_new_node])
        inserted = np.append(inserted, pending[is_new_node])
        pending = pending[~is_new_node]
        targets = parents * _DISTANCES + _hamming_distance(
            fingerprints[pending], fingerprints[inserted[parents]]
        )
    return Forest(keys[inserted], fingerprints[inserted], edges)


def search(
    forest: Forest, keys: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Search the tree for each probe's key breadth-first, yielding the (probes, nodes) within ``radius`` per level."""
    n_roots = len(forest.nodes) - len(forest.edges)
    frontier = np.searchsorted(forest.keys[:n_roots], keys).clip(max=n_roots - 1)
    has_tree = forest.keys[frontier] == keys
    probes = probes[has_tree]
    frontier = frontier[has_tree]
    while len(frontier):
        distance = _hamming_distance(probes, forest.nodes[frontier])
        yield probes[distance <= radius], forest.nodes[frontier[distance <= radius]]
        # By the triangle inequality, only subtrees whose edge is within the radius of this distance can match.
        start = np.searchsorted(
            forest.edges, frontier * _DISTANCES + np.maximum(distance - radius, 0)
        )
        stop = np.searchsorted(
            forest.edges,
            frontier * _DISTANCES + np.minimum(distance + radius, BITS),
            "right",
        )
        n_children = stop - start
        probes = np.repeat(probes, n_children)
        frontier = (
            n_roots
            + np.repeat(stop - np.cumsum(n_children), n_children)
            + np.arange(len(probes))
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place (union-find), so ``roots`` maps every element to its set's smallest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _spanning_links(
    forest: Forest, keys: np.ndarray, probes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return at most one link per fingerprint, giving the same connected components as the full set of matches."""
    members = np.union1d(forest.nodes, probes)
    roots = np.arange(len(members))
    for start in range(0, len(probes), PROBES_PER_SEARCH):
        batch_slice = slice(start, start + PROBES_PER_SEARCH)
        for left, right in search(
            forest, keys[batch_slice], probes[batch_slice], radius
        ):
            _union_sets(
                roots, np.searchsorted(members, left), np.searchsorted(members, right)
            )
    non_root = members != members[roots]
    return pa.record_batch(
        {"left": members[non_root], "right": members[roots[non_root]]}
    )


def band_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` are equal under at least one."""
    for n_bands in count(radius + 1):
        key_bits = BITS * (n_bands - radius) // n_bands
        if n_fingerprints >> key_bits <= EXPECTED_TREE_NODES or n_bands == BITS:
            bands = [
                sum(1 << bit for bit in range(band, BITS, n_bands))
                for band in range(n_bands)
            ]
            masks = [
                sum(key_bands) for key_bands in combinations(bands, n_bands - radius)
            ]
            return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shard(entries: pa.Table) -> pa.Table:
    forest = build_forest(entries["key"].to_numpy(), entries["fingerprint"].to_numpy())
    arrays = {
        name: pa.array([values], pa.list_(pa.int64()))
        for name, values in forest._asdict().items()
    }
    return pa.table(
        {"shard": entries["shard"][:1], "part": entries["part"][:1], **arrays}
    )


def _explode_masks(fingerprints: DataFrame, masks: Column) -> DataFrame:
    """Return one row per ``fingerprint`` and ``mask``, with the ``key`` of the corresponding tree."""
    entries = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return entries.withColumn(
        "key", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )


def _extend_masks(radius: int) -> Column:
    """Extend ``mask`` with each of ``radius + 1`` bands of its unset bits. Near-duplicates match in at least one."""
    bits = F.expr(f"transform(sequence(0, {BITS - 1}), place -> shiftleft(1L, place))")
    unset = F.filter(bits, lambda bit: bit.bitwiseAND(F.col("mask")) == 0)

    def with_band(band: int) -> Column:
        return F.aggregate(
            F.filter(unset, lambda _, i: i % (radius + 1) == band),
            "mask",
            lambda acc, bit: acc.bitwiseOR(bit),
        )

    return F.array(*map(with_band, range(radius + 1)))


def _find_oversized_keys(entries: DataFrame, max_nodes: int) -> DataFrame:
    """Return the ``key`` and ``mask`` of trees above ``max_nodes``. A bucket pre-filter avoids shuffling most keys."""
    entries = entries.withColumn(
        "bucket", F.pmod("key", F.lit(2 * entries.count() // max_nodes + 1))
    )
    hot_buckets = materialize(
        entries.groupBy("bucket")
        .count()
        .filter(F.col("count") > max_nodes)
        .select("bucket")
    )
    candidates = (
        entries.limit(0)
        if hot_buckets.isEmpty()
        else join_lookup(entries, hot_buckets, "bucket", "fingerprint", "left_semi")
    )
    return candidates.groupBy("key", "mask").count().filter(F.col("count") > max_nodes)


def tree_entries(fingerprints: DataFrame, radius: int, max_nodes: int) -> DataFrame:
    """Pair each ``fingerprint`` with the ``key`` of every tree it belongs to. Any two within ``radius`` share a tree.

    No tree exceeds ``max(max_nodes, 2 ** radius)`` nodes. Each pass extends the oversized keys by a fixed
    fraction of the remaining bits, so the number of passes does not depend on the data size.
    """
    masks = F.lit(band_masks(fingerprints.count(), radius)).cast("array<long>")
    entries = _explode_masks(fingerprints, masks)
    final_entries = entries.limit(0)
    while True:
        oversized = _find_oversized_keys(entries, max_nodes).filter(
            BITS - F.bit_count("mask") > radius
        )
        if oversized.isEmpty():
            return final_entries.unionByName(entries).drop("mask")
        oversized = materialize(
            oversized.select("key", _extend_masks(radius).alias("masks"))
        )
        joined = materialize(
            join_lookup(entries, oversized, "key", "fingerprint", "left")
        )
        final_entries = final_entries.unionByName(
            joined.filter("masks IS NULL").drop("masks")
        )
        entries = materialize(_explode_masks(joined, F.col("masks")).distinct())


def _shard_trees(entries: DataFrame, n_nodes: int, shard_nodes: int) -> DataFrame:
    """Build one ``Forest`` per ``shard`` and ``part``. Only shards holding the largest trees have multiple parts."""
    n_shards = max(
        ceil(2 * n_nodes / shard_nodes), shuffle_partitions(entries.sparkSession)
    )
    entries = entries.withColumn("shard", F.pmod("key", F.lit(n_shards)))
    sizes = entries.groupBy("shard").agg(
        F.ceil(F.count("*") / shard_nodes).alias("n_parts")
    )
    entries = join_lookup(
        entries,
        materialize(sizes.filter("n_parts > 1")),
        "shard",
        "fingerprint",
        "left",
    )
    entries = entries.withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), F.coalesce("n_parts", F.lit(1)))
    )
    schema = (
        "shard long, part long, keys array<long>, nodes array<long>, edges array<long>"
    )
    return materialize(
        entries.drop("n_parts")
        .groupBy("shard", "part")
        .applyInArrow(_build_shard, schema)
    )


def hamming_links(
    fingerprints: DataFrame, radius: int, shard_nodes: int = SHARD_NODES
) -> DataFrame:
    """Return edges (``left``, ``right``) between the distinct values of ``fingerprint``.

    The edges give the same connected components as all pairs within ``radius``. The sharded trees are broadcast
    if they fit ``spark.askmill.maxBroadcastBytes``. Otherwise a sort-merge join is used, with the same result.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")
    entries = tree_entries(
        fingerprints, radius, OVERSIZED_TREE_SHARDS * (radius + 1) * shard_nodes
    )
    n_nodes = entries.count()
    trees = _shard_trees(entries, n_nodes, shard_nodes)
    # Hamming distance is symmetric, so each part only needs to probe itself and earlier parts.
    probes = trees.selectExpr(
        "shard",
        "explode(sequence(0L, part)) AS part",
        "keys AS probe_keys",
        "nodes AS probes",
    )
    can_broadcast = fits_broadcast(fingerprints.sparkSession, n_nodes * _BYTES_PER_NODE)

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                probe_keys, probe_values, *forest = (
                    cell.values.to_numpy() for cell in row
                )
                yield _spanning_links(Forest(*forest), probe_keys, probe_values, radius)

    joined = probes.join(
        trees.hint("broadcast" if can_broadcast else "merge"), ["shard", "part"]
    )
    return (
        joined.select("probe_keys", "probes", *Forest._fields)
        .mapInArrow(find_links, "left long, right long")
        .distinct()
    )
