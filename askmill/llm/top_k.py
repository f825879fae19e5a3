"""Exact top-k search by integer inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each dimension is treated as a term. A shard's candidates are split into blocks of consecutive ids, and each
block stores its vectors as a forward index along with per-term minima and maxima. A query scans the blocks
in descending order of their upper bounds and stops when a bound falls below its k-th score.

Candidate shards and query groups are cogrouped into tiles of bounded size, so neither side is broadcast.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askmill.sources.storage import materialize

BLOCK_ROWS = 16
SHARD_ROWS = 32_768
GROUP_ROWS = 4_096
MAX_BLOCKS_PER_BATCH = 128

# Below this squared norm, no inner product of two vectors can overflow 64 bits.
_MAX_SQUARED_NORM = 9.2e18


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for every component, or null if any component is null or non-finite."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


class BlockIndex:
    """Index of matrix rows grouped into blocks, with each term's maximum and minimum weight per block."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, block_rows: int = BLOCK_ROWS
    ):
        order = np.argsort(ids)
        positions = np.arange(ceil(len(ids) / block_rows) * block_rows).reshape(
            -1, block_rows
        )
        # Pad the last block by repeating its last row, which preserves its minima and maxima.
        row_indices = order[positions.clip(max=len(ids) - 1)]
        self._ids = ids[row_indices]
        self._forward = vectors[row_indices]
        self._real = positions < len(ids)
        self._maxima, self._minima = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self.n_blocks_scored = 0

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows by descending score, excluding ``query_id``."""
        upper_bounds = self._maxima @ np.maximum(query, 0) + self._minima @ np.minimum(
            query, 0
        )
        pending = np.argsort(-upper_bounds, kind="stable")
        ids = np.empty(0, np.int64)
        scores = np.empty(0, query.dtype)
        kth_score = -np.inf
        n_blocks = ceil(k / self._ids.shape[1])
        while len(pending):
            blocks = pending[:n_blocks]
            pending = pending[n_blocks:]
            n_blocks = min(4 * n_blocks, MAX_BLOCKS_PER_BATCH)
            self.n_blocks_scored += len(blocks)
            new_ids = self._ids[blocks].ravel()
            new_scores = self._forward[blocks].reshape(-1, len(query)) @ query
            is_eligible = (
                (new_scores >= kth_score)
                & self._real[blocks].ravel()
                & (new_ids != query_id)
            )
            ids = np.append(ids, new_ids[is_eligible])
            scores = np.append(scores, new_scores[is_eligible])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(top_indices) == k:
                # Keep blocks whose bound equals the k-th score: they may hold a tied row with a smaller id.
                kth_score = scores[-1]
                pending = pending[upper_bounds[pending] >= kth_score]
        return ids, scores.astype(np.int64)


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert integer lists to zero-padded matrices of the fastest dtype that keeps inner products exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    values = [pc.list_flatten(column).to_numpy() for column in columns]
    width = max(int(length.max(initial=1)) for length in lengths)
    max_inner_product = (
        width * max(int(np.abs(value).max(initial=0)) for value in values) ** 2
    )
    dtype = (
        np.float32
        if max_inner_product < 2**24
        else np.float64 if max_inner_product < 2**53 else object
    )
    matrices = [np.zeros((len(length), width), dtype) for length in lengths]
    for matrix, length, value in zip(matrices, lengths, values):
        matrix[np.arange(width) < length[:, None]] = value.astype(dtype)
    return matrices


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, block_rows: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        query_vectors, candidate_vectors = _to_padded_matrices(
            queries["vector"], candidates["vector"]
        )
        index = BlockIndex(
            candidates["vec_id"].to_numpy(), candidate_vectors, block_rows
        )
        for query_id, query in zip(queries["vec_id"].to_numpy(), query_vectors):
            ids, scores = index.search(query, query_id, k)
            results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.filter(F.col("vec_id").isNotNull()).groupBy("vec_id")
    vectors = df.agg(
        F.min(F.when(squared_norm < _MAX_SQUARED_NORM, F.col("vector"))).alias("vector")
    )
    return materialize(vectors.dropna())


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    shard_rows: int = SHARD_ROWS,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches
    its own id, and ties go to the smaller id. Shorter vectors are zero-padded. A row is dropped if its id,
    vector or any component is null, or if its squared norm would overflow 64 bits. Rows are deduplicated
    by id, keeping the lexicographically smallest vector. The size parameters affect only performance.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_shards = max(1, ceil(candidates.count() / shard_rows))
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_groups = max(ceil(queries.count() / group_rows), ceil(n_cores / n_shards))

    def assign_bucket(n_buckets: int) -> Column:
        return F.pmod(F.hash("vec_id"), F.lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(query_rows, candidate_rows, k, block_rows)

    queries = queries.select(
        "*",
        assign_bucket(n_groups).alias("group"),
        explode_buckets(n_shards).alias("shard"),
    )
    candidates = candidates.select(
        "*",
        explode_buckets(n_groups).alias("group"),
        assign_bucket(n_shards).alias("shard"),
    )
    tiles = queries.groupBy("group", "shard").cogroup(
        candidates.groupBy("group", "shard")
    )
    tile_results = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
