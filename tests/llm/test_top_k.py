"""Test block-max search against brute-force scoring of every pair."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from askmill.llm import queries
from askmill.llm.statements import NEAREST_VECTORS_SQL
from askmill.llm.top_k import BlockIndex, quantize, top_k_inner_products
from tests.llm.corpus import run_corpus_sql
from tests.support import assert_same_table, data_dir, create_df, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(query_rows, rows, k):
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def test_sample_nearest_vectors_match_reference_sql(spark):
    assert_same_table(
        queries.nearest_vectors(spark, data_dir("sf0.01")).toArrow(),
        run_corpus_sql(NEAREST_VECTORS_SQL),
    )


@pytest.mark.parametrize("magnitude", [1, 10**5, 10**9])
def test_ties_and_large_products_are_exact_across_many_tiles(spark, magnitude):
    rng = random.Random(magnitude)
    values = [-magnitude, -1, 0, 1, magnitude]
    rows = [
        (vec_id - 50, [1, 1, 1] if vec_id % 3 == 0 else rng.choices(values, k=3))
        for vec_id in range(300)
    ]
    vectors = create_df(spark, VECTOR_SCHEMA, rows)
    result_df = top_k_inner_products(
        vectors.filter("vec_id < 0"),
        vectors,
        7,
        block_rows=4,
        shard_rows=70,
        group_rows=20,
    )
    assert collect_sorted_tuples(result_df) == reference_top_k(rows[:50], rows, 7)


def test_prunes_blocks_below_kth_score():
    rng = np.random.default_rng(0)
    vectors = (
        rng.integers(-3, 4, (4000, 20)) + 40 * np.eye(20)[np.arange(4000) // 200]
    ).astype(np.float32)
    index = BlockIndex(np.arange(4000), vectors, block_rows=16)
    ids, scores = index.search(vectors[777], 777, 10)
    rows = list(enumerate(vectors.astype(int).tolist()))
    assert list(zip(ids, scores)) == [
        row[2:] for row in reference_top_k([rows[777]], rows, 10)
    ]
    assert index.n_blocks_scored <= 25


def test_edge_case_vectors(spark):
    embeddings = [
        (0, [0.5, -0.01]),
        (0, [0.5, -0.01]),
        (1, [1.0]),
        (2, []),
        (3, [0.25, 1.0, 9.0]),
        (None, [1.0, 1.0]),
        *enumerate(
            [None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0], [1e30, 1.0]],
            4,
        ),
    ]
    embeddings_df = create_df(spark, "vec_id bigint, score array<float>", embeddings)
    vectors = embeddings_df.withColumns(
        {"vector": quantize(F.col("score"), 64), "shard": F.lit("extra")}
    )
    valid_rows = [(0, [32, -1]), (1, [64]), (2, []), (3, [16, 64, 576])]
    assert collect_sorted_tuples(
        top_k_inner_products(vectors, vectors, 20)
    ) == reference_top_k(valid_rows, valid_rows, 20)


def test_empty_tables(spark):
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    single_row_df = create_df(spark, VECTOR_SCHEMA, [(1, [1])])
    assert [
        collect_sorted_tuples(top_k_inner_products(*inputs, 3))
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [[]] * 3
