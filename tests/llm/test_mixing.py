"""Test that source mixing weights match their formula and that sampling meets the token budgets."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from askmill.llm import queries
from askmill.llm.mixing import MixTarget, mix_sources, source_weights
from tests.llm.corpus import create_documents, create_edge_case_documents, sample_rows
from tests.support import data_dir, create_df, collect_sorted_tuples

SIZES = np.array([100, 1000, 1000, 97_900])


def solve_mix(spark, target, sizes=SIZES):
    sources_df = create_df(
        spark, "source_tokens bigint", [(size,) for size in sizes.tolist()]
    )
    _, budgets, exponents, weights = np.array(
        collect_sorted_tuples(
            source_weights(sources_df, target).select(
                "source_tokens", "budget", "exponent", "weight"
            )
        )
    ).T
    assert weights == pytest.approx(sizes**exponents / (sizes**exponents).sum())
    return exponents[0], weights, budgets


def normalized_entropy(weights):
    return -(weights @ np.log(weights)) / np.log(len(weights))


def test_exponent_meets_target_entropy(spark):
    exponent, weights, budgets = solve_mix(
        spark, MixTarget(entropy=0.7, max_epochs=1000, token_budget=50_000)
    )
    assert 0 < exponent < 1 and normalized_entropy(weights) == pytest.approx(0.7)
    assert budgets == pytest.approx(50_000 * weights, abs=0.5)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    _, weights, budgets = solve_mix(spark, MixTarget(entropy=0.7, max_epochs=4))
    assert (
        normalized_entropy(weights) < 0.7
        and budgets[0] == 400
        and budgets.sum() == pytest.approx(100_000, abs=2)
    )


def test_weights_stay_proportional_when_rebalancing_is_unnecessary_or_infeasible(spark):
    assert (
        solve_mix(spark, MixTarget(entropy=0.05))[0]
        == solve_mix(spark, MixTarget(), np.array([7]))[0]
        == 1
    )
    exponent, _, budgets = solve_mix(spark, MixTarget(max_epochs=2, budget_share=5))
    assert exponent == 1 and budgets.tolist() == (2 * SIZES).tolist()


def test_grow_budget_maximizes_budget_while_preserving_weights(spark):
    target = MixTarget(max_epochs=1, budget_share=0.8, grow_budget=True)
    sizes = np.array([10_000, 14_000])
    _, weights, budgets = solve_mix(spark, target, sizes)
    assert normalized_entropy(weights) == pytest.approx(0.99) and budgets[0] == sizes[0]
    assert budgets / budgets.sum() == pytest.approx(weights, abs=1e-4)
    _, _, budgets = solve_mix(spark, target)
    assert budgets[0] == SIZES[0] and budgets.sum() == pytest.approx(80_000, abs=2)


def test_sampling_fills_each_budget_by_epoch_in_permuted_blocks(spark, as_if_huge):
    rng = random.Random(0)
    rows = [
        (n, rng.choices(["hot", "small", None], [20, 1, 3])[0], rng.randint(1, 30))
        for n in range(2000)
    ]
    docs = create_df(spark, "doc_id bigint, source string, size bigint", rows)
    options = {
        "target": MixTarget(entropy=0.9, max_epochs=10),
        "tokens": F.col("size"),
        "block_tokens": 100,
    }
    mixed_df = mix_sources(docs, **options)
    total_tokens = sum(size for *_, size in rows)

    for source, samples in (
        mixed_df.toPandas().sort_values("source_offset").groupby("source", dropna=False)
    ):
        source_doc_ids = sorted(
            doc_id
            for doc_id, name, _ in rows
            if name == (source if isinstance(source, str) else None)
        )
        budget = round(samples.weight.iloc[0] * total_tokens)
        assert (
            samples.source_offset.tolist()
            == (samples.n_tokens.cumsum() - samples.n_tokens).tolist()
        )
        assert samples.source_offset.iloc[-1] < budget <= samples.n_tokens.sum()
        assert (
            samples.progress.is_monotonic_increasing
            and samples.progress.nunique() < len(samples) / 3
        )
        *full_epochs, last_epoch = [
            epoch.doc_id.tolist() for _, epoch in samples.groupby("epoch")
        ]
        assert all(
            sorted(epoch_ids) == source_doc_ids for epoch_ids in full_epochs
        ) and len(set(last_epoch)) == len(last_epoch) < len(source_doc_ids)
        assert len(set(map(tuple, full_epochs))) == len(full_epochs) and (
            source != "small" or len(full_epochs) >= 2
        )
    assert collect_sorted_tuples(
        mix_sources(docs.repartition(5), **options)
    ) == collect_sorted_tuples(mixed_df)


def test_proportional_mix_samples_each_nonblank_edge_case_row_once(spark):
    docs = create_edge_case_documents(spark)
    mixed_df = mix_sources(docs, MixTarget(entropy=0))
    assert mixed_df.columns[: len(docs.columns)] == docs.columns
    expected_token_counts = [
        (None, 5),
        (-7, 1),
        (1, 9),
        (5, 9),
        (6, 5),
        (6, 5),
        (2**40, 540_000),
    ]
    assert collect_sorted_tuples(mixed_df, "doc_id", "n_tokens", "block") == [
        (*row, "extra") for row in expected_token_counts
    ]


def test_handles_empty_input_and_zero_budget_and_rejects_invalid_entropy(spark):
    assert (
        collect_sorted_tuples(mix_sources(create_documents(spark, []), MixTarget()))
        == []
    )
    assert (
        collect_sorted_tuples(
            mix_sources(
                create_documents(spark, [(1, "a b")]), MixTarget(token_budget=0)
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="entropy"):
        MixTarget(entropy=2)


def test_source_mix_meets_budget_without_python_udfs(spark, capsys):
    mixed_df = queries.source_mix(spark, data_dir("sf0.01"))
    n_words = sum(len(text.split()) for (text,) in sample_rows("documents", "text"))
    assert 1 <= mixed_df.agg(F.sum("n_tokens")).first()[0] / n_words <= 1.07
    mixed_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|RDD", capsys.readouterr().out
    )
