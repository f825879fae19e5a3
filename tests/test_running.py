"""Test that window computations and joins return exact results and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from askmill.operators import running
from askmill.operators.intervals import (
    CELL_KEY,
    count_grid_levels,
    explode_open_interval_cells,
    explode_point_cells,
)
from askmill.operators.quantiles import (
    histogram_mean,
    histogram_percentile,
    value_histogram,
)
from askmill.operators.skew import HotKeys, lookup_join
from askmill.session import setting
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "key string, at int, value bigint"


def generate_rows(n_rows=900):
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None] * 3 + ["warm", "cold"]
    return [
        (
            rng.choice(keys) if pos % 10 else f"rare{pos}",
            pos,
            rng.choice([None] * 30 + [-2, 1, 5]),
        )
        for pos in rng.sample(range(n_rows), n_rows)
    ]


def reference_running_metrics(rows, partition_by_key):
    for key, current_pos, _ in sorted(rows, key=lambda row: row[1]):
        group = sorted(
            (other[1:] for other in rows if other[0] == key or not partition_by_key),
            key=lambda row: row[0],
        )
        preceding = [value for pos, value in group if pos < current_pos]
        non_null = [value for value in preceding if value is not None]
        following = [pos for pos, _ in group if pos > current_pos]
        last_value = non_null[-1] if non_null else None
        next_pos = following[0] if following else None
        yield current_pos, len(preceding), sum(non_null), max(
            non_null, default=None
        ), last_value, next_pos, len(group)


def compute_running_metrics(df, keys, sample_df=None):
    measures = {
        "n": running.count_before(),
        "sum": running.sum_before("value"),
        "max": running.max_before("value"),
        "last": running.previous_value("value"),
        "next": running.next_row("at"),
        "size": running.total(F.lit(1)),
    }
    result_df = running.with_window_measures(df, keys, ["at"], sample_df, **measures)
    return collect_sorted_tuples(
        result_df.withColumn("next", F.col("next.at")), "at", *measures
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_measures_match_brute_force_with_block_splitting(spark, tiny_blocks, keys):
    rows = generate_rows()
    assert compute_running_metrics(create_df(spark, SCHEMA, rows), keys) == list(
        reference_running_metrics(rows, bool(keys))
    )


def test_measures_match_brute_force_without_block_splitting(spark):
    rows = generate_rows()
    assert compute_running_metrics(create_df(spark, SCHEMA, rows), ["key"]) == list(
        reference_running_metrics(rows, True)
    )


def test_unrepresentative_sample_does_not_affect_results(spark, tiny_blocks):
    rows = generate_rows()
    biased_df = create_df(
        spark,
        SCHEMA,
        [(key, pos * 7 - 50, 0) for key in ("cold", "absent") for pos in range(200)],
    )
    assert compute_running_metrics(
        create_df(spark, SCHEMA, rows), ["key"], biased_df
    ) == list(reference_running_metrics(rows, True))


def test_empty_input_returns_no_rows(spark, tiny_blocks):
    assert compute_running_metrics(create_df(spark, SCHEMA, []), ["key"]) == []


def create_skewed_df(spark):
    return spark.range(600_000).select(
        F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("key"), "id"
    )


def test_skewed_group_is_split_into_small_blocks(spark):
    df = create_skewed_df(spark)
    blocks_df = running.OrderedGroups(["key"], ["id"], df).split(df)
    assert (
        blocks_df.groupBy("key", running.BLOCK_COL)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 60_000
    )


def test_hot_join_key_is_distributed_across_tasks(spark):
    df = create_skewed_df(spark)
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        joined_df = lookup_join(
            df, df.groupBy("key").count(), ["key"], spread_by=["id"]
        )
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 200_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_blocks, how):
    df = create_df(spark, SCHEMA, generate_rows())
    lookup_df = create_df(
        spark,
        "key string, label int",
        [("hot", 1), ("cold", 2), (None, 3), ("absent", 4)],
    )
    assert HotKeys(df, ["key"]).n_salts > 1
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, ["key"], ["at"], how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_histogram_percentiles_match_builtin_percentiles(spark, tiny_blocks):
    df = create_df(spark, SCHEMA, generate_rows()).withColumn(
        "value", F.when(F.col("at") % 4 > 0, F.col("at") % 300)
    )
    actual = value_histogram(df, ["key"], "value").groupBy("key")
    fractions = (0.0, 0.5, 0.9, 1.0)
    actual = actual.agg(*map(histogram_percentile, fractions), histogram_mean())
    expected = df.groupBy("key").agg(
        *[F.percentile("value", fraction) for fraction in fractions], F.avg("value")
    )
    assert collect_sorted_tuples(actual) == [
        pytest.approx(row) for row in collect_sorted_tuples(expected)
    ]


def test_point_shares_exactly_one_grid_cell_with_each_containing_interval(spark):
    rng = random.Random(5)
    boundaries = (0, 32, 64, 1024, 2**20, 2**62)
    values = [
        sign * (boundary + offset)
        for sign in (1, -1)
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]
    values = sorted({*values, *(rng.randrange(-3000, 3000) for _ in range(40))})
    intervals = [
        (low, high) for low in values for high in rng.sample(values, 6) if low <= high
    ]
    n_levels = count_grid_levels(max(high - low for low, high in intervals))
    interval_cells = explode_open_interval_cells(
        create_df(spark, "low bigint, high bigint", intervals), "low", "high", n_levels
    )
    point_cells = explode_point_cells(
        create_df(spark, "x bigint", [(x,) for x in values]), "x", n_levels
    )
    expected = sorted(
        (low, high, x) for low, high in intervals for x in values if low < x < high
    )
    assert (
        collect_sorted_tuples(
            interval_cells.join(point_cells, CELL_KEY), "low", "high", "x"
        )
        == expected
    )
