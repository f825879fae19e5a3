"""Recommend the users most likely to answer new questions.

A question's features (``cues``) are its tags and the time-of-day bucket in which it was posted. The model is a
table of each user's share of the answers for each feature. It is trained with joins and sharded by user for
scoring, so it scales to any number of tags and users.
"""

from __future__ import annotations

import sys
from datetime import date
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.columns import share_where
from askmill.functions.tags import distinct_tags
from askmill.functions.text import prefixed
from askmill.functions.times import utc_hour
from askmill.ml.predictions import (
    CUTOFF,
    PredictionResult,
    report_metrics,
    split_by_cutoff,
)
from askmill.operators.dedupe import top_per_key
from askmill.operators.skew import lookup_join
from askmill.sources.storage import frees_scratch, materialize, save_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_RECOMMENDATIONS = 5
HOURS_PER_DAY_PART = 4
# Pseudo-count added to the denominator so that the few answerers of a rare tag do not get inflated scores.
SMOOTHING = 500
# Every question has this feature, so the site's most active answerers are always candidates.
DEFAULT_FEATURE = "any"
AFFINITY_DIGITS = 12

# Keep one extra candidate, since the asker may be among them and is filtered out later.
_N_CANDIDATES = N_RECOMMENDATIONS + 1
# Limits on per-task memory use. None of these affects the result.
_SHARES_PER_SHARD = 3_000_000
_USERS_PER_SHARD = 250_000
_FEATURE_SETS_PER_BLOCK = 200_000
_LOOKUPS_AT_ONCE = 500_000


def _cues() -> Column:
    day_part = F.concat(
        F.lit("day_part:"), F.floor(utc_hour("creation_date") / HOURS_PER_DAY_PART)
    )
    return F.concat(
        prefixed(distinct_tags(), "tag:"), F.array(day_part, F.lit(DEFAULT_FEATURE))
    ).alias("cues")


def fit_answerer_model(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute each user's smoothed ``share`` of the answers for each feature (``cue``)."""
    user_answers = (
        answers.select("answer_id", "question_id", F.col("owner_id").alias("user_id"))
        .dropna()
        .distinct()
    )
    features = questions.select("question_id", _cues())
    user_answers = lookup_join(
        user_answers,
        features,
        ["question_id"],
        spread_by=["answer_id"],
        how="left",
        sample_from=answers,
    )
    user_features = user_answers.select(
        F.explode(F.coalesce("cues", F.lit([DEFAULT_FEATURE]))).alias("cue"), "user_id"
    )
    counts = materialize(user_features.groupBy("cue", "user_id").count())
    totals = counts.groupBy("cue").agg(F.sum("count").alias("total"))
    shares = lookup_join(counts, totals, ["cue"], spread_by=["user_id"])
    return shares.selectExpr(
        "cue", "user_id", f"count / (total + {SMOOTHING}) AS share"
    )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.arange(sizes.sum()) + (starts - sizes.cumsum() + sizes).repeat(sizes)


def _round_affinities(affinities: np.ndarray) -> np.ndarray:
    return np.floor(affinities * 10**AFFINITY_DIGITS + 0.5) / 10**AFFINITY_DIGITS


class _ThresholdSearch:
    """Top-k user search for each feature set within one shard, using the threshold algorithm (Fagin et al., 2003).

    ``lists`` holds each feature's users sorted by share descending, then id ascending. The top users in a set's
    lists are scored across all its features, and the scan continues until no unseen user can enter the top k.
    """

    def __init__(self, cues: pa.ListArray, lists: pa.Table):
        ranked = lists["ranked"].combine_chunks().flatten()
        sizes = pc.list_value_length(lists["ranked"]).to_numpy()
        self.ids, self.users = np.unique(
            ranked.field("user_id").to_numpy(), return_inverse=True
        )
        self.shares = np.append(-ranked.field("minus_share").to_numpy(), 0.0)
        self.pairs = pd.Index(
            np.arange(len(lists)).repeat(sizes) * len(self.ids) + self.users
        )

        # A "use" is a (feature set, feature) pair whose feature has a ranked list in this shard.
        list_indices = pc.index_in(
            cues.flatten(), lists["cue"].combine_chunks(), skip_nulls=True
        )
        self.list_of = list_indices.drop_null().to_numpy().astype(np.int64)
        self.set_of = (
            pc.list_parent_indices(cues).filter(list_indices.is_valid()).to_numpy()
        )
        self.starts, self.sizes = (sizes.cumsum() - sizes)[self.list_of], sizes[
            self.list_of
        ].astype(np.int64)
        self.n_cues, self.n_uses = pc.list_value_length(cues).to_numpy(), np.bincount(
            self.set_of, minlength=len(cues)
        )
        self.first_use = self.n_uses.cumsum() - self.n_uses

        self.floors = np.zeros(len(cues))
        np.maximum.at(self.floors, self.set_of, lists["floor"].to_numpy()[self.list_of])
        self.floors = _round_affinities(self.floors / self.n_cues)
        self.best = np.full((len(cues), _N_CANDIDATES), -1)
        self.affinities = np.full((len(cues), _N_CANDIDATES), -1.0)

    def _uses(self, sets: np.ndarray) -> np.ndarray:
        return _concat_ranges(self.first_use[sets], self.n_uses[sets])

    def _per_set(
        self, reducer: np.ufunc, sets: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        return reducer.reduceat(values, self.n_uses[sets].cumsum() - self.n_uses[sets])

    def _affinities(self, sets: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return _round_affinities(
            self._per_set(
                np.add,
                sets,
                self.shares[positions] / self.n_cues[sets].repeat(self.n_uses[sets]),
            )
        )

    def _would_enter(
        self, sets: np.ndarray, users: np.ndarray, affinities: np.ndarray
    ) -> np.ndarray:
        kth_affinity = self.affinities[sets, -1]
        outranks_kth = (affinities > kth_affinity) | (affinities == kth_affinity) & (
            users < self.best[sets, -1]
        )
        return outranks_kth & (affinities >= self.floors[sets])

    def _enter(
        self, sets: np.ndarray, users: np.ndarray, affinities: np.ndarray
    ) -> None:
        updated_sets = np.unique(sets)
        sets = np.append(sets, updated_sets.repeat(_N_CANDIDATES))
        users = np.append(users, self.best[updated_sets])
        affinities = np.append(affinities, self.affinities[updated_sets])
        order = np.unique(sets * (len(self.ids) + 1) + users, return_index=True)[1]
        order = order[np.lexsort([-affinities[order], sets[order]])]
        ranks = np.arange(len(order)) - np.searchsorted(sets[order], sets[order])
        order = order[ranks < _N_CANDIDATES]
        ranks = ranks[ranks < _N_CANDIDATES]
        self.best[sets[order], ranks], self.affinities[sets[order], ranks] = (
            users[order],
            affinities[order],
        )

    def _read(self, sets: np.ndarray, start: int, stop: int) -> None:
        use_indices = self._uses(sets)
        sizes = self.sizes[use_indices].clip(start, stop) - start
        sets = self.set_of[use_indices].repeat(sizes)
        users = self.users[_concat_ranges(self.starts[use_indices] + start, sizes)]
        lookup_keys = self.list_of[self._uses(sets)] * len(self.ids) + users.repeat(
            self.n_uses[sets]
        )
        affinities = self._affinities(sets, self.pairs.get_indexer(lookup_keys))
        qualifies = self._would_enter(sets, users, affinities)
        self._enter(sets[qualifies], users[qualifies], affinities[qualifies])

    def _unsure(self, sets: np.ndarray, depth: int) -> np.ndarray:
        """Return the feature sets whose top k could still change after scanning every list to ``depth``.

        An unseen user's shares are bounded by the next entry of each list. To tie with that bound, the user
        must be at or after each of those entries, so their id is at least the largest of those entries' ids.
        """
        use_indices = self._uses(sets)
        next_positions = np.where(
            self.sizes[use_indices] > depth, self.starts[use_indices] + depth, -1
        )
        users = self._per_set(
            np.maximum,
            sets,
            np.where(next_positions < 0, -1, self.users[next_positions]),
        )
        return sets[
            (users >= 0)
            & self._would_enter(sets, users, self._affinities(sets, next_positions))
        ]

    def run(self) -> pa.ListArray:
        """Return the top users for each feature set, excluding those below its affinity lower bound."""
        sets = np.flatnonzero(self.n_uses)
        start = 0
        stop = _N_CANDIDATES
        while len(sets):
            batch_ids = (
                self.n_uses[sets] ** 2 * (stop - start)
            ).cumsum() // _LOOKUPS_AT_ONCE
            for batch in np.split(sets, np.flatnonzero(np.diff(batch_ids)) + 1):
                self._read(batch, start, stop)
            sets = self._unsure(sets, stop)
            start = stop
            stop = 2 * stop
        is_filled = self.best >= 0
        columns = [-self.affinities[is_filled], self.ids[self.best[is_filled]]]
        offsets = np.append(0, is_filled.sum(axis=1).cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, ["minus_affinity", "user_id"])
        )


def _search_shard(sets: pa.Table, lists: pa.Table) -> pa.Table:
    top_users = _ThresholdSearch(sets["cues"].combine_chunks(), lists).run()
    return pa.table({"cues": sets["cues"], "best": top_users}).filter(
        pc.list_value_length(top_users).to_numpy() > 0
    )


def _build_sharded_rankings(experts: DataFrame) -> tuple[DataFrame, int]:
    """Shard the model by user, and return the ``ranked`` users per feature and ``shard`` along with the shard count.

    A feature's ``floor`` is its k-th highest share across all shards. Users whose shares sum to less can be pruned.
    """
    sizes = experts.groupBy("cue").count().agg(F.sum("count"), F.max("count")).first()
    n_shards = max(
        ceil((size or 1) / limit)
        for size, limit in zip(sizes, [_SHARES_PER_SHARD, _USERS_PER_SHARD])
    )
    ranked = F.sort_array(
        F.collect_list(F.struct((-F.col("share")).alias("minus_share"), "user_id"))
    )
    shard = F.pmod(F.xxhash64("user_id"), F.lit(n_shards)).cast("int").alias("shard")
    rankings = experts.groupBy("cue", shard).agg(ranked.alias("ranked"))
    top_users = top_per_key(experts, ["cue"], [F.desc("share")], _N_CANDIDATES, "place")
    lower_bounds = top_users.where(F.col("place") == _N_CANDIDATES).select(
        "cue", F.col("share").alias("floor")
    )
    lower_bounds = lower_bounds.withColumn("shard", _explode_partition_ids(n_shards))
    return (
        rankings.join(lower_bounds, ["cue", "shard"], "left").fillna({"floor": 0.0}),
        n_shards,
    )


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _find_top_users(sets: DataFrame, experts: DataFrame) -> DataFrame:
    """Find the top users for each feature set, searching each tile (feature set block, model shard) once."""
    (rankings, n_shards), n_sets = _build_sharded_rankings(experts), sets.count()
    n_blocks = max(
        ceil(n_sets / _FEATURE_SETS_PER_BLOCK),
        ceil(sets.sparkSession.sparkContext.defaultParallelism / n_shards),
    )

    def group_by_tile(df: DataFrame):
        # Tiles are small but compute-heavy, so Spark must not coalesce their partitions by size.
        tiled = df.withColumn("tile", F.col("block") * n_shards + F.col("shard")).drop(
            "block", "shard"
        )
        return tiled.repartition(4 * n_blocks * n_shards, "tile").groupBy("tile")

    sets = sets.withColumn("block", F.pmod(F.hash("cues"), F.lit(n_blocks))).withColumn(
        "shard", _explode_partition_ids(n_shards)
    )
    tiles = group_by_tile(sets).cogroup(
        group_by_tile(rankings.withColumn("block", _explode_partition_ids(n_blocks)))
    )
    output_schema = "cues array<string>, best array<struct<minus_affinity: double, user_id: {user_id}>>"
    candidates = tiles.applyInArrow(
        _search_shard, output_schema.format(**dict(experts.dtypes))
    )
    return candidates.groupBy("cues").agg(
        F.slice(
            F.sort_array(F.flatten(F.collect_list("best"))), 1, _N_CANDIDATES
        ).alias("best")
    )


@frees_scratch
def route(questions: DataFrame, experts: DataFrame) -> DataFrame:
    """Return the top users for each dated question by mean answer share over its features, excluding the asker.

    The result is equivalent to scoring every user. Questions with identical features share one search, and
    its intermediate candidates are never shuffled.
    """
    features = materialize(
        questions.select("question_id", "owner_id", F.sort_array(_cues()).alias("cues"))
    )
    top_users = _find_top_users(
        materialize(features.select("cues").distinct()), experts
    )
    candidates = (
        lookup_join(features, top_users, ["cues"], spread_by=["question_id"])
        .drop("cues")
        .repartition("question_id")
    )
    candidates = candidates.select("question_id", "owner_id", F.inline("best")).where(
        "NOT user_id <=> owner_id"
    )
    scores = candidates.groupBy("question_id", "user_id").agg(
        F.max(-F.col("minus_affinity")).alias("affinity")
    )
    ranked = top_per_key(
        scores,
        ["question_id"],
        [F.desc("affinity"), F.asc("user_id")],
        N_RECOMMENDATIONS,
        "place",
    )
    return ranked.select("question_id", "place", "user_id", "affinity")


def recommend_answerers(
    questions: DataFrame, answers: DataFrame, folder: str, cutoff: date = CUTOFF
) -> PredictionResult:
    """Recommend five users per test question and flag whether they answered. Writes ``model`` and ``predictions``.

    Reports the hit rate (the fraction of questions answered by a recommended user), along with a baseline
    that recommends the five users with the most answers overall.
    """
    train_df, test_df = split_by_cutoff(questions, cutoff)
    experts = save_table(
        fit_answerer_model(train_df, split_by_cutoff(answers, cutoff)[0]),
        f"{folder}/model",
    )
    actual_answerers = answers.selectExpr(
        "question_id", "owner_id AS user_id", "true AS did_answer"
    ).distinct()

    def with_labels(recommendations: DataFrame) -> DataFrame:
        joined = recommendations.join(
            actual_answerers, ["question_id", "user_id"], "left"
        )
        return joined.select(
            *recommendations.columns,
            F.col("did_answer").isNotNull().alias("did_answer"),
        )

    def compute_hit_rate(recommendations: DataFrame) -> float | None:
        hits = recommendations.groupBy("question_id").agg(
            F.bool_or("did_answer").alias("hit")
        )
        return hits.agg(share_where(F.col("hit"))).first()[0]

    predictions = save_table(
        with_labels(route(test_df, experts)), f"{folder}/predictions"
    )
    baseline = with_labels(
        route(test_df, experts.where(F.col("cue") == DEFAULT_FEATURE))
    )
    return report_metrics(
        predictions,
        {
            "hit_rate": compute_hit_rate(predictions),
            "baseline_hit_rate": compute_hit_rate(baseline),
        },
        folder,
    )
