"""Temperature-based source mixing under a token budget, using only DataFrame operations.

A source with fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An exponent of 1
preserves the original distribution and 0 weights all sources equally.

To sample by these weights, each source's documents are hashed into blocks of similar size. Every epoch
iterates over the blocks in a new pseudo-random order until the source's budget is exhausted. Only block
totals are sorted, so a source of any size is distributed across all tasks, and its documents are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askmill.llm.frames import join_lookup, pack, unpack
from askmill.operators.running import sum_before, with_window_measures
from askmill.sources.storage import materialize

BLOCK_TOKENS = 32_768
BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Entropy target and budget constraints for a source mix.

    The exponent is lowered from 1 until the weights reach ``entropy``, as a fraction of the maximum entropy,
    or until a source would be repeated more than ``max_epochs`` times. The budget is ``token_budget`` if set,
    otherwise ``budget_share`` of all tokens, and ``max_epochs`` takes precedence over it. With ``grow_budget``,
    the budget is a lower bound and is raised to the maximum the weights allow within ``max_epochs``.
    """

    entropy: float = 0.99
    max_epochs: float = 4.0
    budget_share: float = 1.0
    token_budget: int | None = None
    grow_budget: bool = False

    def __post_init__(self) -> None:
        if (
            not 0 <= self.entropy <= 1
            or min(self.max_epochs, self.budget_share, self.token_budget or 0) < 0
        ):
            raise ValueError(
                "the entropy must be from 0 to 1, and budgets and epochs cannot be negative"
            )


def word_count() -> Column:
    """Count the words in ``text``. Used as the default token count."""
    return F.zeroifnull(F.regexp_count("text", F.lit(r"\S+"))).cast("long")


def _solve_exponent(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Solve for the exponent by bisection.

    Returns one row with ``all_tokens``, ``budget``, ``exponent`` and ``norm``, the weights' normalizing constant.
    """
    # Grouping sources of equal size into one term leaves at most sqrt(2 * all_tokens) terms.
    sizes = sources.groupBy("source_tokens").count()
    summary = sizes.agg(
        F.sort_array(F.collect_list(F.struct("source_tokens", "count"))).alias("sizes"),
        F.sum(F.col("source_tokens") * F.col("count")).alias("all_tokens"),
        F.sum("count").alias("n_sources"),
        F.min("source_tokens").alias("smallest"),
    )
    total_tokens = F.col("all_tokens")
    min_tokens = F.col("smallest")
    budget = (
        total_tokens * float(target.budget_share)
        if target.token_budget is None
        else F.lit(target.token_budget)
    )

    def sum_over_sources(term_fn: Callable[[Column], Column]) -> Column:
        terms = F.transform(
            "sizes",
            lambda size: size["count"] * term_fn(size["source_tokens"] / total_tokens),
        )
        return F.aggregate(terms, F.lit(0.0), lambda total, value: total + value)

    def compute_norm(exponent: Column) -> Column:
        return sum_over_sources(lambda p: p**exponent)

    def bisect_step(bounds: Column, _: Column) -> Column:
        mid = (bounds[0] + bounds[1]) / 2
        entropy = F.log(compute_norm(mid)) - mid * sum_over_sources(
            lambda p: p**mid * F.log(p)
        ) / compute_norm(mid)
        peak_epochs = (
            (min_tokens / total_tokens) ** mid / compute_norm(mid) * budget / min_tokens
        )
        should_decrease = (entropy < target.entropy * F.log("n_sources")) & (
            peak_epochs <= target.max_epochs
        )
        return F.when(should_decrease, F.array(bounds[0], mid)).otherwise(
            F.array(mid, bounds[1])
        )

    bounds = F.aggregate(
        F.sequence(F.lit(1), F.lit(BISECTION_STEPS)), F.lit([0.0, 1.0]), bisect_step
    )
    solution = summary.withColumns({"budget": budget, "exponent": bounds[1]})
    solution = solution.withColumn("norm", compute_norm(F.col("exponent")))
    if target.grow_budget:
        # The smallest source reaches max_epochs first.
        min_weight = (min_tokens / total_tokens) ** F.col("exponent") / F.col("norm")
        solution = solution.withColumn(
            "budget",
            F.greatest("budget", min_tokens * float(target.max_epochs) / min_weight),
        )
    return solution.select("all_tokens", "budget", "exponent", "norm")


def source_weights(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``budget``. Expects one row per source with positive ``source_tokens``."""
    total_tokens, budget, exponent, norm = (
        F.lit(value).cast("double")
        for value in _solve_exponent(sources, target).first()
    )
    weight = (F.col("source_tokens") / total_tokens) ** exponent / norm
    capped_budget = F.least(
        F.round(weight * budget).cast("long"),
        F.floor(F.col("source_tokens") * target.max_epochs),
    )
    return sources.withColumns(
        {"exponent": exponent, "weight": weight, "budget": capped_budget}
    )


def _explode_block_epochs(blocks: DataFrame, seed: int) -> DataFrame:
    """Return one row per block and ``epoch`` within budget. ``spent`` is the source's token total before the block."""
    epochs = F.explode(
        F.sequence(F.lit(0), F.expr("int((budget - 1) div source_tokens)"))
    )
    schedule = blocks.filter("budget > 0").withColumn("epoch", epochs)
    schedule = materialize(
        schedule.withColumn("turn", F.xxhash64(F.lit(seed), "origin", "epoch", "block"))
    )
    schedule = with_window_measures(
        schedule,
        ["origin"],
        ["epoch", "turn", "block"],
        spent=sum_before("block_tokens"),
    )
    return schedule.filter("spent < budget")


def mix_sources(
    docs: DataFrame,
    target: MixTarget,
    tokens: Column | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Resample documents by ``source`` to match ``target``, returning one row each time a document is sampled.

    Adds ``n_tokens``, ``exponent``, the source's ``weight``, a zero-based ``epoch`` and sort keys: ordering by
    ``progress``, ``source`` and ``source_offset`` interleaves whole blocks so that any contiguous range
    approximates the target weights. A document is sampled if it starts within the budget, so a source
    exceeds its budget by less than one document.

    ``tokens`` defaults to ``word_count``. Rows without tokens, such as null and empty texts, are never
    sampled. A null source is treated as its own source. Duplicate rows and rows with null ids count individually.
    """
    n_tokens = (word_count() if tokens is None else tokens).cast("long")
    rows = pack(
        docs,
        origin=F.to_json(F.struct("source")),
        doc_id=F.col("doc_id"),
        n_tokens=n_tokens,
    )
    rows = rows.withColumn("n_tokens", F.greatest("n_tokens", F.lit(0)))
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "n_tokens"))
    doc_sizes = materialize(rows.select("origin", "draw", "n_tokens"))
    sources = materialize(
        doc_sizes.groupBy("origin").agg(F.sum("n_tokens").alias("source_tokens"))
    )
    sources = source_weights(sources.filter("source_tokens > 0"), target)

    def assign_blocks(df: DataFrame) -> DataFrame:
        block = F.pmod("draw", F.ceil(F.col("source_tokens") / block_tokens))
        return join_lookup(df, sources, "origin", "draw").withColumn("block", block)

    blocks = (
        assign_blocks(doc_sizes)
        .groupBy(*sources.columns, "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
    )
    block_window = (
        Window.partitionBy("origin", "block")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum("n_tokens").over(block_window).alias("end")
    with_offsets = assign_blocks(rows).select(
        "row", "origin", "block", (end - F.col("n_tokens")).alias("start"), end
    )
    sampled = with_offsets.join(
        _explode_block_epochs(blocks, seed), ["origin", "block"]
    ).filter("start < least(end, budget - spent)")
    return unpack(
        sampled,
        n_tokens=F.col("end") - F.col("start"),
        exponent=F.col("exponent"),
        weight=F.col("weight"),
        epoch=F.col("epoch"),
        progress=F.col("spent") / F.col("budget"),
        source_offset=F.col("spent") + F.col("start"),
    )
