"""Hot key detection from a bounded sample, and salted joins for skewed data.

The sample only affects how work is distributed across tasks. Results are exact regardless of its contents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.session import shuffle_partitions

MIN_BLOCK_ROWS_SETTING = "spark.askmill.minBlockRows"
MIN_BLOCK_ROWS = 25_000
BLOCKS_PER_PARTITION = 4
MAX_BLOCKS = 32_768
SAMPLES_PER_BLOCK = 16

_SALT = "_salt"


def sample_blocks(
    df: DataFrame, value: Column, row_weight: int = 1, known_size: int | None = None
) -> DataFrame | None:
    """Return a sorted sample, in column ``value``, with about ``SAMPLES_PER_BLOCK`` rows per input block.

    A block is the target amount of work per task for a single key: a fraction of a shuffle partition,
    but at least ``spark.askmill.minBlockRows`` rows. Returns None for inputs smaller than two blocks.
    ``row_weight`` is the number of logical rows each input row represents, such as the items in a page.
    Pass ``known_size`` to skip the row count.
    """
    spark = df.sparkSession
    n_rows = df.count() if known_size is None else known_size
    min_block_rows = int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS)))
    n_blocks = min(
        n_rows * row_weight // min_block_rows,
        BLOCKS_PER_PARTITION * shuffle_partitions(spark),
        MAX_BLOCKS,
    )
    if n_blocks < 2:
        return None
    n_samples = n_blocks * SAMPLES_PER_BLOCK
    return (
        df.sample(min(1.0, n_samples / n_rows), seed=0)
        .select(value.alias("value"))
        .orderBy("value")
        .limit(2 * n_samples)
    )


class HotKeys:
    """Detects keys whose rows exceed one block. An instance can be reused for multiple joins on those keys."""

    def __init__(self, df: DataFrame, keys: Sequence[str], row_weight: int = 1):
        sample = sample_blocks(df, F.xxhash64(*keys), row_weight)
        counts = (
            Counter()
            if sample is None
            else Counter(row.value for row in sample.collect())
        )
        self.table_is_small = sample is None
        self.hashes = [
            key_hash for key_hash, count in counts.items() if count >= SAMPLES_PER_BLOCK
        ]
        self.n_salts = max(counts.values(), default=0) // SAMPLES_PER_BLOCK + 1

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join a skewed ``df`` to a ``lookup_df`` of any size that has one or a few rows per key.

        Rows with hot keys are salted by a hash of ``spread_by`` and only their lookup rows are replicated,
        so other keys add no overhead. Adaptive query execution is not enough here: it does not split a
        skewed join whose input or output is aggregated on the join key.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be joined with how={how!r}")
        if not self.hashes:
            return df.join(lookup_df, list(keys), how)
        n_salts = F.when(F.xxhash64(*keys).isin(self.hashes), self.n_salts).otherwise(1)
        salted_df = df.withColumn(_SALT, F.pmod(F.hash(*spread_by), n_salts))
        replicated_df = lookup_df.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a one-off ``HotKeys.join``. ``sample_from`` may be a DataFrame similar to ``df`` that is cheaper to scan."""
    return HotKeys(df if sample_from is None else sample_from, keys).join(
        df, lookup_df, keys, spread_by, how
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged.

    A Parquet file with few row groups would limit parallelism, and at this size a shuffle is cheap.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *keys) if df.rdd.getNumPartitions() <= n_cores else df
    )
