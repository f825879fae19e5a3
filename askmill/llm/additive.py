"""Score texts with count-based models that are too large to broadcast.

A text is a sequence of keys, such as words or byte n-grams, and its score is the sum of their values.
A bounded number of the most frequent keys are broadcast and looked up map-side. Only occurrences of the
remaining keys are shuffled to the model's shards, so no key is dropped and frequent keys cause no skew.

The more diverse the corpus, the more occurrences are shuffled. They are packed into arrays, one per model
shard, so that Spark never has to sort, join or group them as individual rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.llm.batches import (
    as_lists,
    as_struct,
    chunk_texts,
    map_text_chunks,
    run_starts,
    text_bytes,
)
from askmill.llm.frames import limit_batch_size, whole_text
from askmill.session import shuffle_partitions
from askmill.sources.storage import materialize

MAX_BROADCAST_KEYS = 1 << 18

_KEYS_PER_TASK = 1 << 19
_KEYS_PER_SHARD = 500_000
_TEXTS_PER_BLOCK = 2048
_SAMPLED_TEXTS = 20_000
_SLOT_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_WEIGHTS = np.cumprod(np.full(256, _HASH_MULTIPLIER))

# Takes texts and yields chunks of (text indices, keys), with one index per key, in ascending index order.
KeyExtractor = Callable[[pa.Array], Iterator[tuple[np.ndarray, pa.Array]]]


@dataclass(frozen=True)
class AdditiveModel:
    """A model that scores a text by summing per-key values. ``counts`` holds each training ``key`` and its ``count``.

    ``evaluate`` returns the values of the given keys, one array per entry in ``names``. It receives one shard
    of the counts. Keys with the same ``family_of`` value are always co-located in the same shard.
    """

    keys_of: KeyExtractor
    counts: DataFrame
    names: Sequence[str]
    evaluate: Callable[[pa.Array, pa.Table], Sequence[np.ndarray]]
    family_of: Callable[[pa.Array], pa.Array]

    @cached_property
    def n_keys(self) -> int:
        return self.counts.count()

    @property
    def key_type(self) -> str:
        return self.counts.schema["key"].dataType.simpleString()

    def values_of(self, keys: DataFrame) -> DataFrame:
        """Return each ``key`` with its model values."""
        names = self.names
        evaluate = self.evaluate
        n_shards = _n_shards(self, 0)

        def evaluate_shard(packed_keys: pa.Table, packed_counts: pa.Table) -> pa.Table:
            shard_keys = _unpack_shards(packed_keys, "key")["key"].combine_chunks()
            return pa.table(
                [
                    shard_keys,
                    *evaluate(
                        shard_keys, _unpack_shards(packed_counts, "key", "count")
                    ),
                ],
                ["key", *names],
            )

        packed_keys, packed_counts = (
            _partition_by_shard(self, df, n_shards)
            for df in (keys.select("key"), self.counts)
        )
        shards = packed_keys.groupBy("shard").cogroup(packed_counts.groupBy("shard"))
        return shards.applyInArrow(
            evaluate_shard, f"key {self.key_type}, {_typed(names, 'double')}"
        )


def _typed(names: Sequence[str], kind: str) -> str:
    return ", ".join(f"{name} {kind}" for name in names)


def _hash_keys(keys: pa.Array, n_bits: int) -> np.ndarray:
    """Hash long or string keys to ``n_bits`` bits, deterministically across processes."""
    if pa.types.is_integer(keys.type):
        int_keys = keys.to_numpy().view(np.uint64)
    else:
        data, offsets = text_bytes(keys)
        positions = np.arange(len(data), dtype=np.int32).astype(np.uint8)
        terms = _BYTE_WEIGHTS[
            positions - offsets[:-1].astype(np.uint8).repeat(np.diff(offsets))
        ]
        terms *= data
        int_keys = np.zeros(len(keys), np.uint64)
        non_empty = np.flatnonzero(np.diff(offsets))
        int_keys[non_empty] = np.add.reduceat(terms, offsets[non_empty])
        int_keys ^= int_keys >> 32
    hashes = int_keys * _HASH_MULTIPLIER
    hashes >>= 64 - n_bits
    return hashes.view(np.int64)


def _pack_shards(table: pa.Table, shards: np.ndarray) -> pa.Table:
    """Pack the table into one row per ``shard``, with a list per column. Row order is preserved within a shard."""
    order = np.argsort(shards, kind="stable")
    starts = np.flatnonzero(run_starts(shards[order]))
    offsets = np.append(starts, len(order)).astype(np.int32)
    lists = [
        pa.ListArray.from_arrays(offsets, column.combine_chunks().take(order))
        for column in table.columns
    ]
    return pa.table(
        [shards[order[starts]].astype(np.int64), *lists], ["shard", *table.column_names]
    )


def _unpack_shards(packed: pa.Table, *names: str) -> pa.Table:
    return pa.table({name: packed[name].combine_chunks().flatten() for name in names})


def _rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``n_rows`` rows. The last table may be smaller."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        while sum(map(len, buffer)) > n_rows:
            table = pa.Table.from_batches(buffer)
            yield table[:n_rows]
            buffer = table[n_rows:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _explode_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    if not pa.types.is_list(batch["key"].type):
        return batch
    parents = pc.list_parent_indices(batch["key"])
    keys = batch["key"].flatten()
    return pa.record_batch(
        {
            name: keys if name == "key" else batch[name].take(parents)
            for name in batch.schema.names
        }
    )


def _n_shards(model: AdditiveModel, n_lookups: int) -> int:
    return max(
        shuffle_partitions(model.counts.sparkSession),
        ceil((model.n_keys + n_lookups) / _KEYS_PER_SHARD),
    )


def _partition_by_shard(
    model: AdditiveModel, df: DataFrame, n_shards: int
) -> DataFrame:
    """Pack rows into bounded-size arrays per model ``shard``. ``key`` may hold a single key or a list of keys."""
    family_of = model.family_of
    shard_type = np.min_scalar_type(n_shards)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(map(_explode_keys, batches), _KEYS_PER_TASK):
            shards = _hash_keys(family_of(table["key"].combine_chunks()), 32) % n_shards
            yield from _pack_shards(table, shards.astype(shard_type)).to_batches()

    dtypes = dict(df.dtypes) | {"key": model.key_type}
    return df.mapInArrow(
        assign_shards,
        "shard long, "
        + ", ".join(f"{name} array<{dtype}>" for name, dtype in dtypes.items()),
    )


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by("key", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"key": sums["key"], "count": sums["count_sum"]})


def _partial_counts(key_chunks: Iterable[pa.Array]) -> Iterator[pa.Table]:
    """Yield partial key counts. Once an integer key claims a free hash table slot, its counts accumulate there."""
    slot_keys, counts = np.zeros((2, 1 << _SLOT_BITS), np.int64)
    for keys in key_chunks:
        if pa.types.is_integer(keys.type):
            int_keys = keys.to_numpy()
            slots = _hash_keys(keys, _SLOT_BITS)
            misses = np.flatnonzero(slot_keys.take(slots) != int_keys)
            np.add.at(counts, slots, 1)
            np.subtract.at(counts, slots[misses], 1)
            to_insert = misses[counts[slots[misses]] == 0]
            slot_keys[slots[to_insert]], keys = int_keys[to_insert], keys.take(misses)
        yield pa.table(keys.value_counts().flatten(), ["key", "count"])
    if counts.any():
        yield pa.table({"key": slot_keys[counts > 0], "count": counts[counts > 0]})


def _count_partition_keys(
    batches: Iterator[pa.RecordBatch], keys_of: KeyExtractor
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for counts in _partial_counts(
        keys
        for texts in chunk_texts(batch["text"] for batch in batches)
        for _, keys in keys_of(texts)
    ):
        buffer.append(counts)
        if sum(map(len, buffer)) > _KEYS_PER_TASK:
            buffer = [_sum_counts(buffer)]
            if 3 * len(buffer[0]) > 2 * _KEYS_PER_TASK:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from _sum_counts(buffer).to_batches()


def count_keys(docs: DataFrame, keys_of: KeyExtractor, key_type: str) -> DataFrame:
    """Return the exact ``count`` of each ``key`` across all texts, pre-aggregating map-side in bounded memory."""
    texts = docs.select(whole_text().alias("text"))
    counts = texts.mapInArrow(
        partial(_count_partition_keys, keys_of=keys_of), f"key {key_type}, count long"
    )
    with limit_batch_size(docs.sparkSession):
        return materialize(counts.groupBy("key").agg(F.sum("count").alias("count")))


def _frequent_keys(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent keys. The count threshold comes from a histogram to avoid a sort."""
    count_bin = F.floor(8 * F.log2("count"))
    n_keys = 0
    for bin_id, bin_size in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (n_keys := n_keys + bin_size) > limit:
            return counts.filter(count_bin > bin_id)
    return counts


class _FrequentValueLookup:
    """A hash table over the broadcast values, built once per task.

    Keys that collide go to a second table. The few that also collide there are treated as rare keys.
    """

    def __init__(self, values: pa.Table):
        self._keys = values["key"].combine_chunks()
        self._columns = {
            name: np.append(values[name].to_numpy(), 0.0)
            for name in values.column_names[1:]
        }
        self._slots = np.full((2, 1 << _SLOT_BITS), -1, np.int32)
        pending = np.arange(len(self._keys))
        for attempt, slots in enumerate(self._slots):
            target_slots = self._slots_of(self._keys.take(pending), attempt)
            unique_slots, first_indices = np.unique(target_slots, return_index=True)
            slots[unique_slots] = pending[first_indices]
            pending = np.delete(pending, first_indices)

    @staticmethod
    def _slots_of(keys: pa.Array, attempt: int) -> np.ndarray:
        return (
            _hash_keys(keys, 2 * _SLOT_BITS) % (1 << _SLOT_BITS)
            if attempt
            else _hash_keys(keys, _SLOT_BITS)
        )

    def _places(self, keys: pa.Array, attempt: int = 0) -> np.ndarray:
        if attempt == len(self._slots) or not len(self._keys):
            return np.full(len(keys), -1)
        indices = self._slots[attempt].take(self._slots_of(keys, attempt))
        misses = pc.indices_nonzero(
            pc.not_equal(self._keys.take(np.maximum(indices, 0)), keys)
        )
        indices[misses.to_numpy()] = self._places(keys.take(misses), attempt + 1)
        return indices

    def add_up(self, texts: pa.Array, keys_of: KeyExtractor) -> pa.StructArray:
        sums = {name: np.zeros(len(texts)) for name in self._columns}
        rare_rows = []
        rare_keys = []
        for rows, keys in keys_of(texts):
            indices = self._places(keys)
            starts = np.flatnonzero(run_starts(rows))
            for name, column in self._columns.items():
                sums[name][rows[starts]] += np.add.reduceat(column[indices], starts)
            rare = np.flatnonzero(indices < 0)
            rare_rows.append(rows[rare])
            rare_keys.append(keys.take(rare))
        return as_struct(
            **sums,
            rare=as_lists(
                np.concatenate(rare_rows), pa.concat_arrays(rare_keys), len(texts)
            ),
        )


def _partial_sums(models: dict[str, AdditiveModel], broadcast_keys: int) -> Column:
    """Return a struct per model with the sums over a text's frequent keys and a list of its remaining ``rare`` keys.

    All models share one UDF, because Spark would otherwise start a Python worker for each.
    """
    scorers, schema_fields = {}, []
    for model_name, model in models.items():
        frequent = materialize(_frequent_keys(model.counts, broadcast_keys))
        # Sort by descending count so that the most frequent keys take priority on hash collisions.
        values = model.values_of(frequent).toArrow().join(frequent.toArrow(), "key")
        values = values.sort_by([("count", "descending"), ("key", "ascending")]).select(
            ["key", *model.names]
        )
        scorers[model_name] = (
            model.keys_of,
            frequent.sparkSession.sparkContext.broadcast(values),
        )
        schema_fields.append(
            f"{model_name} struct<{_typed(model.names, 'double')}, rare array<{model.key_type}>>"
        )

    def score(chunks: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        lookups = {
            name: (keys_of, _FrequentValueLookup(broadcast.value))
            for name, (keys_of, broadcast) in scorers.items()
        }
        for texts in chunks:
            yield as_struct(
                **{
                    name: lookup.add_up(texts, keys_of)
                    for name, (keys_of, lookup) in lookups.items()
                }
            )

    return map_text_chunks(score, ", ".join(schema_fields))


def _n_salt_buckets(
    model: AdditiveModel, rare: DataFrame, n_texts: int, n_shards: int
) -> Column:
    """Estimate the salt buckets needed per ``shard``. A key that was rare in training may be a hot key when scoring."""
    fraction = min(1.0, _SAMPLED_TEXTS / max(1, n_texts))
    sample = _partition_by_shard(
        model, rare.sample(fraction, seed=0).select("key"), n_shards
    )
    sizes = sample.groupBy("shard").agg(
        F.floor(F.sum(F.size("key")) / (fraction * _KEYS_PER_SHARD)).alias("lanes")
    )
    skewed = [
        F.lit(value).cast("long")
        for row in sizes.filter("lanes > 1").collect()
        for value in row
    ]
    return (
        F.coalesce(F.try_element_at(F.create_map(*skewed), F.col("shard")), F.lit(1))
        if skewed
        else F.lit(1)
    )


def _rare_sums(
    model: AdditiveModel, rare: DataFrame, n_texts: int, n_rare: int
) -> DataFrame:
    """For each ``row``, sum the model values of the rare keys listed in its ``key`` column."""
    names = model.names
    evaluate = model.evaluate
    n_shards = _n_shards(model, n_rare)

    def score_shard(queries: pa.Table, packed_counts: pa.Table) -> pa.Table:
        queries = _unpack_shards(queries, "row", "key")
        row_ids = queries["row"].to_numpy()
        keys = queries["key"].combine_chunks().dictionary_encode()
        values = evaluate(
            keys.dictionary, _unpack_shards(packed_counts, "key", "count")
        )
        starts = np.flatnonzero(run_starts(row_ids))
        sums = [
            np.add.reduceat(column[keys.indices.to_numpy()], starts)
            for column in values
        ]
        return _pack_shards(
            pa.table([row_ids[starts], *sums], ["row", *names]),
            row_ids[starts] // _TEXTS_PER_BLOCK,
        )

    def sum_block(
        block_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(names), _TEXTS_PER_BLOCK))
        for batch in batches:
            positions = batch["row"].flatten().to_numpy() % _TEXTS_PER_BLOCK
            sums += [
                np.bincount(
                    positions, batch[name].flatten().to_numpy(), _TEXTS_PER_BLOCK
                )
                for name in names
            ]
        row_ids = block_key[0].as_py() * _TEXTS_PER_BLOCK + np.arange(_TEXTS_PER_BLOCK)
        yield pa.record_batch([row_ids, *sums], ["row", *names]).filter(
            sums.any(axis=0)
        )

    n_salts = (
        _n_salt_buckets(model, rare, n_texts, n_shards)
        if n_rare >= 2 * _KEYS_PER_SHARD
        else F.lit(1)
    )
    queries = _partition_by_shard(model, rare, n_shards).withColumn(
        "lane", F.pmod(F.hash(F.get("row", 0)), n_salts.cast("int"))
    )
    packed_counts = _partition_by_shard(model, model.counts, n_shards)
    packed_counts = packed_counts.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_salts.cast("int") - 1))
    )
    shards = queries.groupBy("shard", "lane").cogroup(
        packed_counts.groupBy("shard", "lane")
    )
    by_block = shards.applyInArrow(
        score_shard, f"shard long, row array<long>, {_typed(names, 'array<double>')}"
    )
    return by_block.groupBy("shard").applyInArrow(
        sum_block, f"row long, {_typed(names, 'double')}"
    )


def score_texts(
    docs: DataFrame,
    models: Sequence[AdditiveModel],
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return each row's ``doc_id`` and the sum of every value column of every model, in one pass over the texts.

    Rows are scored independently, so null and duplicate ids are preserved.
    """
    models_by_name = {f"model_{index}": model for index, model in enumerate(models)}
    sums = docs.select(
        "doc_id", _partial_sums(models_by_name, broadcast_keys).alias("sums")
    ).select("doc_id", "sums.*")
    sizes = {
        f"n_rare_{model_name}": F.size(f"{model_name}.rare")
        for model_name in models_by_name
    }
    with limit_batch_size(docs.sparkSession):
        # Materialize the row ids before they are used, so that recomputed tasks cannot assign different ones.
        partial_sums = materialize(
            sums.withColumns({"row": F.monotonically_increasing_id(), **sizes})
        )
        n_texts, *n_rare = partial_sums.agg(
            F.count("*"), *[F.zeroifnull(F.sum(size)) for size in sizes]
        ).first()

        scored, totals = partial_sums, []
        for (model_name, model), n_keys in zip(models_by_name.items(), n_rare):
            rare = partial_sums.select("row", F.col(f"{model_name}.rare").alias("key"))
            scored = scored.join(
                materialize(_rare_sums(model, rare, n_texts, n_keys)), "row", "left"
            )
            totals += [
                (F.col(model_name)[name] + F.zeroifnull(name)).alias(name)
                for name in model.names
            ]
    return scored.select("doc_id", *totals)
