"""Incremental, reversible line-level deduplication across documents.

A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased. A key that meets the minimum
length and occurs in two or more indexed documents is kept only in its *owner*, the one with the smallest id.
Texts are never modified in place: after a document is deleted from the index, applying the index to the
original texts restores the lines it owned in their new owners.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.llm.batches import as_lists, as_struct, map_text_chunks, run_starts
from askmill.llm.cuckoo import CuckooFilter, build_cuckoo_filter
from askmill.llm.frames import (
    join_lookup,
    document_key,
    fits_broadcast,
    pack,
    unpack,
    whole_text,
)
from askmill.operators.skew import lookup_join
from askmill.session import shuffle_partitions
from askmill.sources import storage
from askmill.sources.storage import materialize
from askmill.sources.tables import empty_table

MIN_LINE_CHARS = 10
LINES_PER_SHARD = 1_000_000

_TABLE_SCHEMAS = {
    "references": "line binary, doc_id long",
    "counts": "line binary, n_docs long, owner long",
    "filters": "shard int, buckets binary",
}
_SETTINGS_FILE = "index.json"


def _line_digests(texts: pa.Array, min_chars: int) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    rows = pc.list_parent_indices(lines).to_numpy()[eligible]
    digests = [
        hashlib.sha256(key).digest()[:16]
        for key in keys.take(eligible).cast(pa.binary()).to_pylist()
    ]
    line_numbers = (eligible - lines.offsets.to_numpy()[rows]).astype(np.int32)
    return as_lists(
        rows,
        as_struct(number=line_numbers, line=pa.array(digests, pa.binary())),
        len(texts),
    )


def _extract_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the document ``key``, line ``number`` and 128-bit ``line`` digest of each line meeting ``min_chars``."""
    hash_lines = partial(map, partial(_line_digests, min_chars=min_chars))
    lines = F.inline(
        map_text_chunks(hash_lines, "array<struct<number: int, line: binary>>")
    )
    return materialize(
        docs.select(document_key().alias("key"), "text").select("key", lines)
    )


def _build_filter(members: pa.Table) -> pa.Table:
    return pa.table(
        {
            "shard": members["shard"][:1],
            "buckets": [bytes(build_cuckoo_filter(members["hash"].to_numpy()))],
        }
    )


def _update_filter(stored: pa.Table, changes: pa.Table) -> pa.Table:
    """Apply inserts and deletes to a shard's cuckoo filter. The result has null ``buckets`` on overflow."""
    if not len(stored):
        return _build_filter(changes)
    cuckoo_filter = CuckooFilter(stored["buckets"][0].as_py())
    hashes = changes["hash"].to_numpy()
    is_insert = changes["enters"].to_numpy().astype(bool)
    cuckoo_filter.delete(hashes[~is_insert])
    buckets = (
        bytes(cuckoo_filter)
        if cuckoo_filter.insert(np.sort(hashes[is_insert]))
        else None
    )
    return pa.table(
        {"shard": stored["shard"], "buckets": pa.array([buckets], pa.binary())}
    )


def _probe_shard(lines: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(stored):
        return lines.slice(0, 0)
    return lines.filter(
        CuckooFilter(stored["buckets"][0].as_py()).contains(lines["hash"].to_numpy())
    )


def _probe_all_shards(
    batches: Iterator[pa.RecordBatch], stored: dict[int, bytes]
) -> Iterator[pa.RecordBatch]:
    filters = {shard: CuckooFilter(buckets) for shard, buckets in stored.items()}
    for lines in filter(len, batches):
        shards = lines["shard"].to_numpy()
        hashes = lines["hash"].to_numpy()
        order = np.argsort(shards)
        is_match = np.zeros(len(lines), bool)
        for rows in np.split(order, np.flatnonzero(run_starts(shards[order]))[1:]):
            if shards[rows[0]] in filters:
                is_match[rows] = filters[shards[rows[0]]].contains(hashes[rows])
        yield lines.filter(is_match)


@dataclass(frozen=True)
class LineIndex:
    """Inverted index from lines to documents. ``insert`` and ``delete`` return a new index and leave this one usable.

    ``references`` has one row per line and document, and ``counts`` has each line's exact document count
    and owner. ``filters`` has one cuckoo filter per shard, containing the lines found in two or more
    documents. The exact counts determine when a line is added to or removed from a filter, making deletion safe.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    n_shards: int
    min_chars: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        expected_lines: int = 0,
        min_chars: int = MIN_LINE_CHARS,
    ) -> LineIndex:
        """Create an empty index sized for ``expected_lines``, with at least one shard per shuffle partition."""
        n_shards = max(
            shuffle_partitions(spark), ceil(expected_lines / LINES_PER_SHARD)
        )
        return cls(
            *[empty_table(spark, schema) for schema in _TABLE_SCHEMAS.values()],
            n_shards,
            min_chars,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        settings = storage.read_json(spark, f"{path}/{_SETTINGS_FILE}")
        base_dir = storage.escape_glob(path)
        return cls(
            *[
                spark.read.schema(ddl).parquet(f"{base_dir}/{name}")
                for name, ddl in _TABLE_SCHEMAS.items()
            ],
            **settings,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. It cannot be loaded until the write completes."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = {"n_shards": self.n_shards, "min_chars": self.min_chars}
        storage.write_json(
            self.counts.sparkSession, f"{path}/{_SETTINGS_FILE}", settings
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents to the index. Reinserting a document, or inserting one with a null id, is a no-op."""
        return self._insert_lines(_extract_lines(docs, self.min_chars))

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Remove the documents with the given ``doc_id`` values, as if they had never been inserted."""
        doc_ids = doc_ids.select("doc_id").distinct()
        remaining = materialize(
            self.references.join(doc_ids, "doc_id", "left_anti").select(
                "line", "doc_id"
            )
        )
        deleted = self.references.join(doc_ids, "doc_id", "left_semi")
        deleted = materialize(
            deleted.groupBy("line").agg(F.count("*").alias("n_released"))
        )
        affected_refs = lookup_join(
            remaining, deleted.select("line"), ["line"], ["doc_id"], "left_semi"
        )
        changes = deleted.join(
            _count_docs_per_line(affected_refs), "line", "left"
        ).fillna(0, ["n_docs"])
        return self._changed(
            remaining,
            changes.withColumn("n_before", F.col("n_docs") + F.col("n_released")),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove the duplicate lines each row does not own from its ``text``, and add ``n_lines`` and ``n_dropped``.

        A null or empty text counts as one empty line. An owner keeps all its copies of a line, duplicate
        rows get the same result, and a row with a null id owns no lines.
        """
        return self._drop_lines(docs, _extract_lines(docs, self.min_chars))

    def _sharded(self, lines: DataFrame) -> DataFrame:
        return lines.withColumns(
            {
                "shard": F.pmod(F.hash("line"), F.lit(self.n_shards)),
                "hash": F.xxhash64("line"),
            }
        )

    def _insert_lines(self, lines: DataFrame) -> LineIndex:
        new_refs = (
            lines.select("line", F.col("key.doc_id").cast("long").alias("doc_id"))
            .dropna()
            .distinct()
        )
        new_refs = materialize(
            new_refs.join(self.references, ["line", "doc_id"], "left_anti")
        )
        changes = _count_docs_per_line(new_refs).join(
            self.counts.toDF("line", "n_before", "old_owner"), "line", "left"
        )
        changes = changes.fillna(0, ["n_before"]).withColumns(
            {
                "n_docs": F.col("n_docs") + F.col("n_before"),
                "owner": F.least("owner", "old_owner"),
            }
        )
        return self._changed(self.references.unionByName(new_refs), changes)

    def _changed(self, references: DataFrame, changes: DataFrame) -> LineIndex:
        """Return a new index with each changed line's document count updated from ``n_before`` to ``n_docs``."""
        changes = materialize(changes.select(*self.counts.columns, "n_before"))
        counts = changes.filter("n_docs > 0").drop("n_before")
        if not self.counts.isEmpty():
            counts = materialize(
                self.counts.join(changes, "line", "left_anti").unionByName(counts)
            )

        filter_updates = self._sharded(
            changes.filter("(n_before >= 2) != (n_docs >= 2)")
        )
        filter_updates = filter_updates.selectExpr(
            "shard", "hash", "n_docs >= 2 AS enters"
        )
        shards = self.filters.groupBy("shard").cogroup(filter_updates.groupBy("shard"))
        filters = materialize(
            shards.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )
        overflowed = filters.filter("buckets IS NULL")
        if not overflowed.isEmpty():
            members = self._sharded(counts.filter("n_docs >= 2")).join(
                overflowed, "shard", "left_semi"
            )
            rebuilt = (
                members.select("shard", "hash")
                .groupBy("shard")
                .applyInArrow(_build_filter, _TABLE_SCHEMAS["filters"])
            )
            filters = materialize(filters.dropna().unionByName(rebuilt))
        return replace(self, references=references, counts=counts, filters=filters)

    def _probe(self, lines: DataFrame) -> DataFrame:
        """Return the lines that match their shard's cuckoo filter.

        The filters are broadcast if their total size is small enough. Otherwise the lines are shuffled by
        shard, with salting to spread a shard skewed by a very common line across multiple tasks.
        """
        spark = lines.sparkSession
        lines = self._sharded(lines)
        if fits_broadcast(
            spark, self.filters.agg(F.sum(F.length("buckets"))).first()[0] or 0
        ):
            filters_bc = spark.sparkContext.broadcast(
                {shard: bytes(buckets) for shard, buckets in self.filters.collect()}
            )
            return lines.mapInArrow(
                lambda batches: _probe_all_shards(batches, filters_bc.value),
                lines.schema,
            )
        salt_counts = materialize(
            lines.groupBy("shard").agg(
                F.ceil(F.count("*") / LINES_PER_SHARD).alias("n_salts")
            )
        )
        salt = F.pmod(F.xxhash64("key", "number"), "n_salts")
        lines = (
            join_lookup(lines, salt_counts, "shard", "key")
            .withColumn("salt", salt)
            .drop("n_salts")
        )
        replicas = self.filters.join(salt_counts, "shard").withColumn(
            "salt", F.expr("explode(sequence(0L, n_salts - 1))")
        )
        shards = lines.groupBy("shard", "salt").cogroup(
            replicas.groupBy("shard", "salt")
        )
        return shards.applyInArrow(_probe_shard, lines.schema)

    def _drop_lines(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        candidates = materialize(self._probe(lines).select(lines.columns))
        duplicates = join_lookup(
            candidates,
            self.counts.filter("n_docs >= 2").select("line", "owner"),
            "line",
            "key",
        )
        lines_to_drop = duplicates.filter(
            ~F.col("owner").eqNullSafe(F.col("key.doc_id"))
        )
        drops_by_doc = materialize(
            lines_to_drop.groupBy("key").agg(F.collect_set("number").alias("dropped"))
        )

        rows = pack(docs, key=document_key()).join(drops_by_doc, "key", "left")
        rows = rows.withColumn("lines", F.split(whole_text("row.text"), "\n"))
        retained_lines = F.expr(
            "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
        )
        return unpack(
            rows,
            text=F.coalesce(F.array_join(retained_lines, "\n"), whole_text("row.text")),
            n_lines=F.size("lines").cast("long"),
            n_dropped=F.zeroifnull(F.array_size("dropped")).cast("long"),
        )


def _count_docs_per_line(references: DataFrame) -> DataFrame:
    return references.groupBy("line").agg(
        F.count("*").alias("n_docs"), F.min("doc_id").alias("owner")
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Deduplicate lines across ``docs`` by building and applying a new ``LineIndex``, hashing each line only once."""
    lines = _extract_lines(docs, min_chars)
    return (
        LineIndex.empty(docs.sparkSession, lines.count(), min_chars)
        ._insert_lines(lines)
        ._drop_lines(docs, lines)
    )
