"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated before the search, so a group of exact duplicates costs the same as one document.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askmill.llm.batches import map_text_chunks
from askmill.llm.bk_tree import BITS, hamming_links
from askmill.llm.frames import join_lookup, document_key, pack, unpack
from askmill.operators.graph import to_bidirectional_edges, connected_components
from askmill.operators.skew import lookup_join
from askmill.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(shingle_size)])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the signed 64-bit SimHash of ``text``: the bits set in over half of its word shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_chunk(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_text_chunks(partial(map, fingerprint_chunk), "long")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's document ``key``, ``fingerprint`` and the minimum key in its connected component (``first``)."""
    doc_fingerprints = materialize(
        docs.select(
            document_key().alias("key"),
            simhash_fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    fingerprint_groups = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("n_rows")
        )
    )
    edges = materialize(
        hamming_links(fingerprint_groups.select("fingerprint"), max_distance)
    )
    components = connected_components(
        to_bidirectional_edges(edges.withColumn("weight", F.lit(1)))
    )

    # Only duplicated or linked fingerprints need a lookup entry; all other rows are singleton components.
    duplicates = fingerprint_groups.join(
        components.selectExpr("node AS fingerprint", "group"), "fingerprint", "left"
    )
    duplicates = duplicates.filter("n_rows > 1 OR group IS NOT NULL").withColumn(
        "group", F.coalesce("group", "fingerprint")
    )
    duplicates = materialize(duplicates)
    canonical_keys = duplicates.groupBy("group").agg(F.min("first").alias("first"))
    canonical_keys = lookup_join(
        duplicates.select("fingerprint", "group"),
        canonical_keys,
        ["group"],
        ["fingerprint"],
    ).drop("group")
    doc_fingerprints = join_lookup(
        doc_fingerprints, materialize(canonical_keys), "fingerprint", "key", "left"
    )
    return doc_fingerprints.withColumn("first", F.coalesce("first", "key"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicate rows.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    minimum id in the connected component. Null and empty texts are treated as duplicates. Rows with null ids
    are linked like any other, and a component with only null ids has a null ``component_id``.
    """
    assignments = _assign_components(docs, shingle_words, max_distance)
    return assignments.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per ``near_duplicate_groups`` group: the one with the minimum id, nulls last.

    Ties are broken by a content hash, so the result does not depend on partitioning or row order.
    """
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .filter("key = first")
        .select("key")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    # The window and the inner join share one shuffle of the texts, provided the join key types match exactly.
    join_key = document_key().cast(canonical_keys.schema["key"].dataType)
    deduplicated = (
        pack(docs, key=join_key).withColumn("place", row_number).filter("place = 1")
    )
    return unpack(deduplicated.join(canonical_keys, "key"))
