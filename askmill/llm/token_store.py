"""On-disk token id storage, compressed per document with a shared Zstandard dictionary.

A store is a directory containing:

* ``dictionary.zstd``, trained on the serialized id arrays of a sample of the documents;
* ``tokens-00000.bin`` and so on: one Zstandard frame per document, in ascending ``doc_id`` order;
* ``index``, a Parquet table with the shard, byte offset and size of every frame;
* ``manifest.json`` with the SHA-256 of the dictionary and tokenizer. It is written last and marks the store complete.

Any document can be read with a single seek, and the dictionary improves compression of short documents.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.llm.batches import map_text_chunks, run_starts, text_bytes
from askmill.llm.frames import document_key, sample_texts, limit_batch_size
from askmill.llm.tokenizing import DocumentEncoder
from askmill.operators.running import BLOCK_COL, OrderedGroups
from askmill.sources import storage
from askmill.sources.named_files import resolve_filesystem

DICTIONARY_BYTES = 64 << 10
DICTIONARY_SAMPLE_DOCS = 1000
# Longer documents have enough context to compress well, so they are excluded from dictionary training.
SHORT_TEXT_BYTES = 16 << 10
COMPRESSION_LEVEL = 3

_DICTIONARY = "dictionary.zstd"
_INDEX = "index"
_MANIFEST = "manifest.json"
_INDEX_SCHEMA = "doc_id long, shard int, offset long, n_bytes long, tokens_before long, n_tokens long"
_TEXT_BYTES_PER_BATCH = 4 << 20
_TOKENS_PER_READ = 1 << 20
# Approximate size of a compressed frame, measured in typical rows.
_ROWS_PER_FRAME = 8


def shard_name(shard: int) -> str:
    return f"tokens-{shard:05d}.bin"


def _train_dictionary(docs: DataFrame, encoder: DocumentEncoder, n_docs: int) -> bytes:
    texts = sample_texts(docs, n_docs).filter(
        F.octet_length("text") <= SHORT_TEXT_BYTES
    )
    serialized_ids = map_text_chunks(
        lambda chunks: map(pa.array, encoder.serialize(chunks)), "binary"
    )
    samples = sorted(bytes(row[0]) for row in texts.select(serialized_ids).collect())
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to a raw-content dictionary, which Zstandard also accepts.
        return (bytes(8) + b"".join(samples))[:DICTIONARY_BYTES]


def _compress(
    chunks: Iterator[pa.Array], encoder: DocumentEncoder, dictionary: bytes
) -> Iterator[pa.Array]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_checksum=True, write_dict_id=False
    )
    for serialized_docs in encoder.serialize(chunks):
        yield pa.array(
            [compressor.compress(ids) for ids in serialized_docs], pa.binary()
        )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, id_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's frames as one shard and yield their index rows. Task retries rewrite the same file."""
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    file_system, root = resolve_filesystem(folder)
    temp_path = f"{root}/_writing-{uuid.uuid4().hex}"
    bytes_written = tokens_written = 0
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for batch in chain([first_batch], batches):
            data, offsets = text_bytes(batch["frame"])
            n_tokens = (
                np.array(
                    [
                        zstandard.frame_content_size(data[start:])
                        for start in offsets[:-1]
                    ]
                )
                // id_bytes
            )
            stream.write(data)
            index_columns = {
                "offset": bytes_written + offsets[:-1],
                "n_bytes": np.diff(offsets),
                "tokens_before": tokens_written + n_tokens.cumsum() - n_tokens,
                "n_tokens": n_tokens,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shard": batch["shard"], **index_columns}
            )
            bytes_written, tokens_written = (
                bytes_written + len(data),
                tokens_written + n_tokens.sum(),
            )
    file_system.move(temp_path, f"{root}/{shard_name(first_batch['shard'][0].as_py())}")


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    sample_docs: int = DICTIONARY_SAMPLE_DOCS,
) -> None:
    """Encode every text without special tokens, append ``end_id``, and write a store to a new or empty directory.

    Texts are encoded and compressed map-side, so only compressed frames are shuffled. The dictionary is
    trained on at most ``sample_docs`` documents. A null or empty text encodes to just ``end_id``. Every row is
    stored: null ids sort last, and duplicate ids are adjacent and ordered by a hash of the text.
    """
    spark = docs.sparkSession
    folder = storage.qualify_path(spark, path)
    if any(storage.list_folder(spark, folder)):
        raise FileExistsError(f"{path} is not empty")
    encoder = DocumentEncoder.from_file(tokenizer_path, end_id)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    dictionary = _train_dictionary(docs, encoder, sample_docs)
    file_system, root = resolve_filesystem(folder)
    file_system.create_dir(root)
    with file_system.open_output_stream(
        f"{root}/{_DICTIONARY}", compression=None
    ) as stream:
        stream.write(dictionary)

    frame = map_text_chunks(
        partial(_compress, encoder=encoder, dictionary=dictionary),
        "binary",
        _TEXT_BYTES_PER_BATCH,
    )
    frames = docs.select(document_key().alias("key"), frame.alias("frame")).select(
        "key.*", "frame"
    )
    sort_cols = ["no_id", "doc_id", "text_hash"]
    # Any hash works for choosing shard boundaries, so use a synthetic one to avoid reading the texts.
    proxy_df = frames.withColumn(
        "text_hash", F.xxhash64(F.monotonically_increasing_id())
    )
    ranges = OrderedGroups([], sort_cols, proxy_df, row_weight=_ROWS_PER_FRAME)
    shards = (
        ranges.split(frames)
        .withColumn("shard", F.col(BLOCK_COL) - 1)
        .repartitionById(ranges.n_blocks, "shard")
    )
    write = partial(
        _write_shard, folder=folder, id_bytes=np.dtype(encoder.id_type).itemsize
    )
    index = (
        shards.sortWithinPartitions(*sort_cols)
        .select("doc_id", "shard", "frame")
        .mapInArrow(write, _INDEX_SCHEMA)
    )
    with limit_batch_size(spark):
        index.write.parquet(f"{folder}/{_INDEX}")

    tokens_by_shard = dict(
        read_index(spark, folder).groupBy("shard").sum("n_tokens").collect()
    )
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(encoder.definition.encode()).hexdigest(),
        "id_type": encoder.id_type,
        "end_id": end_id,
        "shard_tokens": [
            tokens_by_shard.get(shard, 0) for shard in range(ranges.n_blocks)
        ],
    }
    storage.write_json(spark, f"{folder}/{_MANIFEST}", manifest)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of document locations. ``offset`` and ``tokens_before`` are relative to the shard start."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        f"{storage.escape_glob(path)}/{_INDEX}"
    )


def _split_contiguous_runs(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index rows into bounded-size runs whose frames are contiguous within a shard."""
    shard, offset, n_bytes = (
        index[name].to_numpy() for name in ("shard", "offset", "n_bytes")
    )
    skipped_bytes = offset - (n_bytes.cumsum() - n_bytes)
    read_bucket = index["tokens_before"].to_numpy() // _TOKENS_PER_READ
    starts = np.flatnonzero(
        run_starts(shard) | run_starts(skipped_bytes) | run_starts(read_bucket)
    ).tolist()
    return (index[start:stop] for start, stop in zip(starts, [*starts[1:], len(index)]))


def _read_frames(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    manifest: dict,
    dictionary: bytes,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_filesystem(folder)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    shard_starts = [0, *accumulate(manifest["shard_tokens"])]
    for run in chain.from_iterable(map(_split_contiguous_runs, batches)):
        shard, ends = (
            run["shard"][0].as_py(),
            run["n_bytes"].to_numpy().cumsum().tolist(),
        )
        with file_system.open_input_file(f"{root}/{shard_name(shard)}") as file:
            data = file.read_at(ends[-1], run["offset"][0].as_py())
        frames = (data[start:end] for start, end in zip([0, *ends], ends))
        arrays = [
            np.frombuffer(decompressor.decompress(frame), manifest["id_type"]).astype(
                "<i4"
            )
            for frame in frames
        ]
        yield pa.record_batch(
            {
                "doc_id": run["doc_id"],
                "start": shard_starts[shard] + run["tokens_before"].to_numpy(),
                "n_tokens": [len(ids) for ids in arrays],
                "ids": [ids.tobytes() for ids in arrays] if packed else arrays,
            }
        )


def read_token_store(
    spark: SparkSession,
    path: str,
    doc_ids: Sequence[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    If ``doc_ids`` is given, only those documents' frames are read. ``ids`` is an array, or the bytes of
    little-endian 32-bit integers if ``packed``. A dictionary or frame checksum mismatch raises an error.
    """
    folder = storage.qualify_path(spark, path)
    manifest = storage.read_json(spark, f"{folder}/{_MANIFEST}")
    file_system, root = resolve_filesystem(folder)
    with file_system.open_input_file(f"{root}/{_DICTIONARY}") as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(f"{path} was not written with the dictionary that lies in it")
    index = read_index(spark, folder)
    if doc_ids is not None:
        index = index.filter(F.col("doc_id").isin(list(doc_ids)))
    # Index rows are much smaller than the data they reference, so partition by token range to balance the reads.
    read_bucket = F.expr(f"tokens_before div {_TOKENS_PER_READ}")
    n_partitions = max(
        len(manifest["shard_tokens"]), spark.sparkContext.defaultParallelism
    )
    if doc_ids is None:
        index = index.repartition(
            n_partitions, "shard", read_bucket
        ).sortWithinPartitions("shard", "offset")
    read = partial(
        _read_frames,
        folder=folder,
        manifest=manifest,
        dictionary=dictionary,
        packed=packed,
    )
    return index.mapInArrow(
        read,
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )
