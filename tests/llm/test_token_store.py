"""Test token store round trips against the tokenizer's output for whole texts."""

import json
import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from askmill.llm import queries, tokenizing
from askmill.llm.token_store import read_token_store, shard_name, write_token_store
from askmill.llm.tokenizing import DocumentEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    create_numbered_documents,
    create_edge_case_documents,
    sample_rows,
)
from tests.support import data_dir, collect_sorted_tuples

FRAGMENTS = [
    *"ab1 \n\t\r.,'é×\x85\xa0 　\x1c世🙂",
    "  ",
    "\n\n",
    "'s",
    "'re",
    " the",
    "...",
    "<|endoftext|>",
]


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*encoding.ids, 0]
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], False, False
        )
    ]


def reference_token_store(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    ids = reference_token_ids([text for _, text, *_ in rows])
    return list(
        zip(
            [row[0] for row in rows],
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            ids,
        )
    )


@pytest.mark.parametrize(
    ("name", "by_piece"), [(queries.TOKENIZER_FILE, True), ("word_bpe_49k.json", False)]
)
@settings(max_examples=3)
@given(st.randoms(use_true_random=True))
def test_per_word_encoding_matches_whole_text_encoding(
    name, by_piece, monkeypatch, rng
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 300)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(4000)]
    encoder = DocumentEncoder.from_file(get_tokenizer_path(name), end_id=0)
    chunks = (
        pa.array(texts)[start : start + 500] for start in range(0, len(texts), 500)
    )
    actual = [
        np.frombuffer(ids, encoder.id_type).tolist()
        for arrays in encoder.serialize(chunks)
        for ids in arrays
    ]
    assert encoder.by_piece == by_piece and actual == reference_token_ids(texts, name)


def test_stored_tokens_query_matches_tokenizer_output(spark):
    expected = reference_token_store(sample_rows("documents", "doc_id", "text"))
    checksums = [
        (*row, zlib.crc32(np.array(ids, "<u4").tobytes())) for *row, ids in expected
    ]
    assert (
        collect_sorted_tuples(queries.stored_tokens(spark, data_dir("sf0.01")))
        == checksums
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    write_token_store(
        create_edge_case_documents(spark), str(tmp_path), get_tokenizer_path(), end_id=0
    )
    assert sorted(
        collect_sorted_tuples(read_token_store(spark, str(tmp_path))),
        key=lambda row: row[1],
    ) == reference_token_store(EDGE_CASE_ROWS)


def test_sharded_store_preserves_order_and_supports_random_access(
    spark, tmp_path, as_if_huge
):
    rows = [
        (doc_id * 7919 % 1000, text[:300])
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]
    write_token_store(
        create_documents(spark, rows),
        str(tmp_path),
        get_tokenizer_path(),
        end_id=0,
        sample_docs=500,
    )
    expected = reference_token_store(rows)
    assert len(list(tmp_path.glob("tokens-*.bin"))) > 10
    assert collect_sorted_tuples(read_token_store(spark, str(tmp_path))) == expected
    assert collect_sorted_tuples(
        read_token_store(spark, str(tmp_path), doc_ids=[3, 5, 5000])
    ) == [expected[3], expected[5]]

    (index_entry,) = pq.read_table(
        tmp_path / "index", filters=[("doc_id", "=", 900)]
    ).to_pylist()
    frame = (tmp_path / shard_name(index_entry["shard"])).read_bytes()[
        index_entry["offset"] :
    ][: index_entry["n_bytes"]]
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zstd").read_bytes()
    )
    id_type = json.loads((tmp_path / "manifest.json").read_text())["id_type"]
    assert (
        np.frombuffer(
            zstandard.ZstdDecompressor(dictionary).decompress(frame), id_type
        ).tolist()
        == expected[900][3]
    )

    size_without_dictionary = sum(
        len(zstandard.compress(np.array(ids, id_type).tobytes()))
        for *_, ids in expected
    )
    assert (
        sum(shard.stat().st_size for shard in tmp_path.glob("tokens-*.bin"))
        < 0.85 * size_without_dictionary
    )


def test_store_rejects_overwrite_and_mismatched_dictionary(spark, tmp_path):
    write_token_store(
        create_numbered_documents(spark, ["a text"]),
        str(tmp_path),
        get_tokenizer_path(),
        end_id=70_000,
    )
    assert collect_sorted_tuples(read_token_store(spark, str(tmp_path)), "ids") == [
        ([64, 2420, 70_000],)
    ]
    with pytest.raises(FileExistsError):
        write_token_store(
            create_numbered_documents(spark, ["another"]),
            str(tmp_path),
            get_tokenizer_path(),
            end_id=0,
        )
    (tmp_path / "dictionary.zstd").write_bytes(b"deliberately corrupted for the test")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(tmp_path))


def test_empty_table(spark):
    assert (
        collect_sorted_tuples(queries.store_tokens(create_documents(spark, []))) == []
    )
