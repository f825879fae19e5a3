"""Test line deduplication against a reference implementation, including index inserts and deletes."""

import random
from collections import defaultdict

import numpy as np
import pytest

from askmill.llm import line_dedup, queries
from askmill.llm.cuckoo import CuckooFilter, build_cuckoo_filter
from askmill.llm.line_dedup import LineIndex, drop_repeated_lines
from askmill.llm.statements import DEDUPLICATED_LINES_SQL
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents,
    sort_rows,
    create_edge_case_documents,
    run_corpus_sql,
)
from tests.support import assert_same_table, data_dir, create_df, collect_sorted_tuples

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def reference_dedup(rows, indexed_rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in indexed_rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= 10 and doc_id is not None:
                doc_ids_by_line[normalize(line)].add(doc_id)
    deduplicated_rows = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(doc_ids_by_line[normalize(line)]) < 2
            or min(doc_ids_by_line[normalize(line)]) == doc_id
        ]
        deduplicated_rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(deduplicated_rows)


def count_occupied_slots(index):
    return sum(
        np.count_nonzero(np.frombuffer(buckets, "<u2"))
        for (buckets,) in collect_sorted_tuples(index.filters, "buckets")
    )


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 112_000)
    retained_keys = keys[:6000]
    deleted_keys = keys[6000:12_000]
    absent_keys = keys[12_000:]
    cuckoo_filter = build_cuckoo_filter(keys[:12_000])
    cuckoo_filter.delete(deleted_keys)
    cuckoo_filter = CuckooFilter(bytes(cuckoo_filter))
    assert cuckoo_filter.contains(retained_keys).all()
    assert (
        cuckoo_filter.contains(deleted_keys).sum() < 10
        and cuckoo_filter.contains(absent_keys).mean() < 3e-4
    )
    assert not cuckoo_filter.insert(absent_keys)
    with pytest.raises(KeyError):
        CuckooFilter.with_room_for(0).delete(retained_keys[:1])


def test_keys_with_same_fingerprint_are_deleted_separately():
    colliding_keys = np.array([5 << 32 | 3, (5 + 0xFFFF) << 32 | 3])
    cuckoo_filter = build_cuckoo_filter(colliding_keys)
    cuckoo_filter.delete(colliding_keys[:1])
    assert cuckoo_filter.contains(colliding_keys).all()
    cuckoo_filter.delete(colliding_keys[1:])
    assert not cuckoo_filter.contains(colliding_keys).any()


def test_deduplicated_lines_matches_reference_sql(spark):
    actual = queries.deduplicated_lines(spark, data_dir("sf0.01")).toArrow()
    assert_same_table(actual, run_corpus_sql(DEDUPLICATED_LINES_SQL))


def test_handles_edge_case_rows(spark):
    too_short_line = "é" * 9
    min_length_line = "🙂" * 10
    extra_rows = [
        (20, f"{too_short_line}\n{min_length_line}\n{min_length_line}"),
        (21, f"{min_length_line}\r\n\n {too_short_line} "),
        (22, LONG_TEXT),
    ]
    docs = create_edge_case_documents(spark, extra_rows)
    deduplicated_df = drop_repeated_lines(docs)
    assert deduplicated_df.columns == [*docs.columns, "n_dropped"]
    assert collect_sorted_tuples(deduplicated_df, *RESULT_COLUMNS) == reference_dedup(
        EDGE_CASE_ROWS + extra_rows, EDGE_CASE_ROWS + extra_rows
    )


def test_handles_empty_input(spark):
    assert collect_sorted_tuples(drop_repeated_lines(create_documents(spark, []))) == []


def test_deleted_documents_no_longer_count_toward_duplicate_lines(
    spark, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 500)
    rng = random.Random(0)
    lines = [f"this is line number {n}" for n in range(1500)]
    rows = [
        (doc_id, "\n".join(["one line that all have"] * 4 + rng.choices(lines, k=10)))
        for doc_id in range(400)
    ]
    first_batch = rows[380:]
    second_batch = rows[:390]
    deleted_rows = rows[:300]
    all_docs = create_documents(spark, rows)

    LineIndex.empty(spark).insert(create_documents(spark, first_batch)).save(
        str(tmp_path / "index")
    )
    # The second batch adds enough duplicate lines to overflow the filters sized for the first batch.
    full_index = LineIndex.load(spark, str(tmp_path / "index")).insert(
        create_documents(spark, second_batch)
    )
    assert collect_sorted_tuples(
        full_index.apply(all_docs), *RESULT_COLUMNS
    ) == reference_dedup(rows, rows)

    reduced_index = full_index.delete(
        create_df(
            spark,
            "doc_id bigint",
            [(None,), (9999,), *(row[:1] for row in deleted_rows * 2)],
        )
    )
    assert collect_sorted_tuples(
        reduced_index.apply(all_docs), *RESULT_COLUMNS
    ) == reference_dedup(rows, rows[300:])
    assert (
        count_occupied_slots(reduced_index)
        == reduced_index.counts.filter("n_docs >= 2").count()
        < count_occupied_slots(full_index)
    )
    assert reduced_index.counts.filter("n_docs = 0").isEmpty()
