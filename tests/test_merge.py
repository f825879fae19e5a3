"""Test merging and validating CSV files on disk. The files, including their malformed records, are synthetic."""

import ast
import csv
import io
import json
from collections import defaultdict
from contextlib import suppress

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askmill.analytics.snapshot_files import extract_owners
from askmill.jobs.merge import merge_snapshots
from askmill.jobs.validate import validate_snapshots
from askmill.operators.tabular import coerce_types
from askmill.plans import snapshots, sql
from askmill.session import setting
from askmill.sources.csv_records import MAX_WHOLE_FILE_BYTES_SETTING
from askmill.sources.named_files import unpack_files
from askmill.sources.snapshots import (
    SnapshotSet,
    parse_packed_snapshots,
    union_snapshot_records,
)
from askmill.sources.storage import OUTPUT_SETTING
from askmill.streaming.snapshots import SnapshotMerger
from tests.support import (
    data_dir,
    write_snapshot_files,
    run_sql,
    create_df,
    collect_sorted_tuples,
)

OVERLAPPING_SNAPSHOTS = {
    "raw_4_20260102_0900.csv": (
        "question_id,title,tags,creation_date,score,view_count\n"
        '1,"Say ""hi"", ok","[\'python\', \'pandas\']",100,5,10.0\n'
        "2,\"two\nlines\",['c++'],300,-1,\n"
        "2.0,repeat,['c++'],300,0,21.0\n"
        "3,NA,[],200,0,30.0\n"
    ),
    "data/raw_3_20260101_0900.csv": (
        "question_id,creation_date,view_count,score,title,tags,favorite_count\r\n"
        '1,100,99,9,loser,"[""python""]",7\r\n'
        '4,300,40,2,tie,"[""sql""]",1\r\n'
        "5,,50,3,no date,[],\r\n"
    ),
}


def run_merge(spark, folder, files, **options):
    return merge_snapshots(
        spark,
        write_snapshot_files(folder, files),
        output=str(folder / "data" / "final.csv"),
        **options,
    )


def test_merge_keeps_first_record_per_id_intact_and_sorts_newest_first(spark, tmp_path):
    report = run_merge(
        spark,
        tmp_path,
        OVERLAPPING_SNAPSHOTS | {"data/final.csv": "an older dataset"},
        single_file=True,
    )

    output_pdf = pd.read_csv(
        tmp_path / "data" / "final.csv", dtype=str, keep_default_na=False
    )
    assert (
        ",".join(output_pdf.columns[:7])
        == "question_id,title,tags,creation_date,score,view_count,favorite_count"
    )
    assert output_pdf[
        ["question_id", "title", "view_count", "favorite_count"]
    ].values.tolist() == [
        ["4", "tie", "40", "1"],
        ["2", "two\nlines", "", ""],
        ["3", "NA", "30", ""],
        ["1", 'Say "hi", ok', "10", ""],
        ["5", "no date", "50", ""],
    ]
    assert (report.n_files, report.n_records, report.n_questions) == (2, 7, 5)
    assert collect_sorted_tuples(
        report.files, "file_rank", "n_records", "count_matches"
    ) == [(1, 4, True), (2, 3, True)]
    assert [row.question_id for row in report.first_rows.collect()] == [4, 2, 3, 1, 5]


def test_compressed_and_uncompressed_snapshots_yield_same_records(spark, tmp_path):
    text = (
        "\N{BYTE ORDER MARK}"
        + OVERLAPPING_SNAPSHOTS["raw_4_20260102_0900.csv"]
        + '6,"ünï\n\ncode",[],1,1,1'
    )
    names = ["raw_1.csv", "raw_2.csv.gz", "raw_3.csv.bz2", "raw_4.csv.zst"]
    for name in names:
        with pa.output_stream(tmp_path / name) as stream:
            stream.write(text.encode())
    (tmp_path / "raw_blank.csv.gz").touch()

    with setting(spark, MAX_WHOLE_FILE_BYTES_SETTING, 7):
        records = collect_sorted_tuples(
            SnapshotSet(spark, [str(tmp_path)], "raw_*").records(),
            "snapshot",
            "record_no",
            "cells",
        )
    uncompressed = [record[1:] for record in records if record[0] == names[0]]
    assert len(uncompressed) == 6 and records == [
        (name, *record) for name in names for record in uncompressed
    ]


def test_na_in_text_option_converts_na_markers_to_null(spark, tmp_path):
    report = run_merge(
        spark, tmp_path, OVERLAPPING_SNAPSHOTS, na_in_text=True, file_format="parquet"
    )
    assert collect_sorted_tuples(
        report.dataset.where("title IS NULL"), "question_id"
    ) == [(3,)]


def test_merge_handles_ragged_records_empty_files_and_special_column_names(
    spark, tmp_path
):
    files = {
        "raw_a.csv": "\ufeffquestion_id,title,a.b`c,Title\n\n1\n2,long,x,y,\n2, pad\\,x,y\n,no id\nNA,no id either",
        "raw_blank.csv": "",
        "raw_header.csv": 'question_id,"not\nused"\n',
        "raw_parts.csv/part-0.csv": "question_id,title\n3,first part\n",
        "raw_parts.csv/part-1.csv": "question_id,title\n3,second part\n",
        "month=2026-01/raw_nested.csv": "question_id\n9\n",
    }
    report = run_merge(spark, tmp_path / "top [1]", files)
    assert collect_sorted_tuples(
        report.dataset, "question_id", "title", "`a.b``c`", "Title_1", "not used"
    ) == [
        (None, "no id", None, None, None),
        (1, None, None, None, None),
        (2, " pad\\", "x", "y", None),
        (3, "first part", None, None, None),
    ]
    assert collect_sorted_tuples(report.quarantined, "record_no", "cells") == [
        (2, ["2", "long", "x", "y", ""])
    ]
    assert report.quarantined.first().file_path.endswith("/top [1]/raw_a.csv")
    assert collect_sorted_tuples(
        report.files, "file_rank", "n_columns", "n_records"
    ) == [(1, 4, 5), (2, 0, 0), (3, 2, 0), (4, 2, 2)]


def test_merge_without_overlong_records_clears_quarantine(spark, tmp_path):
    before_df = run_merge(
        spark, tmp_path, {"raw_a.csv": "question_id\n1\n2,long\n"}
    ).quarantined
    assert before_df.count() == 1
    run_merge(spark, tmp_path, {"raw_a.csv": "question_id\n1\n2\n"})
    after_df = spark.read.parquet(str(tmp_path / "data" / "final.csv.quarantine"))
    assert after_df.isEmpty() and after_df.dtypes == before_df.dtypes


def test_merge_raises_when_no_snapshots_match(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no snapshot matches"):
        run_merge(spark, tmp_path, {"Raw_1.csv": "question_id\n1\n"})


@pytest.mark.parametrize(
    "output", ["raw_all.csv", "data/my_raw_all.csv/inner", "data", ".", ".."]
)
def test_merge_rejects_output_path_overlapping_inputs(spark, tmp_path, output):
    root_dir = tmp_path / "top"
    with pytest.raises(ValueError, match="would"):
        merge_snapshots(
            spark,
            write_snapshot_files(root_dir, OVERLAPPING_SNAPSHOTS),
            output=f"{root_dir}/{output}",
        )
    assert all((root_dir / name).exists() for name in OVERLAPPING_SNAPSHOTS)


@settings(max_examples=2)
@given(
    st.lists(st.lists(st.integers(0, 30), min_size=20), min_size=3, max_size=5),
    st.sampled_from([1, 5]),
)
def test_merge_deduplicates_by_first_occurrence_and_is_idempotent(
    spark, tmp_path_factory, ids_per_file, n_partitions
):
    files, expected = {}, {}
    for file_no, ids in enumerate(ids_per_file):
        rows = [
            (question_id, f"{file_no}-{pos}") for pos, question_id in enumerate(ids)
        ]
        files[f"raw_{file_no}.csv"] = "question_id,title\n" + "".join(
            f"{row[0]},{row[1]}\n" for row in rows
        )
        expected = dict(reversed(rows)) | expected
    root_dir = tmp_path_factory.mktemp("merge")
    with setting(spark, "spark.sql.shuffle.partitions", n_partitions):
        merged_df = run_merge(spark, root_dir, files).dataset
        remerged_df = merge_snapshots(
            spark, [f"{root_dir}/data"], "final.csv", output=f"{root_dir}/again.csv"
        ).dataset
    assert collect_sorted_tuples(merged_df, "question_id", "title") == sorted(
        expected.items()
    )
    assert collect_sorted_tuples(remerged_df) == collect_sorted_tuples(merged_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_split_across_tasks_yields_same_records(
    spark, tmp_path, tiny_blocks, line_end
):
    records = [["id", "text"]] + [
        [str(n), ['a\n\n"b"\n', "", "c,\r\n\r\n", '"' * n, "é\r"][n % 5]]
        for n in range(300)
    ]
    with open(
        tmp_path / "raw_large.csv", "w", newline="", encoding="utf-8-sig"
    ) as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [*records[:99], [], *records[99:]]
        )
    with setting(spark, MAX_WHOLE_FILE_BYTES_SETTING, 100):
        actual = collect_sorted_tuples(
            SnapshotSet(spark, [str(tmp_path)]).records(),
            "record_no",
            "header",
            "cells",
        )
    assert actual == [
        (record_no, records[0], cells) for record_no, cells in enumerate(records)
    ]


@settings(max_examples=2)
@given(st.randoms(use_true_random=True))
def test_whole_file_and_split_reads_match_csv_module_on_malformed_quotes(
    spark, tmp_path_factory, tiny_blocks, rng
):
    fragments = ["a", "é", ",", ",", '"', '"', '""', "\n", "\n", "\r\n"]
    files = {
        f"raw_{n}.csv": "".join(rng.choices(fragments, k=rng.randrange(80)))
        for n in range(60)
    }
    files["raw_stray.csv"] = 'id,title\n1,5" disk\n2,next\n3,"never closed\n4\n'
    parsed = {
        name: filter(None, csv.reader(io.StringIO(text, newline="")))
        for name, text in files.items()
    }
    expected = sorted(
        (name, *numbered)
        for name, records in parsed.items()
        for numbered in enumerate(records)
    )
    snapshot_set = SnapshotSet(
        spark, write_snapshot_files(tmp_path_factory.mktemp("quotes"), files)
    )
    for max_bytes in (10_000, 16):
        with setting(spark, MAX_WHOLE_FILE_BYTES_SETTING, max_bytes):
            for records in (
                snapshot_set.records(),
                create_snapshot_records(spark, files),
            ):
                assert (
                    collect_sorted_tuples(records, "snapshot", "record_no", "cells")
                    == expected
                )


def test_all_readers_select_same_snapshot_files(spark, tmp_path):
    included = [
        "raw_1.csv",
        "_raw_2.csv",
        ".raw_3.csv",
        "data/raw_1_2026-01-01T09:00.csv",
        "data/_raw_\n.csv",
    ]
    excluded = [
        "log 09:00.txt",
        "Raw_1.csv",
        "raw_1.csv\n",
        "raw_1.csv.tmp",
        "old/raw_1.csv",
        "data/x=1/raw_1.csv",
    ]
    files = {name: f"question_id\n{n}\n" for n, name in enumerate(included + excluded)}
    report = run_merge(spark, tmp_path / "top", files)
    streamed_df = SnapshotMerger(
        spark, str(tmp_path / "top"), str(tmp_path / "job")
    ).catch_up()
    union_df = coerce_types(
        union_snapshot_records(create_snapshot_records(spark, files))
    )
    for actual_df in (report.dataset, streamed_df, union_df):
        assert collect_sorted_tuples(actual_df, "question_id") == [
            (n,) for n in range(len(included))
        ]


def test_type_inference_for_undocumented_columns_includes_duplicate_records(
    spark, tmp_path
):
    text = "question_id,flag,count,heat,code,none\n1,TRUE,42.0,1,007,NA\n1,false,NA,1e3,x1,\n2,1,2,3,4,5,too long\n"
    report = run_merge(
        spark, tmp_path, {"raw_1.csv": text}, file_format="parquet", infer_types=True
    )
    typed_df = report.dataset.select(*report.columns.values())
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "boolean",
        "bigint",
        "double",
        "string",
        "double",
    ]
    assert collect_sorted_tuples(typed_df) == [(1, True, 42, 1.0, "007", None)]


@pytest.mark.parametrize(
    "query",
    [snapshots.read_snapshots, snapshots.union_snapshots, snapshots.coerce_types],
)
def test_every_sample_record_is_returned_or_quarantined(spark, tmp_path, query):
    statement = "-- uses: file_records\nSELECT file_path, record_no FROM file_records WHERE record_no > 0"
    expected = zip(
        *run_sql(data_dir("sf0.01"), sql.with_dependencies(statement))
        .to_pydict()
        .values()
    )
    with setting(spark, OUTPUT_SETTING, tmp_path):
        returned = collect_sorted_tuples(
            query(spark, data_dir("sf0.01")), "file_path", "record_no"
        )
    (quarantine_path,) = tmp_path.glob("*/overlong")
    quarantined = collect_sorted_tuples(
        spark.read.parquet(str(quarantine_path)), "file_path", "record_no"
    )
    assert quarantined and sorted(returned + quarantined) == sorted(expected)


def test_validation_casts_valid_records_and_rejects_invalid_records(spark, tmp_path):
    text = "question_id,creation_date,view_count,tags,link\n1,60.0,NA,['a'],here\nNA,x,-1,[a,\n3\n"
    result = validate_snapshots(
        SnapshotSet(spark, write_snapshot_files(tmp_path, {"raw_1.csv": text})),
        str(tmp_path / "out"),
    )
    assert (result.n_clean, result.n_rejected) == (1, 2)
    clean_rows = collect_sorted_tuples(
        result.clean, "creation_date", "view_count", "tags", "extras"
    )
    assert clean_rows == [(60, None, ["a"], [("link", "here")])]
    assert collect_sorted_tuples(result.rejected, "record_no", "cells", "rules") == [
        (
            2,
            ["NA", "x", "-1", "[a", ""],
            ["no_id", "bad_integer", "negative_count", "bad_tags"],
        ),
        (3, ["3"], ["too_short"]),
    ]


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="leaves the output folder"):
        unpack_files(
            create_df(spark, "file_path string, file_text string", [("../x.csv", "")]),
            str(tmp_path / "top"),
        )
    assert not (tmp_path / "x.csv").exists()


def create_snapshot_records(spark, files):
    return parse_packed_snapshots(
        create_df(spark, "file_path string, file_text string", list(files.items()))
    )


def test_unioned_columns_are_cast_to_first_type_matching_all_values(spark):
    files = {
        "data/raw_b.csv": "code,heat,count,none\nx1,1e3,NA,nan\ntoo,long,to,be,used\n",
        "raw_a.csv": "flag,count,heat,code\nTRUE,42.0,1,007\nNone\n",
    }
    typed_df = coerce_types(
        union_snapshot_records(create_snapshot_records(spark, files))
    ).drop("file_path")
    expected_types = {
        "flag": "boolean",
        "count": "bigint",
        "heat": "double",
        "code": "string",
        "none": "string",
    }
    assert typed_df.dtypes[1:] == list(expected_types.items())
    assert set(collect_sorted_tuples(typed_df)) == {
        (1, True, 42, 1.0, "007", None),
        (2, *[None] * 5),
        (1, None, None, 1e3, "x1", "nan"),
    }


def test_extract_owners_aggregates_all_valid_cells(spark):
    cell = "\"{'user_id': 7, 'display_name': 'b', 'reputation': 5}\""
    other_cells = [
        '"{""user_id"": 7, ""display_name"": ""B""}"',
        "{'user_id': 8}",
        "{'user_id': 9",
        "{}",
    ]
    text = "\n".join(["owner,title", cell, cell, f"{cell},too,long", *other_cells])
    owners = extract_owners(
        create_snapshot_records(
            spark, {"raw_a.csv": text, "old/raw_b.csv": text, "raw_c.csv": "title\nx"}
        )
    )
    assert collect_sorted_tuples(owners) == [
        (7, "B", 3, 5, 5),
        (8, None, 1, None, None),
    ]


def sample_cells(condition):
    statement = f"-- uses: judged_cells\nSELECT file_path, record_no, name, cell FROM judged_cells WHERE {condition}"
    return [
        tuple(row.values())
        for row in run_sql(
            data_dir("sf0.01"), sql.with_dependencies(statement)
        ).to_pylist()
    ]


def test_union_preserves_all_sample_values_by_column_name(spark):
    union_df = snapshots.union_snapshots(spark, data_dir("sf0.01"))
    cells_df = union_df.unpivot(
        ["file_path", "record_no"], None, "name", "cell"
    ).dropna()
    assert collect_sorted_tuples(cells_df) == sorted(sample_cells("cell <> ''"))


def test_infers_types_of_undocumented_columns_on_sample_data(spark):
    typed_df = snapshots.coerce_types(spark, data_dir("sf0.01"))
    expected_types = {
        "is_answered": "boolean",
        "bounty_amount": "bigint",
        "heat": "double",
        "link": "string",
    }
    assert expected_types.items() <= dict(typed_df.dtypes).items()
    cells = sample_cells("name = 'heat' AND NOT is_missing")
    expected_rows = sorted(
        (path, record_no, float(cell)) for path, record_no, _, cell in cells
    )
    assert (
        collect_sorted_tuples(
            typed_df.dropna(subset=["heat"]), "file_path", "record_no", "heat"
        )
        == expected_rows
    )


def test_extract_owners_matches_reference_on_sample_data(spark):
    records_by_user = defaultdict(list)
    for *_, cell in sample_cells("name = 'owner' AND cell <> ''"):
        with suppress(SyntaxError, ValueError, KeyError):
            owner = (
                json.loads(cell) if cell.startswith('{"') else ast.literal_eval(cell)
            )
            records_by_user[owner["user_id"]].append(
                (owner["display_name"], owner["reputation"])
            )
    columns = {
        user_id: list(zip(*records)) for user_id, records in records_by_user.items()
    }
    expected = [
        (user, min(names), len(names), min(scores), max(scores))
        for user, (names, scores) in columns.items()
    ]
    assert collect_sorted_tuples(
        snapshots.extract_owners(spark, data_dir("sf0.01"))
    ) == sorted(expected)
