"""Tests for the CLI, from ingesting raw API pages to publishing a dataset."""

import json

import pandas as pd
import pytest

from askmill.cli import main
from askmill.plans import get_queries
from tests.responses import make_responses, run
from tests.support import create_arrow_table, data_dir

pytestmark = pytest.mark.usefixtures("spark")


def test_collect_merge_load_and_publish(tmp_path, capsys):
    inputs = {
        "api_responses": make_responses("a", 2, 1) + make_responses("b", 2),
        "collect_runs": [run("a"), run("b")],
    }
    for name, rows in inputs.items():
        lines = [
            json.dumps(row, default=lambda dt: dt.isoformat())
            for row in create_arrow_table(name, rows).to_pylist()
        ]
        (tmp_path / name).write_text("\n".join(lines))

    def run_cli(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    collect_command = (
        "collect --pages @api_responses --runs @collect_runs --input-format json"
    )
    collect_output = run_cli(f"{collect_command} --output @snapshots")
    assert "a~raw_3_20260102_1200.csv" in collect_output
    merge_output = run_cli("merge --roots @snapshots --dataset @all.csv --single-file")
    assert "2 files, 5 records, 3 unique questions" in merge_output
    assert pd.read_csv(tmp_path / "all.csv").question_id.tolist() == [1001, 2000, 1000]
    assert "3 rows, 9 columns" in run_cli("load --dataset @all.csv")
    assert "1970-01" in run_cli("publish --dataset @all.csv --output @published")
    assert "2 snapshots, 5 rows" in run_cli(
        "archive --roots @snapshots --output @archive"
    )

    prefixed_output = run_cli(f"{collect_command} --output @o --prefix my_so")
    assert "a~my_so_3_20260102_1200.csv" in prefixed_output
    (tmp_path / "o" / "raw_1.csv").write_text(
        "question_id,title,is_answered\n1,NA,True\n"
    )
    typed_output = run_cli(
        "merge --roots @o --dataset @typed.csv --infer-types --na-in-text --single-file"
    )
    assert "is_answered: boolean" in typed_output
    assert pd.read_csv(
        tmp_path / "typed.csv", keep_default_na=False
    ).title.tolist() == [""]
    assert "is_answered: boolean" in run_cli("load --dataset @typed.csv --infer-types")


def test_lists_and_runs_named_queries(tmp_path, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_queries()
    )
    main(
        [
            "query",
            "preview_newest",
            "--data",
            data_dir("sf0.001"),
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert len(pd.read_parquet(tmp_path / "result")) == 5
