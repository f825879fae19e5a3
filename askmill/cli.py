"""Command-line interface: ``python -m askmill <command>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from askmill.functions.times import epoch_seconds
from askmill.jobs import (
    archive,
    collect,
    load,
    merge,
    publish,
    rebuild,
    refresh,
    resume,
    validate,
)
from askmill.ml.predictions import CUTOFF, predict_answered
from askmill.plans import get_queries
from askmill.schema import MAIN_SITE, SNAPSHOT_PATTERN, SNAPSHOT_PREFIX
from askmill.session import build_session
from askmill.sources.dataset import read_stored_dataset
from askmill.sources.snapshots import SnapshotSet, get_default_roots
from askmill.sources.tables import read_pages, read_runs, read_table
from askmill.streaming.answers import FirstAnswers
from askmill.streaming.archive import LatestCounters, QuestionScorer, TagTrends
from askmill.streaming.job import StreamJob
from askmill.streaming.responses import ApiHealth, PageCollector
from askmill.streaming.snapshots import SnapshotMerger

Arguments = argparse.Namespace

_OPTIONS = {
    "--answers": {
        "required": True,
        "help": "folder in which Parquet files of answers land",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "default": CUTOFF,
        "help": "first creation day to predict",
    },
    "--data": {
        "required": True,
        "help": "folder of the input tables, each named <table>.parquet",
    },
    "--dataset": {"required": True, "help": "path of the final dataset"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, e.g. '1 minute'; by default stop once caught up",
    },
    "--format": {
        "choices": ["csv", "parquet"],
        "default": "csv",
        "help": "format of the final dataset",
    },
    "--infer-types": {
        "action": "store_true",
        "help": "give undocumented columns the type that fits their cells",
    },
    "--input-format": {
        "default": "parquet",
        "help": "format of the pages and runs, e.g. parquet or json",
    },
    "--landing": {"required": True, "help": "folder in which the input files land"},
    "--ledger": {"required": True, "help": "folder of the ledger of runs"},
    "--model": {"required": True, "help": "path of a saved answer model"},
    "--months": {
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "replace only these months",
    },
    "--na-in-text": {
        "action": "store_true",
        "help": "make markers such as NA null in text columns too",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--pages": {"required": True, "help": "path of the landed API responses"},
    "--pattern": {"default": SNAPSHOT_PATTERN, "help": "names of snapshot files"},
    "--prefix": {
        "default": SNAPSHOT_PREFIX,
        "help": "what the names of new snapshots have before the row count",
    },
    "--roots": {
        "nargs": "+",
        "default": get_default_roots("."),
        "help": "snapshot folders, first ones winning",
    },
    "--runs": {"required": True, "help": "path of the collection runs"},
    "--save": {
        "metavar": "PATH",
        "help": "write the result as Parquet to this new path instead of showing it",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one plain file instead of a folder of parts",
    },
    "--site": {"default": MAIN_SITE, "help": "site whose responses are used"},
    "name": {
        "choices": sorted(get_queries()),
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
}
_COMMANDS: dict[str, tuple[Callable[[Arguments], None], Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable:
    def register(handler: Callable[[Arguments], None]) -> Callable[[Arguments], None]:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _show(df: DataFrame) -> None:
    df.show(truncate=60)


def _read_pages_and_runs(args: Arguments) -> tuple[DataFrame, DataFrame]:
    return read_pages(_spark(), args.pages, args.input_format), read_runs(
        _spark(), args.runs, args.input_format
    )


def _run_stream(job: StreamJob, args: Arguments) -> None:
    job.run(args.every)
    _show(job.result())


@_command(
    "collect", "--pages", "--runs", "--output", "--site", "--input-format", "--prefix"
)
def _collect(args: Arguments) -> None:
    """Save landed response pages as one CSV snapshot per run."""
    _show(
        collect.collect(
            _spark(),
            args.pages,
            args.runs,
            args.site,
            args.output,
            args.input_format,
            args.prefix,
        )
    )


@_command(
    "merge",
    "--dataset",
    "--roots",
    "--pattern",
    "--format",
    "--single-file",
    "--infer-types",
    "--na-in-text",
)
def _merge(args: Arguments) -> None:
    """Merge snapshots into the final dataset."""
    options = {
        "output": args.dataset,
        "file_format": args.format,
        "single_file": args.single_file,
    }
    options |= {"infer_types": args.infer_types, "na_in_text": args.na_in_text}
    report = merge.merge_snapshots(_spark(), args.roots, args.pattern, **options)
    report.files.orderBy("file_rank").show(truncate=False)
    print(
        f"{report.n_files} files, {report.n_records} records, {report.n_questions} unique questions"
    )
    report.dataset.printSchema()
    _show(report.first_rows)


@_command("load", "--dataset", "--format", "--infer-types")
def _load(args: Arguments) -> None:
    """Load the final dataset and report its shape and schema."""
    result = load.load_dataset(_spark(), args.dataset, args.format, args.infer_types)
    print(f"{result.n_rows} rows, {result.n_columns} columns")
    result.questions.printSchema()


@_command("rebuild", "--pages", "--runs", "--output", "--site", "--input-format")
def _rebuild(args: Arguments) -> None:
    """Collect, merge and load in one restartable job."""
    for stage in rebuild.rebuild_dataset(
        *_read_pages_and_runs(args), args.output, args.site
    ).stages:
        print(
            f"{stage.name}: {stage.rows_in} rows in, {stage.rows_out} out{'' if stage.ran else ' (done before)'}"
        )


@_command(
    "resume", "--pages", "--runs", "--output", "--ledger", "--site", "--input-format"
)
def _resume(args: Arguments) -> None:
    """Save the collection runs that have finished since the last invocation."""
    ledger = resume.resume_collection(
        *_read_pages_and_runs(args), args.output, args.ledger, args.site
    )
    _show(ledger.groupBy("state").count())


@_command("validate", "--output", "--roots", "--pattern")
def _validate(args: Arguments) -> None:
    """Validate snapshots and split them into clean and rejected records."""
    result = validate.validate_snapshots(
        SnapshotSet(_spark(), args.roots, args.pattern), args.output
    )
    print(f"{result.n_clean} clean, {result.n_rejected} rejected")


@_command("archive", "--output", "--roots", "--pattern")
def _archive(args: Arguments) -> None:
    """Incrementally load new snapshots into the typed archive."""
    result = archive.load_archive(
        _spark(), args.roots, args.pattern, folder=args.output
    )
    print(
        f"{result.manifest.read().count()} snapshots, {result.rows.read().count()} rows"
    )


@_command("publish", "--dataset", "--output", "--format", "--months")
def _publish(args: Arguments) -> None:
    """Publish the dataset as Parquet, partitioned by month."""
    questions = read_stored_dataset(_spark(), args.dataset, args.format)
    _show(publish.publish_monthly(questions, args.output, args.months).orderBy("month"))


@_command("append", "--data", "--output")
def _append(args: Arguments) -> None:
    """Append new questions from the archive to a stored dataset."""
    store = refresh.create_store(
        read_table(_spark(), args.data, "questions"), f"{args.output}/dataset"
    )
    rows, manifest = (
        read_table(_spark(), args.data, name)
        for name in ("snapshot_rows", "snapshot_manifest")
    )
    print(
        refresh.append_unseen(store, rows, manifest, f"{args.output}/quarantine").counts
    )


@_command("upsert", "--data", "--output")
def _upsert(args: Arguments) -> None:
    """Upsert newer question records from the archive into a stored dataset."""
    store = refresh.create_store(
        read_table(_spark(), args.data, "questions"), f"{args.output}/dataset"
    )
    rows = read_table(_spark(), args.data, "snapshot_rows")
    print(refresh.upsert_newer(store, rows, f"{args.output}/quarantine").counts)


@_command("train", "--data", "--output", "--cutoff")
def _train(args: Arguments) -> None:
    """Train and save the answer model, and report its evaluation metrics."""
    print(
        predict_answered(
            read_table(_spark(), args.data, "questions"), args.output, args.cutoff
        ).quality
    )


@_command("queries")
def _queries(_: Arguments) -> None:
    """List the named queries."""
    for name, query in get_queries().items():
        print(f"{name:32}{query.__doc__}")


@_command("query", "name", "--data", "--save")
def _query(args: Arguments) -> None:
    """Run a named query over a folder of tables."""
    result = get_queries()[args.name](_spark(), args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(result)


@_command("stream-merge", "--landing", "--output", "--pattern", "--every")
def _stream_merge(args: Arguments) -> None:
    """Stream snapshots into a dataset, appending only the first occurrence of each question."""
    _run_stream(SnapshotMerger(_spark(), args.landing, args.output, args.pattern), args)


@_command("stream-pages", "--landing", "--runs", "--output", "--site", "--every")
def _stream_pages(args: Arguments) -> None:
    """Emit each response page's items once all preceding pages have arrived."""
    _run_stream(
        PageCollector(_spark(), args.landing, args.runs, args.output, args.site), args
    )


@_command("stream-health", "--landing", "--output", "--every")
def _stream_health(args: Arguments) -> None:
    """Count requests and failures per site in sliding windows."""
    _run_stream(ApiHealth(_spark(), args.landing, args.output), args)


@_command("stream-counters", "--landing", "--output", "--every")
def _stream_counters(args: Arguments) -> None:
    """Maintain the latest counters for each question."""
    _run_stream(LatestCounters(_spark(), args.landing, args.output), args)


@_command("stream-tags", "--landing", "--output", "--every")
def _stream_tags(args: Arguments) -> None:
    """Incrementally update daily tag counts."""
    _run_stream(TagTrends(_spark(), args.landing, args.output), args)


@_command("stream-answers", "--landing", "--answers", "--output", "--every")
def _stream_answers(args: Arguments) -> None:
    """Track which incoming questions are answered within a day."""
    _run_stream(FirstAnswers(_spark(), args.landing, args.answers, args.output), args)


@_command("stream-scores", "--landing", "--model", "--output", "--cutoff", "--every")
def _stream_scores(args: Arguments) -> None:
    """Flag incoming questions that are likely to go unanswered."""
    _run_stream(
        QuestionScorer(
            _spark(), args.landing, args.model, args.output, epoch_seconds(args.cutoff)
        ),
        args,
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="askmill", description="Collect, merge and analyse questions with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("askmill").setLevel(logging.INFO)
    args.run(args)
