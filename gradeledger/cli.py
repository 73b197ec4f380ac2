"""Command-line interface. See `python -m gradeledger --help`."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gradeledger.catalog import JOBS, STREAMS, TABLES
from gradeledger.operators.merging import KeyViolationError
from gradeledger.session import build_session
from gradeledger.sources.inputs import MissingInputError
from gradeledger.sources.tables import STUDENT, MissingColumnsError
from gradeledger.sources.warehouse import ConcurrentLoadError, Warehouse

_JOB_OPTIONS = {
    "export_dir": "--export",
    "cutoff": "--cutoff",
    "first_scored_term": "--first-scored-term",
    "students": "--student",
}
_USER_ERRORS = (
    MissingInputError,
    MissingColumnsError,
    KeyViolationError,
    ConcurrentLoadError,
)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_config_entry(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    conf_parser = argparse.ArgumentParser(add_help=False)
    conf_parser.add_argument(
        "--conf",
        type=_parse_config_entry,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[conf_parser])
    output_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: print the first rows",
    )

    parser = argparse.ArgumentParser(
        prog="gradeledger",
        description="A Spark warehouse for university grade records.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job and stream")

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--input", required=True, help="folder of input tables")
    run_parser.add_argument(
        "--warehouse", help="default: a trial run on the input tables alone"
    )
    run_parser.add_argument(
        "--export",
        dest="export_dir",
        help="new folder for the files of an exporting job",
    )
    run_parser.add_argument(
        "--cutoff",
        type=_parse_timestamp,
        help="ISO time for grades_as_of, in UTC unless it says otherwise",
    )
    run_parser.add_argument(
        "--first-scored-term",
        type=int,
        help="term code at which training ends and scoring starts",
    )
    run_parser.add_argument(
        "--student",
        dest="students",
        type=int,
        action="append",
        help="a student to look up; repeatable",
    )

    follow_parser = subparsers.add_parser(
        "follow", parents=[conf_parser], help="run one stream over a landing folder"
    )
    follow_parser.add_argument("stream", choices=STREAMS, metavar="STREAM")
    follow_parser.add_argument(
        "--input",
        required=True,
        help="folder with the calendar and the starting tables",
    )
    follow_parser.add_argument("--warehouse", required=True)
    follow_parser.add_argument(
        "--landing",
        help="default: the stream's landing folder so far, or one in the warehouse",
    )
    follow_parser.add_argument(
        "--interval", help="such as '5 minutes'; default: stop after what has landed"
    )
    follow_parser.add_argument("--max-files", type=int, help="files per batch")

    show_parser = subparsers.add_parser(
        "show", parents=[output_parser], help="read a warehouse table"
    )
    show_parser.add_argument("table", choices=TABLES, metavar="TABLE")
    show_parser.add_argument("--warehouse", required=True)
    show_parser.add_argument(
        "--student", type=int, help="only the rows of this student number"
    )
    return parser


def _list_jobs_and_streams() -> None:
    for heading, registry in (("Jobs", JOBS), ("Streams", STREAMS)):
        print(f"{heading}:")
        for name, function in registry.items():
            print(f"  {name:29} {inspect.getdoc(function).splitlines()[0]}")


def _get_job_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        name: getattr(args, name)
        for name in _JOB_OPTIONS
        if getattr(args, name) is not None
    }


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=48)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        JOBS[args.job](spark, args.input, args.warehouse, **_get_job_options(args)),
        args.output,
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAMS[args.stream](spark, args.input, args.warehouse)
    job.start(args.landing, args.interval, args.max_files).awaitTermination()
    print(f"{args.stream} stopped at warehouse version {job.warehouse.version()}")


def _show_table(spark: SparkSession, args: argparse.Namespace) -> None:
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    table = TABLES[args.table]
    if not snapshot.last_written(table):
        raise MissingInputError(f"{args.warehouse} has no table {table.name}")
    if args.student is not None and STUDENT not in table.columns:
        raise MissingColumnsError(f"{table.name} has no {STUDENT}")
    _write_or_show(
        (
            snapshot.read(table)
            if args.student is None
            else snapshot.lookup(table, [args.student])
        ),
        args.output,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs_and_streams()
        return
    if args.command == "run":
        for name in (
            _get_job_options(args).keys()
            - inspect.signature(JOBS[args.job]).parameters.keys()
        ):
            parser.error(f"{args.job} does not take {_JOB_OPTIONS[name]}")
    handler = {"run": _run_job, "follow": _run_stream, "show": _show_table}[
        args.command
    ]
    try:
        handler(build_session(conf=dict(args.conf)), args)
    except _USER_ERRORS as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
