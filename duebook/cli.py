"""Command-line interface. Each job is a subcommand, with its keyword-only parameters exposed as options."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from duebook import clock
from duebook.jobs import JOBS, JOBS_BY_SUBJECT
from duebook.session import build_session
from duebook.sources.schemas import SCHEMAS
from duebook.sources.scratch import scratch_scope

_RELATIVE_DATE_OFFSETS = {"today": 0, "yesterday": 1}

# Leading and trailing whitespace is significant in names, so disable the CSV writer's default trimming.
_WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for subject, jobs in JOBS_BY_SUBJECT.items():
            print(
                f"{subject}:",
                *[f"  {job.__name__}: {_get_job_summary(job)}" for job in jobs],
                sep="\n",
            )
        return

    logging.basicConfig()
    logging.getLogger("duebook").setLevel(logging.INFO)
    job = JOBS[args.command]
    source = args.source or {
        table: f"{args.source_database}.{table}" for table in SCHEMAS
    }
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_keyword_params(job)
    }
    with scratch_scope():
        result_df = job(build_session(args.master), source, **job_kwargs)
        if args.result:
            result_df.write.options(**_WRITE_OPTIONS[args.format]).save(
                args.result, format=args.format
            )
        else:
            result_df.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Run dates and times default to now; dates accept ISO format, ``today`` or ``yesterday``."""
    now = clock.now()
    parser = argparse.ArgumentParser(
        prog="duebook", description="Consumer-credit risk analytics on PySpark."
    )
    subparsers = parser.add_subparsers(
        dest="command",
        required=True,
        metavar="JOB",
        help="a job, or 'list' to see them",
    )
    subparsers.add_parser("list")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        source_group = job_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--source", help="folder that holds <table>.parquet")
        source_group.add_argument(
            "--source-database", help="catalog database that holds the source tables"
        )
        job_parser.add_argument(
            "--result",
            help="new folder to write the result to; without it the first rows are shown",
        )
        job_parser.add_argument("--format", choices=_WRITE_OPTIONS, default="parquet")
        job_parser.add_argument(
            "--show", type=int, default=20, help="number of rows to show"
        )
        job_parser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        job_group = job_parser.add_argument_group("job parameters")
        for param in _get_keyword_params(job):
            flag = f"--{param.name.replace('_', '-')}"
            default = _resolve_default(param.default, now)
            job_group.add_argument(
                flag,
                default=default,
                help=f"default: {default}",
                **_get_argparse_options(param.annotation, now),
            )
    return parser


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _get_keyword_params(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is inspect.Parameter.KEYWORD_ONLY
    ]


def _resolve_default(default: object, now: datetime) -> object:
    if default is clock.RUN_TIME:
        return now
    return now.date() if default is clock.RUN_DATE else default


def _get_argparse_options(annotation: object, now: datetime) -> dict:
    """Return the ``add_argument`` options for parsing a value of the annotated type."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin in (types.UnionType, typing.Union):
        return _get_argparse_options(type_args[0], now)
    if origin is Sequence:
        return {"nargs": "+", **_get_argparse_options(type_args[0], now)}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}

    def parse_date(text: str) -> date:
        return (
            now.date() - timedelta(days=_RELATIVE_DATE_OFFSETS[text])
            if text in _RELATIVE_DATE_OFFSETS
            else date.fromisoformat(text)
        )

    return {
        "type": {date: parse_date, datetime: datetime.fromisoformat}.get(
            annotation, annotation
        )
    }
