"""CLI: `python -m wardflow JOB --data-dir DIR [options]`. Options are derived from each job's function signature."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from wardflow.jobs import JOBS, Job
from wardflow.session import build_session
from wardflow.streaming.runner import StreamTrigger

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the selected job, then write its result to Parquet or print the first rows."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    if "pace" in inspect.signature(jobs[job_name]).parameters:
        options["pace"] = StreamTrigger(
            **{
                field: options.pop(field)
                for field in inspect.signature(StreamTrigger).parameters
            }
        )
    result_df = jobs[job_name](build_session(f"wardflow {job_name}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardflow", description="Run one data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument(
            "--output", help="a new folder for the result as Parquet"
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Job | type) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.annotation is StreamTrigger:
            _add_options(parser, StreamTrigger)
        elif name != "spark":
            parser.add_argument(
                f"--{name.replace('_', '-')}", **_get_option_kwargs(parameter)
            )


def _get_option_kwargs(parameter: inspect.Parameter) -> dict:
    kwargs = {"required": True}
    if parameter.default is not parameter.empty:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    # For a union such as `int | None`, only the first type can be passed on the command line.
    option_type = parameter.annotation
    option_type = (
        get_args(option_type)[0]
        if get_origin(option_type) is UnionType
        else option_type
    )
    if get_origin(option_type) is Sequence:
        (option_type,), kwargs["nargs"] = get_args(option_type), "+"
    return kwargs | (
        {"action": "store_true"}
        if option_type is bool
        else {"type": _PARSERS.get(option_type, option_type)}
    )
