"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args

from tallystar.jobs import all_jobs
from tallystar.session import build_session

_HELP = {
    "source": "folder of <table>.parquet files, target of another job, or catalog:<schema>",
    "target": "warehouse folder; where it is optional, leave it out for a dry run",
}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallystar", description="Run one job.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        doc = inspect.getdoc(job)
        summary = doc.partition("\n")[0].replace("%", "%%")
        command = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=doc
        )
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(command, parameter)
        command.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping | None = None) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, output, num_rows = (options.pop(name) for name in ("job", "output", "show"))
    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(num_rows, truncate=False)


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = (get_args(parameter.annotation) or (parameter.annotation,))[0]
    if arg_type is bool:
        command.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        command.add_argument(
            flag, type=arg_type, required=True, help=_HELP.get(parameter.name)
        )
    else:
        command.add_argument(
            flag,
            type=date.fromisoformat if arg_type is date else arg_type,
            default=parameter.default,
            help=_HELP.get(parameter.name, "default: %(default)s"),
        )
