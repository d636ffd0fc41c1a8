"""List jobs, or run one with arguments from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from fitloom.runtime import build_session
from fitloom.sources.results import write_report

# A job takes a session, a data folder and optional settings.
Job = Callable[..., DataFrame]


def _parse_setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def run_command(
    program: str, jobs: Mapping[str, Job], arguments: Sequence[str] | None = None
) -> None:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job, or list the jobs if none is named."
    )
    parser.add_argument("job", nargs="?")
    parser.add_argument(
        "data_dir", nargs="?", help="the folder that holds the input tables"
    )
    parser.add_argument("--out", help="where a job that stores results puts them")
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="store the returned rows there, as a result table",
    )
    parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job argument",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    options = parser.parse_args(arguments)

    if options.job is None:
        for name, job in jobs.items():
            print(f"{name:<28} {inspect.getdoc(job).splitlines()[0]}")
        return
    if options.job not in jobs:
        parser.error(
            f"unknown job {options.job!r}; run without arguments to list the jobs"
        )
    if options.data_dir is None:
        parser.error("a job needs the folder that holds its input tables")
    job = jobs[options.job]
    settings = dict(options.set) | ({"out_dir": options.out} if options.out else {})
    accepted = list(inspect.signature(job).parameters)[2:]
    if unknown := [name for name in settings if name not in accepted]:
        parser.error(
            f"{options.job} does not take {unknown[0]}; it takes {', '.join(accepted) or 'nothing else'}"
        )
    result = job(build_session(options.job), options.data_dir, **settings)
    (write_report(result, options.save) if options.save else result).show(
        options.show, truncate=60
    )
