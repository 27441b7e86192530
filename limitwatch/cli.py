"""Command-line interface: `python -m limitwatch <job> <data_dir> [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from limitwatch import catalog
from limitwatch.session import build_session
from limitwatch.sources.store import StoredTable

_SHOWN_ROWS, _SHOWN_CHARACTERS = 30, 200
_DESCRIPTION = "Measure and audit a credit-limit offer campaign."


def _add_job_subparser(
    subparsers: argparse._SubParsersAction, name: str, job: catalog.Job
) -> None:
    subparser = subparsers.add_parser(
        name, help=catalog.get_job_description(job), description=inspect.getdoc(job)
    )
    subparser.add_argument("data_dir", help="folder that holds the source tables")
    subparser.add_argument(
        "--out-dir", help="folder to store results in; use it again to resume"
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.default is parameter.empty or parameter.name == "out_dir":
            continue
        takes_list = parameter.default is None
        kwargs = {"nargs": "+"} if takes_list else {"type": type(parameter.default)}
        flag = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )


def build_parser(
    jobs: Mapping[str, catalog.Job], purpose: str
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(prog="limitwatch", description=purpose)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(jobs.items()):
        _add_job_subparser(subparsers, name, job)
    return parser


def main(
    arguments: Sequence[str] | None = None,
    packages: Sequence[str] = catalog.PACKAGES,
    purpose: str = _DESCRIPTION,
) -> None:
    """Run a job from `packages` and print the first rows of its result.

    `--out-dir` is forwarded to jobs that accept `out_dir`. For other jobs, setting it writes the
    result to `<out_dir>/<job>`.
    """
    jobs = catalog.discover_jobs(packages)
    options = vars(build_parser(jobs, purpose).parse_args(arguments))
    name = options.pop("job")
    out_dir = options.pop("out_dir")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    job = jobs[name]
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, out_dir=out_dir, **options)
    else:
        result = job(spark, **options)
        if out_dir:
            table = StoredTable(spark, f"{out_dir}/{name}")
            table.replace(result)
            result = table.read()
    result.show(_SHOWN_ROWS, truncate=_SHOWN_CHARACTERS)
