"""Prepare training data: each command reads Parquet and writes a folder that must be new."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import PySparkException

from wordloom import filesystem
from wordloom.llm.jobs import JOBS
from wordloom.scaling.scratch import scratch_scope
from wordloom.session import build_session
from wordloom.sources.outputs import IncompleteOutputError

_log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 0 on success, 1 if the job fails and 2 for bad usage."""
    options = vars(_build_parser().parse_args(argv))
    job, spark = options.pop("job"), build_session()
    try:
        filesystem.require_disjoint_paths(spark, options["source"], options["output"])
        if filesystem.exists(spark, options["output"]):
            raise FileExistsError(f"{options['output']} exists already")
        with scratch_scope(spark):
            job(spark, **options)
    except (IncompleteOutputError, OSError, PySparkException, ValueError) as error:
        _log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job.

    Required job parameters become positional arguments; those with defaults become options.
    """
    parser = argparse.ArgumentParser(prog="python -m wordloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        summary = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                subparser.add_argument(
                    f"--{_to_kebab_case(parameter.name)}",
                    type=type(parameter.default),
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
