"""Command-line interface. Each job and query is exposed as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence

from gristline.catalog import JOBS, QUERIES
from gristline.reporting import log
from gristline.session import get_session

PREVIEW_ROWS = 20


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    required = parameter.default is parameter.empty
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        type_opts = {"action": "store_true"}
    elif typing.get_origin(param_type) is Sequence:
        type_opts = {"type": typing.get_args(param_type)[0], "nargs": "+"}
    else:
        type_opts = {"type": param_type}
    default_opts = (
        {"required": True}
        if required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", **type_opts, **default_opts
    )


def _add_command(subparsers, name: str, function: Callable) -> None:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(
        name.replace("_", "-"), help=summary, description=description
    )
    subparser.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        _add_option(subparser, parameter)
    subparser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    subparser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not on a cluster",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job and query."""
    parser = argparse.ArgumentParser(
        prog="gristline", description="Analytics and machine-learning jobs on Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, function in (JOBS | QUERIES).items():
        _add_command(subparsers, name, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    function, output, local_cores = (
        arguments.pop(name) for name in ("function", "output", "local")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    result = function(get_session(function.__name__, local_cores), **arguments)
    if result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        result.show(PREVIEW_ROWS, truncate=60)
