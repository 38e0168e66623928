"""Command-line interface. Each function in ``COMMANDS`` is a subcommand, and its parameters are the options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from glyphline.commands import COMMANDS
from glyphline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    result = command(build_session(f"glyphline {command.__name__}"), **options)
    if isinstance(result, DataFrame):
        result.show()
    elif isinstance(result, str):
        print(result)
    elif result:
        _await_all(result)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="glyphline")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(flag, required=True)
        elif default is False:
            parser.add_argument(flag, action="store_true")
        elif default is None:
            parser.add_argument(flag)
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help=f"default: {default}"
            )


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and propagate its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
