"""Command-line interface with one subcommand per job. See `python -m plantwatch --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

import plantwatch
from plantwatch.cli import loads, queries, streams
from plantwatch.cli.options import UsageError
from plantwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Exit with status 2 on missing or conflicting arguments."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("plantwatch").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        args.run(build_session(f"plantwatch {args.command}"), args)
    except UsageError as error:
        args.parser.error(str(error))


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, using each handler's name and docstring for its subcommand and help."""
    parser = argparse.ArgumentParser(prog="plantwatch", description=plantwatch.__doc__)
    parser.add_argument(
        "--verbose", action="store_true", help="log every write to a table"
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for handler, options in (*loads.COMMANDS, *streams.COMMANDS, *queries.COMMANDS):
        description = inspect.getdoc(handler)
        subparser = subcommands.add_parser(
            handler.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        for name, kwargs in options:
            subparser.add_argument(name, **kwargs)
        subparser.set_defaults(run=handler, parser=subparser)
    return parser
