"""Argument parsing, command dispatch and exit codes."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

import skyledger
from skyledger.cli.commands import COMMANDS
from skyledger.cli.options import OPTIONS, Invocation
from skyledger.session import build_session

log = logging.getLogger(skyledger.__name__)


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = ArgumentParser(prog=skyledger.__name__, description=skyledger.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        summary = command.run.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for option in command.required + command.optional:
            required = option in command.required
            subparser.add_argument(f"--{option}", required=required, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success or 1 if it raises an exception."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(f"{skyledger.__name__} {options.command}")
        COMMANDS[options.command].run(Invocation(spark, options))
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0
