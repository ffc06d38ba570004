"""Train and apply price models, and run market data jobs. The default command is ``train``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from lotworth.cli import jobs, price, report, train, versions
from lotworth.operators.validation import DataQualityError

COMMANDS = {
    "train": train,
    "report": report,
    "price": price,
    "job": jobs,
    "versions": versions,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or argv[0] not in (*COMMANDS, "-h", "--help"):
        argv.insert(0, "train")

    parser = argparse.ArgumentParser(prog="lotworth", description=__doc__)
    subparsers = parser.add_subparsers(dest="command")
    for name, module in COMMANDS.items():
        summary = module.__doc__
        module.add_arguments(
            subparsers.add_parser(name, help=summary, description=summary)
        )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lotworth").setLevel(logging.INFO)
    try:
        return COMMANDS[args.command].run(args)
    except (AnalysisException, DataQualityError, FileNotFoundError) as error:
        # Input errors, such as a missing path or column, do not need a stack trace.
        print(f"lotworth: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
