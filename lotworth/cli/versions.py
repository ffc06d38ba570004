"""Print the path of an output's current version, which any Parquet reader can open."""

from argparse import ArgumentParser, Namespace

from lotworth.session import get_session
from lotworth.sources.storage import Output


def add_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("folder", help="the folder in which a job publishes a table or model")
    add(
        "--superseded",
        action="store_true",
        help="print the earlier versions, to expire them",
    )


def run(args: Namespace) -> int:
    output = Output(get_session(), args.folder)
    for version in output.versions()[:-1] if args.superseded else [output.current()]:
        print(version.path)
    return 0
