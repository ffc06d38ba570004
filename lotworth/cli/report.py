"""Train reproducibly on raw listings, publish the model and reports, and print the reports."""

from argparse import ArgumentParser, Namespace

from lotworth.cli.train import DATA_PATH_HELP
from lotworth.operators.reports import describe_published_run, publish_run
from lotworth.operators.splits import keyed_side
from lotworth.operators.training import train
from lotworth.plans.training import CSV_SPLIT_KEY
from lotworth.session import get_session
from lotworth.sources.csv_files import read_raw
from lotworth.sources.storage import new_shared_path


def add_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--data-path", help=DATA_PATH_HELP)
    add(
        "--output-dir",
        help="publish the reports and the model here, not in a scratch folder",
    )
    add(
        "--from-dir",
        help="do not train; show the run that was last published in this folder",
    )


def run(args: Namespace) -> int:
    spark = get_session()
    run_dir = args.from_dir or args.output_dir or new_shared_path(spark, "training")
    if not args.from_dir:
        raw_df = read_raw(spark, args.data_path)
        publish_run(
            train(raw_df, side=keyed_side(*CSV_SPLIT_KEY), store_rows=True), run_dir
        )
    print(describe_published_run(spark, run_dir))
    return 0
