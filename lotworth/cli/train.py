"""Clean and validate raw listings, train a price model, and print its evaluation metrics."""

from argparse import ArgumentParser, Namespace
from pathlib import Path

from lotworth.functions.linear import DEFAULT_SETTINGS, FitSettings
from lotworth.operators.reports import publish_run
from lotworth.operators.splits import (
    SEED,
    TRAIN_PERCENT,
    keyed_side,
    random_side,
    with_row_key,
)
from lotworth.operators.training import train
from lotworth.roles import CAR_ROLES, ColumnRoles
from lotworth.session import get_session
from lotworth.sources.csv_files import read_raw

DATA_PATH_HELP = (
    "CSV file, folder or pattern, or a .parquet table; "
    "without it $DATA_PATH, and without that a small invented sample"
)


def add_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--data-path", help=DATA_PATH_HELP)
    add("--output-dir", help="publish the reports and the model in this folder")
    add(
        "--roles",
        type=Path,
        help="JSON file of column roles, for tables other than car listings",
    )
    add(
        "--strict",
        action="store_true",
        help="stop on validation issues instead of warning",
    )
    add(
        "--split-key",
        nargs="+",
        metavar="COLUMN",
        help="split by these columns, not at random",
    )
    add(
        "--train-percent",
        type=int,
        default=TRAIN_PERCENT,
        help="share of the rows to train on",
    )
    add("--seed", type=int, default=SEED, help="seed of the split")
    add(
        "--reg-param",
        type=float,
        default=DEFAULT_SETTINGS.reg_param,
        help="penalty strength",
    )
    add(
        "--elastic-net-param",
        type=float,
        default=DEFAULT_SETTINGS.elastic_net_param,
        help="share of the penalty that is L1",
    )
    add(
        "--max-iter",
        type=int,
        default=DEFAULT_SETTINGS.max_iter,
        help="iteration limit",
    )


def run(args: Namespace) -> int:
    """Run training and return exit code 0 if it produces a model, otherwise 1."""
    roles = ColumnRoles.from_json(args.roles.read_text()) if args.roles else CAR_ROLES
    settings = FitSettings(args.reg_param, args.elastic_net_param, args.max_iter)
    raw_df = read_raw(get_session(), args.data_path)
    split_kwargs = {"train_percent": args.train_percent, "seed": args.seed}
    if args.split_key:
        split = keyed_side(*args.split_key, **split_kwargs)
    else:
        raw_df = with_row_key(raw_df)
        split = random_side(**split_kwargs)
    should_publish = bool(args.output_dir)

    result = train(
        raw_df, roles, split, settings, strict=args.strict, store_rows=should_publish
    )
    print(result.describe())
    if should_publish:
        publish_run(result, args.output_dir)
    return 0 if result.model else 1
