"""Score raw car listings with a saved model and publish them with their predicted prices."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import functions as F

from lotworth.operators.model import PriceModel
from lotworth.session import get_session
from lotworth.sources.csv_files import read_raw
from lotworth.sources.storage import Output


def add_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--model-dir",
        required=True,
        help="the folder in which a training run saved its model",
    )
    add(
        "--data-path",
        required=True,
        help="CSV file, folder or pattern, or a .parquet table",
    )
    add(
        "--output-dir",
        required=True,
        help="replace the table of priced cars in this folder",
    )


def run(args: Namespace) -> int:
    """Score and publish all listings. Rows missing a numeric feature get a null prediction."""
    spark = get_session()
    model = PriceModel.load(spark, args.model_dir)
    output = Output(spark, args.output_dir)
    cars_df = output.replace(
        model.transform(read_raw(spark, args.data_path), keep_incomplete=True)
    )
    n_priced, n_total = cars_df.agg(F.count("prediction"), F.count("*")).first()
    print(f"Priced {n_priced} of {n_total} rows: {output.current().path}")
    return 0
