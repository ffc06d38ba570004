"""Run a job on the market tables, or list the available jobs."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lotworth.plans import (
    cleaning,
    features,
    fits,
    holdout,
    ingest,
    monitoring,
    quality,
    scoring,
    training,
    uploads,
)
from lotworth.session import get_session
from lotworth.sources.storage import Output
from lotworth.streaming import listings, requests

_MODULES = (
    ingest,
    uploads,
    cleaning,
    quality,
    features,
    training,
    fits,
    holdout,
    scoring,
    monitoring,
    listings,
    requests,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose parameters start with ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*_MODULES)
# Directory options that only some jobs accept, mapped to the error shown when unsupported.
_FOLDER_OPTIONS = {
    "output_dir": "writes nothing itself; use --result-dir",
    "models_dir": "takes no folder of models",
}


def add_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "name",
        nargs="?",
        choices=JOBS,
        metavar="NAME",
        help="without it, all jobs are listed",
    )
    add("--about", action="store_true", help="describe the job instead of running it")
    add("--data-dir", default=".", help="the folder that holds the market's tables")
    add(
        "--output-dir",
        help="where a job that writes keeps its tables, model and checkpoint",
    )
    add(
        "--models-dir",
        help="use the model or registry saved here, not the market's models",
    )
    add(
        "--result-dir",
        help="publish the job's result here, instead of showing its first rows",
    )


def run(args: Namespace) -> int:
    if args.name is None:
        for name, job in JOBS.items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return 0

    job, job_kwargs = JOBS[args.name], {}
    if args.about:
        print(inspect.getdoc(job))
        return 0
    for name, error_message in _FOLDER_OPTIONS.items():
        if path := getattr(args, name):
            if name not in inspect.signature(job).parameters:
                print(f"{args.name} {error_message}", file=sys.stderr)
                return 2
            job_kwargs[name] = path

    spark = get_session(args.name)
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.result_dir:
        output = Output(spark, args.result_dir)
        output.replace(result_df)
        print(output.current().path)
    else:
        result_df.show(truncate=60)
    return 0
