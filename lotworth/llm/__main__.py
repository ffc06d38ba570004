"""Run a job on the text corpus tables, or list the available jobs."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from lotworth.cli.jobs import discover_jobs
from lotworth.llm import jobs
from lotworth.session import get_session

JOBS = discover_jobs(jobs)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m lotworth.llm", description=__doc__)
    add = parser.add_argument
    add(
        "name",
        nargs="?",
        choices=JOBS,
        metavar="NAME",
        help="without it, all jobs are listed",
    )
    add("--data-dir", default=".", help="the folder that holds the tables")
    add(
        "--result-dir",
        help="write the result to this new folder, instead of showing some rows",
    )
    args = parser.parse_args(argv)

    if args.name is None:
        for name, job in JOBS.items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return
    result_df = JOBS[args.name](get_session(args.name), args.data_dir)
    if args.result_dir:
        result_df.write.parquet(args.result_dir)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
