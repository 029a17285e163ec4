"""Run a corpus job on a data folder and store its result as a Parquet table."""

import argparse
import inspect
from collections.abc import Sequence

from reelmetrics.llm import queries
from reelmetrics.session import open_session
from reelmetrics.sources.tables import write_table

JOBS = {
    name: member
    for name, member in inspect.getmembers(queries, inspect.isfunction)
    if member.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, which defaults to ``sys.argv[1:]``."""
    parser = argparse.ArgumentParser(
        prog="python -m reelmetrics.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary)
        job_parser.add_argument("input_dir", help="the folder to read")
        job_parser.add_argument("output_dir", help="the folder to write below")
    args = parser.parse_args(argv)
    write_table(
        JOBS[args.job](open_session(), args.input_dir), args.output_dir, args.job
    ).show()


if __name__ == "__main__":
    main()
