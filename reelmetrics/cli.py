"""Command-line interface: ``python -m reelmetrics COMMAND ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.plans.analysis import analyze
from reelmetrics.plans.consolidation import consolidate
from reelmetrics.plans.deliveries import apply_delivery
from reelmetrics.plans.export import export_json
from reelmetrics.plans.preprocess import preprocess
from reelmetrics.plans.refresh import full_refresh
from reelmetrics.queries.registry import QUERIES
from reelmetrics.session import open_session
from reelmetrics.sources.tables import write_table

STAGES = {
    "preprocess": preprocess,
    "analyze": analyze,
    "export": export_json,
    "refresh": full_refresh,
    "apply": apply_delivery,
    "consolidate": consolidate,
}
_STREAM_OPTIONS = ("interval", "files_per_batch")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to ``sys.argv[1:]``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {_summary(query)}")
        return
    if (
        args.command == "run"
        and _get_stream_options(args)
        and not _query_accepts_parameter(args.name, "options")
    ):
        parser.error(
            f"{args.name} is not a streaming job and takes no streaming options"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmetrics").setLevel(logging.INFO)
    spark = open_session(dict(args.conf))
    if args.command == "run":
        result = _run_query(spark, args)
    else:
        result = STAGES[args.command](spark, args.input_dir, args.output_dir)
    result.show(args.show, truncate=80)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query and write its result as a Parquet table, unless it writes its own output."""
    query = QUERIES[args.name]
    if _query_accepts_parameter(args.name, "output_dir"):
        return query(
            spark, args.input_dir, args.output_dir, **_get_stream_options(args)
        )
    return write_table(query(spark, args.input_dir), args.output_dir, args.name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmetrics", description="Movie rating analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, stage in STAGES.items():
        _add_job_arguments(subparsers.add_parser(name, help=_summary(stage)))
    subparsers.add_parser("list", help="List the queries that `run` knows.")

    run_parser = subparsers.add_parser(
        "run", help="Run a query on a folder of tables and store its result."
    )
    run_parser.add_argument(
        "name", type=_parse_query_name, help="the query; see `list`"
    )
    _add_job_arguments(run_parser)
    streaming_group = run_parser.add_argument_group("streaming jobs")
    streaming_group.add_argument(
        "--interval", help="keep running, with this time between batches"
    )
    streaming_group.add_argument(
        "--files-per-batch", type=int, help="files to take per batch"
    )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input_dir", help="the folder to read")
    parser.add_argument("output_dir", help="the folder to write below")
    parser.add_argument(
        "--show", type=int, default=40, metavar="N", help="result rows to print"
    )
    parser.add_argument(
        "--conf",
        type=_parse_spark_conf,
        action="append",
        default=[],
        metavar="K=V",
        help="a Spark setting",
    )


def _parse_query_name(text: str) -> str:
    if text not in QUERIES:
        raise argparse.ArgumentTypeError(
            f"no query is called {text!r}; see `reelmetrics list`"
        )
    return text


def _parse_spark_conf(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _get_stream_options(args: argparse.Namespace) -> dict:
    return {
        name: getattr(args, name) for name in _STREAM_OPTIONS if getattr(args, name)
    }


def _query_accepts_parameter(query_name: str, parameter: str) -> bool:
    return parameter in inspect.signature(QUERIES[query_name]).parameters


def _summary(func: Callable) -> str:
    """Return the first line of a function's docstring as help text."""
    return inspect.getdoc(func).splitlines()[0].replace("``", "")
