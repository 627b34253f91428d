"""CLI entry point. Run ``python -m patronlens --help``, or pass this file to ``spark-submit``."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

import patronlens
from patronlens.clustering import dbscan, kmeans
from patronlens.plans import runs
from patronlens.plans.catalog import table_jobs
from patronlens.schema import CUSTOMER_SCHEMA, FEATURES, OTHER_FEATURES
from patronlens.session import build_session
from patronlens.sources.csv_files import layout_from_header
from patronlens.sources.store import read_table, write_table
from patronlens.streaming.landing import ingest_files

MAX_DISPLAY_ROWS = 20


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser("patronlens", description=patronlens.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("input_dir", help="folder of customer CSV files")
    io_parser.add_argument("output_dir", help="folder for the result tables")
    io_parser.add_argument(
        "--layout-from-header",
        action="store_true",
        help="take the columns from the files' header",
    )
    subparsers.add_parser(
        "ingest", parents=[io_parser], help="load CSV files and quarantine bad lines"
    )
    subparsers.add_parser(
        "rfm-clv", parents=[io_parser], help="segments, value tiers and their reports"
    )
    clustering_parser = subparsers.add_parser(
        "clustering",
        parents=[io_parser],
        help="K-Means, Ward, DBSCAN and their reports",
    )
    clustering_parser.add_argument(
        "--clusters", type=int, default=kmeans.DEFAULT_NUM_CLUSTERS
    )
    clustering_parser.add_argument("--eps", type=float, default=dbscan.EPS)
    clustering_parser.add_argument(
        "--min-samples", type=int, default=dbscan.MIN_SAMPLES
    )
    clustering_parser.add_argument(
        "--features", nargs="+", default=FEATURES, choices=(*FEATURES, *OTHER_FEATURES)
    )
    clustering_parser.add_argument(
        "--estimate-silhouette",
        action="store_true",
        help="within 0.02, instead of from all pairs",
    )
    watch_parser = subparsers.add_parser(
        "watch", parents=[io_parser], help="load CSV files as they land"
    )
    watch_parser.add_argument(
        "--every", help='such as "1 minute"; without it, stop once caught up'
    )

    subparsers.add_parser(
        "list", help="name the jobs that run on a folder of Parquet tables"
    )
    job_parser = subparsers.add_parser("job", help="run one of those jobs")
    job_parser.add_argument("name", choices=table_jobs(), metavar="name")
    job_parser.add_argument("data_dir", help="folder of input tables")
    job_parser.add_argument(
        "output_dir", nargs="?", help="folder for `result` and the job's own tables"
    )
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_job_option,
        metavar="NAME=VALUE",
        help='an option of the job, such as segment=Lost, k=4 or features=["income","age"]',
    )
    subparsers.add_parser("show", help="print a stored table").add_argument("path")
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Execute a parsed command and return its result."""
    if args.command == "show":
        return read_table(spark, args.path)
    if args.command == "job":
        job = table_jobs()[args.name]
        job_kwargs = dict(args.set)
        if "output_dir" in inspect.signature(job).parameters:
            job_kwargs["output_dir"] = args.output_dir
        result_df = job(spark, args.data_dir, **job_kwargs)
        return (
            write_table(result_df, f"{args.output_dir}/result")
            if args.output_dir
            else result_df
        )

    schema = CUSTOMER_SCHEMA
    if args.layout_from_header:
        schema = layout_from_header(spark, args.input_dir)
    common_args = (spark, args.input_dir, args.output_dir, schema)
    if args.command == "watch":
        stream = ingest_files(*common_args)
        stream.start(args.every).awaitTermination()
        return stream.result()
    if args.command == "clustering":
        clustering_args = (args.clusters, args.eps, args.min_samples, args.features)
        result_df = runs.run_clustering(
            *common_args, *clustering_args, not args.estimate_silhouette
        )
    else:
        result_df = (runs.run_ingest if args.command == "ingest" else runs.run_rfm_clv)(
            *common_args
        )
    for table in ("customers", "quarantine"):
        print(
            f"{table}: {read_table(spark, f'{args.output_dir}/{table}').count():,} rows"
        )
    return result_df


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in table_jobs().items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
    else:
        run_command(build_session(f"patronlens {args.command}"), args).show(
            MAX_DISPLAY_ROWS
        )


def _parse_job_option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    main()
