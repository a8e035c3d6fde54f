"""Command-line interface. Exits with 1 if a load was rejected, any part of it was rolled back, or a check failed."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallystar.cleaning.responses import replace_null_tokens
from tallystar.jobs import get_registered_jobs
from tallystar.loading.deliveries import load_deliveries
from tallystar.loading.exports import EmptyInputError, load_export, require_rows
from tallystar.loading.facts import merge_queue
from tallystar.loading.files import load_files
from tallystar.loading.layout import IN_PLACE, check_layout, cluster_facts
from tallystar.loading.setup import open_star
from tallystar.reports.publication import publish_reports
from tallystar.session import build_session
from tallystar.sources.csv_exports import CsvFiles, read_csv_files
from tallystar.sources.store import MissingTableError, TableStore, save_table
from tallystar.star import read_star
from tallystar.streaming.loads import start_folder_watch
from tallystar.workflow import list_deliverables, rebuild_and_report

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_csv_files(spark: SparkSession, args: Arguments) -> CsvFiles:
    csv_files = read_csv_files(spark, args.input, line_breaks=not args.no_line_breaks)
    return CsvFiles(
        csv_files.files, replace_null_tokens(csv_files.records, args.null_token)
    )


def _read_export(spark: SparkSession, args: Arguments) -> DataFrame:
    if _is_parquet(args.input):
        return require_rows(
            replace_null_tokens(spark.read.parquet(args.input), args.null_token)
        )
    return require_rows(_read_csv_files(spark, args).as_one_export())


def _load(args: Arguments) -> bool:
    """Load an export into a star schema, creating it if it does not exist."""
    spark = build_session(args.master)
    source = (
        _read_csv_files(spark, args)
        if args.per == "file"
        else _read_export(spark, args)
    )
    load_fn = {"export": load_export, "file": load_files, "delivery": load_deliveries}[
        args.per
    ]
    return load_fn(open_star(spark, args.star, args.seed), source).succeeded


def _workflow(args: Arguments) -> bool:
    """Rebuild a star schema from an export and write the five reports with their query plans."""
    spark = build_session(args.master)
    raw_df = _read_export(spark, args)
    store = TableStore(spark, args.star)
    report = rebuild_and_report(store, raw_df)
    list_deliverables(store).show(truncate=False)
    return report.succeeded


def _watch(args: Arguments) -> bool:
    """Load every CSV file in a folder that has not been loaded yet."""
    spark = build_session(args.master)
    start_folder_watch(spark, args.inbox, args.star, args.every).awaitTermination()
    merge_queue(TableStore(spark, args.star))
    return True


def _cluster(args: Arguments) -> bool:
    """Cluster the fact table for selective reads, unless it is already clustered."""
    store = TableStore(build_session(args.master), args.star)
    is_clustered = check_layout(store).status == IN_PLACE
    if not (is_clustered or args.check):
        cluster_facts(store)
    return is_clustered or not args.check


def _publish(args: Arguments) -> bool:
    """Write the five reports and their query plans to fixed paths in a folder, overwriting previous versions."""
    spark = build_session(args.master)
    publish_reports(spark, read_star(spark, args.star), args.out.rstrip("/")).show(
        truncate=False
    )
    return True


def _run(args: Arguments) -> bool:
    """Run a job by name and show the first rows of its result."""
    spark = build_session(args.master)
    job_fn = get_registered_jobs()[args.job]
    if "out" in inspect.signature(job_fn).parameters:
        result_df = job_fn(spark, args.data, args.out)
    else:
        result_df = job_fn(spark, args.data)
        result_df = save_table(result_df, args.job, args.out) if args.out else result_df
    result_df.show(args.rows, truncate=False)
    return True


def _sql(args: Arguments) -> bool:
    """Run a Spark SQL query on the four star schema tables and show the first rows of its result."""
    spark = build_session(args.master)
    read_star(spark, args.star).create_views()
    spark.sql(args.query).show(args.rows, truncate=False)
    return True


def _tables(args: Arguments) -> bool:
    """List the tables and reports at a location, with their data folders."""
    store = TableStore(build_session(args.master), args.star)
    for name in store.names():
        print(
            f"{name}  {store.describe(name).comment}".rstrip(),
            *store.parts(name),
            sep="\n    ",
        )
    if unused_parts := store.unused_parts():
        print("No longer used", *unused_parts, sep="\n    ")
    return True


def _jobs(args: Arguments) -> bool:
    """List the jobs that can be run by name."""
    for name, job_fn in get_registered_jobs().items():
        print(f"{name}\n    {inspect.getdoc(job_fn).splitlines()[0]}")
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallystar", description="Load and analyse developer-survey exports."
    )
    parser.add_argument(
        "--master",
        help="the Spark master, if not that of spark-submit or the cluster's defaults",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[Arguments], bool], **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name, help_text in positionals.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    star_help = "the folder of the star"
    export_help = "a CSV file, a folder of them, or raw rows with a row_no in a path that ends in .parquet"
    load_cmd = add_command("load", _load, input=export_help, star=star_help)
    load_cmd.add_argument(
        "--per",
        choices=["export", "file", "delivery"],
        default="export",
        help="what loads entirely or not at all: the whole input, each CSV file, or each batch_no of Parquet rows",
    )
    load_cmd.add_argument(
        "--seed",
        help="another star, or a folder of its Parquet tables, that a new star starts from",
    )
    for cmd in (
        load_cmd,
        add_command("workflow", _workflow, input=export_help, star=star_help),
    ):
        cmd.add_argument(
            "--null-token",
            action="append",
            default=[],
            help="a text that means no answer, such as NA",
        )
        cmd.add_argument(
            "--no-line-breaks",
            action="store_true",
            help="no value spans lines, so files can be split",
        )
    watch_cmd = add_command(
        "watch", _watch, inbox="the folder that CSV files arrive in", star=star_help
    )
    watch_cmd.add_argument(
        "--every",
        help='keep running, and look for new files at this interval, such as "5 minutes"',
    )
    cluster_cmd = add_command("cluster", _cluster, star=star_help)
    cluster_cmd.add_argument(
        "--check",
        action="store_true",
        help="change nothing, and fail if the layout is not in place",
    )
    add_command(
        "publish",
        _publish,
        star=star_help,
        out="the folder that other tools read the reports from",
    )
    add_command("tables", _tables, star=star_help)
    add_command("jobs", _jobs)
    run_cmd = add_command("run", _run)
    run_cmd.add_argument(
        "job",
        choices=get_registered_jobs(),
        metavar="job",
        help="one of the names that the jobs command lists",
    )
    run_cmd.add_argument("data", help="a star, or a folder of Parquet tables")
    run_cmd.add_argument("--out", help="the folder that keeps what the job writes")
    for cmd in (
        run_cmd,
        add_command("sql", _sql, star=star_help, query="a SELECT statement"),
    ):
        cmd.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallystar").setLevel(logging.INFO)
    try:
        return 0 if args.action(args) else 1
    except (
        AnalysisException,
        EmptyInputError,
        FileNotFoundError,
        MissingTableError,
    ) as error:
        log.error("%s", error)
        return 1
