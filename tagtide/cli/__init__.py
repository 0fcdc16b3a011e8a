"""Entry point for the ``tagtide`` CLI."""

import inspect
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tagtide.cli.arguments import build_parser
from tagtide.jobs.flows import Flow
from tagtide.jobs.raw_archive import RawArchive
from tagtide.plans.catalog import all_plans
from tagtide.schemas import NOTICE
from tagtide.session import build_session
from tagtide.sinks.console import TABLE_ROWS
from tagtide.streaming.metrics import ProgressLog
from tagtide.workspace import make_scratch_path

_POLL_INTERVAL_SECONDS = 30

_log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in all_plans().items():
            print(f"{name:36}{inspect.getdoc(plan).splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tagtide").setLevel(logging.INFO)
    spark = build_session(args.master, f"tagtide {args.command}", dict(args.conf))
    if args.command == "run":
        _run_plan(spark, args)
    elif args.command == "maintain-archive":
        _maintain_archive(spark, args)
    else:
        _run_streams(spark, args)


def _run_plan(spark: SparkSession, args: Namespace) -> None:
    result = all_plans()[args.plan](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(TABLE_ROWS, truncate=60)


def _maintain_archive(spark: SparkSession, args: Namespace) -> None:
    archive = RawArchive(spark, args.archive)
    report = archive.maintain(
        spark.read.schema(NOTICE).parquet(*args.notices), args.keep_from
    )
    report.orderBy("topic", "log_day").show(report.count())
    print("No longer read, and safe to remove:", *archive.table.superseded(), sep="\n")


def _run_streams(spark: SparkSession, args: Namespace) -> None:
    """Start a subcommand's streaming queries and block until all terminate or one fails."""
    args.checkpoint = args.checkpoint or make_scratch_path(spark, args.command)
    _log.info("to resume, pass --checkpoint %s", args.checkpoint)
    progress_log = ProgressLog(spark, args.progress) if args.progress else None
    query_or_flow = args.job(spark, args)
    active_queries = (
        list(query_or_flow) if isinstance(query_or_flow, Flow) else [query_or_flow]
    )
    while active_queries:
        for query in list(active_queries):
            if query.awaitTermination(_POLL_INTERVAL_SECONDS):
                active_queries.remove(query)
            if progress_log:
                progress_log.note(query)
                progress_log.save()
