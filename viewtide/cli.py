"""Command-line interface with one subcommand per scheduled or ad hoc job."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, desc

from viewtide.functions.instants import LOCAL_TIMEZONE
from viewtide.functions.measures import POLL_MINUTES
from viewtide.operators.cleaning import INGEST_DAYS, union_batches
from viewtide.periods import Period, as_utc
from viewtide.plans.backfill import backfill
from viewtide.plans.dashboard import Dashboard
from viewtide.plans.land import land_polls
from viewtide.plans.refresh import dataset_report, reconcile, refresh
from viewtide.plans.views import refresh_views
from viewtide.queries.catalog import QUERIES
from viewtide.schemas import API_PAGE, BRONZE
from viewtide.session import build_session
from viewtide.sources.files import read_files, stream_files
from viewtide.sources.landing import LandingFolder
from viewtide.sources.warehouse import Warehouse
from viewtide.streaming.assembly import POLL_STATES, assemble_polls
from viewtide.streaming.compaction import compact_landing, history_summary


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the subcommand in `argv`, and print its report or write it to a new directory."""
    args = _build_parser().parse_args(argv)
    report_df = args.job(spark or build_session(), args)
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(args.show, truncate=False)


def _land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write polls from stored API pages to the landing directory."""
    polls_df = land_polls(
        read_files(spark, args.pages, API_PAGE), args.landing, args.zone
    )
    return polls_df.orderBy(desc("poll_ts"))


def _assemble(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally ingest page files and land each poll once all its pages have arrived."""
    warehouse = Warehouse(spark, args.warehouse)
    pages_df = stream_files(spark, args.pages, API_PAGE, args.files_per_batch)
    assemble_polls(warehouse, pages_df, LandingFolder(args.landing, args.zone))
    return warehouse.read(POLL_STATES).drop("poll_date").orderBy(desc("poll_ts"))


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new landing files and refresh all tables and views."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh(
        warehouse,
        args.landing,
        args.as_of,
        ingest_days=args.ingest_days,
        poll_minutes=args.poll_minutes,
        files_per_batch=args.files_per_batch,
    )
    return dataset_report(warehouse)


def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the bronze, silver and gold tables, listing inconsistent dates first."""
    return reconcile(Warehouse(spark, args.warehouse)).orderBy(
        "consistent", desc("poll_date")
    )


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild silver, gold and the views in one batch, from landing files of any age and layout."""
    landing_df = union_batches(
        {path: read_files(spark, path, BRONZE) for path in args.landing}
    )
    warehouse = Warehouse(spark, args.warehouse)
    gold_df = backfill(warehouse, landing_df)
    refresh_views(warehouse, as_utc(args.as_of))
    poll_counts_df = gold_df.groupBy("poll_date").agg(
        count_distinct("timestamp").alias("polls")
    )
    return poll_counts_df.orderBy(desc("poll_date"))


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact new landing files into the history table."""
    warehouse = Warehouse(spark, args.warehouse)
    compact_landing(warehouse, args.landing, args.files_per_batch, args.since)
    return history_summary(warehouse).orderBy(desc("poll_date"))


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the dashboard's home page from a refreshed warehouse."""
    page_df = Dashboard(Warehouse(spark, args.warehouse), args.as_of).opening_page(
        args.timescale
    )
    return page_df.orderBy("panel", "position")


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a dataset directory."""
    query = QUERIES[args.name]
    cli_options = {
        "as_of": args.as_of,
        "learn_until": args.learn_until,
        "out_dir": args.out_dir,
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := options.keys() - signature(query).parameters.keys():
        raise SystemExit(f"{args.name} does not take {', '.join(sorted(unsupported))}")
    return query(spark, args.data_dir, **options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="viewtide", description="Audience analytics for live streams."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[..., DataFrame], *dir_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg, help=f"the {dir_arg} folder")
        subparser.add_argument(
            "--output", help="write the report to this new folder, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows of the report to print"
        )
        subparser.set_defaults(job=job)
        return subparser

    timestamp_kwargs = {"type": datetime.fromisoformat, "metavar": "ISO_TIME"}
    batch_size_kwargs = {
        "type": int,
        "help": "work through a backlog in steps of this many files",
    }
    timezone_kwargs = {
        "default": LOCAL_TIMEZONE,
        "help": "the zone in which folders are dated",
    }

    subparser = add_command("land", _land, "pages", "landing")
    subparser.add_argument("--zone", **timezone_kwargs)

    subparser = add_command("assemble", _assemble, "pages", "landing", "warehouse")
    subparser.add_argument("--zone", **timezone_kwargs)
    subparser.add_argument("--files-per-batch", **batch_size_kwargs)

    subparser = add_command("refresh", _refresh, "landing", "warehouse")
    subparser.add_argument(
        "--as-of", **timestamp_kwargs, help="the clock, by default now"
    )
    subparser.add_argument(
        "--ingest-days",
        type=int,
        default=INGEST_DAYS,
        help="discard rows that arrive older",
    )
    subparser.add_argument(
        "--poll-minutes",
        type=int,
        default=POLL_MINUTES,
        help="the time between two polls",
    )
    subparser.add_argument("--files-per-batch", **batch_size_kwargs)

    add_command("reconcile", _reconcile, "warehouse")

    subparser = add_command("backfill", _backfill)
    subparser.add_argument("landing", nargs="+", help="folders of landed files")
    subparser.add_argument("warehouse", help="the warehouse folder")
    subparser.add_argument(
        "--as-of", **timestamp_kwargs, help="the clock, by default now"
    )

    subparser = add_command("compact", _compact, "landing", "warehouse")
    subparser.add_argument(
        "--since", type=date.fromisoformat, help="skip the folders of older polls"
    )
    subparser.add_argument("--files-per-batch", **batch_size_kwargs)

    subparser = add_command("dashboard", _dashboard, "warehouse")
    subparser.add_argument(
        "--timescale", type=Period.parse, default="Hour", help="Hour, Day or Week"
    )
    subparser.add_argument(
        "--as-of", **timestamp_kwargs, help="the clock, by default now"
    )

    subparser = add_command("query", _query)
    subparser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    subparser.add_argument("data_dir", help="the folder of input tables")
    subparser.add_argument(
        "--as-of", **timestamp_kwargs, help="the clock, for queries over a period"
    )
    subparser.add_argument(
        "--learn-until", **timestamp_kwargs, help="the end of a model's learning rows"
    )
    subparser.add_argument(
        "--out-dir", help="where to keep the tables that the query stores"
    )
    return parser
