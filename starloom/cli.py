"""The command line: one subcommand for each job that a scheduler or an analyst starts."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import ConcurrentCommitError, ConstraintError, LoadOrderError
from starloom.functions.dates import DATE_KEY_EPOCH, Period
from starloom.maintenance.archive import archive_facts
from starloom.maintenance.files import compact, partition_sizes
from starloom.maintenance.upkeep import run_maintenance
from starloom.model.star import FACT_INVENTORY, FACT_SALES, PRODUCT
from starloom.plans.direct_load import run_direct_load
from starloom.plans.full_load import run_full_load, run_late_lines_load
from starloom.plans.inventory import fill_on_order
from starloom.plans.nightly_load import run_nightly_load
from starloom.plans.run import Audit, LoadRun
from starloom.plans.staged_load import run_staged_load
from starloom.quality.checks import SOURCE_CHECKS, run_check
from starloom.queries.catalog import all_queries
from starloom.reports.views import publish_star
from starloom.session import session_builder
from starloom.sources.extracts import Extracts
from starloom.sources.rows import union_with_table_name
from starloom.sources.warehouse import Warehouse
from starloom.streaming import staging, star, totals
from starloom.streaming.runner import Feed

log = logging.getLogger(__name__)

LOAD_JOBS = {
    "full": run_full_load,
    "nightly": run_nightly_load,
    "staged": run_staged_load,
    "direct": run_direct_load,
    "late-lines": run_late_lines_load,
}

STREAMING_JOBS = {
    "sales": lambda feed, extracts, run: star.stream_order_sales(feed, extracts, run),
    "inventory": lambda feed, extracts, run: star.stream_inventory(feed, run),
    "products": lambda feed, extracts, run: star.stream_dimension(
        feed, extracts, PRODUCT
    ),
    "web-items": lambda feed, extracts, run: staging.stream_paired_items(feed),
    "hourly-sales": lambda feed, extracts, run: totals.stream_hourly_sales(feed),
    "stock-levels": lambda feed, extracts, run: totals.stream_stock_levels(feed),
}


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the extracts into the warehouse, recording each step in the audit table."""
    extracts = Extracts(spark, options.source)
    warehouse = Warehouse(spark, options.warehouse)
    for name in options.require:
        run_check(warehouse, SOURCE_CHECKS[name](extracts)).enforce()
    with Audit(warehouse) as audit:
        settings = {"on_step": audit.record, "calendar": _get_calendar_period(options)}
        LOAD_JOBS[options.kind](extracts, warehouse, options.day, **settings)
    if options.on_order:
        fill_on_order(warehouse, extracts["inventory_transactions"])


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the files that arrive in an inbox."""
    feed = Feed(
        options.inbox, Warehouse(spark, options.warehouse), interval=options.interval
    )
    run = LoadRun.start(
        feed.warehouse, options.day, calendar=_get_calendar_period(options)
    )
    STREAMING_JOBS[options.kind](
        feed, Extracts(spark, options.source), run
    ).awaitTermination()


def check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check the extracts, store the findings, and fail if there are any."""
    extracts = Extracts(spark, options.source)
    warehouse = Warehouse(spark, options.warehouse)
    verdicts = [
        run_check(warehouse, SOURCE_CHECKS[name](extracts)) for name in options.only
    ]
    for verdict in verdicts:
        verdict.enforce()


def maintain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Archive and compact both facts, and profile and validate the sales."""
    warehouse = Warehouse(spark, options.warehouse)
    archive_facts(warehouse, FACT_INVENTORY, options.cutoff)
    compact(warehouse, FACT_INVENTORY)
    _write_or_show(
        run_maintenance(warehouse, options.cutoff).orderBy("year", "tier"), options
    )


def sizes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the rows, files and bytes of each month of both facts."""
    warehouse = Warehouse(spark, options.warehouse)
    months = {
        fact.name: partition_sizes(warehouse, fact)
        for fact in (FACT_SALES, FACT_INVENTORY)
    }
    _write_or_show(
        union_with_table_name(months).orderBy("table_name", "year_month"), options
    )


def unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders and commit files that a retention job can safely delete."""
    warehouse = Warehouse(spark, options.warehouse)
    min_age = timedelta(days=options.days)
    for path in warehouse.unused_folders(min_age) + warehouse.unused_commits(min_age):
        print(path)


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement over the star's tables and views."""
    publish_star(Warehouse(spark, options.warehouse))
    _write_or_show(spark.sql(options.statement), options)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on the extracts."""
    _write_or_show(all_queries()[options.name](spark, options.source), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, not on a cluster"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    source, warehouse, run, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source.add_argument(
        "--source", required=True, help="folder of <table>.parquet extracts"
    )
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    run.add_argument(
        "--day", type=date.fromisoformat, default=date.today(), help="the run's day"
    )
    run.add_argument(
        "--years", type=int, nargs=2, metavar=("FIRST", "LAST"), help="the calendar"
    )
    output.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    output.add_argument(
        "--show", type=int, default=100, help="rows to print without --output"
    )

    def add(job: Callable, *groups: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command = commands.add_parser(job.__name__, help=job.__doc__, parents=groups)
        command.set_defaults(job=job)
        return command

    checks = {"nargs": "+", "choices": SOURCE_CHECKS}
    loading = add(load, source, warehouse, run)
    loading.add_argument("kind", choices=LOAD_JOBS)
    loading.add_argument(
        "--require", **checks, default=[], help="checks that must pass first"
    )
    loading.add_argument(
        "--on-order", action="store_true", help="then fill quantity_on_order"
    )
    streaming = add(stream, source, warehouse, run)
    streaming.add_argument("kind", choices=STREAMING_JOBS)
    streaming.add_argument(
        "--inbox", required=True, help="folder with a subfolder per table"
    )
    streaming.add_argument(
        "--interval", help="keep running, and look for files this often"
    )
    add(check, source, warehouse).add_argument(
        "--only", **checks, default=list(SOURCE_CHECKS)
    )
    upkeep = add(maintain, warehouse, output)
    upkeep.add_argument(
        "--cutoff", type=date.fromisoformat, required=True, help="first live day"
    )
    add(sizes, warehouse, output)
    retention = add(unused, warehouse)
    retention.add_argument(
        "--days", type=float, default=7, help="more than any job or read takes"
    )
    add(sql, warehouse, output).add_argument("statement")
    add(query, source, output).add_argument(
        "name", choices=all_queries(), metavar="name"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if the data or another writer stopped it."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(options.local_cores).getOrCreate()
    )
    try:
        options.job(spark, options)
    except (ConstraintError, LoadOrderError, ConcurrentCommitError) as error:
        log.error("%s", error)
        return 1
    return 0


def _get_calendar_period(options: argparse.Namespace) -> Period:
    """The years that were asked for, or else all from the first keyed day through the run's."""
    return Period.years(*(options.years or (DATE_KEY_EPOCH.year, options.day.year)))


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
