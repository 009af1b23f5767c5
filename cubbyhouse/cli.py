"""Command-line interface. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import asdict, fields
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from cubbyhouse.catalog import QUERIES
from cubbyhouse.jobs.catch_up import catch_up, catch_up_warehouse
from cubbyhouse.jobs.drift import audit_placements, drift_batch
from cubbyhouse.jobs.nightly import DAILY_TABLES, changes_per_month, load_warehouse
from cubbyhouse.jobs.placements import extract_changes, merge_placements
from cubbyhouse.jobs.restate import restate_attendance
from cubbyhouse.jobs.source_load import load_from_database, load_report_from_database
from cubbyhouse.operators.associations import Selection
from cubbyhouse.plans.register import Register
from cubbyhouse.report.model import REPORT_FACTS, load_report, table_sizes
from cubbyhouse.report.restatements import restated_rows
from cubbyhouse.report.selections import (
    REPORT_LINKS,
    get_selected_rows,
    load_linked_tables,
)
from cubbyhouse.report.serving import publish_report
from cubbyhouse.session import build_session
from cubbyhouse.settings import ReportDates
from cubbyhouse.sources.database import Database, land_table, quoted
from cubbyhouse.sources.feeds import read_feed, stream_feed
from cubbyhouse.sources.runs import last_run, run_history, runs_backwards
from cubbyhouse.sources.schemas import SchemaError
from cubbyhouse.sources.scratch import temporary_stages
from cubbyhouse.sources.tables import StaleTableError
from cubbyhouse.sources.warehouse import Warehouse
from cubbyhouse.streaming import applications, placements

# JDBC options that are read from the environment, to keep them out of process lists.
CREDENTIAL_VARIABLES = {
    "user": "CUBBYHOUSE_DB_USER",
    "password": "CUBBYHOUSE_DB_PASSWORD",
}
STREAMS = (
    "placements",
    "group_headcounts",
    "application_states",
    "weekly_referrals",
    "referral_notices",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and write its full result to ``--output``, or show a preview if that is not set."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "run":
        for suffix, option in (("_load", "warehouse"), ("_export", "target")):
            if args.name.endswith(suffix) and not getattr(args, option):
                parser.error(
                    f"{args.name} needs --{option}, or what it writes would be lost"
                )
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        _execute(spark or build_session(), args)
    except (FileNotFoundError, SchemaError, StaleTableError) as error:
        raise SystemExit(f"cubbyhouse: {error}") from error


def _execute(spark: SparkSession, args: Namespace) -> None:
    with temporary_stages(spark):
        result = args.handler(spark, args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(40, truncate=False)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job or query by name, such as nightly_load."""
    query = QUERIES[args.name]
    available_kwargs = {
        "dates": _build_report_dates(args),
        "warehouse": args.warehouse,
        "target": args.target,
    }
    query_params = inspect.signature(query).parameters
    return query(
        spark,
        args.source,
        **{
            name: value
            for name, value in available_kwargs.items()
            if name in query_params
        },
    )


def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the nightly load and show the months that it changed."""
    refreshed = load_warehouse(
        Register(spark, args.source, _build_report_dates(args)),
        Warehouse(spark, args.warehouse),
    )
    return changes_per_month(refreshed).filter("rows_removed + rows_added > 0")


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load and query the report from the warehouse's latest completed run."""
    tables = load_report(
        spark,
        args.warehouse,
        args.cutoff,
        args.pinned_day,
        args.through,
        args.loaded_by,
    )
    return spark.sql(args.sql) if args.sql else table_sizes(tables)


def _select(spark: SparkSession, args: Namespace) -> DataFrame:
    """Filter the report by field values and show each value's selection state or a fact table's matching rows."""
    run = last_run(Warehouse(spark, args.warehouse), args.loaded_by)
    selected_values = {}
    for field, _, value in (entry.partition("=") for entry in args.choices):
        selected_values.setdefault(field, []).append(value)
    dates = ReportDates(run.days.last, run.days.first, args.cutoff, args.pinned_day)
    selection = Selection(
        load_linked_tables(run, dates), REPORT_LINKS, selected_values, run.days
    )
    return (
        get_selected_rows(selection, args.table) if args.table else selection.states()
    )


def _restated(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the rows of a stored table that later loads changed for previously reported dates."""
    return restated_rows(
        DAILY_TABLES[args.table], Warehouse(spark, args.warehouse), args.since
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the latest completed run's report to the catalog, for all sessions that share the catalog."""
    table_names = publish_report(
        spark, args.warehouse, args.database, args.cutoff, args.pinned_day
    )
    print(f"published {len(table_names)} tables in {args.database}")


def _runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the warehouse's successful loads, most recent first."""
    return run_history(spark, args.warehouse).orderBy(
        "is_latest", "lastRun", ascending=False
    )


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract and merge the placements that changed since the last load."""
    feed = read_feed(spark, args.source, "placements")
    warehouse = Warehouse(spark, args.warehouse)
    return (
        merge_placements(extract_changes(feed, warehouse).drop("is_new"), warehouse)
        .groupBy("action")
        .count()
    )


def _restate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the source placements and rewrite the affected months of attendance."""
    register = Register(spark, args.source, _build_report_dates(args))
    return restate_attendance(
        register.feed("placements"), register, Warehouse(spark, args.warehouse)
    )


def _catch_up(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Backfill the warehouse after missed nightly loads, or only the missing days of one table."""
    register = Register(spark, args.source, _build_report_dates(args))
    warehouse = Warehouse(spark, args.warehouse)
    if args.table:
        days_added = catch_up(
            DAILY_TABLES[args.table], register, warehouse.dated(args.table)
        )
        print(f"added {days_added} days to {args.table}")
        return None
    return catch_up_warehouse(register, warehouse).filter(
        "rows_before != rows_after OR total_before != total_after"
    )


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a table as files arrive in the source feed folders."""
    warehouse = Warehouse(spark, args.warehouse)
    trigger_interval = args.every

    def read_stream(feed: str) -> DataFrame:
        return stream_feed(
            spark, f"{args.source}/{feed}.parquet", feed, args.files_per_batch
        )

    if args.table == "placements":
        query = placements.start_placements_stream(
            read_stream("placements"), warehouse, trigger_interval
        )
    elif args.table == "group_headcounts":
        query = placements.start_group_headcounts_stream(
            read_stream("placements"), warehouse, args.load_date, trigger_interval
        )
    elif args.table == "application_states":
        query = applications.start_application_states_stream(
            read_stream("application_statuses"), warehouse, trigger_interval
        )
    elif args.table == "weekly_referrals":
        units = read_feed(spark, args.source, "kindergartens")
        query = applications.start_weekly_referrals_stream(
            read_stream("application_statuses"), units, warehouse, trigger_interval
        )
    else:
        headers = read_stream("applications")
        statuses = read_stream("application_statuses")
        query = applications.start_referral_notices_stream(
            headers, statuses, warehouse, trigger_interval
        )
    query.awaitTermination()


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract selected columns and rows of a database table to a landing folder."""
    columns = {
        column: alias or column
        for column, _, alias in (entry.partition("=") for entry in args.columns)
    }
    database = _build_database(args)
    return land_table(
        spark,
        database,
        args.table,
        columns,
        args.landing,
        args.where,
        args.split_by,
        args.readers,
    )


def _fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the eight feeds from the database into the warehouse, loading placements incrementally."""
    tables = dict(entry.split("=", 1) for entry in args.tables)
    return load_from_database(
        spark, _build_database(args), args.warehouse, tables, args.readers
    )


def _night(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch from the database, update the lists and report tables, record the run and load the report."""
    tables = dict(entry.split("=", 1) for entry in args.tables)
    return load_report_from_database(
        spark,
        _build_database(args),
        args.warehouse,
        _build_report_dates(args),
        tables,
        args.readers,
    )


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find placements that differ from the database but that an incremental fetch would miss."""
    findings = audit_placements(
        spark, _build_database(args), args.warehouse, args.table, args.readers
    )
    if args.merge:
        warehouse = Warehouse(spark, args.warehouse)
        merge_placements(drift_batch(warehouse), warehouse)
    return findings


def _unused(spark: SparkSession, args: Namespace) -> None:
    """Print the warehouse data folders that no current table or retained run references."""
    warehouse = Warehouse(spark, args.warehouse)
    for folder in warehouse.unused_folders(
        run.tables for run in islice(runs_backwards(warehouse), args.keep_runs)
    ):
        print(folder)


def _build_database(args: Namespace) -> Database:
    credentials = {
        option: os.environ[env_var]
        for option, env_var in CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    return Database(args.url, credentials)


def _build_report_dates(args: Namespace) -> ReportDates:
    return ReportDates(
        **{field.name: getattr(args, field.name) for field in fields(ReportDates)}
    )


def _build_parser() -> ArgumentParser:
    load_dates, display_dates, warehouse, output, database = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    for name, default in asdict(ReportDates(load_date=date.today())).items():
        date_parser = display_dates if name in ("cutoff", "pinned_day") else load_dates
        flag = "--" + name.replace("_", "-")
        date_parser.add_argument(
            flag, type=date.fromisoformat, default=default, help="default: %(default)s"
        )
    source = ArgumentParser(add_help=False, parents=[load_dates, display_dates])
    source.add_argument(
        "--source", required=True, help="folder with the register's Parquet extracts"
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    output.add_argument("--output", help="new folder for the result, as Parquet")
    database.add_argument("--url", required=True, help="JDBC URL")
    database.add_argument(
        "--readers",
        type=int,
        default=8,
        help="connections at once; default: %(default)s",
    )

    parser = ArgumentParser(
        prog="cubbyhouse", description="Kindergarten enrolment reporting on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "list", help="Describe the jobs and queries that can be run by name."
    )

    def add_command(name: str, handler, *parents: ArgumentParser) -> ArgumentParser:
        subparser = commands.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run = add_command("run", _run, source, output)
    run.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    run.add_argument(
        "--warehouse", help="folder of the stored tables, which a load must have"
    )
    run.add_argument("--target", help="new folder for the text files of an export")

    report = add_command("report", _report, warehouse, display_dates, output)
    report.add_argument(
        "--through",
        type=date.fromisoformat,
        help="the last day; fail if the warehouse ends earlier",
    )
    report.add_argument(
        "--sql", help="a query over the report's tables; default: their sizes"
    )

    select = add_command("select", _select, warehouse, display_dates, output)
    select.add_argument(
        "choices",
        nargs="+",
        metavar="FIELD=VALUE",
        help="repeat a field to choose several values",
    )
    select.add_argument(
        "--table",
        choices=REPORT_FACTS,
        metavar="FACT",
        help="default: the states of all values",
    )
    for subparser in (report, select):
        subparser.add_argument(
            "--loaded-by",
            type=date.fromisoformat,
            help="use the last run with a load date up to this",
        )

    restated = add_command("restated", _restated, warehouse, output)
    restated.add_argument("table", choices=DAILY_TABLES, metavar="table")
    restated.add_argument(
        "--since",
        required=True,
        type=date.fromisoformat,
        help="the load date to compare with",
    )

    publish = add_command("publish", _publish, warehouse, display_dates)
    publish.add_argument(
        "--database",
        default="report",
        help="its name in the catalog; default: %(default)s",
    )

    add_command("runs", _runs, warehouse, output)
    add_command("update", _update, source, warehouse, output)
    add_command("merge", _merge, source, warehouse, output)
    add_command("restate", _restate, source, warehouse, output)
    catch_up_parser = add_command("catch-up", _catch_up, source, warehouse)
    catch_up_parser.add_argument(
        "table",
        nargs="?",
        choices=DAILY_TABLES,
        metavar="table",
        help="default: all that are stored",
    )
    unused = add_command("unused", _unused, warehouse)
    unused.add_argument(
        "--keep-runs",
        type=int,
        default=1,
        help="runs that stay readable; default: %(default)s",
    )

    follow = add_command("follow", _follow, source, warehouse)
    follow.add_argument("table", choices=STREAMS)
    follow.add_argument(
        "--every",
        help="keep running at this interval, like '5 minutes'; default: stop when done",
    )
    follow.add_argument("--files-per-batch", type=int)

    fetch = add_command("fetch", _fetch, database, warehouse, output)
    night = add_command(
        "night", _night, database, warehouse, load_dates, display_dates, output
    )
    for subparser in (fetch, night):
        subparser.add_argument(
            "--tables",
            nargs="+",
            default=[],
            help="FEED=TABLE for each table that is named differently",
        )

    audit = add_command("audit", _audit, database, warehouse, output)
    audit.add_argument(
        "--table", default=quoted("placements"), help="as the database's SQL spells it"
    )
    audit.add_argument(
        "--merge",
        action="store_true",
        help="also merge what is found into the stored placements",
    )

    extract = add_command("extract", _extract, database, output)
    extract.add_argument(
        "--table", required=True, help="as the database's SQL spells it"
    )
    extract.add_argument(
        "--columns", required=True, nargs="+", help="each as COLUMN or COLUMN=NEW_NAME"
    )
    extract.add_argument(
        "--where", default="1 = 1", help="a condition in the database's SQL"
    )
    extract.add_argument(
        "--split-by",
        nargs="+",
        help="number or date columns by which readers share the rows",
    )
    extract.add_argument(
        "--landing",
        required=True,
        help="folder of the landed table; SOURCE/FEED makes it a feed",
    )
    return parser
