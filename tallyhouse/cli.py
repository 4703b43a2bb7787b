"""Load sales XML, refresh the warehouse and write the report, from the command line."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import facts, reports
from tallyhouse.plans import (
    load,
    members,
    migration,
    quarantine,
    repairs,
    report,
    warehouse,
)
from tallyhouse.plans.increments import load_increment
from tallyhouse.queries.catalog import get_named_queries
from tallyhouse.queries.workspace import REPORT_PRODUCT, REPORT_YEAR
from tallyhouse.schemas import (
    LOAD_LOG,
    RECOVERED_RECORDS,
    REP_FACTS,
    REPORT_MONTHLY,
    REPORT_TOP_REPS,
)
from tallyhouse.session import build_session
from tallyhouse.sources.database import Database
from tallyhouse.sources.drop_folder import read_drop_folder, stream_drop_folder
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import TableSource
from tallyhouse.streaming.ingest import ingest_files

_CONNECTION_FILE_HELP = (
    'a .json file with a JDBC "url", connection properties and "columns"'
)


def _show(title: str, df: DataFrame, lines: int = 10_000) -> None:
    print(title)
    df.show(lines, truncate=60)


def _show_load_log(store: TableStore) -> None:
    log = store.read(LOAD_LOG).selectExpr(
        "status", "1 AS files", "record_count", "loaded_count"
    )
    _show(
        "Files in the load log",
        log.groupBy("status").sum().toDF(*log.columns).orderBy("status"),
    )


def _build_feed(args: argparse.Namespace) -> load.Feed:
    tag = None if args.record_tag == "*" else args.record_tag
    return load.Feed(args.pattern, replace(load.STANDARD_FEED.layout, tag=tag))


def _open_database(spark: SparkSession, connection_file: str) -> Database:
    config = json.loads(Path(connection_file).read_text())
    columns = config.pop("columns", {})
    properties = {name: str(value) for name, value in config.items()}
    return Database(spark, properties.pop("url"), properties, columns=columns)


def _open_source(spark: SparkSession, location: str) -> TableSource:
    if location.endswith(".json"):
        return _open_database(spark, location)
    store = TableStore(spark, location)
    if store.latest().version == 0:
        raise SystemExit(f"There are no tables at {location}.")
    return store


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the normalized tables from a folder of XML files."""
    _show_load_log(
        load.load_folder(spark, args.drop_folder, args.tables, _build_feed(args))
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the roster and load new files in resumable batches."""
    files = read_drop_folder(spark, args.drop_folder)
    store = TableStore(spark, args.tables)
    members.upsert_reps(members.read_roster(files), store)
    if args.retry_malformed:
        quarantine.requeue_malformed_files(store)
    load.load_new_files(files, store, args.files_per_batch, _build_feed(args))
    _show_load_log(store)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the roster, then stream sales files in arrival order."""
    store = TableStore(spark, args.tables)
    members.upsert_reps(
        members.read_roster(read_drop_folder(spark, args.drop_folder)), store
    )
    files = stream_drop_folder(spark, args.drop_folder, args.files_per_batch)
    ingest_files(files, store, _build_feed(args), args.every).awaitTermination()
    _show_load_log(store)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back resent files, recover skipped records, or merge customer name variants."""
    files = read_drop_folder(spark, args.drop_folder)
    store = TableStore(spark, args.tables)
    if args.unload_resent:
        repairs.unload_resent_files(files, store, _build_feed(args))
    if args.recover:
        repairs.recover_records(files, store, _build_feed(args))
        load_increment(store.read(RECOVERED_RECORDS), store)
    if args.merge_customers:
        repairs.merge_customers(store)
    _show_load_log(store)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild and reconcile both fact tables, then run the standard reports."""
    source = _open_source(spark, args.tables)
    target = TableStore(spark, args.warehouse)
    if args.touched_years:
        for table in warehouse.FACT_TABLES:
            warehouse.refresh_changed_years(source, target, table)
    else:
        warehouse.refresh_facts(source, target)
    warehouse.reconcile(source, target)
    fact_dfs = [target.read(table) for table in warehouse.FACT_TABLES]
    _show("Some facts", facts.preview(*fact_dfs))
    report_df = reports.build_standard_reports(*fact_dfs, args.year, args.product)
    _show(f"Answers for {args.year}", report_df.orderBy("answer", "item"))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite both fact tables, or the four normalized tables, in a relational database."""
    publish = migration.publish_tables if args.normalized else migration.publish_facts
    publish(_open_source(spark, args.warehouse), _open_database(spark, args.database))


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the sales report from the stored rep facts."""
    source = _open_source(spark, args.warehouse)
    output = TableStore(spark, args.output)
    report.write_report(source, output, args.top)
    _show("Top reps", output.read(REPORT_TOP_REPS).orderBy("line_no"))
    _show("Total sold per month", output.read(REPORT_MONTHLY).orderBy("line_no"))
    yearly_top_reps = reports.top_reps_per_year(source.read(REP_FACTS), args.top)
    _show("Top reps of each year", yearly_top_reps.orderBy("year", "rank"))
    _show(
        "Peaks and lows",
        reports.monthly_summary(output.read(REPORT_MONTHLY)).orderBy("year"),
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    result = get_named_queries()[args.name](spark, args.data, **dict(args.set))
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(args.name, result, lines=50)


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **positionals: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for arg_name, help_text in positionals.items():
            sub.add_argument(arg_name, help=help_text)
        return sub

    def add_load_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        sub = add_command(
            name, handler, drop_folder="the XML files", tables="the store to load into"
        )
        sub.add_argument(
            "--pattern", default=load.STANDARD_FEED.pattern, help="sales file names"
        )
        sub.add_argument(
            "--record-tag", default=load.STANDARD_FEED.layout.tag, help="or '*'"
        )
        return sub

    add_load_command("load", _load)
    sub = add_load_command("resume", _resume)
    sub.add_argument("--files-per-batch", type=int, default=load.FILES_PER_BATCH)
    sub.add_argument(
        "--retry-malformed", action="store_true", help="read such files again"
    )
    sub = add_load_command("ingest", _ingest)
    sub.add_argument("--files-per-batch", type=int, default=load.FILES_PER_BATCH)
    sub.add_argument("--every", help="keep running at an interval such as '1 minute'")
    sub = add_load_command("repair", _repair)
    for flag in ("--unload-resent", "--recover", "--merge-customers"):
        sub.add_argument(flag, action="store_true")

    source_help = f"a store, or {_CONNECTION_FILE_HELP}"
    sub = add_command(
        "warehouse", _warehouse, tables=source_help, warehouse="the store for the facts"
    )
    sub.add_argument("--year", type=int, default=REPORT_YEAR)
    sub.add_argument("--product", default=REPORT_PRODUCT)
    sub.add_argument(
        "--touched-years", action="store_true", help="skip years without new sales"
    )
    sub = add_command(
        "publish", _publish, warehouse=source_help, database=_CONNECTION_FILE_HELP
    )
    sub.add_argument(
        "--normalized", action="store_true", help="the four tables, not the facts"
    )
    sub = add_command(
        "report", _report, warehouse=source_help, output="the store for the report"
    )
    sub.add_argument("--top", type=int, default=5, help="how many reps to list")

    sub = add_command("query", _query)
    sub.add_argument("name", choices=sorted(get_named_queries()), metavar="name")
    sub.add_argument("data", help="a folder of <table>.parquet inputs")
    sub.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    sub.add_argument("--save", help="write the whole result to this new Parquet folder")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(spark or build_session(), args)
