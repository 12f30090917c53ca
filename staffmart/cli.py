"""Command-line interface. Commands print their result and exit with status 1 if a check fails."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from staffmart.errors import SourceError, StaffmartError
from staffmart.history.employee_table import MergedFacts
from staffmart.history.growing_dimension import IncrementalDimension
from staffmart.history.industry_report import IndustryReport
from staffmart.history.merged_star import merge_into_star
from staffmart.operators.cleaning import drop_duplicate_rows
from staffmart.plans import layout, warehouse_load
from staffmart.plans.daily_run import RetryPolicy, run_daily
from staffmart.plans.employee_master import run_employee_master
from staffmart.plans.exploration import run_exploration
from staffmart.plans.gated_run import run_with_quality_gate
from staffmart.plans.star_etl import LAYOUTS, run_star_etl
from staffmart.quality import delivery, warehouse
from staffmart.queries import QUERIES
from staffmart.schema import CHANGE_COLUMNS, RECORD_COLUMNS
from staffmart.session import build_session
from staffmart.sources.catalog import CatalogWarehouse
from staffmart.sources.csv_files import list_files
from staffmart.sources.jdbc import JdbcWarehouse
from staffmart.sources.landing import Landing
from staffmart.sources.star_store import StarStore
from staffmart.sources.tables import read_typed
from staffmart.sources.warehouse import DEFAULT_NAMESPACE
from staffmart.streaming.csv_to_star import CsvToStar
from staffmart.streaming.employees import CurrentEmployees, ReplacementAlerts
from staffmart.streaming.pay_check import PayCheck
from staffmart.streaming.trends import ChangeWindows, StatusTrend

log = logging.getLogger(__name__)

_MERGED_TABLES = {
    "facts": MergedFacts,
    "dim-job": IncrementalDimension,
    "industries": IndustryReport,
}
_STREAM_JOBS = {
    "csv-to-star": CsvToStar,
    "status-trend": StatusTrend,
    "change-windows": ChangeWindows,
    "current-employees": CurrentEmployees,
    "replacement-alerts": ReplacementAlerts,
    "pay-check": PayCheck,
}

_ARGUMENTS = {
    "source": {"help": "CSV file, folder or glob"},
    "root": {"help": "folder that holds the job's tables"},
    "url": {"help": "JDBC URL of the warehouse"},
    "table": {"choices": _MERGED_TABLES},
    "job": {"choices": _STREAM_JOBS},
    "feed": {"help": "folder to watch"},
    "extract": {"help": "Parquet table of employee records"},
    "changes": {"help": "Parquet table of changes"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "see the command 'queries'",
    },
    "data_dir": {"help": "folder of raw tables"},
    "day": {"type": date.fromisoformat, "help": "date of the extract"},
    "--layout": {"choices": LAYOUTS, "default": "declared"},
    "--min-record-share": {"type": float, "default": 0.8},
    "--max-gap-rise": {"type": float, "default": 0.1},
    "--max-files": {
        "type": int,
        "help": "most files per table; each is written by one task",
    },
    "--run-id": {
        "help": "a restart under the same id skips the tables that were finished"
    },
    "--retries": {"type": int, "default": RetryPolicy.retries},
    "--retry-delay": {
        "type": float,
        "default": RetryPolicy.delay_seconds,
        "help": "in seconds",
    },
    "--namespace": {"default": DEFAULT_NAMESPACE},
    "--location": {"help": "where a new namespace keeps its data"},
    "--properties": {
        "type": Path,
        "help": "JSON file of connection properties, such as the login",
    },
    "--strict": {"action": "store_true", "help": "fail unless all tables are usable"},
    "--every": {"help": "keep watching at this interval, such as '5 minutes'"},
    "--output": {
        "help": "new folder to store the result in as Parquet, instead of printing it"
    },
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_command("star-etl", "source", "root", "--max-files", "--run-id", "--layout")
def _star_etl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """build the Parquet star from CSV files"""
    options = {
        "max_files": args.max_files,
        "run_id": args.run_id,
        "layout": args.layout,
    }
    return run_star_etl(spark, args.source, args.root, **options)


@_command("merge-star", "changes", "root")
def _merge_star(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge changes into a star that was stored with --layout mergeable"""
    changes = read_typed(spark, args.changes, CHANGE_COLUMNS)
    log.info(
        "%d employees changed", merge_into_star(StarStore(spark, args.root), changes)
    )


@_command("gated-run", "extract", "day", "root", "--min-record-share", "--max-gap-rise")
def _run_with_quality_gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """replace the star unless the extract has far fewer records or more gaps than the last"""
    extract = read_typed(spark, args.extract, RECORD_COLUMNS)
    report = run_with_quality_gate(
        extract, args.day, args.root, args.min_record_share, args.max_gap_rise
    )
    if report.failed_checks:
        raise SourceError(
            f"the extract failed the checks of {', '.join(report.failed_checks)}"
        )


@_command("employee-master", "extract", "root")
def _employee_master(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """keep one record per employee, and store their star"""
    return run_employee_master(
        read_typed(spark, args.extract, RECORD_COLUMNS), args.root
    )


@_command("daily-run", "source", "root", "--max-files", "--retries", "--retry-delay")
def _daily_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """check the source, build the star and check the output, with retries"""
    retry = RetryPolicy(args.retries, args.retry_delay)
    return run_daily(
        spark, args.source, args.root, max_files=args.max_files, retry=retry
    )


@_command("explore", "source", "root")
def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """look at CSV files, report on them and store their star"""
    return run_exploration(spark, args.source, args.root)


@_command("load", "root", "--namespace", "--location")
def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """publish the stored star as catalog tables"""
    return warehouse_load.run_catalog_load(
        spark, args.root, args.namespace, args.location
    )


@_command("load-jdbc", "root", "url", "--namespace", "--properties")
def _load_jdbc(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """publish the stored star to a SQL database"""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    target = JdbcWarehouse(spark, args.url, args.namespace, properties)
    return warehouse_load.run_jdbc_load(StarStore(spark, args.root), target)


@_command("csv-to-warehouse", "source", "root", "--namespace", "--location")
def _csv_to_warehouse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """star-etl and load in one"""
    return warehouse_load.run_csv_to_warehouse(
        spark, args.source, args.root, args.namespace, args.location
    )


@_command("csv-to-joinable-warehouse", "source", "root", "--namespace", "--location")
def _csv_to_joinable_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """publish CSV files as a star with surrogate keys, and verify its joins"""
    return warehouse_load.run_csv_to_joinable_warehouse(
        spark, args.source, args.root, args.namespace, args.location
    )


@_command("changes-to-warehouse", "changes", "root", "--namespace", "--location")
def _changes_to_warehouse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """merge-star and load in one"""
    changes = read_typed(spark, args.changes, CHANGE_COLUMNS)
    return warehouse_load.run_changes_to_warehouse(
        changes, args.root, args.namespace, args.location
    )


@_command("check-source", "source")
def _check_source(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """tell which CSV files can be loaded"""
    return delivery.check_files(list_files(spark, args.source))


@_command("infer-schema", "source")
def _infer_schema(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """list each CSV file's columns and their types"""
    schemas = delivery.infer_schemas(Landing.from_csv(spark, args.source))
    return schemas.orderBy("file_id", "column_no")


@_command("quarantine-lines", "source", "root")
def _quarantine_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """store faulty CSV lines apart from the typed others"""
    lines = delivery.quarantine_lines(Landing.from_csv(spark, args.source), args.root)
    return lines.quarantined.groupBy("reason").count()


@_command("audit", "root", "--strict")
def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """list the state, rows and files of the stored tables"""
    return warehouse.audit_folders(StarStore(spark, args.root), strict=args.strict)


@_command("reconcile", "root", "--namespace")
def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """compare the stored star with its catalog tables"""
    return warehouse.reconcile(
        StarStore(spark, args.root), CatalogWarehouse(spark, args.namespace)
    )


@_command("compact", "root", "--max-files")
def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """rewrite the stored tables into fewer files, by default one per 128 MiB"""
    return layout.compact_star(StarStore(spark, args.root), args.max_files)


@_command("start-table", "table", "extract", "root")
def _init_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """make an incremental table from a full extract"""
    table = _MERGED_TABLES[args.table](spark, args.root)
    table.load(read_typed(spark, args.extract, RECORD_COLUMNS))


@_command("merge", "table", "changes", "root")
def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge changes into an incremental table"""
    table = _MERGED_TABLES[args.table](spark, args.root)
    log.info(
        "%d changes took effect",
        table.merge(read_typed(spark, args.changes, CHANGE_COLUMNS)),
    )


@_command("pay-benchmark", "extract", "root")
def _pay_benchmark(spark: SparkSession, args: argparse.Namespace) -> None:
    """store the usual salaries that the pay-check stream compares with"""
    records = drop_duplicate_rows(read_typed(spark, args.extract, RECORD_COLUMNS))
    PayCheck.store_benchmark(records, args.root)


@_command("stream", "job", "feed", "root", "--every")
def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """work off the new files in a folder, resuming from saved progress"""
    _STREAM_JOBS[args.job](spark, args.feed, args.root).run(args.every)


@_command("query", "name", "data_dir", "--output")
def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """run a ready-made query on a folder of raw tables"""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return None


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staffmart", description="Workforce ETL on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("staffmart").setLevel(logging.INFO)
    spark_conf = {
        key: value for key, _, value in (item.partition("=") for item in args.conf)
    }
    spark = build_session(f"staffmart {args.command}", args.master, spark_conf)
    handler, _ = _COMMANDS[args.command]
    try:
        result = handler(spark, args)
    except StaffmartError as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(args.show, truncate=60)
    return 0
