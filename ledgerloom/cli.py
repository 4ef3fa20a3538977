"""The command line. Each command runs one job, and shows or saves its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.coverage.audit import SEARCH_TERMS
from ledgerloom.plans.audit import run_audit
from ledgerloom.plans.extract import extract_wide_files, import_wide_files, run_extract
from ledgerloom.plans.load import DeliveryLoad
from ledgerloom.plans.publish import Snapshot, publish_to_database
from ledgerloom.plans.strict import append_valid_batches
from ledgerloom.quality.filings import reconcile
from ledgerloom.query_index import all_queries
from ledgerloom.reports.overview import statement_summary
from ledgerloom.reports.view import register_views, read_reporting_view
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import FACT_KEY, FILINGS, REGISTRY, RESPONSES, STATEMENT_TYPES
from ledgerloom.session import build_session
from ledgerloom.sources.data_folder import DataFolder, read_reference_table
from ledgerloom.sources.database import Database
from ledgerloom.sources.headed_csv import write_csv
from ledgerloom.sources.raw_files import Delivery, find_delivery, read_delivery
from ledgerloom.sources.stored_table import StoredTable
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.sources.wide_files import write_wide_files

type Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_QUERY_OPTIONS = ("output_dir", "start", "end", "tickers", "schema")


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the listed queries on a data folder."""
    query = all_queries()[args.query]
    options = {name: value for name in _QUERY_OPTIONS if (value := getattr(args, name))}
    if unknown := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.query} takes no {', '.join(sorted(unknown))}")
    return query(spark, args.data, **options)


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on the three warehouse tables and the view financials."""
    register_views(DataFolder(spark, args.data))
    return spark.sql(args.statement)


def extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn the provider's responses into raw CSV files; failed companies are shown first."""
    responses = spark.read.schema(RESPONSES.ddl).parquet(args.responses)
    registry = read_reference_table(spark, args.registry, REGISTRY)
    return _sort_failures_first(
        run_extract(responses, registry, args.output, args.types).report
    )


def unpivot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn wide CSV or Parquet files, with a column per period, into raw CSV files."""
    registry = read_reference_table(spark, args.registry, REGISTRY)
    return _sort_failures_first(
        extract_wide_files(args.wide, registry, args.output).report
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the cells of wide files, and quarantine those that can't be read."""
    cells = import_wide_files(spark, args.wide, args.output)
    return (
        cells.groupBy("statement_type", "status")
        .count()
        .orderBy("statement_type", "status")
    )


def audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit which line items the companies of a raw delivery share."""
    findings = run_audit(spark, _load_delivery(spark, args), args.output, args.terms)
    return findings["inputs"].join(findings["summary"], "statement_type", "left")


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a raw delivery into a warehouse, or finish a load that was interrupted."""
    labels = DataFolder(spark, args.labels)
    sector_map = labels.sector_map
    core_metrics = labels.core_metrics
    delivery = _load_delivery(spark, args)
    warehouse = Warehouse.open(spark, args.warehouse)
    job = DeliveryLoad(warehouse, delivery, sector_map, core_metrics, args.delivery)
    if args.strict:
        job.run(stop_after="core_metrics")
        return append_valid_batches(warehouse, delivery)
    job.run()
    return job.report()


def snapshot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the stored snapshot of the reporting view."""
    stored = Snapshot(spark, args.output)
    stored.refresh(read_reporting_view(DataFolder(spark, args.data)))
    return stored.summary()


def export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the stored statements as wide CSV files, with a column per period."""
    facts = DataFolder(spark, args.data).facts
    write_wide_files(facts, args.output)
    return facts.groupBy("statement_type").count()


def publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the warehouse and its view to a relational database."""
    lines = Path(args.properties).read_text().splitlines() if args.properties else []
    properties = dict(line.split("=", 1) for line in lines if line.strip())
    database = Database(spark, args.url, properties, args.connections)
    publish_to_database(DataFolder(spark, args.data), database)
    return statement_summary(database.read_view())


def verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile the stored figures with exchange filings; disagreements are shown first."""
    data = DataFolder(spark, args.data)
    filings = spark.read.schema(FILINGS.ddl).parquet(args.filings)
    lines = reconcile(data.facts, data.companies, filings)
    return lines.orderBy(
        F.col("status") == "no_filing", F.col("status") == "confirmed", *FACT_KEY
    )


def _sort_failures_first(report: DataFrame) -> DataFrame:
    return report.orderBy(F.col("status") == "ok", "ticker")


def _load_delivery(spark: SparkSession, args: argparse.Namespace) -> Delivery:
    paths = {kind: path for kind in STATEMENT_TYPES if (path := getattr(args, kind))}
    if bool(paths) == bool(args.raw):
        raise SystemExit("name either the folder --raw or the single statement files")
    return read_delivery(spark, paths) if paths else find_delivery(spark, args.raw)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True)
    commands.add_parser("list", help="List the queries that run can run.")
    unused = commands.add_parser(
        "unused", help="List the folders that a table no longer reads."
    )
    unused.add_argument("table", help="folder of a table that a job wrote")

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--save", metavar="PATH", help="new folder for all rows: Parquet or *.csv"
    )
    result.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    result.add_argument(
        "--fail-if", metavar="SQL", help="exit with an error if a row meets this"
    )
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument("--data", required=True, help="data folder or warehouse")
    raw = argparse.ArgumentParser(add_help=False)
    raw.add_argument("--raw", help="folder with the raw statements")
    for kind in STATEMENT_TYPES:
        raw.add_argument(f"--{kind}", help=f"CSV or Parquet with the {kind} statements")

    def add(command: Command, *shared: argparse.ArgumentParser) -> Callable:
        about = {"help": command.__doc__, "description": command.__doc__}
        options = commands.add_parser(
            command.__name__, parents=[*shared, result], **about
        )
        options.set_defaults(command=command)
        return options.add_argument

    option = add(run, data)
    option("query", choices=all_queries(), metavar="QUERY")
    option("--output", dest="output_dir", help="where a job writes its tables")
    option(
        "--start", type=date.fromisoformat, help="first day of a report's date range"
    )
    option("--end", type=date.fromisoformat, help="last day of a report's date range")
    option(
        "--tickers", nargs="+", help="companies to narrow the profitability report to"
    )
    option("--schema", help="the catalog schema to publish to")

    add(sql, data)("statement")

    option = add(extract)
    option("--responses", required=True, help="Parquet with the provider's responses")
    option(
        "--registry", required=True, help="CSV or Parquet with the companies to extract"
    )
    option("--output", required=True, help="folder for the raw CSV files")
    option("--types", nargs="+", choices=STATEMENT_TYPES, default=STATEMENT_TYPES)

    option = add(unpivot)
    option(
        "--wide", required=True, help="folder of CSV files, or of Parquet if so named"
    )
    option(
        "--registry", required=True, help="CSV or Parquet with the companies to extract"
    )
    option("--output", required=True, help="folder for the raw CSV files")

    option = add(ingest)
    option(
        "--wide", required=True, help="folder of CSV files, or of Parquet if so named"
    )
    option("--output", required=True, help="folder for the cells and their quarantine")

    option = add(audit, raw)
    option("--output", required=True, help="folder for the audit's tables")
    option(
        "--terms",
        nargs="+",
        default=SEARCH_TERMS,
        help="what to search the item names for",
    )

    option = add(load, raw)
    option(
        "--warehouse", required=True, help="folder of the warehouse, created if need be"
    )
    option(
        "--labels", default=".", help="folder with sector_map and core_metrics, if any"
    )
    option(
        "--delivery",
        metavar="NAME",
        help="what to record the delivery as; else a fingerprint",
    )
    option("--strict", action="store_true", help="refuse a whole file for one bad row")

    add(snapshot, data)("--output", required=True, help="folder of the snapshot")

    add(export, data)(
        "--output", required=True, help="new folder for the wide CSV files"
    )

    option = add(publish, data)
    option("--url", required=True, help="JDBC URL")
    option(
        "--properties",
        metavar="FILE",
        help="connection properties, one name=value per line",
    )
    option("--connections", type=int, default=Database.connections)

    add(verify, data)("--filings", required=True, help="Parquet with the filed figures")
    return parser


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.fail_if:
        result = pin(result)
    if args.save and args.save.endswith(".csv"):
        write_csv(result, args.save, overwrite=False)
    elif args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)
    if args.fail_if and (n_rows := result.filter(args.fail_if).count()):
        raise SystemExit(f"{n_rows} rows meet the condition {args.fail_if}")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command line, by default with the process's own arguments."""
    args = _build_parser().parse_args(arguments)
    if args.name == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return
    if args.name == "unused":
        for folder in StoredTable(build_session(), args.table).unused_folders():
            print(folder)
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    _output_result(args.command(build_session(), args), args)
