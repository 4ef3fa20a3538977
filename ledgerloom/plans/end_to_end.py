"""End-to-end pipeline: extract, audit, load, view and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.measures import calendar_year, margin_measures
from ledgerloom.plans.audit import run_audit
from ledgerloom.plans.extract import run_extract
from ledgerloom.plans.load import (
    REJECTED_COMPANIES,
    REJECTED_ROWS,
    DeliveryLoad,
    parse_delivery,
)
from ledgerloom.reports.sheets import RESULT_ITEMS, build_dashboard_marks
from ledgerloom.reports.view import filter_core_rows, read_core_view
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import RESPONSES, STAR_SCHEMA
from ledgerloom.sources.data_folder import DataFolder
from ledgerloom.sources.raw_files import read_delivery
from ledgerloom.sources.stored_table import replace_tables
from ledgerloom.sources.warehouse import Warehouse


def rebuild_from_responses(inputs: DataFolder, output_dir: str) -> DataFrame:
    """Rebuild ``raw``, ``audit``, ``warehouse`` and ``reports`` under ``output_dir``.

    Returns the yearly net margins. The warehouse is cleared on every run, so the result depends
    only on the inputs, and not on state left by an earlier run. The raw files are read once and
    shared by the audit and the load.
    """
    spark = inputs.spark
    extract = run_extract(inputs.read(RESPONSES), inputs.registry, f"{output_dir}/raw")
    delivery = read_delivery(spark, extract.paths)
    parsed = parse_delivery(delivery)
    run_audit(spark, delivery, f"{output_dir}/audit", parsed=parsed)

    warehouse = Warehouse(spark, f"{output_dir}/warehouse")
    for table in (*STAR_SCHEMA, REJECTED_COMPANIES, REJECTED_ROWS):
        warehouse.stored(table).clear()
    load = DeliveryLoad(warehouse, delivery, inputs.sector_map, inputs.core_metrics)
    load.run(parsed=parsed)

    view = pin(read_core_view(warehouse))
    reports = {
        "load": load.report(),
        "yearly_margins": _compute_yearly_margins(view),
        **build_dashboard_marks(view, inputs.aliases),
    }
    return replace_tables(reports, f"{output_dir}/reports")["yearly_margins"]


def _compute_yearly_margins(view: DataFrame) -> DataFrame:
    return (
        filter_core_rows(view, RESULT_ITEMS)
        .groupBy("ticker", "sector", calendar_year())
        .agg(*margin_measures())
        .withColumns(
            {name: F.col(name).cast("double") for name in ("revenue", "net_income")}
        )
    )
