"""Archive: move companies no longer in the registry out of the warehouse, with their facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import COMPANIES, FACTS
from ledgerloom.sources.data_folder import DataFolder
from ledgerloom.sources.warehouse import Warehouse, cluster_for_data_skipping


def archive_unregistered(
    live: Warehouse, archive: Warehouse, registry: DataFrame
) -> int:
    """Archive unregistered companies and their facts unchanged, and return the company count.

    Rows are copied (companies first) before they are deleted (facts first), so an interrupted run
    never loses rows or orphans facts, and the next run completes the move. Only files that contain
    an archived fact are rewritten, and ids are never reused.
    """
    unregistered = pin(live.companies.join(registry, "ticker", "left_anti"))
    n_unregistered = unregistered.count()
    if not n_unregistered:
        return 0
    facts = live.facts_near(unregistered, ["ticker"])
    facts = pin(
        lookup(facts, unregistered, ["ticker"], "left_semi", table_rows=n_unregistered)
    )

    archive.stored(COMPANIES).append(
        unregistered.join(archive.companies, "ticker", "left_anti")
    )
    if not facts.isEmpty():
        unarchived = facts.join(
            archive.facts_near(unregistered, ["ticker"]), "id", "left_anti"
        )
        archive.stored(FACTS).append(cluster_for_data_skipping(unarchived))
        affected_files = pin(facts.select("ticker", "file").distinct())
        live.swap_facts(affected_files, "ticker", facts.limit(0), live.last_fact_id())
    live.stored(COMPANIES).replace(
        live.companies.join(unregistered, "ticker", "left_anti")
    )
    return n_unregistered


def summarize_warehouse_by_ticker(warehouse: DataFolder, location: str) -> DataFrame:
    """Return each ticker in the warehouse with its company row, if any, and its fact totals."""
    totals = warehouse.facts.groupBy("ticker").agg(
        F.count("*").alias("n_facts"),
        F.max("period").alias("last_period"),
        F.sum("value").alias("value_sum"),
    )
    tickers = warehouse.companies.join(totals, "ticker", "full").fillna({"n_facts": 0})
    return tickers.select(F.lit(location).alias("location"), "*")
