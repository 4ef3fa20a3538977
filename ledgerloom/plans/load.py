"""Load: append a raw delivery's new companies and new facts to a warehouse.

The load is append-only. Rows that violate a constraint are quarantined with a rejection reason
(``verdict``), and the rest are loaded. Each stage is one atomic write labelled with the delivery's
name, so reruns are idempotent: they skip completed stages and run only the remaining ones.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerloom.operators.filters import sift
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ordering import number_rows
from ledgerloom.quality import screening
from ledgerloom.quality.screening import CONFLICTING_VALUES, is_accepted, is_rejected
from ledgerloom.runtime.concurrency import run_concurrently
from ledgerloom.runtime.literals import create_literal_df
from ledgerloom.runtime.scratch import pin, staged
from ledgerloom.schema import (
    COMPANIES,
    CORE_METRICS,
    FACT_KEY,
    FACTS,
    RAW,
    REGISTRY,
    STATEMENT_KEY,
    STATEMENT_TYPES,
    Table,
)
from ledgerloom.sources.raw_files import Delivery
from ledgerloom.sources.stored_table import StoredTable, Write
from ledgerloom.sources.warehouse import Warehouse, cluster_for_data_skipping

_REJECTION_COLUMNS = {"verdict": "string", "delivery": "string"}
REJECTED_COMPANIES = Table(
    "rejected_companies", {**REGISTRY.columns, **_REJECTION_COLUMNS}
)
REJECTED_ROWS = Table(
    "rejected_rows", {"statement_type": "string", **RAW.columns, **_REJECTION_COLUMNS}
)

# The stages in order, each mapped to its target table.
STAGES = {
    "companies": COMPANIES,
    "rejected_companies": REJECTED_COMPANIES,
    "core_metrics": CORE_METRICS,
    "rejected_rows": REJECTED_ROWS,
    **dict.fromkeys(STATEMENT_TYPES, FACTS),
}
REPORTED_COUNTS = (
    "rows_read",
    "rows_dropped",
    "rows_loaded",
    "rows_repeated",
    "rows_rejected",
    "rows_appended",
)

log = logging.getLogger(__name__)


def parse_delivery(delivery: Delivery) -> DataFrame:
    """Parse the delivery's periods and values, and stage the rows as Parquet in the shared folder.

    The CSV files aren't splittable, so reading them is the most expensive step and is done once.
    """
    return staged(screening.coerce_types(delivery.rows()).drop("status"), "delivery")


@dataclass(frozen=True)
class _Settlement:
    """Validated raw rows, the deduplicated facts derived from them, and row counts for both.

    The counts are per statement type and partition, so they are also used to assign fact ids.
    """

    screened: DataFrame
    settled: DataFrame
    accounts: dict[str, list[Row]]
    last_stored_id: int

    @classmethod
    def of(
        cls, parsed: DataFrame, rejected_tickers: DataFrame, warehouse: Warehouse
    ) -> "_Settlement":
        """Validate and deduplicate the parsed rows, and flag the facts not yet in the warehouse."""
        validated = screening.validate_rows(parsed, rejected_tickers)
        deduped = screening.deduplicate_facts(validated)
        is_new = is_accepted()
        if warehouse.paths(FACTS):
            # Facts compress so well that Spark would underestimate their size and broadcast them.
            existing = sift(warehouse.facts, parsed, STATEMENT_KEY).candidates.hint(
                "merge"
            )
            deduped = deduped.join(
                existing.select(*FACT_KEY, "id"), list(FACT_KEY), "left"
            )
            is_new &= F.col("id").isNull()
        deduped = pin(deduped.withColumn("is_new", is_new).drop("id"))
        partition_counts = screening.count_row_outcomes(
            deduped.withColumn("partition", F.spark_partition_id()),
            F.count_if("is_new").alias("rows_appended"),
            F.count_if(F.col("verdict") == CONFLICTING_VALUES).alias("n_conflicts"),
            by=["partition"],
        ).collect()
        counts_by_type = {
            stmt_type: [
                row for row in partition_counts if row.statement_type == stmt_type
            ]
            for stmt_type in STATEMENT_TYPES
        }
        return cls(validated, deduped, counts_by_type, warehouse.last_fact_id())

    def counts(self, statement_type: str) -> dict:
        """Return one statement type's row counts by outcome, summed over all partitions."""
        names = (*REPORTED_COUNTS, "n_conflicts")
        partition_counts = self.accounts[statement_type]
        totals = {name: sum(row[name] for row in partition_counts) for name in names}
        return {"statement_type": statement_type, **totals}

    def new_facts(self, statement_type: str) -> DataFrame:
        """Return one type's new facts. Each type has its own id range to allow parallel writes."""
        prior_types = STATEMENT_TYPES[: STATEMENT_TYPES.index(statement_type)]
        id_offset = self.last_stored_id + sum(
            self.counts(stmt_type)["rows_appended"] for stmt_type in prior_types
        )
        new_df = self.settled.filter(
            F.col("is_new") & (F.col("statement_type") == statement_type)
        )
        partition_counts = self.accounts[statement_type]
        sizes = {
            row.partition: row.rows_appended
            for row in partition_counts
            if row.rows_appended
        }
        return cluster_for_data_skipping(
            number_rows(new_df, "id", after=id_offset, sizes=sizes)
        )

    def rejected_rows(self) -> DataFrame:
        """Return the original raw rows that failed validation or have conflicting values."""
        n_conflicts = sum(
            self.counts(stmt_type)["n_conflicts"] for stmt_type in STATEMENT_TYPES
        )
        return screening.rejected_rows(self.screened, self.settled, n_conflicts)


class DeliveryLoad:
    """A job that loads one delivery into a warehouse.

    The warehouse identifies the delivery by its ``name``, which defaults to its fingerprint.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        delivery: Delivery,
        sector_map: DataFrame,
        core_metrics: DataFrame,
        name: str | None = None,
    ):
        self.warehouse = warehouse
        self.delivery = delivery
        self.name = name or delivery.fingerprint(warehouse.spark)
        self._sector_map = sector_map
        self._core_metrics = core_metrics

    def run(
        self, stop_after: str | None = None, parsed: DataFrame | None = None
    ) -> None:
        """Run the pending ``STAGES``, or only those up to and including ``stop_after``.

        Pass the result of :func:`parse_delivery` as ``parsed`` to avoid parsing the files again.
        """
        stages = [stage for stage in STAGES if stage not in self.delivery.absent]
        if stop_after is not None:
            stages = stages[: stages.index(stop_after) + 1]
        pending = [stage for stage in stages if not self._finished(stage)]
        log.info("delivery %s: stages to run: %s", self.name, pending)
        if pending:
            self._run(pending, parsed)

    def appended_facts(self) -> DataFrame:
        """Return the stored facts that came from this delivery."""
        facts = self.warehouse.stored(FACTS)
        writes = [
            write
            for stmt_type in STATEMENT_TYPES
            if (write := self._finished(stmt_type))
        ]
        return facts.read(facts.data_paths(writes))

    def report(self) -> DataFrame:
        """Return each input's status and row counts, as recorded when its facts were written.

        ``rows_loaded`` counts its valid facts, and ``rows_appended`` the subset that was new.
        """
        rows = []
        for stmt_type in STATEMENT_TYPES:
            write = self._finished(stmt_type)
            counts = self._table(stmt_type).notes(write) if write else {}
            status = (
                "loaded"
                if write
                else "skipped" if stmt_type in self.delivery.absent else "pending"
            )
            rows.append(
                (stmt_type, status, *[counts.get(name, 0) for name in REPORTED_COUNTS])
            )
        columns = {"statement_type": "string", "status": "string"}
        columns |= dict.fromkeys(REPORTED_COUNTS, "bigint")
        return create_literal_df(self.warehouse.spark, columns, rows)

    def _label(self, stage: str) -> str:
        return f"{self.name}.{stage}"

    def _table(self, stage: str) -> StoredTable:
        return self.warehouse.stored(STAGES[stage])

    def _finished(self, stage: str) -> Write | None:
        return self._table(stage).find(self._label(stage))

    def _append(self, stage: str, rows: DataFrame, **metadata) -> None:
        rows = rows.withColumn("delivery", F.lit(self.name))
        self._table(stage).append(
            rows.select(*STAGES[stage].columns), self._label(stage), **metadata
        )

    def _run(self, stages: Sequence[str], parsed: DataFrame | None) -> None:
        """Validate and deduplicate rows while the lookup tables are written, then write the rows."""
        row_stages = [
            stage for stage in stages if STAGES[stage] in (REJECTED_ROWS, FACTS)
        ]
        rows = self.delivery.rows()
        if row_stages:
            rows = parse_delivery(self.delivery) if parsed is None else parsed
        company_names = pin(screening.get_distinct_company_names(rows))
        new_companies = screening.validate_companies(company_names)
        new_companies = pin(
            new_companies.join(self.warehouse.companies, "ticker", "left_anti")
        )
        rejected_tickers = new_companies.filter(is_rejected()).select(
            "ticker", "verdict"
        )

        steps = {"lookups": partial(self._store_lookups, stages, new_companies)}
        if "rejected_companies" in stages:
            rejected_companies = lookup(
                company_names, rejected_tickers, ["ticker"], null_safe=True
            )
            steps["quarantine"] = partial(
                self._append, "rejected_companies", rejected_companies
            )
        if row_stages:
            if "rejected_rows" not in stages:
                rows = rows.filter(F.col("statement_type").isin(row_stages))
            steps["settlement"] = partial(
                _Settlement.of, rows, rejected_tickers, self.warehouse
            )
        validated_batch = run_concurrently(steps).get("settlement")
        run_concurrently(
            {
                stage: partial(self._store_rows, stage, validated_batch)
                for stage in row_stages
            }
        )

    def _store_lookups(self, stages: Sequence[str], new_companies: DataFrame) -> None:
        if "companies" in stages:
            self._append(
                "companies",
                screening.build_company_rows(new_companies, self._sector_map),
            )
        if "core_metrics" in stages:
            new_metrics = self._core_metrics.join(
                self.warehouse.core_metrics, "line_item", "left_anti"
            )
            self.warehouse.append_checked(
                CORE_METRICS, new_metrics, self._label("core_metrics")
            )

    def _store_rows(self, stage: str, validated_batch: _Settlement) -> None:
        if stage == "rejected_rows":
            self._append(stage, validated_batch.rejected_rows())
        else:
            self._append(
                stage, validated_batch.new_facts(stage), **validated_batch.counts(stage)
            )
            log.info("stored %s", validated_batch.counts(stage))
