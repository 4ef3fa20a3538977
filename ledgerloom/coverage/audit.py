"""Audit line item coverage in a raw delivery.

Reports can only compare items that companies list under the same name. Before anything is loaded,
the audit shows which names all companies share within a statement type and which companies are
missing important items. Coverage ignores values: an item counts as listed even if all its cells
are empty.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.labels import coverage_status
from ledgerloom.functions.measures import ratio
from ledgerloom.functions.names import find_matching_terms
from ledgerloom.functions.parsing import is_missing
from ledgerloom.operators.filters import filter_by_keys
from ledgerloom.operators.joins import lookup, tiled_join
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import ITEM_KEY, SERIES_KEY, STATEMENT_TYPES

# Substrings used to find the dashboard's metrics in line item names.
SEARCH_TERMS = (
    "total revenue",
    "net income",
    "total assets",
    "total liabilities",
    "total equity",
    "operating income",
    "operating expense",
)
RAREST_ITEMS_LIMIT = 15


def _drop_blank_keys(raw: DataFrame) -> DataFrame:
    return raw.filter((F.col("ticker") != "") & (F.col("line_item") != ""))


def _with_statement_totals(
    df: DataFrame, totals: DataFrame, how: str = "inner"
) -> DataFrame:
    return lookup(df, totals, ["statement_type"], how, table_rows=len(STATEMENT_TYPES))


def _collect_tickers_by_item(listings: DataFrame) -> DataFrame:
    return listings.groupBy(*ITEM_KEY).agg(
        F.sort_array(F.collect_list("ticker")).alias("tickers")
    )


class Coverage:
    """Line item coverage by company, computed from raw rows tagged with ``statement_type``.

    Coverage is always relative to the companies that appear in the same statement type. With
    ``reuse``, the listings are materialized once and shared by all results. If ``count_rows`` is
    also set, the same pass counts the raw rows, so :meth:`profile` needs no additional scan.
    """

    def __init__(self, raw: DataFrame, reuse: bool = False, count_rows: bool = False):
        maybe_materialize = pin if reuse else lambda df: df
        if count_rows:
            self._counted = maybe_materialize(raw.groupBy(*ITEM_KEY, "ticker").count())
            self.listings = _drop_blank_keys(self._counted).drop("count")
        else:
            self._counted = raw.withColumn("count", F.lit(1))
            self.listings = maybe_materialize(
                _drop_blank_keys(raw).select(*ITEM_KEY, "ticker").distinct()
            )
        self.companies = maybe_materialize(
            self.listings.select("statement_type", "ticker").distinct()
        )
        counts = self.listings.groupBy(*ITEM_KEY).agg(F.count("*").alias("n_companies"))
        self.items = maybe_materialize(self._classify(counts))

    def _classify(self, items: DataFrame) -> DataFrame:
        totals = self.companies.groupBy("statement_type").agg(
            F.count("*").alias("n_total")
        )
        return _with_statement_totals(items, totals).withColumn(
            "is_universal", F.col("n_companies") == F.col("n_total")
        )

    def items_with_tickers(self) -> DataFrame:
        """Return each item with an array of the tickers that list it.

        A universal item's array contains every company. If that is too large for one row, use
        ``items`` and ``listings``, which hold the same data without arrays.
        """
        n_companies = F.size("tickers").cast("bigint")
        tickers_by_item = _collect_tickers_by_item(self.listings).withColumn(
            "n_companies", n_companies
        )
        return self._classify(tickers_by_item).select(
            *ITEM_KEY, "n_companies", "tickers", "is_universal"
        )

    def profile(self) -> DataFrame:
        """Count rows, companies, universal items and partial items per statement type."""
        row_counts = self._counted.groupBy("statement_type").agg(
            F.sum("count").alias("n_rows")
        )
        coverage_counts = self.items.groupBy("statement_type").agg(
            F.max("n_total").alias("n_companies"),
            F.count_if("is_universal").alias("n_universal"),
            F.count_if(~F.col("is_universal")).alias("n_partial"),
        )
        return _with_statement_totals(row_counts, coverage_counts, "left").fillna(0)

    def _rarest_names(self, limit: int) -> DataFrame:
        # Spark applies the limit in every task before the shuffle, so the window input is small.
        rarity_window = Window.partitionBy("statement_type").orderBy(
            "n_companies", "line_item"
        )
        return (
            self.items.filter(~F.col("is_universal"))
            .withColumn("position", F.row_number().over(rarity_window))
            .filter(F.col("position") <= limit)
            .select("statement_type", "position", "line_item", "n_companies")
        )

    def rarest(self, limit: int = RAREST_ITEMS_LIMIT) -> DataFrame:
        """Return the least common partial items per statement type, with their tickers."""
        rarest_items = self._rarest_names(limit)
        rarest_listings = lookup(
            self.listings,
            rarest_items,
            ITEM_KEY,
            table_rows=limit * len(STATEMENT_TYPES),
        )
        return rarest_listings.groupBy(*rarest_items.columns).agg(
            F.sort_array(F.collect_list("ticker")).alias("tickers")
        )

    def lacking(self, items: DataFrame) -> DataFrame:
        """Return one row per given item and company missing it, within the same statement type."""
        items = pin(items)
        expected = tiled_join(self.companies, items, ["statement_type"])
        actual = filter_by_keys(self.listings, items, "line_item")
        gaps = expected.join(actual, list(SERIES_KEY), "left_anti")
        return gaps.select(*items.columns, "ticker")

    def matches(self, terms: Sequence[str] = SEARCH_TERMS) -> DataFrame:
        """Return items whose name contains a term, with the number of companies missing each.

        A term with no match in a statement type produces one row with a null ``line_item``.
        """
        matched_items = self.items.select(
            "statement_type",
            F.explode(find_matching_terms(F.col("line_item"), terms)).alias("term"),
            "line_item",
            (F.col("n_total") - F.col("n_companies")).alias("n_missing"),
        )
        unmatched_terms = self._terms_not_found(terms).select(
            "statement_type", F.explode("terms_not_found").alias("term")
        )
        return matched_items.unionByName(unmatched_terms, allowMissingColumns=True)

    def match_gaps(self, terms: Sequence[str] = SEARCH_TERMS) -> DataFrame:
        """For each item that matches a term, return one row per company missing it."""
        is_match = F.size(find_matching_terms(F.col("line_item"), terms)) > 0
        return self.lacking(
            self.items.filter(is_match & ~F.col("is_universal")).select(*ITEM_KEY)
        )

    def search(self, terms: Sequence[str] = SEARCH_TERMS) -> DataFrame:
        """Return :meth:`matches` with a ``status`` that lists every company missing the item.

        If the list is too long for one string, use :meth:`match_gaps` to get it as rows.
        """
        missing_tickers = _collect_tickers_by_item(self.match_gaps(terms))
        status = coverage_status(F.col("line_item"), F.col("tickers"))
        return (
            self.matches(terms)
            .join(missing_tickers.hint("merge"), list(ITEM_KEY), "left")
            .select(
                "statement_type",
                "term",
                "line_item",
                "n_missing",
                status.alias("status"),
            )
        )

    def _terms_not_found(self, terms: Sequence[str]) -> DataFrame:
        matched_terms = self.items.select(
            "statement_type",
            F.explode_outer(find_matching_terms(F.col("line_item"), terms)).alias(
                "term"
            ),
        )
        all_terms = F.lit(list(terms)).cast("array<string>")
        return matched_terms.groupBy("statement_type").agg(
            F.array_except(all_terms, F.collect_set("term")).alias("terms_not_found")
        )

    def summary(
        self, terms: Sequence[str] = SEARCH_TERMS, limit: int = RAREST_ITEMS_LIMIT
    ) -> DataFrame:
        """Return :meth:`profile` with each statement type's rarest items and unmatched terms."""
        sorted_items = F.sort_array(F.collect_list(F.struct("position", "line_item")))[
            "line_item"
        ]
        rarest = (
            self._rarest_names(limit)
            .groupBy("statement_type")
            .agg(sorted_items.alias("rarest"))
        )
        summary = _with_statement_totals(self.profile(), rarest, "left")
        return _with_statement_totals(
            summary, self._terms_not_found(terms), "left"
        ).select(
            "statement_type",
            "n_rows",
            "n_companies",
            "n_universal",
            "n_partial",
            F.coalesce("rarest", F.array()).alias("rarest_items"),
            F.coalesce("terms_not_found", F.lit(list(terms))).alias("terms_not_found"),
        )

    def core_metric_gaps(self, core_metrics: DataFrame) -> DataFrame:
        """Find companies missing a core metric that others list in the same statement type."""
        partial_items = self.items.filter(~F.col("is_universal")).select(*ITEM_KEY)
        gaps = self.lacking(partial_items.join(core_metrics, "line_item"))
        return gaps.select(*ITEM_KEY, "ticker", "metric_category")

    def compare_with_core_metrics(self, core_metrics: DataFrame) -> DataFrame:
        """Compare universal items with the configured core metrics and assign each a verdict."""
        is_core = F.col("metric_category").isNotNull()
        verdict = (
            F.when(F.col("statement_type").isNull(), "absent")
            .when(~is_core, "candidate")
            .when(F.col("is_universal"), "confirmed")
            .otherwise("partial")
        )
        return (
            self.items.join(core_metrics, "line_item", "full")
            .filter(is_core | F.col("is_universal"))
            .select(
                *ITEM_KEY,
                "metric_category",
                F.zeroifnull("n_companies").alias("n_companies"),
                F.zeroifnull(ratio("n_companies", "n_total")).alias("coverage"),
                verdict.alias("verdict"),
            )
        )


def profile_empty_cells(raw: DataFrame) -> DataFrame:
    """Count each item's empty cells and the companies that list it but never report a value."""
    series_counts = (
        _drop_blank_keys(raw)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("cells"),
            F.count_if(is_missing(F.col("value"))).alias("empty"),
        )
    )
    return series_counts.groupBy(*ITEM_KEY).agg(
        F.sum("cells").alias("n_rows"),
        F.sum("empty").alias("n_empty"),
        ratio(F.sum("empty"), F.sum("cells")).alias("empty_share"),
        F.count("*").alias("n_companies"),
        F.count_if(F.col("empty") == F.col("cells")).alias("n_never_reported"),
    )
