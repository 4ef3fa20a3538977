"""Coverage and naming queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.coverage import audit, naming, stored
from ledgerloom.coverage.audit import Coverage
from ledgerloom.runtime.scratch import new_scratch_path
from ledgerloom.sources.data_folder import DataFolder
from ledgerloom.sources.stored_table import StoredTable


def statement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, companies, and universal and partial line items for each raw statement."""
    return Coverage(DataFolder(spark, data_dir).raw).profile()


def classify_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies listing each item in a raw statement and flag universal items."""
    return Coverage(DataFolder(spark, data_dir).raw).items


def line_item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line item with the sorted list of companies that have it.

    An item is universal if every company in that statement's rows lists it, with or without values.
    """
    return Coverage(DataFolder(spark, data_dir).raw).items_with_tickers()


def rarest_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 least common items in each raw statement and the companies that use them.

    Ties on company count are broken by item name.
    """
    return Coverage(DataFolder(spark, data_dir).raw).rarest()


def core_metric_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search raw line items for dashboard metrics and report the companies missing each match.

    Uses case-insensitive substring matching. Search terms with no match also produce a row.
    """
    return Coverage(DataFolder(spark, data_dir).raw, reuse=True).search()


def missing_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company missing a raw line item that matches a dashboard metric search."""
    return Coverage(DataFolder(spark, data_dir).raw, reuse=True).match_gaps()


def core_metric_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that are missing a core metric and would leave a report incomplete."""
    data = DataFolder(spark, data_dir)
    return Coverage(data.raw, reuse=True).core_metric_gaps(data.core_metrics)


def discover_core_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the configured core metrics with the items that all companies list.

    The ``verdict`` is ``confirmed`` for a universal core metric, ``partial`` for one that some
    companies lack, ``absent`` for one that no company lists, and ``candidate`` for any other
    universal item.
    """
    data = DataFolder(spark, data_dir)
    return Coverage(data.raw).compare_with_core_metrics(data.core_metrics)


def empty_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each raw line item is listed without a value.

    The audit counts these items as present even though reports have no value to display.
    """
    return audit.profile_empty_cells(DataFolder(spark, data_dir).raw)


def sector_item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored line items are universal within a sector or exclusive to one."""
    data = DataFolder(spark, data_dir)
    return stored.compute_sector_item_coverage(data.facts, data.companies)


def approx_line_item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies per stored line item with HLL sketches, by year and overall.

    Only non-null values are counted. The overall row has a null ``year``.
    """
    return stored.estimate_item_coverage(DataFolder(spark, data_dir).facts)


def similar_reporting_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company pairs whose line item sets have a Jaccard similarity of at least 0.9.

    These companies can be compared on many items beyond the core metrics. The result is exact.
    """
    return stored.find_similar_companies(DataFolder(spark, data_dir).facts)


def reporting_template_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies that use the same reporting template.

    Each group is a connected component of similar companies, identified by its first ticker.
    """
    return stored.find_template_groups(DataFolder(spark, data_dir).facts)


def standardize_line_item_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the table that maps each spelling of a line item to its standard name.

    Spellings that differ only in case or whitespace map to the same name.
    """
    data = DataFolder(spark, data_dir)
    target_dir = output_dir or new_scratch_path(spark, "names")
    mapping = naming.build_standard_name_mapping(data.facts, data.core_metrics)
    return StoredTable(spark, f"{target_dir}/line_item_names").replace(mapping)


def near_miss_core_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored names that are excluded from reports because of a likely typo.

    Returns names within edit distance 2 of a core metric name, ignoring case.
    """
    data = DataFolder(spark, data_dir)
    return naming.find_near_miss_names(data.facts, data.core_metrics)


def synonym_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of line item names under which companies report the same value.

    The values must be equal in at least 90% of the statements containing both items, and for at
    least two companies. Zeros are ignored because they are not evidence of a match.
    """
    return naming.find_synonyms(DataFolder(spark, data_dir).facts)
