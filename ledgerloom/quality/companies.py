"""Company-level data quality checks: reference data drift and quality scorecards."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.measures import calendar_year
from ledgerloom.operators.joins import lookup
from ledgerloom.quality import stored
from ledgerloom.schema import BALANCE, STATEMENT_TYPES


def find_label_drift(
    companies: DataFrame, registry: DataFrame, sector_map: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Find mismatches between the manually maintained reference data and the warehouse.

    Returns one row per ticker and ``finding``. These do not fail a load, but can leave a company
    unrefreshed, counted in the wrong sector, or indistinguishable from another on a chart.
    """
    alias_counts = aliases.groupBy("alias").agg(F.count("*").alias("alias_uses"))
    joined = (
        companies.join(registry.toDF("ticker", "registered_name"), "ticker", "full")
        .join(sector_map.toDF("ticker", "label"), "ticker", "full")
        .join(lookup(aliases, alias_counts, ["alias"]), "ticker", "full")
    )
    is_stored = F.col("company_name").isNotNull()
    is_registered = F.col("registered_name").isNotNull()
    is_known_company = is_stored | is_registered
    checks = {
        "never_loaded": is_registered & ~is_stored,
        "no_longer_registered": is_stored & ~is_registered,
        "name_differs": F.col("company_name") != F.col("registered_name"),
        "no_sector": is_known_company & F.coalesce("label", "sector").isNull(),
        "sector_differs": is_stored
        & F.col("label").isNotNull()
        & ~F.equal_null("label", "sector"),
        "stale_sector_label": ~is_known_company & F.col("label").isNotNull(),
        "stale_alias": ~is_known_company & F.col("alias").isNotNull(),
        "shared_alias": F.col("alias_uses") > 1,
    }
    findings = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return joined.select("ticker", F.explode(findings).alias("finding"))


def build_scorecard(
    facts: DataFrame, companies: DataFrame, core_metrics: DataFrame
) -> DataFrame:
    """Return each company's count of reported facts and its count of findings per check.

    All three statements are expected in every year from the company's first reported fact to its
    last. A balance sheet is incomplete if assets, liabilities or equity is missing. ``is_clean`` is
    true if the company has reported facts and no findings.
    """
    reported_facts = facts.filter(
        F.col("value").isNotNull() & F.col("statement_type").isin(*STATEMENT_TYPES)
    )
    balance_sheets = (
        reported_facts.filter(F.col("statement_type") == BALANCE)
        .select("ticker", "period")
        .distinct()
    )
    complete_sheets = stored.check_balance_identity(facts).filter(
        F.col("status") != "incomplete"
    )
    findings = {
        "n_year_end_changes": stored.find_year_end_changes(facts),
        "n_double_counts": stored.find_double_counts(facts, core_metrics),
        "n_incomplete": balance_sheets.join(
            complete_sheets, ["ticker", "period"], "left_anti"
        ),
        "n_unbalanced": complete_sheets.filter(F.col("status") == "unbalanced"),
        "n_unit_outliers": stored.find_unit_scale_outliers(facts),
    }
    indicator_dfs = [
        df.select("ticker", F.lit(1).alias(name)) for name, df in findings.items()
    ]
    finding_columns = ["n_missing_statements", *findings]
    counts = (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            indicator_dfs,
            _compute_completeness(reported_facts),
        )
        .groupBy("ticker")
        .agg(*[F.sum(name).alias(name) for name in ["n_figures", *finding_columns]])
    )
    scorecard = companies.join(counts, "ticker", "left").fillna(0)
    return scorecard.withColumn(
        "is_clean", (F.col("n_figures") > 0) & (F.greatest(*finding_columns) == 0)
    )


def _compute_completeness(facts: DataFrame) -> DataFrame:
    n_expected = len(STATEMENT_TYPES) * (F.max("year") - F.min("year") + 1)
    statements = facts.groupBy("ticker", "statement_type", calendar_year()).count()
    return statements.groupBy("ticker").agg(
        F.sum("count").alias("n_figures"),
        (n_expected - F.count("*")).alias("n_missing_statements"),
    )
