"""A like-for-like revenue index for each sector.

A sector's total jumps whenever a company enters or leaves it. The index instead models log revenue
with company and year fixed effects. Demeaning by company removes the company effects, and Spark
aggregates the deviations into one normal equation per sector and year.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.analytics.sectors import with_known_sector
from ledgerloom.functions.measures import log_abs
from ledgerloom.models.fitting import get_latest_per_year
from ledgerloom.schema import REVENUE


def revenue_index(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the revenue index per sector and year, with each sector's first year as base 100.

    The index is null for years not connected to the base year by a chain of overlapping companies.
    """

    # Nested so that it is pickled by value and executors don't need this package installed.
    def solve_sector_index(pdf: pd.DataFrame) -> pd.DataFrame:
        years = pdf[pdf.year == pdf.other_year].sort_values("year")
        weights = (
            pdf.pivot(index="year", columns="other_year", values="weight")
            .fillna(0)
            .values
        )
        is_connected = np.arange(len(years)) == 0
        for _ in range(len(years)):
            is_connected = weights @ is_connected > 0
        free_indices = np.flatnonzero(is_connected)[1:]
        normal_matrix = (np.diag(years.n_companies) - weights)[
            np.ix_(free_indices, free_indices)
        ]
        year_effects = np.where(is_connected, 0.0, np.nan)
        year_effects[free_indices] = np.linalg.solve(
            normal_matrix, years.deviation.values[free_indices]
        )
        return years[["sector", "year", "n_companies"]].assign(
            revenue_index=100 * np.exp(year_effects)
        )

    # Each sector group has one row per pair of years, regardless of the number of companies.
    return (
        _build_normal_equations(facts, companies)
        .groupBy("sector")
        .applyInPandas(
            solve_sector_index,
            "sector string, year int, n_companies bigint, revenue_index double",
        )
    )


def _build_normal_equations(facts: DataFrame, companies: DataFrame) -> DataFrame:
    revenues = get_latest_per_year(facts.where(F.col("value") > 0), revenue=REVENUE)
    company_window = Window.partitionBy("ticker")
    log_revenue = log_abs("revenue")
    return (
        with_known_sector(revenues, companies)
        .select(
            "sector",
            "year",
            (log_revenue - F.avg(log_revenue).over(company_window)).alias("deviation"),
            F.collect_list("year").over(company_window).alias("years"),
        )
        .withColumn("other_year", F.explode("years"))
        .groupBy("sector", "year", "other_year")
        .agg(
            F.count("*").alias("n_companies"),
            F.sum("deviation").alias("deviation"),
            F.sum(1 / F.size("years")).alias("weight"),
        )
    )
