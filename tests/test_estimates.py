"""Tests that sketches and samples stay within their documented error bounds of the exact result."""

import math
from collections import Counter

import pytest

from ledgerloom.coverage.queries import approx_line_item_coverage
from ledgerloom.quality.queries import verification_sample
from ledgerloom.reports.queries import approx_metric_quantiles
from ledgerloom.reports.view import read_reporting_view
from ledgerloom.sources.data_folder import DataFolder
from tests.support import to_multiset, sample_data_dir


@pytest.fixture(scope="module")
def data_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def view(spark, data_dir) -> list:
    return read_reporting_view(DataFolder(spark, data_dir)).collect()


@pytest.fixture(scope="module")
def reported(view) -> list:
    return [row for row in view if row.value is not None]


def test_item_coverage(spark, data_dir, reported):
    groups = {}
    for row in reported:
        for year in (row.period.year, None):
            groups.setdefault((row.statement_type, row.line_item, year), []).append(
                row.ticker
            )
    estimates = approx_line_item_coverage(spark, data_dir).collect()
    assert to_multiset([row[:4] for row in estimates]) == to_multiset(
        [(*k, len(v)) for k, v in groups.items()]
    )
    for row in estimates:
        assert row.approx_companies == pytest.approx(
            len(set(groups[row[:3]])), rel=0.05
        )


def test_metric_quantiles(spark, data_dir, reported):
    groups = {}
    for row in sorted(
        (row for row in reported if row.is_core_metric), key=lambda row: row.value
    ):
        key = (row.sector, row.statement_type, row.line_item, row.period.year)
        groups.setdefault(key, []).append(row.value)
    quantile_rows = approx_metric_quantiles(spark, data_dir).collect()
    assert to_multiset([row[:5] for row in quantile_rows]) == to_multiset(
        [(*k, len(v)) for k, v in groups.items()]
    )
    for row in quantile_rows:
        assert row.p10 <= row.p50 <= row.p90
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [
                n
                for n, value in enumerate(groups[row[:4]], start=1)
                if value == estimate
            ]
            assert (
                min(abs(n - quantile * row.n_facts) for n in ranks)
                <= 0.01 * row.n_facts + 1
            )


def test_verification_sample(spark, data_dir, reported):
    core_rows = [row for row in reported if row.is_core_metric]
    stratum_sizes = Counter((row.sector, row.line_item) for row in core_rows)
    sample = verification_sample(spark, data_dir).collect()
    sample_counts = Counter(
        (row.sector, row.line_item, row.stratum_size) for row in sample
    )
    assert sample_counts == {
        (*stratum, size): math.ceil(size / 100)
        for stratum, size in stratum_sizes.items()
    }
    assert len({row.id for row in sample}) == len(sample)
    assert {row[1:7] for row in sample} <= {
        (row.ticker, *row[2:7]) for row in core_rows
    }
