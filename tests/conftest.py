import pytest

from ledgerloom.session import build_session
from ledgerloom.sources.data_folder import DataFolder
from tests import awkward_tables, dense_tables, small_market
from tests.support import settings, write_table


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session(
        "ledgerloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing so small inputs stay distributed like large ones."""
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def market(spark, tmp_path_factory) -> DataFolder:
    """A four-company dataset whose results can be checked by hand."""
    return DataFolder(spark, small_market.write(tmp_path_factory.mktemp("market")))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> DataFolder:
    """The smallest sample tables, extended with edge-case and malformed rows."""
    return DataFolder(spark, awkward_tables.write(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def dense(spark, tmp_path_factory) -> DataFolder:
    """Random low-cardinality tables with frequent ties, duplicates and conflicts."""
    return DataFolder(spark, dense_tables.write(tmp_path_factory.mktemp("dense")))


@pytest.fixture(scope="session")
def blank(spark, tmp_path_factory) -> DataFolder:
    """A dataset in which every table is empty."""
    folder = tmp_path_factory.mktemp("blank")
    for name, (table, _) in dense_tables.generate_tables().items():
        write_table(folder / f"{name}.parquet", [], table.ddl)
    return DataFolder(spark, str(folder))
