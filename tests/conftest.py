import os

import pytest

from tankbook.session import build_session
from tankbook.sources.books import Books
from tankbook.sources.warehouse import Warehouse
from tests import awkward
from tests.builders import write_source_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tankbook-tests",
        # Allow two attempts per task, so failed tasks are retried as on a cluster.
        master="local[*, 2]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with DST to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def factless_dir(tmp_path_factory):
    tables = awkward.generate_tables()
    reference_tables = {
        name: tables[name] for name in ("stations", "products", "folders", "snapshots")
    }
    return write_source_tables(tmp_path_factory.mktemp("factless"), **reference_tables)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def books_of(spark, tmp_path_factory):
    """Return a factory that builds Books from row lists. Omitted tables use default rows."""
    return lambda **tables: Books(
        spark, write_source_tables(tmp_path_factory.mktemp("books"), **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "warehouse"), station_buckets=3, invoice_buckets=4
    )
