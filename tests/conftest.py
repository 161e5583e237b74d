import os

import pytest

from filmloom.schemas import TABLE_SCHEMAS
from filmloom.sources.tables import read_catalogue
from tests import small_catalogue
from tests.odd_rows import EDGE_CASE_ROWS
from tests.random_catalogue import random_tables
from tests.support import create_test_session, table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_test_session(str(tmp_path_factory.mktemp("checkpoints")))


@pytest.fixture(scope="session")
def large_table_spark(spark):
    """A session that forces shuffle joins and skew splitting to mimic large-table query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    """The smallest generated catalogue, with edge-case rows appended."""
    tables = {
        name: table(tiny_dir, name) + EDGE_CASE_ROWS.get(name, [])
        for name in TABLE_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def random_dir(tmp_path_factory):
    """A small random catalogue with frequent nulls, ties and duplicates."""
    return write_tables(tmp_path_factory.mktemp("random"), **random_tables(seed=3))


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    """A catalogue small enough to compute expected results by hand."""
    return write_tables(tmp_path_factory.mktemp("small"), **small_catalogue.TABLES)


@pytest.fixture(scope="session")
def small(spark, small_dir):
    return read_catalogue(spark, small_dir)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
