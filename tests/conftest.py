import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Folder holding the sf0.001, sf0.01 and sf0.1 table folders; set by whoever runs the tests.
DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="viewlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("viewlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return tables("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return tables("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return tables("odd")
