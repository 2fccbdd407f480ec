import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    """The folder of one scale (``sf0.01``) or of the odd-rows copy (``odd``)."""
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="postlens-test-ck-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("postlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
