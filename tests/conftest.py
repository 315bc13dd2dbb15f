import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cardsentry.session import OUTPUT_DIR_KEY, SESSION_SETTINGS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("cardsentry-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false"))
    scratch = tempfile.mkdtemp(prefix="cardsentry-tests-")
    builder = builder.config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set(OUTPUT_DIR_KEY, os.path.join(scratch, "out"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
