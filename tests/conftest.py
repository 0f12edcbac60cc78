import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from marquee.session import DEFAULT_CONF

    builder = SparkSession.builder.master("local[*]").appName("marquee-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="marquee-test-checkpoint-"))
    builder = builder.config("marquee.warehouse.dir", tempfile.mkdtemp(prefix="marquee-test-warehouse-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.compare import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from tests.compare import data_dir
    return data_dir("odd")
