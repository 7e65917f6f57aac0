"""Shared Spark session and test data fixtures."""

import os
from functools import cache, partial

import pandas as pd
import pytest

from statloom.session import build_session
from statloom.sources.tables import small_table
from tests.odd_rows import write_tables_with_edge_cases

pytest.register_assert_rewrite("tests.comparing", "tests.brute_force")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny stages that finish too quickly to benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic execution at scale."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to a dataset large enough for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return the path to a copy of the smallest dataset with edge-case rows added."""
    folder = tmp_path_factory.mktemp("odd_tables")
    write_tables_with_edge_cases(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), folder
    )
    return str(folder)


@pytest.fixture(scope="session")
def run(spark, data_dir):
    """Return a function that runs a named query on ``data_dir`` and caches the result as a pandas DataFrame."""
    return cache(lambda query: query(spark, data_dir).toArrow().to_pandas())


@pytest.fixture(scope="session")
def table(data_dir):
    """Return a function that reads a table from ``data_dir`` into pandas."""
    return lambda name: pd.read_parquet(f"{data_dir}/{name}.parquet")
