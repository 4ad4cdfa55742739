"""Fixtures for the shared Spark session, storage roots and input data directories."""

import os
from pathlib import Path

import pytest

from cambist import StorageRoot, build_session
from tests import generated_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, for which full JIT optimization takes longer than execution.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("cambist-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def root(spark, tmp_path):
    return StorageRoot(spark, str(tmp_path / "root"))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the directories of sample tables at two scale factors, edge-case tables and empty tables."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(samples_dir / "sf0.001"),
        "medium": str(samples_dir / "sf0.01"),
        "awkward": generated_tables.write(
            tmp_path_factory.mktemp("awkward"),
            generated_tables.generate_edge_case_tables(),
        ),
        "empty": generated_tables.write(tmp_path_factory.mktemp("empty"), {}),
    }
