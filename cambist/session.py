"""Helpers for the Spark session and the checkpoint directory shared by its executors."""

import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column takes longer than many of the small jobs themselves.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
# Spark's default file open cost of 4 MiB limits each task to only 32 small files.
_LOW_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "256k"}


def build_session(
    app_name: str = "cambist",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. The library also works with externally created sessions."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map=_DEFAULT_CONF | (conf or {})).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core; a task per directory costs more than the listing."""
    return setting(
        spark, _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
    )


def clone_session_with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Return a cloned session whose file splits stay the same across scans, even if the cluster scales up."""
    cloned_session = spark.newSession()
    parallelism = str(spark.sparkContext.defaultParallelism)
    conf = (
        {_MIN_PARTITION_NUM_KEY: parallelism, _LISTING_PARALLELISM_KEY: parallelism}
        | _LOW_OPEN_COST_CONF
        | spark.conf.getAll
    )
    for key, value in conf.items() - cloned_session.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            cloned_session.conf.set(key, value)
    return cloned_session


def get_shared_dir(spark: SparkSession) -> str:
    """Give the folder named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="cambist-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/cambist-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
