"""Shared query inputs and default parameters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cambist.operators.conversion import convert_as_of
from cambist.operators.frames import ensure_parallelism
from cambist.operators.rate_series import build_positive_rate_series
from cambist.session import new_scratch_path
from cambist.sources.datasets import dataset_path, read_dataset, read_datasets
from cambist.sources.feed import TableFeed
from cambist.sources.root import StorageRoot

# The logical run date for the queries, and the label of a load known to contain zero rates.
RUN_DATE = date(2024, 10, 4)
BAD_LOAD_LABEL = "20240412"


def create_storage_root(
    spark: SparkSession, data_dir: str, *table_names: str, date_folders: bool = True
) -> StorageRoot:
    """Create a storage root and attach the given input tables without copying them."""
    root = StorageRoot(spark, new_scratch_path(spark), date_folders)
    tables = {
        "shop_orders": root.orders,
        "exchange_rates": root.rates,
        "prepared_rates": root.prepared.compacted,
    }
    for name in table_names:
        tables[name].attach(dataset_path(data_dir, name))
    return root


def create_table_feed(spark: SparkSession, data_dir: str) -> TableFeed:
    """Create a feed backed by the ``rate_feed`` table."""
    return TableFeed(read_dataset(spark, data_dir, "rate_feed"))


def read_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rate_files`` with enough parallelism, since a small scan decompresses to a lot of raw text."""
    return ensure_parallelism(read_dataset(spark, data_dir, "rate_files"), "file_id")


def get_converted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with their as-of EUR values."""
    return convert_as_of(
        *read_datasets(spark, data_dir, "shop_orders", "exchange_rates")
    )


def get_current_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series of current positive rates for each currency."""
    return build_positive_rate_series(read_dataset(spark, data_dir, "prepared_rates"))
