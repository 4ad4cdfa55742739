"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from cambist import schemas

SCHEMAS = {
    "shop_orders": schemas.ORDERS,
    "order_changes": schemas.ORDER_CHANGES,
    "rate_files": schemas.RATE_FILES,
    "rate_landings": schemas.RATE_LANDINGS,
    "prepared_rates": schemas.PREPARED_RATES,
    "exchange_rates": schemas.RATES,
    "rate_feed": schemas.FEED,
    "feed_holidays": schemas.HOLIDAYS,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables, in the order given."""
    return [read_dataset(spark, data_dir, name) for name in names]


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    # A file stream source requires a directory or glob; the braces turn either a file or directory path into a glob.
    glob_pattern = dataset_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(glob_pattern)
    )
