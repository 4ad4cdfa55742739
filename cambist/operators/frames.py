"""General-purpose helpers for building, validating and partitioning DataFrames."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, spark_partition_id, struct
from pyspark.sql.types import StructType

from cambist.errors import MissingColumnsError

SORTED_ROWS_PER_TASK_CONF = "spark.cambist.sortedRowsPerTask"

_DEFAULT_SORTED_ROWS = 500_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def union_all(
    spark: SparkSession, schema: StructType, dfs: Sequence[DataFrame]
) -> DataFrame:
    """Union DataFrames matching ``schema`` by column name, or return an empty one if ``dfs`` is empty."""
    return reduce(DataFrame.unionByName, dfs) if dfs else create_empty_df(spark, schema)


def has_column(df: DataFrame, name: str) -> bool:
    """Check whether a column exists, ignoring case as Spark's column resolution does."""
    return name.lower() in (column.lower() for column in df.columns)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing."""
    if missing := [name for name in names if not has_column(df, name)]:
        raise MissingColumnsError(
            f"Required columns are missing: {', '.join(missing)}."
        )


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator, so downstream filters do not recompute them."""
    return df.select(
        "*", inline(array(struct(*[c.alias(n) for n, c in columns.items()])))
    )


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use for wide transformations on this cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def compute_sort_partition_count(df: DataFrame) -> int:
    """Count ``df`` and return a partition count that uses all cores and keeps partitions small enough to sort.

    Spark coalesces small shuffle partitions but never splits those feeding a window, so they grow with the input.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(SORTED_ROWS_PER_TASK_CONF, str(_DEFAULT_SORTED_ROWS))
    )
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task)
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of expensive rows by ``key``, but only if it has fewer partitions than there are cores."""
    return (
        df
        if _has_enough_partitions(df)
        else df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
    )


def ensure_write_parallelism(df: DataFrame, partition_column: Column) -> DataFrame:
    """Like ``ensure_parallelism``, for partitioned writes: a small partition gets one task, a large one several."""
    return (
        df
        if _has_enough_partitions(df)
        else df.withColumn("_part", partition_column)
        .hint("rebalance", "_part")
        .drop("_part")
    )


def clustered(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort rows by ``keys`` into evenly sized tasks for a partitioned write.

    A small output partition is written by one task and a large one by several. The source partition
    ID breaks ties, so even large numbers of identical rows are distributed across tasks.
    """
    with_partition_id = df.withColumn("_read_by", spark_partition_id())
    repartitioned = with_partition_id.repartitionByRange(
        get_partition_count(df.sparkSession), *keys, "_read_by"
    )
    return repartitioned.drop("_read_by").sortWithinPartitions(*keys)


def _has_enough_partitions(df: DataFrame) -> bool:
    return df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism
