"""Skew-resistant aggregation, joins and sampling for grouped data."""

import gc
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from cambist.operators.frames import get_partition_count
from cambist.operators.lookup import lookup_join, compute_salt
from cambist.session import checkpoint

TILE_KEYS = ("group", "left", "right")

_SPLITS_PER_TASK = 2
_MIN_SPLIT_ROWS = 64
_OVERSAMPLE_MARGIN = 32
_MAX_WAIT_SECONDS = 3


def compute_group_totals(
    df: DataFrame, key: str, *aggregates: Column, keep: Column | None = None
) -> DataFrame:
    """Compute ``group_size`` and ``aggregates`` per ``key``, filter by ``keep`` and checkpoint the result."""
    totals_df = df.groupBy(key).agg(count("*").alias("group_size"), *aggregates)
    return checkpoint(totals_df if keep is None else totals_df.filter(keep))


def join_group_totals(
    df: DataFrame,
    totals_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join the output of ``compute_group_totals`` to its source rows, salting large groups by ``salt_cols``.

    Only skewed keys, whose groups exceed the target split size, are broadcast. Their count is
    bounded by twice the number of tasks.
    """
    total_rows = totals_df.agg(F.sum("group_size")).first()[0] or 0
    rows_per_split = max(
        total_rows // (_SPLITS_PER_TASK * get_partition_count(df.sparkSession)),
        _MIN_SPLIT_ROWS,
    )
    num_salts = ceil(col("group_size") / rows_per_split)
    skewed_keys_df = totals_df.filter(num_salts > 1).select(
        key, num_salts.alias("_salts")
    )
    salt = compute_salt(salt_cols, coalesce("_salts", lit(1)))
    left_df = df.join(broadcast(skewed_keys_df), key, "left").withColumn("_salt", salt)
    right_df = totals_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return left_df.join(right_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt", "_salts"
    )


def replicate_to_tiles(
    df: DataFrame,
    id_col: str,
    weight: Column,
    block_weight: int,
    few_groups: bool = False,
) -> DataFrame:
    """Replicate rows so that each pair with the same ``group`` and a different ``side`` is compared in exactly one tile.

    Each group is hash-partitioned by ``id_col`` into blocks of about ``block_weight``. A tile, keyed by
    ``TILE_KEYS``, holds the rows whose ``block`` equals its ``left`` or ``right``. The heaviest side gets
    dedicated blocks that are never paired with each other, so cost is linear in the size of one skewed side.
    With ``few_groups``, the block layout is broadcast if it is small enough, which avoids shuffling the rows.
    """
    side_totals_df = df.groupBy("group", "side").agg(
        count("*").alias("rows"), F.sum(weight).alias("weight")
    )
    fits_one_block = F.sum("weight") <= block_weight
    layout_df = side_totals_df.groupBy("group").agg(
        F.sum("rows").alias("group_size"),
        when(~fits_one_block, max_by("side", "weight")).alias("_main"),
        when(fits_one_block, 0)
        .otherwise(ceil(F.max("weight") / block_weight))
        .alias("_main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("_mixed_blocks"),
    )
    num_main = col("_main_blocks")
    num_mixed = col("_mixed_blocks")
    id_hash = xxhash64(id_col)
    layout_df = checkpoint(layout_df.filter(num_mixed > 0))
    if few_groups:
        joined_df = lookup_join(df, layout_df, ["group"], [id_col], "inner")
    else:
        joined_df = join_group_totals(df, layout_df, "group", [id_col])
    is_main = col("side") == col("_main")
    joined_df = joined_df.withColumn(
        "block",
        when(is_main, num_mixed + pmod(id_hash, num_main)).otherwise(
            pmod(id_hash, num_mixed)
        ),
    )
    paired_blocks = sequence(
        lit(0), when(is_main, num_mixed).otherwise(num_mixed + num_main) - 1
    )
    replicated_df = joined_df.withColumn("_partner", explode(paired_blocks))
    tile_cols = least("block", "_partner").alias("left"), greatest(
        "block", "_partner"
    ).alias("right")
    return replicated_df.select(*df.columns, "block", *tile_cols)


def sample_rows(df: DataFrame, row_hash: Column, limit: int) -> DataFrame:
    """Apply ``sample_per_class`` to all rows as one class."""
    return sample_per_class(
        df.withColumn("_class", pmod(row_hash, lit(1))), "_class", row_hash, limit
    ).drop("_class")


def sample_per_class(
    df: DataFrame, label_col: str, row_hash: Column, limit: int
) -> DataFrame:
    """Sample at most ``limit`` rows per class, ranked from 1 in ``draw_order`` by the 64-bit ``row_hash``.

    Rows are deduplicated by hash within each class. Deduplication and downsampling of large classes happen
    map-side, so only about twice the limit reaches the task that ranks a class.
    """
    class_sizes = dict(
        df.groupBy(label_col).agg(approx_count_distinct(row_hash)).collect()
    )
    if not class_sizes:
        return df.withColumn("draw_order", lit(1))
    target_size = 2.0 * limit + _OVERSAMPLE_MARGIN
    fractions = create_map(
        *[
            lit(item)
            for label, size in class_sizes.items()
            for item in (label, target_size / size)
        ]
    )
    sampled_df = df.filter(
        pmod(row_hash, lit(2**52)) < fractions[col(label_col)] * 2**52
    )
    deduplicated_df = sampled_df.withColumn("_draw", row_hash).dropDuplicates(
        [label_col, "_draw"]
    )
    ranked_df = deduplicated_df.withColumn(
        "draw_order", row_number().over(Window.partitionBy(label_col).orderBy("_draw"))
    )
    return ranked_df.filter(col("draw_order") <= limit).drop("_draw")


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files upstream of checkpoints, which Spark otherwise defers until the next GC."""
    gc.collect()
    # Py4J releases JVM references on a background thread. Until then, discarded DataFrames retain their shuffle files.
    pending_finalizers = getattr(
        spark.sparkContext._gateway._gateway_client, "finalizer_deque", None
    )
    deadline = time.monotonic() + _MAX_WAIT_SECONDS
    while pending_finalizers and time.monotonic() < deadline:
        time.sleep(0.05)
    spark.sparkContext._jvm.System.gc()
