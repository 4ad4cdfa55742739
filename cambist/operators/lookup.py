"""Joining a large, skewed fact table to a lookup table that is usually, but not always, small.

Orders are skewed towards a few dates and currencies, so a plain shuffle join on those keys would send
much of the table to one task. The lookup table's size is estimated first. If it is within the limit, it
is broadcast and the fact table is not shuffled. Otherwise, both are shuffled and skewed keys are salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StringType

from cambist.operators.frames import get_partition_count
from cambist.session import checkpoint

BROADCAST_LIMIT_CONF = "spark.cambist.broadcastLimitBytes"

_DEFAULT_LIMIT_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 16
_KEY_BUCKETS = 2**16
_SALTS_PER_TASK = 4


def estimated_bytes_agg(df: DataFrame) -> Column:
    """Return an aggregate expression estimating a flat DataFrame's in-memory bytes, erring on the high side."""
    string_columns = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    byte_lengths = (coalesce(octet_length(name), lit(0)) for name in string_columns)
    return coalesce(
        F.sum(sum(byte_lengths, lit(_BYTES_PER_FIELD * len(df.columns)))), lit(0)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` by evaluating ``estimated_bytes_agg``."""
    return df.agg(estimated_bytes_agg(df)).first()[0]


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    size: int | None = None,
) -> DataFrame:
    """Equi-join ``fact_df`` to ``lookup_df`` on ``join_keys``, keeping the columns of ``fact_df`` first.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. ``spread_by`` lists the ``fact_df`` columns that
    ``compute_salt`` uses to salt skewed keys; leave it empty if the keys are unique in ``fact_df``. ``size``
    is a known upper bound in bytes for ``lookup_df``. If it is omitted or exceeds the broadcast limit,
    ``lookup_df`` is evaluated to estimate its size, so checkpoint it first if it is expensive to compute.
    """
    join_keys = list(join_keys)
    broadcast_limit = int(
        fact_df.sparkSession.conf.get(BROADCAST_LIMIT_CONF, str(_DEFAULT_LIMIT_BYTES))
    )
    if (size is not None and size <= broadcast_limit) or estimate_size_bytes(
        lookup_df
    ) <= broadcast_limit:
        joined = fact_df.join(broadcast(lookup_df), join_keys, how)
    elif spread_by:
        joined = _salted_join(fact_df, lookup_df, join_keys, spread_by, how)
    else:
        joined = fact_df.join(lookup_df.hint("merge"), join_keys, how)
    lookup_columns = (
        []
        if how in ("semi", "anti")
        else [name for name in lookup_df.columns if name not in join_keys]
    )
    return joined.select(*[f"`{name}`" for name in fact_df.columns + lookup_columns])


def compute_salt(spread_by: Sequence[str], num_salts: Column) -> Column:
    """Hash the ``spread_by`` columns and the row's partition ID to a salt in ``[0, num_salts)``.

    Including the partition ID distributes even identical rows. Both inputs are stable across task
    retries, so every row gets the same salt as in the failed attempt.
    """
    return pmod(xxhash64(*spread_by, spark_partition_id()), num_salts)


def _salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Join with skewed keys salted, replicating each key's lookup rows for every salt value."""
    bucket = pmod(
        xxhash64(*[col(key).cast("string") for key in join_keys]), lit(_KEY_BUCKETS)
    )
    bucketed_dfs = [df.withColumn("_bucket", bucket) for df in (fact_df, lookup_df)]
    if fact_df.isStreaming:
        # A stream cannot be counted in advance, so treat all of its keys as skewed.
        left, right = (
            df.withColumn("_salts", lit(get_partition_count(fact_df.sparkSession)))
            for df in bucketed_dfs
        )
    else:
        skewed_buckets = broadcast(_find_skewed_buckets(bucketed_dfs[0]))
        left, right = (
            df.join(skewed_buckets, "_bucket", "left") for df in bucketed_dfs
        )
    num_salts = coalesce("_salts", lit(1)).cast("long")
    left = left.withColumn("_salt", compute_salt(spread_by, num_salts))
    right = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))).drop(
        "_bucket", "_salts"
    )
    return left.join(right.hint("merge"), [*join_keys, "_salt"], how)


def _find_skewed_buckets(fact_df: DataFrame) -> DataFrame:
    """Return skewed hash buckets (at most ``_KEY_BUCKETS``) with salt counts proportional to their row counts."""
    bucket_counts = checkpoint(fact_df.groupBy("_bucket").count())
    total_rows = bucket_counts.agg(F.sum("count")).first()[0] or 1
    total_salts = _SALTS_PER_TASK * get_partition_count(fact_df.sparkSession)
    num_salts = ceil(col("count") / total_rows * total_salts).alias("_salts")
    return bucket_counts.select("_bucket", num_salts).filter(col("_salts") > 1)
