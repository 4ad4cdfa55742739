"""Per-currency outlier limits for order amounts, computed by iterative sigma clipping."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log, min_by, sqrt, when

from cambist.operators.lookup import lookup_join, estimate_size_bytes
from cambist.session import checkpoint

# Limits are inclusive; this margin prevents floating-point error from excluding an amount exactly on a limit.
_TIE_MARGIN = 1e-13


def compute_amount_limits(orders_df: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Sigma-clip each currency's positive amounts on a log scale until all are within ``num_stddevs`` of the mean.

    Orders are scanned once and aggregated into counts per distinct amount. Clipping only narrows a range,
    so each currency's state is a single row, and each iteration is one distributed aggregation over the
    counts of the currencies that have not yet converged.
    """
    amounts_df = checkpoint(
        orders_df.filter(col("currency_code").isNotNull() & (col("revenue") > 0))
        .groupBy("currency_code", "revenue")
        .count()
        .select("currency_code", log("revenue").alias("size"), "count")
    )
    max_deviation = col("deviation") * num_stddevs

    def is_within_limits(col_name: str) -> Column:
        return F.abs(col(col_name) - col("mean")) <= max_deviation + _TIE_MARGIN

    has_converged = is_within_limits("smallest") & is_within_limits("largest")
    mean = F.sum(col("size") * col("count")) / F.sum("count")
    initial_aggs = (
        F.sum("count").alias("order_count"),
        mean.alias("mean"),
        mean.alias("centre"),
    )
    initial_stats_df = checkpoint(
        amounts_df.groupBy("currency_code").agg(*initial_aggs)
    )
    states = [
        checkpoint(
            _compute_currency_stats(
                lookup_join(
                    amounts_df, initial_stats_df, ["currency_code"], ["size"], "inner"
                )
            )
        )
    ]
    max_state_bytes = estimate_size_bytes(states[0])
    while not (unconverged_df := states[-1].filter(~has_converged)).isEmpty():
        candidates_df = lookup_join(
            amounts_df,
            unconverged_df,
            ["currency_code"],
            ["size"],
            "inner",
            max_state_bytes,
        )
        inliers_df = candidates_df.filter(
            col("size").between(col("smallest"), col("largest"))
            & is_within_limits("size")
        )
        states.append(checkpoint(_compute_currency_stats(inliers_df)))
    return (
        reduce(DataFrame.union, states)
        .filter(has_converged)
        .select(
            "currency_code",
            "order_count",
            "kept_count",
            exp(col("mean") - max_deviation).alias("lower_limit"),
            exp(col("mean") + max_deviation).alias("upper_limit"),
        )
    )


def _compute_currency_stats(inliers_df: DataFrame) -> DataFrame:
    """Compute each currency's updated statistics. Values are shifted by a central amount for numerical stability."""
    offset = col("size") - col("centre")
    weight = col("count")
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    variance = (
        F.sum(weight * offset * offset) / F.sum(weight) - mean_offset * mean_offset
    )
    has_variation = F.min("size") < F.max("size")
    return inliers_df.groupBy("currency_code", "order_count").agg(
        F.sum(weight).alias("kept_count"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        min_by("size", F.abs(col("size") - col("mean"))).alias("centre"),
        when(has_variation, F.max("centre") + mean_offset)
        .otherwise(F.min("size"))
        .alias("mean"),
        when(has_variation & (variance > 0), sqrt(variance))
        .otherwise(0.0)
        .alias("deviation"),
    )
