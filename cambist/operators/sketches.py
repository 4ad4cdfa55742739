"""Approximate aggregations that use bounded-size sketches to avoid sorting or shuffling every order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    min_by,
    percentile_approx,
)

from cambist.operators.lookup import lookup_join
from cambist.operators.revenue import (
    filter_dated_settled_orders,
    explode_periods,
    month_start,
)
from cambist.schemas import EUR_COLUMN
from cambist.session import checkpoint

# A double has 15 significant digits, so it cannot preserve all six decimal places of amounts this large.
_BEYOND_DOUBLE = 10**9


def value_quantiles(
    converted: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of settled EUR amounts per month, with a rank error of 1 / ``accuracy``.

    Each estimate is an actual order amount from that month.
    """
    percentile_cols = [f"p{percentile}_eur" for percentile in percentiles]
    amounts = filter_dated_settled_orders(converted).select(month_start(), EUR_COLUMN)
    sketch = percentile_approx(
        EUR_COLUMN, [percentile / 100 for percentile in percentiles], accuracy
    )
    monthly_quantiles = checkpoint(
        amounts.groupBy("month_start")
        .agg(count(EUR_COLUMN).alias("order_count"), sketch.alias("quantiles"))
        .filter(col("order_count") > 0)
    )
    estimates = monthly_quantiles.select(
        "month_start",
        "order_count",
        *[get("quantiles", i).alias(name) for i, name in enumerate(percentile_cols)],
    )
    if monthly_quantiles.filter(
        exists("quantiles", lambda value: F.abs(value) >= _BEYOND_DOUBLE)
    ).isEmpty():
        return estimates
    # The sketch uses doubles and loses precision here, so a second pass finds the nearest actual amounts.
    nearest = [
        min_by(EUR_COLUMN, F.abs(col(EUR_COLUMN) - col(name))).alias(name)
        for name in percentile_cols
    ]
    candidates = lookup_join(amounts, estimates, ["month_start"], [EUR_COLUMN], "inner")
    return candidates.groupBy("month_start", "order_count").agg(*nearest)


def daily_customer_sketches(orders: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of paying customers per day and currency.

    A sketch has 2 ** ``precision`` registers; the default gives a standard error below 1%.
    """
    return (
        filter_dated_settled_orders(orders)
        .filter(col("currency_code").isNotNull() & col("customer_id").isNotNull())
        .groupBy("order_date", "currency_code")
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", precision).alias("customers"),
        )
    )


def customers_by_period(
    sketches: DataFrame, grains: Sequence[str] = ("month", "year")
) -> DataFrame:
    """Merge daily sketches to estimate distinct customers per period and currency without rescanning orders."""
    return (
        sketches.select("*", explode_periods(grains))
        .groupBy("grain", "period_start", "currency_code")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_count"),
        )
    )
