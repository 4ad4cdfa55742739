"""Cross rates and return correlations for currency pairs.

The input is the deduplicated series, with one quote per currency and date. Its size depends on the
date range and the number of currencies, not on the number of loads or orders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from cambist.functions.money import EURO
from cambist.operators.frames import get_partition_count
from cambist.operators.lookup import lookup_join
from cambist.operators.rate_series import SERIES_COLUMNS, with_returns
from cambist.session import checkpoint


def compute_cross_rates(series: DataFrame) -> DataFrame:
    """Compute the units of ``to_currency`` per unit of ``from_currency`` on each date; the euro is quoted at 1."""
    series = checkpoint(series.select(*SERIES_COLUMNS))
    euro_quotes = (
        series.select("time_period")
        .distinct()
        .withColumns({"currency": lit(EURO), "exchange_rate": lit(1)})
    )
    quotes = (
        series.filter(col("currency") != EURO)
        .unionByName(euro_quotes)
        .withColumn("exchange_rate", col("exchange_rate").cast("double"))
    )
    from_quotes = _repartition_quotes(quotes).toDF(
        "from_currency", "time_period", "from_rate"
    )
    to_quotes = quotes.toDF("to_currency", "time_period", "to_rate")
    cross_rate = col("to_rate") / col("from_rate")
    return (
        lookup_join(from_quotes, to_quotes, ["time_period"], ["from_currency"], "inner")
        .filter(col("from_currency") != col("to_currency"))
        .select(
            "time_period",
            "from_currency",
            "to_currency",
            cross_rate.alias("cross_rate"),
        )
    )


def compute_return_correlations(series: DataFrame, min_shared: int = 30) -> DataFrame:
    """Compute each currency pair's Pearson correlation over log returns with matching start and end dates."""
    period_keys = ["previous_date", "time_period"]
    returns = checkpoint(
        with_returns(series).select(*period_keys, "currency", "log_return").dropna()
    )
    returns_a = _repartition_quotes(returns).toDF(*period_keys, "currency_a", "a")
    returns_b = returns.toDF(*period_keys, "currency_b", "b")
    # The built-in corr raises in ANSI mode when one side is constant, e.g. for a pegged currency.
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    clamped_correlation = greatest(lit(-1.0), least(lit(1.0), pearson))
    return (
        lookup_join(returns_a, returns_b, period_keys, ["currency_a"], "inner")
        .filter(col("currency_a") < col("currency_b"))
        .groupBy("currency_a", "currency_b")
        .agg(
            count("*").alias("shared_count"),
            when(_has_variance("a") & _has_variance("b"), clamped_correlation).alias(
                "correlation"
            ),
        )
        .filter(col("shared_count") >= min_shared)
    )


def _repartition_quotes(quotes: DataFrame) -> DataFrame:
    """Repartition quotes across all tasks before a fan-out join."""
    return quotes.repartition(
        get_partition_count(quotes.sparkSession), "currency", "time_period"
    )


def _has_variance(column: str) -> Column:
    return F.min(column) < F.max(column)
