"""Point-in-time currency conversion using only the rates loaded before each order was booked."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, last, struct

from cambist.functions.dates import (
    explode_date_range,
    format_load_label_column,
    to_utc_date,
)
from cambist.functions.money import EURO
from cambist.operators.conversion import MAX_RATE_AGE_DAYS, order_value_eur
from cambist.operators.lookup import lookup_join
from cambist.operators.rates import deduplicate_rates_per_load
from cambist.schemas import EUR_COLUMN
from cambist.session import checkpoint

_RATE_LOOKUP_KEY = ("currency_code", "order_date", "booked_date")


def convert_point_in_time(
    orders: DataFrame, prepared_rates: DataFrame, max_age_days: int = MAX_RATE_AGE_DAYS
) -> DataFrame:
    """Add each order's ``rate_date``, ``load_day``, ``exchange_rate`` and euro value as of booking.

    Only loads labelled before the UTC date of ``booked_at`` are used, so later loads never change
    the result. The rate depends only on the currency, order date and booking date. It is resolved
    once per distinct key and joined back, which keeps the order rows out of the bitemporal search.
    """
    dated_orders = orders.withColumn("booked_date", to_utc_date(col("booked_at")))
    lookup_keys = (
        dated_orders.select(*_RATE_LOOKUP_KEY)
        .dropna()
        .filter(col("currency_code") != EURO)
        .distinct()
    )
    rate_lookup = checkpoint(
        _lookup_point_in_time_rates(lookup_keys, prepared_rates, max_age_days)
    )
    return (
        lookup_join(dated_orders, rate_lookup, _RATE_LOOKUP_KEY, ["order_id"])
        .withColumn(EUR_COLUMN, order_value_eur(col("exchange_rate")))
        .drop("booked_date")
    )


def _lookup_point_in_time_rates(
    lookup_keys: DataFrame, prepared_rates: DataFrame, max_age_days: int
) -> DataFrame:
    """As-of join each key's candidate rate dates to the last load before booking; return the latest positive rate."""
    probes = lookup_keys.select(
        *_RATE_LOOKUP_KEY,
        explode_date_range(
            date_sub("order_date", max_age_days), col("order_date")
        ).alias("rate_date"),
        format_load_label_column(col("booked_date")).alias("label"),
    )
    rate_versions = deduplicate_rates_per_load(prepared_rates).select(
        col("currency").alias("currency_code"),
        col("time_period").alias("rate_date"),
        col("load_day").alias("label"),
        struct("load_day", "exchange_rate").alias("delivery"),
    )
    is_rate_version = col("delivery").isNotNull()
    # A probe row sorts before a load with the same label, because that load runs on the following day.
    as_of_window = (
        Window.partitionBy("currency_code", "rate_date")
        .orderBy("label", is_rate_version)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        probes.unionByName(rate_versions, allowMissingColumns=True)
        .withColumn("known", last("delivery", ignorenulls=True).over(as_of_window))
        .filter(~is_rate_version & (col("known.exchange_rate") > 0))
        .groupBy(*_RATE_LOOKUP_KEY)
        .agg(
            F.max(struct("rate_date", "known.load_day", "known.exchange_rate")).alias(
                "choice"
            )
        )
        .select(*_RATE_LOOKUP_KEY, "choice.*")
    )
