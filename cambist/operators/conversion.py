"""Converting order revenue to euros.

There are two strategies. *Same-day* requires a rate row for the order date, and otherwise leaves
the order unchanged. *As-of* falls back to the latest earlier positive rate, which covers weekends
and holidays. Both use one equi-join, so orders are not shuffled as long as the rates can be broadcast.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    format_string,
    lead,
    least,
    lit,
    raise_error,
    struct,
    when,
)

from cambist.errors import ZeroRateError
from cambist.functions.dates import explode_date_range
from cambist.functions.money import EURO, convert_amount_to_eur
from cambist.operators.frames import has_column
from cambist.operators.lookup import lookup_join, estimate_size_bytes
from cambist.schemas import EUR_AMOUNT_TYPE, EUR_COLUMN, RATES

MAX_RATE_AGE_DAYS = 7
ORDER_JOIN_KEY = ("order_date", "currency_code")


def with_eur_column(orders: DataFrame) -> DataFrame:
    """Add a null euro column if it does not already exist."""
    if has_column(orders, EUR_COLUMN):
        return orders
    return orders.withColumn(EUR_COLUMN, lit(None).cast(EUR_AMOUNT_TYPE))


def order_value_eur(rate: Column) -> Column:
    """Convert an order's revenue to euros at ``rate``."""
    return convert_amount_to_eur(col("revenue"), col("currency_code"), rate)


def with_same_day_rate(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate_to_eur`` and a ``matched`` flag that distinguishes a missing rate row from a null rate."""
    return _join_same_day(orders, rates).withColumnsRenamed(
        {"_matched": "matched", "_rate": "rate_to_eur"}
    )


def convert_same_day(
    orders: DataFrame, rates: DataFrame, flag: str | None = None
) -> DataFrame:
    """Convert orders that match a rate row on date and currency; unmatched orders keep their value.

    Euro orders also need a rate row. A null rate is treated as 1, and a zero rate fails the job
    regardless of ANSI mode. ``flag`` names an optional output column indicating whether the order matched.
    """
    rate = col("_rate")
    error_message = format_string(
        "Zero rate for %s on %s.", "currency_code", col("order_date").cast("string")
    )
    amount_eur = (
        when(~col("_matched"), col(EUR_COLUMN))
        .when((rate == 0) & _needs_division(), raise_error(error_message))
        .otherwise(order_value_eur(when(rate != 0, rate).otherwise(1)))
    )
    converted_orders = (
        _join_same_day(with_eur_column(orders), rates)
        .withColumn(EUR_COLUMN, amount_eur)
        .drop("_rate")
    )
    return (
        converted_orders.withColumnRenamed("_matched", flag)
        if flag
        else converted_orders.drop("_matched")
    )


@contextmanager
def naming_zero_rates() -> Iterator[None]:
    """Re-raise the Spark error caused by a zero rate in a same-day conversion as ``ZeroRateError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if zero_rate_match := re.search(
            r"Zero rate for .*? on [0-9-]+\.", str(error), re.DOTALL
        ):
            raise ZeroRateError(zero_rate_match[0]) from error
        raise


def require_nonzero_rates(orders: DataFrame, rates: DataFrame) -> None:
    """Raise ``ZeroRateError`` if a same-day conversion would fail, reading only three order columns."""
    zero_rates = rates.filter(col("rate_to_eur") == 0).select(
        col("rate_date").alias("order_date"), "currency_code"
    )
    affected_orders = lookup_join(
        orders.filter(_needs_division()),
        zero_rates,
        ORDER_JOIN_KEY,
        _get_salt_columns(orders),
        "semi",
    )
    count, first_key = affected_orders.agg(
        F.count("*"), F.min(struct(*ORDER_JOIN_KEY))
    ).first()
    if count:
        raise ZeroRateError(
            f"{count} orders would be divided by zero, the first in {first_key.currency_code} on {first_key.order_date}."
        )


def forward_fill_rates(
    rates: DataFrame, max_age_days: int = MAX_RATE_AGE_DAYS
) -> DataFrame:
    """Forward-fill each positive rate by ``calendar_date`` until the next one, for at most ``max_age_days``."""
    next_date = lead("rate_date").over(
        Window.partitionBy("currency_code").orderBy("rate_date")
    )
    last_date = least(date_sub(next_date, 1), date_add("rate_date", max_age_days))
    return (
        rates.filter(col("rate_to_eur") > 0)
        .withColumn("last_date", last_date)
        .select(
            "currency_code",
            explode_date_range(col("rate_date"), col("last_date")).alias(
                "calendar_date"
            ),
            "rate_date",
            "rate_to_eur",
        )
    )


class RateCalendar:
    """A lookup table of daily effective rates, whose size is estimated once and reused across joins.

    Forward-filling the rates turns an as-of join into an equi-join. A range join keyed on
    currency alone would compare every order with all rates of its currency.
    """

    def __init__(self, rates: DataFrame, max_age_days: int = MAX_RATE_AGE_DAYS):
        if max_age_days < 0:
            raise ValueError(
                "A rate cannot be carried backwards: max_age_days must not be negative."
            )
        self.days = forward_fill_rates(rates, max_age_days)
        # Each rate is forward-filled at most max_age_days times, and rows have four fields instead of three.
        self.size = (
            estimate_size_bytes(rates.select(*RATES.names))
            * (max_age_days + 1)
            * 4
            // 3
        )

    def with_rate(self, orders: DataFrame, on: str = "order_date") -> DataFrame:
        """Add ``rate_date`` and ``rate_to_eur`` as of the date column ``on``; both are null for euro orders."""
        return self._join(orders, on).withColumnsRenamed(
            {"_rate_date": "rate_date", "_rate": "rate_to_eur"}
        )

    def convert(
        self, orders: DataFrame, on: str = "order_date", into: str = EUR_COLUMN
    ) -> DataFrame:
        """Convert each order to euros as of the date column ``on``, storing the result in column ``into``."""
        return (
            self._join(orders, on)
            .withColumn(into, order_value_eur(col("_rate")))
            .drop("_rate_date", "_rate")
        )

    def _join(self, orders: DataFrame, on: str) -> DataFrame:
        rate_lookup = self.days.filter(col("currency_code") != EURO).toDF(
            "currency_code", on, "_rate_date", "_rate"
        )
        return lookup_join(
            orders,
            rate_lookup,
            [on, "currency_code"],
            _get_salt_columns(orders),
            size=self.size,
        )


def convert_as_of(
    orders: DataFrame, rates: DataFrame, max_age_days: int = MAX_RATE_AGE_DAYS
) -> DataFrame:
    """Convert each order at the latest positive rate at most ``max_age_days`` old. Euro orders need no rate."""
    return RateCalendar(rates, max_age_days).convert(orders)


def _join_same_day(orders: DataFrame, rates: DataFrame) -> DataFrame:
    rate_lookup = rates.select("rate_date", "currency_code", lit(True), "rate_to_eur")
    joined = lookup_join(
        orders,
        rate_lookup.toDF(*ORDER_JOIN_KEY, "_matched", "_rate"),
        ORDER_JOIN_KEY,
        _get_salt_columns(orders),
    )
    return joined.withColumn("_matched", col("_matched").isNotNull())


def _needs_division() -> Column:
    return (col("currency_code") != EURO) & col("revenue").isNotNull()


def _get_salt_columns(orders: DataFrame) -> list[str]:
    """Return the columns used to salt orders with the same date and currency; ``order_id`` may be absent."""
    return ["order_id"] if has_column(orders, "order_id") else ["revenue"]
