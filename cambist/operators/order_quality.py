"""Data quality checks for orders that currency conversion or reporting would silently mishandle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    lit,
    nullif,
    trim,
    when,
)

from cambist.functions.money import EURO, is_currency_code
from cambist.functions.statuses import SETTLED_STATUSES, has_status
from cambist.functions.text import ascii_lower
from cambist.operators.conversion import (
    ORDER_JOIN_KEY,
    convert_as_of,
    order_value_eur,
    with_same_day_rate,
)
from cambist.operators.frames import require_columns
from cambist.operators.lookup import lookup_join
from cambist.operators.revenue import filter_dated_settled_orders, month_start
from cambist.schemas import AMOUNT_TOTAL_TYPE, EUR_COLUMN, EUR_TOTAL_TYPE, ORDER_CORE
from cambist.session import checkpoint

_DUPLICATE_ORDER_KEY = ("customer_id", "order_date", "currency_code", "revenue")


def with_validation_errors(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``reasons``, an array of all validation errors for each order; it is empty for valid orders."""
    require_columns(orders, [*ORDER_CORE, "customer_id"])
    # Unlike a window, an aggregate and a lookup join avoid shuffling all duplicates of an order to one task.
    duplicates = (
        orders.dropna(subset=_DUPLICATE_ORDER_KEY)
        .groupBy(*_DUPLICATE_ORDER_KEY)
        .agg(F.min("order_id").alias("_first_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    enriched = lookup_join(
        orders, checkpoint(duplicates), _DUPLICATE_ORDER_KEY, ["order_id"]
    )
    enriched = lookup_join(
        enriched, _get_quoted_currencies(rates), ["currency_code"], ["order_id"]
    )
    currency_code = col("currency_code")
    error_conditions = {
        "no_date": col("order_date").isNull(),
        "no_revenue": col("revenue").isNull(),
        "bad_code": ~is_currency_code(currency_code),
        "unknown_currency": col("_quoted").isNull()
        & (currency_code != EURO)
        & is_currency_code(currency_code),
        "status_spelling": ~has_status(SETTLED_STATUSES)
        & ascii_lower(trim("order_status")).isin(*SETTLED_STATUSES),
        "repeated": col("_first_id") < col("order_id"),
    }
    reasons = array(
        *[
            when(condition, reason).otherwise("")
            for reason, condition in error_conditions.items()
        ]
    )
    return enriched.withColumn("reasons", array_remove(reasons, "")).drop(
        "_first_id", "_quoted"
    )


def conversion_coverage(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Summarize same-day conversion outcomes per currency, with the number of orders the as-of rule converts."""
    daily_totals = (
        convert_as_of(orders, rates)
        .groupBy(*ORDER_JOIN_KEY)
        .agg(
            count("*").alias("orders"),
            count(EUR_COLUMN).alias("valued"),
            F.sum("revenue").alias("recorded"),
            F.sum(EUR_COLUMN).alias("euros"),
        )
    )
    rate_lookup = rates.select(
        col("rate_date").alias("order_date"),
        "currency_code",
        "rate_date",
        "rate_to_eur",
    )
    outcome = (
        when(col("order_date").isNull() | col("currency_code").isNull(), "no_key")
        .when(col("currency_code") == EURO, "euro")
        .when(col("_quoted").isNull(), "unknown_currency")
        .when(col("rate_date").isNull(), "no_row")
        .when(col("rate_to_eur").isNull(), "null_rate")
        .when(col("rate_to_eur") <= 0, "bad_rate")
        .otherwise("ok")
    )
    return (
        daily_totals.join(rate_lookup, list(ORDER_JOIN_KEY), "left")
        .join(_get_quoted_currencies(rates), "currency_code", "left")
        .groupBy("currency_code", outcome.alias("outcome"))
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("valued").alias("as_of_count"),
            F.sum("recorded").cast(AMOUNT_TOTAL_TYPE).alias("revenue"),
            F.sum("euros").cast(EUR_TOTAL_TYPE).alias("as_of_eur"),
        )
    )


def compare_conversion_rules(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate settled orders whose same-day and as-of values differ, by month, currency and cause.

    The same-day rule books a foreign amount as euros if the rate is null, and books nothing if the rate row
    is missing (or, here, the rate is zero). ``gap_eur`` is the revenue gained by switching to the as-of rule.
    """
    rate = col("rate_to_eur")
    same_day_eur = when(
        col("matched"), order_value_eur(nullif(coalesce(rate, lit(1)), lit(0)))
    )
    cause = (
        when(~col("matched"), "no_row")
        .when(rate.isNull(), "null_rate")
        .otherwise("bad_rate")
    )
    gap_eur = coalesce("as_of_eur", lit(0)) - coalesce("same_day_eur", lit(0))
    return (
        with_same_day_rate(
            convert_as_of(filter_dated_settled_orders(orders), rates), rates
        )
        .withColumn("same_day", same_day_eur)
        .filter(~col("same_day").eqNullSafe(col(EUR_COLUMN)))
        .groupBy(month_start(), "currency_code", cause.alias("cause"))
        .agg(
            count("*").alias("order_count"),
            F.sum("same_day").alias("same_day_eur"),
            F.sum(EUR_COLUMN).alias("as_of_eur"),
        )
        .withColumn("gap_eur", gap_eur.cast(EUR_TOTAL_TYPE))
    )


def _get_quoted_currencies(rates: DataFrame) -> DataFrame:
    return rates.select("currency_code").distinct().withColumn("_quoted", lit(True))
