"""Completeness checks for missing load days and exchange rates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, lit

from cambist.functions.dates import (
    explode_date_range,
    is_weekday,
    format_load_label_column,
)
from cambist.functions.money import EURO
from cambist.operators.rates import RATE_TABLE_KEY


def count_orders_per_rate(orders: DataFrame) -> DataFrame:
    """Count the orders that depend on each key of the rate table."""
    return (
        orders.select(col("order_date").alias("rate_date"), "currency_code")
        .filter(col("rate_date").isNotNull() & col("currency_code").isNotNull())
        .groupBy(*RATE_TABLE_KEY)
        .agg(count("*").alias("order_count"))
    )


def filter_business_days(
    df: DataFrame, date_column: str, holidays: DataFrame
) -> DataFrame:
    """Return the rows whose ``date_column`` is Monday to Friday and not a feed holiday."""
    holiday_dates = holidays.select(col("holiday_date").alias(date_column))
    return df.filter(is_weekday(col(date_column))).join(
        holiday_dates, date_column, "anti"
    )


def find_missing_load_days(
    loads: DataFrame, holidays: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each business ``day`` from ``start_date`` through ``end_date`` with no ``load_day`` in ``loads``."""
    offsets = loads.sparkSession.range((end_date - start_date).days + 1)
    calendar = offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("day")
    )
    expected_loads = filter_business_days(calendar, "day", holidays).withColumn(
        "load_day", format_load_label_column(col("day"))
    )
    return expected_loads.join(loads.select("load_day").distinct(), "load_day", "anti")


def find_missing_rates(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the keys required by non-euro orders whose rate is missing or null."""
    required_keys = count_orders_per_rate(orders.filter(col("currency_code") != EURO))
    return required_keys.join(
        rates.filter(col("rate_to_eur").isNotNull()), list(RATE_TABLE_KEY), "anti"
    )


def rate_gaps(rates: DataFrame, holidays: DataFrame, orders: DataFrame) -> DataFrame:
    """Find consecutive business days without a positive rate, and count the orders dated within each gap."""
    foreign_rates = rates.filter(col("currency_code") != EURO)
    date_ranges = foreign_rates.groupBy("currency_code").agg(
        F.min("rate_date").alias("first"), F.max("rate_date").alias("last")
    )
    calendar = date_ranges.select(
        "currency_code",
        explode_date_range(col("first"), col("last")).alias("rate_date"),
    )
    positive_rates = foreign_rates.filter(col("rate_to_eur") > 0).select(
        *RATE_TABLE_KEY, "rate_to_eur"
    )
    # Gaps and islands: all days in a gap share the same running count of positive rates.
    gap_id = count("rate_to_eur").over(
        Window.partitionBy("currency_code").orderBy("rate_date")
    )
    gaps = (
        filter_business_days(calendar, "rate_date", holidays)
        .join(positive_rates, list(RATE_TABLE_KEY), "left")
        .withColumn("run", gap_id)
        .filter(col("rate_to_eur").isNull())
        .groupBy("currency_code", "run")
        .agg(
            F.min("rate_date").alias("gap_start"),
            F.max("rate_date").alias("gap_end"),
            count("*").cast("int").alias("working_days"),
        )
    )
    return (
        gaps.withColumn(
            "rate_date", explode_date_range(col("gap_start"), col("gap_end"))
        )
        .join(count_orders_per_rate(orders), list(RATE_TABLE_KEY), "left")
        .groupBy("currency_code", "gap_start", "gap_end", "working_days")
        .agg(coalesce(F.sum("order_count"), lit(0)).alias("order_count"))
    )
