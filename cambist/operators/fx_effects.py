"""FX effects on revenue: restatement in reporting currencies, constant-currency growth, gains and losses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    inline,
    lit,
    max_by,
    month,
    struct,
    trunc,
    when,
    year,
)

from cambist.functions.dates import to_utc_date
from cambist.functions.money import EURO, divide
from cambist.functions.statuses import OPEN_STATUSES, SETTLED_STATUSES, has_status
from cambist.operators.conversion import RateCalendar, order_value_eur
from cambist.operators.lookup import lookup_join
from cambist.operators.order_changes import is_delete
from cambist.operators.revenue import filter_dated_settled_orders, month_start
from cambist.schemas import EUR_TOTAL_TYPE, RATE_TYPE


def restate_revenue(
    orders: DataFrame, rates: DataFrame, currencies: Sequence[str]
) -> DataFrame:
    """Sum monthly settled revenue in each of ``currencies``, converting orders at cross rates via the euro.

    Reporting currencies stay pivoted as columns until after aggregation, which avoids fanning out order rows.
    """
    calendar = RateCalendar(rates)
    quote_columns = {code: f"quote_{index}" for index, code in enumerate(currencies)}
    quotes = (
        calendar.days.filter(col("currency_code").isin(*quote_columns))
        .groupBy(col("calendar_date").alias("order_date"))
        .agg(
            *[
                _rate_for_currency(code).alias(column)
                for code, column in quote_columns.items()
            ]
        )
    )
    orders_with_rates = lookup_join(
        calendar.with_rate(filter_dated_settled_orders(orders)),
        quotes,
        ["order_date"],
        ["order_id"],
    )
    source_rate = _effective_rate(col("currency_code"), col("rate_to_eur"))

    def convert_to_currency(code: str) -> Column:
        converted_amount = divide(
            col("revenue") * _effective_rate(lit(code), col(quote_columns[code])),
            source_rate,
        )
        return when(col("currency_code") == code, col("revenue")).otherwise(
            converted_amount
        )

    totals = [
        struct(
            lit(code).alias("reporting_currency"),
            count("*").alias("order_count"),
            count(column).alias("converted_count"),
            F.sum(column).alias("total_amount"),
        )
        for code, column in quote_columns.items()
    ]
    return (
        orders_with_rates.select(
            month_start(),
            *[
                convert_to_currency(code).alias(column)
                for code, column in quote_columns.items()
            ],
        )
        .groupBy("month_start")
        .agg(array(*totals).alias("totals"))
        .select("month_start", inline("totals"))
    )


def constant_currency_growth(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Split each currency's year-on-year change in euro revenue into constant-currency growth and FX effect.

    Each month's revenue is converted at that month's mean rate and at the mean rate of a year earlier.
    """
    join_keys = ["month_start", "currency_code"]
    revenue = (
        filter_dated_settled_orders(orders)
        .dropna(subset=["currency_code", "revenue"])
        .groupBy(month_start(), "currency_code")
        .agg(F.sum("revenue").alias("revenue"))
    )
    mean_rates = (
        rates.filter(col("rate_to_eur") > 0)
        .groupBy(trunc("rate_date", "month").alias("month_start"), "currency_code")
        .agg(divide(F.sum("rate_to_eur"), count("*")).cast(RATE_TYPE).alias("rate"))
    )
    prior_rates = mean_rates.select(
        add_months("month_start", 12).alias("month_start"),
        "currency_code",
        col("rate").alias("prior_rate"),
    )

    def convert_at_rate(rate_column: str) -> Column:
        return divide(
            col("revenue"), _effective_rate(col("currency_code"), col(rate_column))
        ).cast(EUR_TOTAL_TYPE)

    prior_year_window = (
        Window.partitionBy("currency_code", month("month_start"))
        .orderBy(year("month_start"))
        .rangeBetween(-1, -1)
    )
    return (
        revenue.join(mean_rates, join_keys, "left")
        .join(prior_rates, join_keys, "left")
        .select(
            *join_keys,
            convert_at_rate("rate").alias("revenue_eur"),
            convert_at_rate("prior_rate").alias("constant_eur"),
        )
        .withColumn("prior_eur", F.max("revenue_eur").over(prior_year_window))
        .withColumn(
            "fx_effect_eur",
            (col("revenue_eur") - col("constant_eur")).cast(EUR_TOTAL_TYPE),
        )
        .withColumn(
            "real_growth_eur",
            (col("constant_eur") - col("prior_eur")).cast(EUR_TOTAL_TYPE),
        )
    )


def revalue_open_orders(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Revalue open orders at the latest rate and compare with their order-date value, per currency."""
    calendar = RateCalendar(rates)
    latest_rates = (
        rates.filter(col("rate_to_eur") > 0)
        .groupBy("currency_code")
        .agg(max_by("rate_to_eur", "rate_date").alias("newest_rate"))
    )
    orders_with_rates = calendar.with_rate(orders.filter(has_status(OPEN_STATUSES)))
    # Every order with a booked rate also has a latest rate, so both sums cover the same orders.
    current_rate = when(col("rate_to_eur").isNotNull(), col("newest_rate"))
    return (
        lookup_join(
            orders_with_rates,
            latest_rates,
            ["currency_code"],
            ["order_id"],
            size=calendar.size,
        )
        .select(
            "currency_code",
            order_value_eur(col("rate_to_eur")).alias("booked"),
            order_value_eur(current_rate).alias("current"),
        )
        .groupBy("currency_code")
        .agg(
            count("*").alias("order_count"),
            count("booked").alias("valued_count"),
            F.sum("booked").alias("booked_eur"),
            F.sum("current").alias("current_eur"),
        )
        .withColumn(
            "gain_eur", (col("current_eur") - col("booked_eur")).cast(EUR_TOTAL_TYPE)
        )
    )


def compute_settlement_gains(
    orders: DataFrame, changes: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute the FX gain or loss from order date to settlement date for each order settled by ``changes``."""
    settlements = (
        changes.filter(has_status(SETTLED_STATUSES) & ~is_delete())
        .groupBy("order_id")
        .agg(to_utc_date(F.min("changed_at")).alias("settled_date"))
    )
    newly_settled_orders = orders.filter(
        ~has_status(SETTLED_STATUSES) | col("order_status").isNull()
    ).join(settlements, "order_id")
    calendar = RateCalendar(rates)
    converted_orders = calendar.convert(
        calendar.convert(newly_settled_orders, into="ordered_eur"),
        on="settled_date",
        into="settled_eur",
    )
    gain = col("settled_eur") - col("ordered_eur")
    return converted_orders.select(
        "order_id", "settled_date", "ordered_eur", "settled_eur", gain.alias("gain_eur")
    )


def _rate_for_currency(code: str) -> Column:
    return F.max(when(col("currency_code") == code, col("rate_to_eur")))


def _effective_rate(code: Column, rate: Column) -> Column:
    return when(code == EURO, 1).otherwise(rate)
