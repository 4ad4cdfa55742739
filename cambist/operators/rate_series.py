"""Time series operators for exchange rates.

A currency's *series* is its positive current rates in date order. It has at most one point per
calendar day regardless of load volume, so windows can safely be partitioned by currency.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    datediff,
    lag,
    lit,
    max_by,
    min_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    spark_partition_id,
    stddev_samp,
    trunc,
    when,
)

from cambist.functions.money import divide, log_return
from cambist.functions.neighbours import sorted_array_median, collect_neighbours
from cambist.operators.conversion import MAX_RATE_AGE_DAYS, forward_fill_rates
from cambist.operators.rate_coverage import count_orders_per_rate
from cambist.operators.rates import get_latest_rates, deduplicate_rates_per_load
from cambist.schemas import RATE_TYPE

# Default exclusive end date for trend charts.
TREND_CUTOFF_DATE = date(2023, 5, 1)

SERIES_COLUMNS = ("currency", "time_period", "exchange_rate")
SERIES_DDL = "currency string, time_period date, exchange_rate decimal(18,6)"


def currency_date_window() -> WindowSpec:
    """Return a window partitioned by currency and ordered by date."""
    return Window.partitionBy("currency").orderBy("time_period")


def rate_trend(
    prepared_rates: DataFrame,
    currency: str = "USD",
    before: date | None = TREND_CUTOFF_DATE,
    latest_only: bool = False,
) -> DataFrame:
    """Return trend chart data for one currency, with ``before`` as an optional exclusive end date.

    Points from all overlapping loads are included, unless ``latest_only`` selects the latest for each date.
    """
    points = prepared_rates.filter(col("currency") == currency)
    points = points.filter(
        col("time_period") < before if before else col("time_period").isNotNull()
    )
    if latest_only:
        points = get_latest_rates(points)
    chart_data = points.select(
        col("time_period").cast("timestamp_ntz"), "currency", "exchange_rate"
    )
    # The partition ID salts the sort key, so a heavily duplicated date can be split across tasks.
    return chart_data.orderBy("time_period", spark_partition_id())


def get_latest_trends(prepared_rates: DataFrame) -> DataFrame:
    """Return the latest rates for all currencies in date order, each with its load day and load count."""
    latest_rates = get_latest_rates(
        deduplicate_rates_per_load(prepared_rates), count("*").alias("load_count")
    )
    return latest_rates.select(*SERIES_COLUMNS, "load_day", "load_count").orderBy(
        "time_period"
    )


def build_positive_rate_series(prepared_rates: DataFrame) -> DataFrame:
    """Build the input series for the other operators: the latest rate per key, kept only if positive."""
    return (
        get_latest_rates(prepared_rates)
        .filter(col("exchange_rate") > 0)
        .select(*SERIES_COLUMNS)
    )


def with_returns(series: DataFrame) -> DataFrame:
    """Add the previous point's date and rate, and the ``log_return`` since then."""
    lag_columns = {
        "previous_date": lag("time_period").over(currency_date_window()),
        "previous_rate": lag("exchange_rate").over(currency_date_window()),
    }
    return series.withColumns(lag_columns).withColumn(
        "log_return", log_return(col("exchange_rate"), col("previous_rate"))
    )


def filled_calendar(
    series: DataFrame, max_age_days: int = MAX_RATE_AGE_DAYS
) -> DataFrame:
    """Expand the series to calendar days, forward-filling each rate for at most ``max_age_days``."""
    rates = series.select(*SERIES_COLUMNS).toDF(
        "currency_code", "rate_date", "rate_to_eur"
    )
    return forward_fill_rates(rates, max_age_days).select(
        col("currency_code").alias("currency"),
        "calendar_date",
        "rate_date",
        col("rate_to_eur").alias("exchange_rate"),
        datediff("calendar_date", "rate_date").alias("age_days"),
    )


def summarize_monthly_rates(series: DataFrame) -> DataFrame:
    """Return the open, close, low, high and mean rate per currency and month."""
    return series.groupBy(
        "currency", trunc("time_period", "month").alias("month_start")
    ).agg(
        count("*").cast("int").alias("day_count"),
        min_by("exchange_rate", "time_period").alias("open_rate"),
        max_by("exchange_rate", "time_period").alias("close_rate"),
        F.min("exchange_rate").alias("low_rate"),
        F.max("exchange_rate").alias("high_rate"),
        divide(F.sum("exchange_rate"), count("*")).cast(RATE_TYPE).alias("mean_rate"),
    )


def with_rolling_stats(series: DataFrame, points: int = 20) -> DataFrame:
    """Add the log return, plus a rolling mean and volatility that are null until ``points`` values exist."""
    rolling_window = currency_date_window().rowsBetween(1 - points, 0)

    def aggregate_full_window(column: str, statistic: Column) -> Column:
        return when(
            count(column).over(rolling_window) == points, statistic.over(rolling_window)
        )

    return with_returns(series).select(
        *SERIES_COLUMNS,
        "log_return",
        aggregate_full_window(
            "exchange_rate", avg(col("exchange_rate").cast("double"))
        ).alias(f"mean_{points}"),
        aggregate_full_window("log_return", stddev_samp("log_return")).alias(
            f"volatility_{points}"
        ),
    )


def detect_spikes(
    series: DataFrame,
    orders: DataFrame,
    window_radius: int = 5,
    min_neighbours: int = 4,
    threshold_pct: int = 10,
) -> DataFrame:
    """Return points more than ``threshold_pct`` percent from their neighbours' median, with affected order counts.

    The neighbours are up to ``window_radius`` points on either side. The comparison uses exact arithmetic.
    """
    order_counts = count_orders_per_rate(orders).toDF(
        "time_period", "currency", "orders"
    )
    return (
        series.withColumn(
            "neighbours",
            collect_neighbours(
                col("exchange_rate"), currency_date_window(), window_radius
            ),
        )
        .filter(array_size("neighbours") >= min_neighbours)
        .withColumn("median", sorted_array_median(col("neighbours")))
        .filter(
            F.abs(col("exchange_rate") - col("median")) * 100
            > col("median") * threshold_pct
        )
        .join(order_counts, ["time_period", "currency"], "left")
        .select(
            *SERIES_COLUMNS,
            col("median").cast("double").alias("neighbour_median"),
            coalesce("orders", lit(0)).alias("order_count"),
        )
    )


def fit_quarterly_trends(series: DataFrame, min_points: int = 10) -> DataFrame:
    """Fit a least-squares regression of the rate on days since quarter start, per currency and quarter."""
    rate = col("exchange_rate").cast("double")
    elapsed_days = datediff("time_period", "quarter_start")
    has_variance = F.min("exchange_rate") < F.max("exchange_rate")
    return (
        series.withColumn("quarter_start", trunc("time_period", "quarter"))
        .groupBy("currency", "quarter_start")
        .agg(
            count("*").cast("int").alias("point_count"),
            regr_intercept(rate, elapsed_days).alias("start_rate"),
            when(has_variance, regr_slope(rate, elapsed_days))
            .otherwise(0.0)
            .alias("slope_per_day"),
            when(has_variance, regr_r2(rate, elapsed_days)).alias("r_squared"),
        )
        .filter(col("point_count") >= min_points)
    )
