"""Approximate and model-based queries. These have no reference SQL; tests measure their accuracy instead."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cambist.models.amount_limits import compute_amount_limits
from cambist.models.rate_estimate import estimate_rates
from cambist.models.revenue_anomalies import detect_revenue_anomalies
from cambist.models.revenue_forecast import forecast_revenue
from cambist.models.settlement import estimate_expected_revenue
from cambist.operators.sketches import customers_by_period, value_quantiles
from cambist.plans.order_table import publish_customer_sketches
from cambist.queries.inputs import (
    get_current_rate_series,
    create_storage_root,
    get_converted_orders,
)
from cambist.sources.datasets import read_dataset


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median, p90 and p99 of settled order values in EUR."""
    return value_quantiles(get_converted_orders(spark, data_dir))


def approx_customers_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of distinct paying customers per currency and merge them by month and year."""
    orders = read_dataset(spark, data_dir, "shop_orders")
    return customers_by_period(
        publish_customer_sketches(create_storage_root(spark, data_dir), orders)
    )


def order_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-currency outlier thresholds for detecting amounts likely entered in the wrong unit."""
    return compute_amount_limits(read_dataset(spark, data_dir, "shop_orders"))


def missing_rate_estimate(
    spark: SparkSession, data_dir: str, learn_before: date = date(2024, 4, 1)
) -> DataFrame:
    """Estimate rates on or after ``learn_before`` from other currencies' returns, alongside the actual rates."""
    return estimate_rates(get_current_rate_series(spark, data_dir), learn_before)


def revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 8, 1)
) -> DataFrame:
    """Forecast four weeks of daily settled EUR revenue, alongside a simple baseline and the actuals."""
    return forecast_revenue(get_converted_orders(spark, data_dir), start)


def open_order_expected_revenue(
    spark: SparkSession, data_dir: str, learn_before: date = date(2024, 6, 1)
) -> DataFrame:
    """Weight each open order's EUR value by its settlement probability, using a model trained on earlier orders."""
    return estimate_expected_revenue(
        get_converted_orders(spark, data_dir), learn_before
    )


def revenue_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily revenue anomalies per currency and report the likely cause of each."""
    return detect_revenue_anomalies(get_converted_orders(spark, data_dir))
