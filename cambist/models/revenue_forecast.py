"""Forecasting daily settled revenue in euros.

One multiplicative model of weekday effects, trend and yearly seasonality handles histories of any
length. Coefficients are regularized towards zero, so a short history yields a nearly flat forecast
and each term gains influence as data accumulates. Recent days get higher weights and outliers are
downweighted, so a sale day or a mistyped amount does not inflate the forecast.
"""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, datediff, lit

from cambist.functions.dates import explode_date_range
from cambist.operators.revenue import daily_eur_revenue, fill_missing_days
from cambist.session import checkpoint, register_module_by_value

register_module_by_value(__name__)

_DAYS_PER_YEAR = 365.25
_BASELINE_WEEKS = 4
# Prior scales in log space: intercept, annual trend, yearly seasonality and weekday effects.
_COEFFICIENT_PRIOR_SCALES = np.array([3.0, 1.0, 0.1, 0.1, *[0.3] * 7])
# Prior scale of the daily relative residuals.
_PRIOR_RESIDUAL_SCALE = 0.3
# A day whose residual is this many standard deviations gets half weight.
_HALF_WEIGHT_THRESHOLD = 3.0
_MAD_TO_STDDEV = 1.4826
_NUM_ITERATIONS = 60


def forecast_revenue(
    converted_orders: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start`` using only earlier data, alongside a baseline and actuals.

    The baseline is the mean of the same weekday over the four weeks before ``start``.
    """
    spark = converted_orders.sparkSession
    daily_revenue = checkpoint(daily_eur_revenue(converted_orders))
    age = datediff(lit(start), "order_date")
    past_revenue = daily_revenue.where(age > 0)
    history_dates = past_revenue.agg(F.min("order_date").alias("first")).select(
        explode_date_range(col("first"), lit(start - timedelta(1))).alias("order_date")
    )
    forecast_dates = spark.range(horizon_days, numPartitions=1).select(
        date_add(lit(start), col("id").cast("int")).alias("order_date")
    )
    weekday = F.weekday("order_date").alias("weekday")
    baseline = (
        past_revenue.where(age <= 7 * _BASELINE_WEEKS)
        .groupBy(weekday)
        .agg((F.sum("revenue_eur").cast("double") / _BASELINE_WEEKS).alias("baseline"))
    )

    def predict(history: pd.DataFrame) -> pd.DataFrame:
        forecast_ages = -np.arange(horizon_days)
        predictions = _fit_and_forecast(
            history.age.to_numpy(), history.euros.to_numpy(), forecast_ages
        )
        return pd.DataFrame({"age": forecast_ages, "forecast": predictions})

    history = (
        fill_missing_days(past_revenue, history_dates)
        .select(age, col("revenue_eur").cast("double"))
        .toDF("age", "euros")
    )
    # A single group is safe: it has one row per calendar day, regardless of order volume.
    forecast = history.groupBy().applyInPandas(predict, "age int, forecast double")
    return (
        fill_missing_days(daily_revenue, forecast_dates)
        .select("*", weekday, age.alias("age"))
        .join(forecast, "age", "left")
        .join(baseline, "weekday", "left")
        .select(
            "order_date",
            col("revenue_eur").alias("actual_eur"),
            coalesce("baseline", lit(0.0)).alias("baseline_eur"),
            coalesce("forecast", lit(0.0)).alias("forecast_eur"),
        )
    )


def _fit_and_forecast(
    ages: np.ndarray, revenue: np.ndarray, forecast_ages: np.ndarray
) -> np.ndarray:
    """Fit by iteratively reweighted least squares on relative residuals, then predict at ``forecast_ages``."""
    if not (revenue > 0).any():
        return np.zeros(len(forecast_ages))
    level = np.median(revenue[revenue > 0])
    design_matrix = _build_design_matrix(ages)
    recency_weights = 0.5 ** (ages / _DAYS_PER_YEAR)
    coefficients = np.zeros(design_matrix.shape[1])
    penalty = np.diag(_COEFFICIENT_PRIOR_SCALES**-2.0)
    for _ in range(_NUM_ITERATIONS):
        residuals = revenue / (level * np.exp(design_matrix @ coefficients)) - 1
        residual_scale = _MAD_TO_STDDEV * np.median(np.abs(residuals))
        variance = (len(ages) * residual_scale**2 + _PRIOR_RESIDUAL_SCALE**2) / (
            len(ages) + 1
        )
        weighted_transpose = design_matrix.T * (
            recency_weights / (variance + (residuals / _HALF_WEIGHT_THRESHOLD) ** 2)
        )
        step = np.linalg.solve(
            weighted_transpose @ design_matrix + penalty,
            weighted_transpose @ residuals - penalty @ coefficients,
        )
        # Limit the step size so the exponential does not overshoot while far from convergence.
        coefficients += step / max(1.0, np.abs(design_matrix @ step).max())
    return level * np.exp(_build_design_matrix(forecast_ages) @ coefficients)


def _build_design_matrix(ages: np.ndarray) -> np.ndarray:
    years = ages / _DAYS_PER_YEAR
    fourier_terms = np.sin(years * math.tau), np.cos(years * math.tau)
    return np.column_stack(
        [np.ones(len(ages)), years, *fourier_terms, np.eye(7)[ages % 7]]
    )
