"""Imputation of missing rates from the returns of other currencies.

Returns are modelled with a few common factors, fitted by alternating least squares: each currency is
regressed on the factors, and each date's factors on all currencies quoted that day. To avoid leakage,
a currency's own contribution is subtracted from that day's normal equations when it is estimated.
All currencies contribute without a pairwise join, and the aggregates grow only with the number of dates.

Returns are never clipped. Outliers for a currency, such as a misplaced digit, are downweighted instead.
"""

from datetime import date
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from cambist.operators.rate_series import SERIES_COLUMNS, SERIES_DDL, with_returns
from cambist.session import checkpoint, register_module_by_value

register_module_by_value(__name__)

_NUM_FACTORS = 6
_NUM_ITERATIONS = 4
# A return of this many times the currency's median absolute return gets a weight of 0.25.
_QUARTER_WEIGHT_THRESHOLD = 10
# The ridge penalty is equivalent to this many observations in which the currency did not respond to the factors.
_RIDGE_POINTS = 5
# Minimum share of idiosyncratic variance per currency, so that no single currency becomes a factor by itself.
_MIN_IDIOSYNCRATIC_SHARE = 0.1
_EPSILON = 1e-18
_OUTLIER_RETURN_THRESHOLD = 0.5


class _Factors(NamedTuple):
    """Factor returns (``moves``) for each of the ``dates`` with a quote."""

    dates: np.ndarray
    moves: np.ndarray


def estimate_rates(
    series_df: DataFrame, train_cutoff: date, min_points: int = 100
) -> DataFrame:
    """Estimate each point from ``train_cutoff`` onward as if missing, alongside its actual and previous rate.

    Only currencies with at least ``min_points`` earlier points are estimated. An estimate uses the
    currency's earlier points and other currencies up to the same date, never the point itself.
    """
    returns_df = checkpoint(with_returns(series_df).dropna(subset="log_return"))
    factors, daily_equations = _fit_factors(returns_df, train_cutoff)

    def estimate_currency(points: pd.DataFrame) -> pd.DataFrame:
        currency = _CurrencyReturns(points, factors, train_cutoff)
        estimated_rates = _get_starting_rates(currency.points) * np.exp(
            currency.expected_returns(daily_equations)
        )
        result = currency.points[[*SERIES_COLUMNS, "previous_rate"]].assign(
            estimated_rate=estimated_rates
        )
        return result[
            ~currency.known
            & ((points["previous_date"] < train_cutoff).sum() >= min_points)
        ]

    # A group is one currency's series, which has at most one point per calendar day.
    schema = f"{SERIES_DDL}, previous_rate decimal(18,6), estimated_rate double"
    return returns_df.groupBy("currency").applyInPandas(estimate_currency, schema)


def _fit_factors(
    returns_df: DataFrame, train_cutoff: date
) -> tuple[_Factors, np.ndarray]:
    """Fit randomly initialised factors by ALS and return them with the resulting per-date normal equations."""
    dates = np.array(
        sorted(day for (day,) in returns_df.select("time_period").distinct().collect()),
        "datetime64[D]",
    )
    factors = _Factors(
        dates, np.random.default_rng(0).normal(size=(len(dates), _NUM_FACTORS))
    )
    for _ in range(_NUM_ITERATIONS - 1):
        factor_returns = _solve_ridge(
            _build_daily_equations(returns_df, factors, train_cutoff)
        )
        train_returns = factor_returns[dates < np.datetime64(train_cutoff)]
        cov_cholesky = np.linalg.cholesky(
            (train_returns.T @ train_returns + np.eye(_NUM_FACTORS))
            / (len(train_returns) + 1)
        )
        factors = _Factors(dates, factor_returns @ np.linalg.inv(cov_cholesky).T)
    return factors, _build_daily_equations(returns_df, factors, train_cutoff)


def _build_daily_equations(
    returns_df: DataFrame, factors: _Factors, train_cutoff: date
) -> np.ndarray:
    """Build the normal equations for each date's factors by summing the contributions of all currencies."""

    def compute_contributions(points: pd.DataFrame) -> pd.DataFrame:
        currency = _CurrencyReturns(points, factors, train_cutoff)
        return pd.DataFrame(
            {
                "day": currency.days,
                "terms": list(currency.equations().reshape(len(points), -1)),
            }
        )

    term_sums = array(
        *[F.sum(col("terms")[i]) for i in range(_NUM_FACTORS * (_NUM_FACTORS + 1))]
    )
    daily_df = (
        returns_df.groupBy("currency")
        .applyInPandas(compute_contributions, "day int, terms array<double>")
        .groupBy("day")
        .agg(term_sums)
    )
    return np.array([terms for _, terms in sorted(daily_df.collect())]).reshape(
        -1, _NUM_FACTORS, _NUM_FACTORS + 1
    )


def _solve_ridge(equations: np.ndarray) -> np.ndarray:
    """Solve augmented normal equations (right-hand side in the last column) with ridge shrinkage towards zero."""
    return np.linalg.solve(
        equations[..., :-1] + np.eye(_NUM_FACTORS), equations[..., -1:]
    )[..., 0]


class _CurrencyReturns:
    """One currency's returns in date order, with ``known`` marking the training observations."""

    def __init__(self, points: pd.DataFrame, factors: _Factors, train_cutoff: date):
        self.points = points = points.sort_values("time_period")
        self.known = (points["time_period"] < train_cutoff).to_numpy()
        self.days = np.searchsorted(
            factors.dates, points["time_period"].to_numpy("datetime64[D]")
        )
        self._first_days = np.searchsorted(
            factors.dates, points["previous_date"].to_numpy("datetime64[D]"), "right"
        )
        self._factors = factors
        self._returns = points["log_return"].to_numpy(float)
        nonzero_returns = self._returns[self.known & (self._returns != 0)]
        median_abs_return = (
            np.median(np.abs(nonzero_returns)) if len(nonzero_returns) else np.inf
        )
        self._weights = (
            1 + (self._returns / (_QUARTER_WEIGHT_THRESHOLD * median_abs_return)) ** 2
        ) ** -2.0

    def equations(self) -> np.ndarray:
        """Return each point's contribution to the normal equations for its date's factors."""
        factor_returns = (
            self._moves_in_gaps(self._factors.moves) + self._factors.moves[self.days]
        )
        loadings = self._regress(factor_returns)
        train_weights = self._weights * self.known
        squared_errors = (
            self._returns - factor_returns @ loadings
        ) ** 2 + _MIN_IDIOSYNCRATIC_SHARE * self._returns**2
        noise_variance = (
            train_weights @ squared_errors / max(train_weights.sum(), 1) + _EPSILON
        )
        num_periods = self.days - self._first_days + 1
        augmented_rows = np.column_stack(
            [np.tile(loadings, (len(num_periods), 1)), self._returns / num_periods]
        )
        return np.einsum(
            "p,i,pj->pij",
            self._weights / (noise_variance * num_periods),
            loadings,
            augmented_rows,
        )

    def expected_returns(self, daily_equations: np.ndarray) -> np.ndarray:
        """Predict each return from factors estimated on the other currencies (leave-one-out)."""
        factor_returns = self._moves_in_gaps(
            _solve_ridge(daily_equations)
        ) + _solve_ridge(daily_equations[self.days] - self.equations())
        return factor_returns @ self._regress(factor_returns)

    def _moves_in_gaps(self, factor_returns: np.ndarray) -> np.ndarray:
        """Sum the factor returns over the dates strictly between each point and the previous one."""
        cumulative_returns = np.vstack(
            [np.zeros(_NUM_FACTORS), np.cumsum(factor_returns, axis=0)]
        )
        return cumulative_returns[self.days] - cumulative_returns[self._first_days]

    def _regress(self, factor_returns: np.ndarray) -> np.ndarray:
        weighted = factor_returns.T * (self._weights * self.known)
        return np.linalg.solve(
            weighted @ factor_returns + _RIDGE_POINTS * np.eye(_NUM_FACTORS),
            weighted @ self._returns,
        )


def _get_starting_rates(points: pd.DataFrame) -> pd.Series:
    """Return each point's previous rate, replacing outliers with the rolling median of the last three rates."""
    previous_rates = points["previous_rate"].astype(float)
    rolling_median = previous_rates.rolling(3).median()
    return previous_rates.mask(
        np.abs(np.log(previous_rates / rolling_median)) > _OUTLIER_RETURN_THRESHOLD,
        rolling_median,
    )
