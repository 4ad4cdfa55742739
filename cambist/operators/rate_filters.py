"""Recursive filters for exchange rate time series.

Each result depends on the previous one, which window functions cannot express. Each currency's
series, at most one point per calendar day, is therefore processed as one ``applyInPandas`` group.
"""

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cambist.operators.rate_series import SERIES_COLUMNS, SERIES_DDL


def with_ewma_stats(
    series: DataFrame, rate_alpha: float = 0.1, return_alpha: float = 0.06
) -> DataFrame:
    """Add an exponentially weighted rate and volatility; each alpha is the weight of the latest point."""

    def compute_ewma(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("time_period")
        rate = pdf["exchange_rate"].astype(float)
        variance = (
            (np.log(rate / rate.shift()) ** 2)
            .ewm(alpha=return_alpha, adjust=False)
            .mean()
        )
        return pdf.assign(
            smoothed_rate=rate.ewm(alpha=rate_alpha, adjust=False).mean(),
            volatility=np.sqrt(variance),
        )

    schema = f"{SERIES_DDL}, smoothed_rate double, volatility double"
    return (
        series.select(*SERIES_COLUMNS)
        .groupBy("currency")
        .applyInPandas(compute_ewma, schema)
    )


def apply_band_filter(
    series: DataFrame, tolerance: Decimal = Decimal("0.1"), max_rejections: int = 2
) -> DataFrame:
    """Flag points as rejected if their relative deviation from the last accepted rate exceeds ``tolerance``.

    After ``max_rejections`` consecutive rejections the next point is always accepted, to allow for level shifts.
    """

    def flag_outliers(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("time_period")
        accepted_rate = pdf["exchange_rate"].iloc[0]
        rejection_count = 0
        results = []
        for rate in pdf["exchange_rate"]:
            if (
                rejection_count == max_rejections
                or abs(rate - accepted_rate) <= tolerance * accepted_rate
            ):
                accepted_rate, rejection_count = rate, 0
            else:
                rejection_count += 1
            results.append((rejection_count == 0, accepted_rate))
        return pdf.join(pd.DataFrame(results, pdf.index, ["accepted", "rate_in_force"]))

    schema = f"{SERIES_DDL}, accepted boolean, rate_in_force decimal(18,6)"
    return (
        series.select(*SERIES_COLUMNS)
        .groupBy("currency")
        .applyInPandas(flag_outliers, schema)
    )
