"""Tests for the rate series operators, using short series with hand-calculated results."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from cambist.operators import (
    currency_pairs,
    load_audit,
    rate_coverage,
    rate_filters,
    rate_series,
    rates,
)
from cambist.schemas import HOLIDAYS
from tests import rows
from tests.rows import collect_sorted_rows

MONDAY = date(2024, 1, 1)


def make_series(spark, **rates_by_currency):
    """Build a daily rate series for each currency, starting on MONDAY."""
    records = [
        ("20250101", MONDAY + timedelta(day), code, str(rate))
        for code, values in rates_by_currency.items()
        for day, rate in enumerate(values)
    ]
    return rate_series.build_positive_rate_series(rows.prepared(spark, records))


def collect_in_date_order(df, column):
    return [row[column] for row in df.orderBy("time_period").collect()]


def test_band_filter_rejects_spike_and_accepts_level_shift_on_third_observation(spark):
    flagged_df = rate_filters.apply_band_filter(
        make_series(spark, USD=[1, 1.1, 11, 1.210001, 2, 4, 2, 4, 4, 4])
    )
    assert collect_in_date_order(flagged_df, "accepted") == [
        True,
        True,
        False,
        False,
        True,
        False,
        True,
        False,
        False,
        True,
    ]
    assert list(map(float, collect_in_date_order(flagged_df, "rate_in_force"))) == [
        1,
        1.1,
        1.1,
        1.1,
        2,
        2,
        2,
        2,
        2,
        4,
    ]


def test_ewma_is_initialized_from_first_rate_and_first_return(spark):
    smoothed_df = rate_filters.with_ewma_stats(make_series(spark, USD=[1, 0, 2, 2]))
    assert collect_in_date_order(smoothed_df, "smoothed_rate") == pytest.approx(
        [1, 1.1, 1.19]
    )
    assert collect_in_date_order(smoothed_df, "volatility") == pytest.approx(
        [None, math.log(2), math.log(2) * math.sqrt(0.94)]
    )


def test_spike_must_strictly_exceed_threshold_and_have_four_neighbours(spark):
    series_df = make_series(
        spark, USD=[1, 1, 1.1, 1, 1], GBP=[1, 1, 1.100001, 1, 1], JPY=[1, 1, 9, 1]
    )
    orders_df = rows.orders(spark, [(1, "2024-01-03", "GBP"), (2, "2024-01-03", "gbp")])
    assert collect_sorted_rows(rate_series.detect_spikes(series_df, orders_df)) == [
        ("GBP", "2024-01-03", Decimal("1.100001"), 1.0, 1)
    ]


def test_constant_returns_have_zero_volatility_and_null_correlation(spark):
    series_df = make_series(
        spark, AAA=[1, 1.1, 1.21, 1.331], BBB=[1, 2, 1, 4], CCC=[4, 2, 4, 1]
    )
    constant_returns_df = rate_series.with_rolling_stats(series_df, points=3).filter(
        "currency = 'AAA'"
    )
    assert collect_in_date_order(constant_returns_df, "volatility_3") == [
        None,
        None,
        None,
        0.0,
    ]
    assert collect_sorted_rows(
        currency_pairs.compute_return_correlations(series_df, min_shared=3)
    ) == [
        ("AAA", "BBB", 3, None),
        ("AAA", "CCC", 3, None),
        ("BBB", "CCC", 3, pytest.approx(-1)),
    ]


def test_cross_rates_fix_eur_rate_at_one(spark):
    cross_rates_df = currency_pairs.compute_cross_rates(
        make_series(spark, USD=[2], EUR=[5, 5])
    )
    assert collect_sorted_rows(cross_rates_df) == [
        ("2024-01-01", "EUR", "USD", 2.0),
        ("2024-01-01", "USD", "EUR", 0.5),
    ]


def test_quarterly_trends_for_linear_constant_and_short_series(spark):
    trends_df = rate_series.fit_quarterly_trends(
        make_series(spark, AAA=range(5, 25, 2), BBB=[1.9558] * 10, CCC=[1] * 9)
    )
    assert collect_sorted_rows(
        trends_df, "start_rate", "slope_per_day", "r_squared"
    ) == [(1.9558, 0.0, None), pytest.approx((5, 2, 1))]


def test_gap_spans_non_business_days_even_if_they_have_a_rate(spark):
    rates_df = rows.rates(
        spark,
        [(f"2024-01-{day:02}", "USD", "1") for day in (4, 6, 10)]
        + [("2024-01-11", "USD", "0")],
    )
    orders_df = rows.orders(
        spark, [(day, f"2024-01-{day:02}", "USD") for day in (4, 5, 7, 9, 10)]
    )
    gaps_df = rate_coverage.rate_gaps(
        rates_df, rows.make_df(spark, HOLIDAYS, [("2024-01-08",)]), orders_df
    )
    assert collect_sorted_rows(gaps_df) == [
        ("USD", "2024-01-05", "2024-01-09", 2, 3),
        ("USD", "2024-01-11", "2024-01-11", 1, 0),
    ]


def test_null_and_reverted_rates_create_new_versions(spark):
    rates_by_load_day = enumerate(["1", "1", None, None, "1"], start=1)
    loads_df = rows.prepared(
        spark,
        [(f"2024010{day}", MONDAY, "USD", rate) for day, rate in rates_by_load_day],
    )
    assert collect_sorted_rows(
        rates.build_revision_history(loads_df),
        "version",
        "exchange_rate",
        "from_load",
        "to_load",
    ) == [
        (1, 1, "20240101", "20240103"),
        (2, None, "20240103", "20240105"),
        (3, 1, "20240105", None),
    ]
    counts = [
        row[2:] for row in collect_sorted_rows(load_audit.count_load_changes(loads_df))
    ]
    assert counts == [
        (1, 0, 0, 0),
        (0, 0, 1, 0),
        (0, 1, 0, 1),
        (0, 0, 1, 0),
        (0, 1, 0, 0),
    ]
