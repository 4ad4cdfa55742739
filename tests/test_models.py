"""Tests that compare approximations with exact results and evaluate models on held-out data."""

import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cambist.models.amount_limits import compute_amount_limits
from cambist.models.rate_estimate import estimate_rates
from cambist.models.revenue_anomalies import detect_revenue_anomalies
from cambist.models.revenue_forecast import forecast_revenue
from cambist.models.settlement import estimate_expected_revenue
from cambist.queries import estimates, shared_sql
from cambist.queries.inputs import get_current_rate_series, get_converted_orders
from cambist.schemas import EUR_AMOUNT_TYPE, EUR_COLUMN
from tests import rows
from tests.compare import run_sql
from tests.rows import collect_sorted_rows

MONDAY = date(2023, 1, 2)


def make_converted_orders(spark, sales, status="closed"):
    """Build converted orders from (day offset, amount) pairs."""
    records = [
        (i, MONDAY + timedelta(day), "EUR", f"{amount:.2f}", status)
        for i, (day, amount) in enumerate(sales)
    ]
    return rows.orders(spark, records).withColumn(
        EUR_COLUMN, col("revenue").cast(EUR_AMOUNT_TYPE)
    )


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dirs, data
):
    query = f"""SELECT month_start, list(order_revenue_eur ORDER BY order_revenue_eur) AS amounts
                    FROM {shared_sql.DATED_SETTLED_EUR_ORDERS} WHERE order_revenue_eur IS NOT NULL GROUP BY ALL"""
    exact = {
        row["month_start"]: row["amounts"]
        for row in run_sql(query, data_dirs[data]).to_pylist()
    }
    estimated = estimates.approx_order_value_quantiles(spark, data_dirs[data]).collect()
    assert {row.month_start: row.order_count for row in estimated} == {
        m: len(v) for m, v in exact.items()
    }
    for month, n, *values in estimated:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = [
                rank for rank, amount in enumerate(exact[month], 1) if amount == value
            ]
            assert any(abs(rank - quantile * n) <= 0.001 * n + 1 for rank in ranks)


def test_approx_distinct_customers_are_within_five_percent(spark, data_dirs):
    query = f"""
        SELECT grain, date_trunc(grain, order_date)::DATE, currency_code, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['month', 'year']) AS grain FROM shop_orders)
        WHERE {shared_sql.SETTLED_PREDICATE} AND order_date IS NOT NULL AND currency_code IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY ALL"""
    exact = sorted(
        tuple(row.values()) for row in run_sql(query, data_dirs["medium"]).to_pylist()
    )
    estimated = sorted(
        estimates.approx_customers_by_currency(spark, data_dirs["medium"]).collect()
    )
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert all(
        abs(actual[4] - expected[4]) <= max(2, 0.05 * expected[4])
        for actual, expected in zip(estimated, exact)
    )


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_amount_limits_match_brute_force_sigma_clipping(spark, data_dirs, data):
    query = """SELECT currency_code, list(revenue::DOUBLE) AS amounts FROM shop_orders
                   WHERE currency_code IS NOT NULL AND revenue > 0 GROUP BY ALL"""
    expected = {}
    for currency in run_sql(query, data_dirs[data]).to_pylist():
        log_amounts = np.log(currency["amounts"])
        while (
            np.ptp(log_amounts)
            and (
                is_outlier := np.abs(log_amounts - log_amounts.mean())
                > 3 * log_amounts.std()
            ).any()
        ):
            log_amounts = log_amounts[~is_outlier]
        limits = np.exp(log_amounts.mean() + np.array([-3, 3]) * log_amounts.std())
        expected[currency["currency_code"]] = pytest.approx(
            (len(currency["amounts"]), len(log_amounts), *limits), rel=1e-9
        )
    assert {
        row[0]: row[1:]
        for row in estimates.order_amount_limits(spark, data_dirs[data]).collect()
    } == expected


def test_amount_limits_are_inclusive(spark):
    amounts = {
        "single": ["5"],
        "on the limit": ["19.99"] * 9 + ["1999"],
        "past the limit": ["19.99"] * 10 + ["1999"],
        "close together": ["1000000.00", "1000000.01"] * 10 + ["0.01"],
    }
    orders_df = rows.orders(
        spark, [(0, None, name, amount) for name in amounts for amount in amounts[name]]
    )
    inlier_counts = dict(
        compute_amount_limits(orders_df).select("currency_code", "kept_count").collect()
    )
    assert inlier_counts == {
        "single": 1,
        "on the limit": 10,
        "past the limit": 10,
        "close together": 20,
    }


def test_single_outlier_in_ten_is_never_clipped_regardless_of_magnitude(spark):
    pairs = [
        (f"{base}.00", f"{outlier}.01")
        for base in range(1, 40_000, 997)
        for outlier in (base, base * 1000)
    ]
    orders = [
        (0, None, str(pair), amount)
        for pair in pairs
        for amount in [pair[0]] * 9 + [pair[1]]
    ]
    assert collect_sorted_rows(
        compute_amount_limits(rows.orders(spark, orders)), "kept_count"
    ) == [(10,)] * len(pairs)


def test_estimated_rates_outperform_forward_fill(spark, data_dirs):
    estimates_pdf = (
        estimates.missing_rate_estimate(spark, data_dirs["medium"])
        .drop("currency", "time_period")
        .toPandas()
    )
    errors = (
        estimates_pdf.astype(float).div(
            estimates_pdf.exchange_rate.astype(float), axis=0
        )
        - 1
    ).abs()
    assert len(estimates_pdf) > 2000
    assert errors.estimated_rate.median() < 0.75 * errors.previous_rate.median()
    assert errors.estimated_rate.mean() < errors.previous_rate.mean()


def test_rate_estimate_has_no_target_or_lookahead_leakage(spark, data_dirs):
    series_df = get_current_rate_series(spark, data_dirs["medium"])
    is_usd = col("currency") == "USD"
    target_date = (
        series_df.where(is_usd & (col("time_period") > date(2024, 6, 1)))
        .agg(F.min("time_period"))
        .first()[0]
    )
    is_held_out = (col("time_period") > target_date) | (
        is_usd & (col("time_period") == target_date)
    )
    perturbed_df = series_df.withColumn(
        "exchange_rate",
        (col("exchange_rate") * when(is_held_out, Decimal("1.02")).otherwise(1)).cast(
            "decimal(18,6)"
        ),
    )
    original_row, perturbed_row = (
        estimate_rates(df, date(2024, 4, 1))
        .where(is_usd & (col("time_period") == target_date))
        .first()
        for df in (series_df, perturbed_df)
    )
    assert original_row.exchange_rate != perturbed_row.exchange_rate
    assert original_row.estimated_rate == pytest.approx(
        perturbed_row.estimated_rate, rel=1e-12
    )


def test_rate_estimates_scale_to_hundreds_of_currencies_and_track_common_shock(spark):
    # Synthetic rates: two common factors, an 8% shock on day 150, and a misplaced decimal point on day 40.
    rng = np.random.default_rng(0)
    factors = rng.normal(0, 0.004, (170, 2))
    factors[150, 0] = 0.08
    log_returns = factors @ rng.normal([[1], [0]], [[0.1], [1]], (2, 200)) + rng.normal(
        0, 0.002, (170, 200)
    )
    levels = 100 * np.exp(log_returns.cumsum(axis=0))
    levels[40, :20] *= 10
    records = [
        ("", MONDAY + timedelta(day), f"C{code}", f"{rate:.6f}")
        for (day, code), rate in np.ndenumerate(levels)
    ]
    estimates_pdf = (
        estimate_rates(rows.prepared(spark, records), MONDAY + timedelta(130))
        .drop("currency")
        .toPandas()
    )
    estimates_pdf = estimates_pdf.set_index("time_period").astype(float)
    errors = (estimates_pdf.div(estimates_pdf.exchange_rate, axis=0) - 1).abs()
    assert len(estimates_pdf) == 200 * 40
    assert errors.estimated_rate.median() < 0.6 * errors.previous_rate.median()
    assert errors.estimated_rate[MONDAY + timedelta(150)].median() < 0.015


@pytest.mark.parametrize("days", [14, 120, 450])
def test_forecast_is_stable_with_one_extra_day_of_history(spark, days):
    def compute_totals(history_days):
        sales = [
            (day, (600 + day) * (0.5 if day % 7 > 4 else 1))
            for day in range(-history_days, 28)
        ]
        forecast_df = forecast_revenue(make_converted_orders(spark, sales), MONDAY)
        return forecast_df.agg(F.sum("forecast_eur"), F.sum("actual_eur")).first()

    (base_forecast, actual), (extra_day_forecast, _) = compute_totals(
        days - 1
    ), compute_totals(days)
    assert base_forecast == pytest.approx(extra_day_forecast, rel=0.01)
    assert extra_day_forecast == pytest.approx(float(actual), rel=0.1)


@pytest.mark.parametrize("start", [date(2024, 3, 1), date(2024, 8, 1)])
def test_forecast_outperforms_baseline(spark, data_dirs, start):
    forecast_df = estimates.revenue_forecast(spark, data_dirs["medium"], start)
    daily_pdf = forecast_df.toPandas().set_index("order_date").astype(float)
    assert sorted(daily_pdf.index) == [
        start + timedelta(offset) for offset in range(28)
    ]
    assert (daily_pdf.forecast_eur - daily_pdf.actual_eur).abs().sum() < (
        daily_pdf.baseline_eur - daily_pdf.actual_eur
    ).abs().sum()


def test_forecast_fits_trend_and_weekly_seasonality_and_ignores_outlier_and_future_data(
    spark,
):
    def expected_revenue(day):
        return 1000 * math.exp(day / 700) * (0.5 if day % 7 > 4 else 1)

    sales = [(day, expected_revenue(day)) for day in range(490)] + [
        (480, 10**6),
        (495, 10**7),
    ]
    forecast = (
        forecast_revenue(make_converted_orders(spark, sales), MONDAY + timedelta(490))
        .orderBy("order_date")
        .collect()
    )
    assert [row.forecast_eur for row in forecast] == pytest.approx(
        [expected_revenue(day) for day in range(490, 518)], rel=0.03
    )
    assert forecast[0].baseline_eur == pytest.approx(
        np.mean([expected_revenue(490 - 7 * week) for week in (1, 2, 3, 4)]), 1e-5
    )
    assert [row.actual_eur for row in forecast[4:7]] == [0, 10**7, 0]


def test_settlement_probabilities_meet_auc_and_calibration_thresholds_on_holdout(
    spark, data_dirs
):
    scored_pdf = estimates.open_order_expected_revenue(
        spark, data_dirs["medium"]
    ).toPandas()
    labels = run_sql(
        f"SELECT order_id, {shared_sql.SETTLED_PREDICATE} AS settled FROM shop_orders",
        data_dirs["medium"],
    )
    test_pdf = pd.merge(
        scored_pdf[scored_pdf.role == "test"], labels.to_pandas()
    ).astype({"settled": bool})
    num_settled = test_pdf.settled.sum()
    num_canceled = (~test_pdf.settled).sum()
    auc = (
        test_pdf.settle_chance.rank()[test_pdf.settled].mean() - (num_settled + 1) / 2
    ) / num_canceled
    assert auc > 0.78
    assert abs(test_pdf.settle_chance.mean() - test_pdf.settled.mean()) < 0.02
    assert scored_pdf.settle_chance.between(0, 1).all()
    np.testing.assert_allclose(
        scored_pdf.expected_eur,
        scored_pdf[EUR_COLUMN].astype(float) * scored_pdf.settle_chance,
    )


def test_settlement_probability_ignores_order_status_and_id(spark, data_dirs):
    orders_df = get_converted_orders(spark, data_dirs["small"])
    cutoff_date = date(2024, 6, 1)
    reopened_df = orders_df.withColumns(
        {
            "order_id": -col("order_id"),
            "order_status": when(col("order_date") >= cutoff_date, "pending").otherwise(
                col("order_status")
            ),
        }
    )
    original_probs, reopened_probs = (
        dict(
            collect_sorted_rows(
                estimate_expected_revenue(df, cutoff_date), "order_id", "settle_chance"
            )
        )
        for df in (orders_df, reopened_df)
    )
    assert original_probs == pytest.approx(
        {order_id: reopened_probs[-order_id] for order_id in original_probs}
    )


def test_settlement_probability_is_half_without_training_data(spark):
    scored_df = estimate_expected_revenue(
        make_converted_orders(spark, [(0, 10)], "pending"), MONDAY
    )
    assert collect_sorted_rows(scored_df, "role", "settle_chance", "expected_eur") == [
        ("open", 0.5, 5.0)
    ]


def test_injected_anomalies_are_detected_and_classified_without_false_positives(spark):
    # Synthetic anomalies: each dict maps a day offset to a multiplier on order volume or amounts.
    volume_factors = {30: 8, 60: 0}
    amount_factors = {90: 10, 120: 0.1}
    rng = np.random.default_rng(3)
    sales = [
        (day, amount * amount_factors.get(day, 1))
        for day in range(210)
        for amount in rng.lognormal(
            4,
            0.6,
            rng.poisson((30 if day % 7 > 4 else 60) * volume_factors.get(day, 1)),
        )
    ]
    is_unconverted = col("order_date") == MONDAY + timedelta(180)
    orders_df = make_converted_orders(spark, [*sales, (150, 90_000)]).withColumn(
        EUR_COLUMN, when(~is_unconverted, col(EUR_COLUMN))
    )
    assert {
        (row.order_date - MONDAY).days: row.kind
        for row in detect_revenue_anomalies(orders_df).collect()
    } == {
        30: "sales_peak",
        60: "lost_orders",
        90: "amounts_too_high",
        120: "amounts_too_low",
        150: "outsized_order",
        180: "unconverted",
    }


@pytest.mark.parametrize("silent_days", [3, 14, 100])
def test_flags_ongoing_outage_and_new_currency_with_insufficient_history(
    spark, silent_days
):
    # Synthetic outage: EUR orders stop, while a new currency has orders on the last ten days.
    established_df = make_converted_orders(
        spark, [(day, 10) for day in range(200 - silent_days)] * 25
    )
    new_currency_df = make_converted_orders(
        spark, [(day, 10) for day in range(190, 200)]
    ).withColumn("currency_code", lit("SEK"))
    anomalies = collect_sorted_rows(
        detect_revenue_anomalies(established_df.union(new_currency_df)),
        "currency_code",
        "order_date",
        "kind",
        "expected_orders",
    )
    assert anomalies == [
        *[
            ("EUR", str(MONDAY + timedelta(day)), "lost_orders", 25)
            for day in range(200 - silent_days, 200)
        ],
        *[
            ("SEK", str(MONDAY + timedelta(day)), "too_little_history", None)
            for day in range(190, 200)
        ],
    ]
