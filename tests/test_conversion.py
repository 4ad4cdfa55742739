"""Test same-day and as-of currency conversion and the underlying decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from cambist.errors import ZeroRateError
from cambist.functions.money import divide
from cambist.operators import conversion, revenue
from cambist.operators.point_in_time import convert_point_in_time
from cambist.schemas import (
    AMOUNT_TYPE,
    EUR_AMOUNT_TYPE,
    EUR_COLUMN,
    RATE_TYPE,
    build_schema,
)
from cambist.session import setting
from tests import rows
from tests.rows import euros, collect_sorted_rows


def test_same_day_conversion(spark):
    assert (
        euros(conversion.convert_same_day(rows.orders(spark), rows.rates(spark)))
        == rows.SAME_DAY_EUROS
    )


def test_as_of_conversion(spark):
    assert (
        euros(conversion.convert_as_of(rows.orders(spark), rows.rates(spark)))
        == rows.AS_OF_EUROS
    )


def test_overwrites_eur_amount_only_for_matched_orders(spark):
    orders = rows.orders(spark).withColumn(EUR_COLUMN, lit(42).cast(EUR_AMOUNT_TYPE))
    unmatched_amounts = dict.fromkeys([6, 7, 8, 11, 12], 42)
    assert (
        euros(conversion.convert_same_day(orders, rows.rates(spark)))
        == rows.SAME_DAY_EUROS | unmatched_amounts
    )


def test_eur_orders_require_rate_row_but_ignore_its_value(spark):
    rates = rows.rates(spark, [("2023-04-28", "EUR", "0")])
    conversion.require_nonzero_rates(rows.orders(spark), rates)
    assert euros(conversion.convert_same_day(rows.orders(spark), rates)) == {6: 70}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_zero_rate_raises_error(spark, ansi):
    orders = rows.orders(spark)
    rates = rows.rates(spark, [("2023-04-27", "USD", "0")])
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        with pytest.raises(
            SparkRuntimeException, match="Zero rate for USD on 2023-04-27"
        ):
            conversion.convert_same_day(orders, rates).collect()
        with pytest.raises(ZeroRateError, match="USD on 2023-04-27"):
            conversion.require_nonzero_rates(orders, rates)


def test_zero_rate_is_allowed_when_revenue_is_null(spark):
    orders = rows.orders(spark, [(1, "2023-04-27", "USD")])
    rates = rows.rates(spark, [("2023-04-27", "USD", "0")])
    conversion.require_nonzero_rates(orders, rates)
    assert euros(conversion.convert_same_day(orders, rates)) == {}


def test_as_of_looks_back_seven_days_and_skips_invalid_rates(spark):
    rates = rows.rates(
        spark,
        [
            ("2024-01-02", "USD", "2"),
            ("2024-01-04", "USD", "0"),
            ("2024-01-05", "USD", "-1"),
        ],
    )
    orders = rows.orders(
        spark, [(day, f"2024-01-{day:02}", "USD", "10") for day in range(1, 12)]
    )
    assert euros(conversion.convert_as_of(orders, rates)) == dict.fromkeys(
        range(2, 10), 5
    )
    assert euros(conversion.convert_as_of(orders, rates, max_age_days=0)) == {2: 5}


@pytest.mark.parametrize(
    "convert", [conversion.convert_same_day, conversion.convert_as_of]
)
def test_preserves_extra_columns_and_does_not_require_order_id(spark, convert):
    extra_columns = {"rate_to_eur": lit("mine"), "matched": lit(7), "a.b": lit(1)}
    orders = rows.orders(spark).drop("order_id").withColumns(extra_columns)
    converted = convert(orders, rows.rates(spark))
    assert converted.columns == [*orders.columns, EUR_COLUMN]
    assert sorted(map(str, converted.drop(EUR_COLUMN).collect())) == sorted(
        map(str, orders.collect())
    )
    assert sorted(map(str, convert(converted, rows.rates(spark)).collect())) == sorted(
        map(str, converted.collect())
    )


def test_division_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(1)
    pairs = [
        (rng.randrange(-(10**12), 10**12), rng.randrange(1, 10**12)) for _ in range(500)
    ]
    pairs += [(1, 2 * 10**10), (-1, 2 * 10**10), (1, -2 * 10**10)]
    # These quotients are just below the rounding midpoint, so double rounding would incorrectly round them up.
    pairs += [
        ((n - 1) // 2 * pow(10**10, -1, n) % n, n)
        for n in (16_361_391_237, 999_999_999_989)
    ]
    pairs = [
        (Decimal(cents).scaleb(-2), Decimal(millionths).scaleb(-6))
        for cents, millionths in pairs
    ]
    result = rows.make_df(
        spark, build_schema(a=AMOUNT_TYPE, b=RATE_TYPE), pairs
    ).withColumn("q", divide(col("a"), col("b")))
    with localcontext(prec=80):
        assert all(
            q == (a / b).quantize(Decimal("1e-6"), ROUND_HALF_UP)
            for a, b, q in result.collect()
        )


def test_point_in_time_uses_only_loads_labelled_before_booking_date(spark):
    loads = [
        ("20240102", "2024-01-02", "USD", "2"),
        ("20240103", "2024-01-03", "USD", "4"),
        ("20240105", "2024-01-03", "USD", None),
        ("20240107", "2024-01-03", "USD", "5"),
    ]
    order_rows = [
        (day, "2024-01-03", "USD", "100", None, None, None, f"2024-01-0{day}T23:59:59")
        for day in range(2, 9)
    ]
    converted = convert_point_in_time(
        rows.orders(spark, order_rows), rows.prepared(spark, loads)
    )
    assert euros(converted) == {3: 50, 4: 25, 5: 25, 6: 50, 7: 50, 8: 20}


def test_revenue_reports_on_sample_orders(spark):
    orders = rows.orders(spark)
    assert collect_sorted_rows(revenue.order_date_bounds(orders)) == [
        ("2023-04-26", "2023-05-02")
    ]
    expected_by_currency = {
        "USD": 540,
        "JPY": 1000,
        "PLN": 90,
        "EUR": 70,
        "CHF": 30,
        None: 5,
    }
    assert dict(revenue.revenue_by_currency(orders).collect()) == expected_by_currency
    assert dict(revenue.revenue_by_currency(orders, ["pending"]).collect()) == {
        "GBP": 40
    }
    assert [total for _, total in revenue.revenue_over_time(orders).collect()] == [
        55,
        110,
        1315,
        250,
        5,
    ]
    assert collect_sorted_rows(revenue.revenue_over_time(orders, "week")) == [
        ("2023-04-24", 1730),
        ("2023-05-01", 5),
    ]
    converted = conversion.convert_as_of(orders, rows.rates(spark))
    monthly_eur_revenue = revenue.revenue_over_time(
        converted, "month", amount=EUR_COLUMN
    )
    assert collect_sorted_rows(monthly_eur_revenue) == [
        ("2023-04-01", Decimal("476.666667")),
        ("2023-05-01", None),
    ]
