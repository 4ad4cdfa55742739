"""Test queries on small synthetic datasets against hand-calculated results rather than reference SQL."""

from decimal import Decimal

import pytest
from pyarrow import parquet

from cambist.queries.catalog import all_queries
from cambist.sources.datasets import SCHEMAS, dataset_path
from tests import generated_tables, rows
from tests.rows import collect_sorted_rows

# 2023-12-31 is a Sunday. The USD rate from 29 December is 7 days old on 5 January and becomes stale the next day.
ORDER_EXAMPLE_TABLES = {
    "shop_orders": [
        (1, "2023-12-31", "USD", "20", "complete", None, None, "2023-12-31T23:59:59"),
        (2, "2024-01-01", "EUR", "10", "closed", None, None, "2024-01-02T00:00:00"),
        (3, "2024-01-05", "USD", "20", "closed"),
        (4, "2024-01-06", "USD", "8", "closed"),
        (5, "2024-01-08", "USD", "-12", "complete"),
        (6, "2024-01-08", None, None, "closed"),
        (7, None, "EUR", "1", "closed"),
        (8, "2024-01-08", "USD", "400", "Complete"),
        (9, "2023-12-29", "USD", "40", "pending"),
        (10, "2024-01-06", "USD", "50", "on_hold"),
        (11, "2024-01-01", "usd", "6", "processing"),
    ],
    "exchange_rates": [
        ("2023-12-29", "USD", "2"),
        ("2024-01-05", "USD", None),
        ("2024-01-06", "USD", "-1"),
        ("2024-01-08", "USD", "4"),
        ("2024-01-01", "GBP", "0.5"),
    ],
}
LOAD_EXAMPLE_TABLES = {
    "prepared_rates": [
        ("20240130", "2024-01-30", "USD", "2"),
        ("20240130", "2024-01-30", "USD", "2.01"),
        ("20240131", "2024-01-31", "USD", "9"),
        ("20240131", "2024-01-31", "GBP", "1"),
        ("20240131", None, "USD", None),
        ("20240205", "2024-01-31", "USD", "1.000001"),
        ("20240205", "2024-01-31", "USD", "1.000001"),
        ("20240205", "2024-01-31", "GBP", None),
        ("20240205", "2024-02-01", "USD", "3"),
        ("20240205", "2024-02-02", "USD", "0"),
    ]
}
DECEMBER = "2023-12-01"
JANUARY = "2024-01-01"
FEBRUARY = "2024-02-01"
MARCH = "2024-03-01"
HIGH, LOW = Decimal("2.01"), Decimal("1.000001")


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, tables, *columns):
        generated_tables.write(tmp_path, {})
        for table, records in tables.items():
            parquet.write_table(
                rows.make_df(spark, SCHEMAS[table], records).toArrow(),
                dataset_path(tmp_path, table),
            )
        return collect_sorted_rows(
            all_queries()[query_name](spark, str(tmp_path)), *columns
        )

    return run_query


def test_weeks_start_on_monday_and_null_dates_are_grouped_separately(run):
    assert run("revenue_weekly_monthly", ORDER_EXAMPLE_TABLES) == [
        ("month", None, 1, 1, 1),
        ("month", DECEMBER, 1, 20, 10),
        ("month", JANUARY, 5, 26, 17),
        ("week", None, 1, 1, 1),
        ("week", "2023-12-25", 1, 20, 10),
        ("week", "2024-01-01", 3, 38, 20),
        ("week", "2024-01-08", 2, -12, -3),
    ]


def test_rollup_distinguishes_null_currency_from_subtotal(run):
    assert run("eur_revenue_rollup", ORDER_EXAMPLE_TABLES) == [
        ("currency", 2023, 12, "USD", 1, 1, 10),
        ("currency", 2024, 1, None, 1, 0, None),
        ("currency", 2024, 1, "EUR", 1, 1, 10),
        ("currency", 2024, 1, "USD", 3, 2, 7),
        ("month", 2023, 12, None, 1, 1, 10),
        ("month", 2024, 1, None, 5, 3, 17),
        ("total", None, None, None, 6, 4, 27),
        ("year", 2023, None, None, 1, 1, 10),
        ("year", 2024, None, None, 5, 3, 17),
    ]


def test_trailing_week_spans_year_boundary_while_other_totals_reset(run):
    assert run("revenue_running_totals", ORDER_EXAMPLE_TABLES) == [
        ("2023-12-31", 10, 10, 10, 10),
        ("2024-01-01", 10, 20, 10, 10),
        *[(f"2024-01-0{day}", 0, 20, 10, 10) for day in (2, 3, 4)],
        ("2024-01-05", 10, 30, 20, 20),
        ("2024-01-06", 0, 30, 20, 20),
        ("2024-01-07", 0, 20, 20, 20),
        ("2024-01-08", -3, 7, 17, 17),
    ]


def test_top_orders_break_ties_by_id_and_are_limited_to_ten(run):
    tied_orders = [
        (order_id, "2023-12-01", "EUR", "10", "closed") for order_id in range(20, 32)
    ]
    tables = ORDER_EXAMPLE_TABLES | {
        "shop_orders": ORDER_EXAMPLE_TABLES["shop_orders"] + tied_orders
    }
    top_orders = run("top_orders_by_month", tables, "month_start", "place", "order_id")
    assert top_orders[:10] == [
        (DECEMBER, rank, order_id)
        for rank, order_id in enumerate([1, *range(20, 29)], 1)
    ]
    assert top_orders[10:] == [(JANUARY, 1, 2), (JANUARY, 2, 3), (JANUARY, 3, 5)]


def test_order_in_reporting_currency_does_not_require_rate(run):
    assert run("revenue_in_reporting_currencies", ORDER_EXAMPLE_TABLES) == [
        *[(DECEMBER, currency, 1, 0, None) for currency in ("GBP", "JPY", "PLN")],
        (DECEMBER, "USD", 1, 1, 20),
        (JANUARY, "GBP", 5, 3, Decimal("8.5")),
        *[(JANUARY, currency, 5, 0, None) for currency in ("JPY", "PLN")],
        (JANUARY, "USD", 5, 4, 36),
    ]


def test_constant_currency_growth_compares_with_same_month_of_prior_year(run):
    sales = [
        ("2021-02-01", "5"),
        ("2023-02-28", "100"),
        ("2024-02-29", "120"),
        ("2024-02-01", None),
    ]
    rates = [
        ("2023-02-01", "1"),
        ("2023-02-28", "3"),
        ("2023-02-02", "0"),
        ("2024-02-01", "4"),
        ("2024-03-01", "9"),
    ]
    tables = {
        "shop_orders": [
            (order_id, day, "USD", amount, "closed")
            for order_id, (day, amount) in enumerate(sales)
        ],
        "exchange_rates": [
            (day, "USD", rate) for day, rate in [*rates, ("2021-02-01", "1")]
        ],
    }
    assert run("constant_currency_growth", tables) == [
        ("2021-02-01", "USD", 5, None, None, None, None),
        ("2023-02-01", "USD", 50, None, None, None, None),
        (FEBRUARY, "USD", 30, 60, 50, -30, 10),
    ]


def test_only_open_orders_with_booked_and_current_values_are_revalued(run):
    assert run("open_order_revaluation", ORDER_EXAMPLE_TABLES) == [
        ("USD", 2, 1, 20, 10, -10),
        ("usd", 1, 0, None, None, None),
    ]


def test_settlement_date_comes_from_first_settlement_event(run):
    events = [
        (9, "delete", "01"),
        (9, "update", "08"),
        (9, "update", "30"),
        (10, "update", "15"),
        (3, "update", "08"),
    ]
    changes = [
        (
            change_id,
            order_id,
            operation,
            f"2024-01-{day}T23:59:59",
            "2024-03-01",
            None,
            None,
            None,
            "closed",
        )
        for change_id, (order_id, operation, day) in enumerate(events)
    ]
    assert run(
        "settlement_fx_gain", ORDER_EXAMPLE_TABLES | {"order_changes": changes}
    ) == [
        (9, "2024-01-08", 20, 10, -10),
        (10, "2024-01-15", None, Decimal("12.5"), None),
    ]


def test_rate_join_matches_null_rates_but_not_missing_rows(run):
    matched_rates = {3: None, 4: -1, 5: 4, 8: 4, 9: 2, 10: -1}
    expected = [
        (order_id, order_id in matched_rates, matched_rates.get(order_id))
        for order_id in range(1, 12)
    ]
    assert (
        run(
            "orders_with_rates",
            ORDER_EXAMPLE_TABLES,
            "order_id",
            "matched",
            "rate_to_eur",
        )
        == expected
    )


def test_conversion_coverage_assigns_first_matching_outcome(run):
    assert run("conversion_coverage", ORDER_EXAMPLE_TABLES) == [
        (None, "no_key", 1, 0, None, None),
        ("EUR", "euro", 1, 1, 10, 10),
        ("EUR", "no_key", 1, 1, 1, 1),
        ("USD", "bad_rate", 2, 0, 58, None),
        ("USD", "no_row", 1, 1, 20, 10),
        ("USD", "null_rate", 1, 1, 20, 10),
        ("USD", "ok", 3, 3, 428, 117),
        ("usd", "unknown_currency", 1, 0, 6, None),
    ]


def test_conversion_rules_differ_on_missing_invalid_and_null_rates(run):
    assert run("conversion_rule_gap", ORDER_EXAMPLE_TABLES) == [
        (DECEMBER, "USD", "no_row", 1, None, 10, 10),
        (JANUARY, "EUR", "no_row", 1, None, 10, 10),
        (JANUARY, "USD", "bad_rate", 1, -8, None, 8),
        (JANUARY, "USD", "null_rate", 1, 20, 10, -10),
    ]


def test_change_audit_flags_delays_over_one_day_and_groups_by_arrival_month(run):
    changes = [
        (1, 1, "update", "2024-01-31", "2024-02-01"),
        *[(2, 77, "update", "2024-01-31", "2024-02-01T00:00:01")] * 3,
        (3, 88, "delete", "2024-01-31", "2024-01-31T23:59:59"),
        (4, 88, "insert", "2024-01-01", "2024-03-01"),
    ]
    assert run(
        "order_change_audit", ORDER_EXAMPLE_TABLES | {"order_changes": changes}
    ) == [
        (JANUARY, "delete", 1, 0, 0, 0),
        (FEBRUARY, "update", 2, 2, 1, 1),
        (MARCH, "insert", 1, 0, 1, 0),
    ]


def test_feed_reconciliation_reports_null_mismatches_and_ignores_missing_keys(run):
    feed_rates = [
        ("2023-12-29", "USD", "2.0"),
        ("2024-01-05", "USD", "3"),
        ("2024-01-06", "USD", "NaN"),
    ]
    feed_rates.append((JANUARY, "GBP", "9"))
    feed_rows = [
        ("key", "D", currency, "EUR", day, value) for day, currency, value in feed_rates
    ]
    assert run(
        "feed_reconciliation", ORDER_EXAMPLE_TABLES | {"rate_feed": feed_rows}
    ) == [
        ("2024-01-05", "USD", 1, None, 3),
        ("2024-01-06", "USD", 2, -1, None),
    ]


def test_rate_reconciliation_uses_null_safe_equality(run):
    stored_rates = [
        ("2024-01-29", "USD", None),
        ("2024-01-30", "USD", "2.01"),
        ("2024-01-31", "GBP", None),
    ]
    stored_rates += [("2024-01-31", "USD", "9"), ("2024-02-01", "USD", None)]
    assert run(
        "rate_reconciliation", LOAD_EXAMPLE_TABLES | {"exchange_rates": stored_rates}
    ) == [
        ("2024-01-29", "USD", "not_loaded", None, None, None),
        ("2024-01-31", "USD", "different", 9, LOW, "20240205"),
        ("2024-02-01", "USD", "different", None, 3, "20240205"),
        ("2024-02-02", "USD", "not_stored", None, 0, "20240205"),
    ]


def test_same_day_rates_are_on_time_and_only_positive_rates_are_usable(run):
    assert run("rate_arrival_delay", LOAD_EXAMPLE_TABLES) == [
        ("GBP", JANUARY, 1, 0, 0, 0),
        ("USD", JANUARY, 2, 0, 0, 0),
        ("USD", FEBRUARY, 0, 1, 1, 4),
    ]


def test_duplicate_rows_within_load_are_not_conflicts(run):
    assert run("scan_all_loads", LOAD_EXAMPLE_TABLES) == [
        ("20240130", 2, "2024-01-30", "2024-01-30", 1, 0, 0, 1),
        ("20240131", 3, "2024-01-31", "2024-01-31", 2, 1, 1, 0),
        ("20240205", 5, "2024-01-31", "2024-02-02", 4, 0, 1, 0),
    ]


def test_monthly_mean_counts_each_date_once_and_rounds_half_up(run):
    assert run("monthly_rate_summary", LOAD_EXAMPLE_TABLES) == [
        ("USD", JANUARY, 2, HIGH, LOW, LOW, HIGH, Decimal("1.505001")),
        ("USD", FEBRUARY, 1, 3, 3, 3, 3, 3),
    ]


def test_calendar_forward_fills_last_positive_rate_for_seven_days(run):
    assert run("rate_calendar_fill", LOAD_EXAMPLE_TABLES) == [
        ("USD", "2024-01-30", "2024-01-30", HIGH, 0),
        ("USD", "2024-01-31", "2024-01-31", LOW, 0),
        *[("USD", f"2024-02-0{age + 1}", FEBRUARY, 3, age) for age in range(8)],
    ]


def test_latest_null_rate_does_not_fall_back_to_older_loads(run):
    assert run("rate_trend_latest", LOAD_EXAMPLE_TABLES) == [
        ("GBP", "2024-01-31", None, "20240205", 2),
        ("USD", "2024-01-30", HIGH, "20240130", 1),
        ("USD", "2024-01-31", LOW, "20240205", 2),
        ("USD", "2024-02-01", 3, "20240205", 1),
        ("USD", "2024-02-02", 0, "20240205", 1),
    ]


def test_revision_of_exactly_half_a_percent_does_not_trigger_alert(run):
    assert run("stream_rate_revision_alerts", LOAD_EXAMPLE_TABLES) == [
        ("USD", "2024-01-31", LOW, 9, "20240131", "20240205")
    ]


def test_order_arriving_at_or_after_next_midnight_is_late(run):
    assert run("stream_daily_revenue", ORDER_EXAMPLE_TABLES) == [
        (None, "EUR", 1, 0, 1, 1),
        ("2023-12-31", "USD", 1, 0, 20, 10),
        ("2024-01-01", "EUR", 1, 1, 10, 10),
        ("2024-01-05", "USD", 1, 0, 20, 10),
        ("2024-01-06", "USD", 1, 0, 8, None),
        ("2024-01-08", None, 1, 0, None, None),
        ("2024-01-08", "USD", 1, 0, -12, -3),
    ]


def test_non_eur_orders_wait_for_positive_same_day_rate(run):
    join_keys = [
        (FEBRUARY, "USD"),
        ("2024-02-02", "USD"),
        ("2024-02-03", "USD"),
        ("2024-01-31", "GBP"),
        (None, "EUR"),
    ]
    orders = [(order_id, *key, "2") for order_id, key in enumerate(join_keys)] + [
        (5, FEBRUARY, "USD", None)
    ]
    assert run(
        "stream_orders_await_rates", LOAD_EXAMPLE_TABLES | {"shop_orders": orders}
    ) == [
        (0, "converted", 3, Decimal("0.666667")),
        *[(order_id, "waiting", None, None) for order_id in (1, 2, 3)],
        (4, "euro", None, 2),
        (5, "converted", 3, None),
    ]


def test_status_history_merges_consecutive_identical_states_across_hours(run):
    events = [
        ("10:00", "update", "a"),
        ("11:00", "update", "a"),
        ("11:30", "update", None),
        ("11:30", "delete", "x"),
    ]
    events += [("12:00", "delete", None), ("13:00", "insert", "a")]
    changes = [
        (
            change_id,
            1,
            operation,
            f"2024-01-01T{time}",
            JANUARY,
            None,
            None,
            None,
            status,
        )
        for change_id, (time, operation, status) in enumerate(events)
    ]
    history = run(
        "order_status_history",
        {"shop_orders": [(1, None, None, None, "a")], "order_changes": changes * 2},
    )
    assert [row[1:4] for row in history] == [
        (1, "a", False),
        (2, None, False),
        (3, None, True),
        (4, "a", False),
    ]
    starts = [row[4] for row in history]
    ends = [row[5] for row in history]
    assert (
        starts[0] is None
        and starts[1] == starts[2] < starts[3]
        and ends == [*starts[1:], None]
    )


def test_month_end_close_posts_prior_period_adjustments_and_ignores_stale_changes(run):
    orders = [
        (1, "2024-01-31", "EUR", "10", "closed"),
        (2, "2024-01-31", "EUR", "5", "closed", None, None, FEBRUARY),
    ]
    changes = [
        (2, 1, "update", "2024-02-20", MARCH, "2024-02-01", "EUR", "12", "closed"),
        (
            1,
            1,
            "update",
            "2024-02-10",
            "2024-04-01",
            "2024-01-31",
            "EUR",
            "99",
            "closed",
        ),
        (3, 2, "delete", "2024-05-01", "2024-05-01"),
    ]
    assert run(
        "month_end_close", {"shop_orders": orders, "order_changes": changes}
    ) == [
        (JANUARY, JANUARY, 10, 10),
        (FEBRUARY, JANUARY, 5, 15),
        (MARCH, JANUARY, -10, 5),
        (MARCH, FEBRUARY, 12, 12),
        ("2024-05-01", JANUARY, -5, 0),
    ]


def test_portfolio_value_at_risk_nets_same_day_gains_and_losses(run):
    rate_series = {
        "USD": ["1", "2", "4"],
        "GBP": ["2", "1", "0.8"],
        "JPY": ["5", "0", None],
    }
    tables = {
        "shop_orders": [
            (order_id, None, currency, "80", "pending")
            for order_id, currency in enumerate([*rate_series, "EUR"])
        ],
        "exchange_rates": [
            (f"2024-01-0{day}", currency, rate)
            for currency in rate_series
            for day, rate in enumerate(rate_series[currency], 1)
        ],
    }
    assert run("open_order_value_at_risk", tables) == [
        ("currency", "GBP", 100, 2, -25, -25),
        ("currency", "USD", 20, 2, 10, 10),
        ("portfolio", None, 120, 2, -15, -15),
    ]
