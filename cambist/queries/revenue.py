"""Revenue reports. EUR amounts use the as-of rate: the latest valid rate within a 7-day lookback."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cambist.operators import fx_effects, fx_risk, revenue
from cambist.plans.ledger import close_months
from cambist.queries import shared_sql as sql
from cambist.queries.inputs import RUN_DATE, create_storage_root, get_converted_orders
from cambist.sources.datasets import read_dataset, read_datasets
from cambist.sources.feed import FEED_CURRENCIES


def order_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max order dates, which define the range a backfill must cover."""
    return revenue.order_date_bounds(read_dataset(spark, data_dir, "shop_orders"))


ORDER_DATE_BOUNDS_SQL = (
    "SELECT min(order_date) AS min_date, max(order_date) AS max_date FROM shop_orders"
)


def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate settled revenue by currency, without currency conversion."""
    return revenue.revenue_by_currency(read_dataset(spark, data_dir, "shop_orders"))


REVENUE_BY_CURRENCY_SQL = f"""
    SELECT currency_code, sum(revenue)::DECIMAL(28,2) AS total_revenue
    FROM shop_orders WHERE {sql.SETTLED_PREDICATE} GROUP BY ALL"""


def revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unconverted settled revenue by day, sorted by date."""
    return revenue.revenue_over_time(read_dataset(spark, data_dir, "shop_orders"))


REVENUE_DAILY_SQL = f"""
    SELECT order_date, sum(revenue)::DECIMAL(28,2) AS daily_revenue
    FROM shop_orders WHERE {sql.SETTLED_PREDICATE} GROUP BY ALL ORDER BY order_date NULLS LAST"""


def revenue_weekly_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate settled revenue by week and by month, both unconverted and in EUR."""
    return revenue.revenue_by_period(get_converted_orders(spark, data_dir))


REVENUE_WEEKLY_MONTHLY_SQL = f"""
    SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, count(*) AS order_count,
           sum(revenue)::DECIMAL(28,2) AS revenue, sum(order_revenue_eur)::DECIMAL(34,6) AS revenue_eur
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM {sql.as_of_orders()})
    WHERE {sql.SETTLED_PREDICATE} GROUP BY 1, 2"""


def eur_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up settled EUR revenue by month and currency, with monthly and yearly subtotals and a grand total."""
    return revenue.revenue_rollup(get_converted_orders(spark, data_dir))


EUR_REVENUE_ROLLUP_SQL = f"""
    SELECT CASE grouping(order_year, order_month, currency_code)
                WHEN 0 THEN 'currency' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS level,
           order_year, order_month, currency_code, count(*) AS order_count,
           count(order_revenue_eur) AS converted_count, sum(order_revenue_eur)::DECIMAL(34,6) AS revenue_eur
    FROM (SELECT *, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month
          FROM {sql.DATED_SETTLED_EUR_ORDERS})
    GROUP BY ROLLUP (order_year, order_month, currency_code)"""


def revenue_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settled EUR revenue per calendar day, with trailing 7-day, month-to-date and year-to-date totals."""
    return revenue.running_totals(get_converted_orders(spark, data_dir))


REVENUE_RUNNING_TOTALS_SQL = f"""
    WITH orders AS {sql.DATED_SETTLED_EUR_ORDERS},
    calendar AS (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
        FROM orders),
    days AS (
        SELECT order_date, coalesce(sum(order_revenue_eur), 0)::DECIMAL(34,6) AS revenue_eur
        FROM calendar LEFT JOIN orders USING (order_date) GROUP BY order_date)
    SELECT *, sum(revenue_eur) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS trailing_week_eur,
           sum(revenue_eur) OVER (PARTITION BY last_day(order_date) ORDER BY order_date) AS month_to_date_eur,
           sum(revenue_eur) OVER (PARTITION BY year(order_date) ORDER BY order_date) AS year_to_date_eur
    FROM days"""


def top_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 settled orders per month by EUR revenue."""
    return revenue.top_orders(get_converted_orders(spark, data_dir))


TOP_ORDERS_BY_MONTH_SQL = f"""
    SELECT month_start,
           (row_number() OVER (PARTITION BY month_start ORDER BY order_revenue_eur DESC, order_id))::INT AS place,
           order_id, currency_code, revenue, order_revenue_eur
    FROM {sql.DATED_SETTLED_EUR_ORDERS} WHERE order_revenue_eur IS NOT NULL QUALIFY place <= 10"""


def revenue_in_reporting_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate monthly settled revenue in each of the four feed currencies."""
    return fx_effects.restate_revenue(
        *read_datasets(spark, data_dir, "shop_orders", "exchange_rates"),
        FEED_CURRENCIES,
    )


_CROSSED = sql.decimal_divide(
    "revenue::DECIMAL(20,2) * r.rate_to_eur",
    "if(o.currency_code = 'EUR', 1, o.rate_to_eur)",
    38,
)

REVENUE_IN_REPORTING_CURRENCIES_SQL = f"""
    WITH crossed AS (
        SELECT month_start, reporting_currency,
               CASE WHEN o.currency_code = reporting_currency THEN revenue
                    WHEN order_date - r.rate_date <= 7 THEN {_CROSSED} END AS amount
        FROM (SELECT *, unnest(['USD', 'GBP', 'JPY', 'PLN']) AS reporting_currency FROM {sql.DATED_SETTLED_EUR_ORDERS}) o
        ASOF LEFT JOIN (FROM exchange_rates WHERE rate_to_eur > 0) r
          ON r.currency_code = reporting_currency AND order_date >= r.rate_date)
    SELECT month_start, reporting_currency, count(*) AS order_count, count(amount) AS converted_count,
           sum(amount) AS total_amount
    FROM crossed GROUP BY ALL"""


def constant_currency_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each currency's year-over-year revenue change into constant-currency growth and FX effect."""
    return fx_effects.constant_currency_growth(
        *read_datasets(spark, data_dir, "shop_orders", "exchange_rates")
    )


CONSTANT_CURRENCY_GROWTH_SQL = f"""
    WITH means AS (
        SELECT date_trunc('month', rate_date)::DATE AS month, currency_code AS code,
               {sql.decimal_divide("sum(rate_to_eur)", "count(*)")} AS rate
        FROM exchange_rates WHERE rate_to_eur > 0 GROUP BY 1, 2),
    sums AS (
        SELECT date_trunc('month', order_date)::DATE AS month_start, currency_code, sum(revenue) AS total
        FROM shop_orders
        WHERE {sql.SETTLED_PREDICATE} AND order_date IS NOT NULL AND currency_code IS NOT NULL AND revenue IS NOT NULL
        GROUP BY 1, 2),
    valued AS (
        SELECT month_start, currency_code,
               {sql.decimal_divide("total", "if(currency_code = 'EUR', 1, a.rate)", 34)} AS revenue_eur,
               {sql.decimal_divide("total", "if(currency_code = 'EUR', 1, b.rate)", 34)} AS constant_eur
        FROM sums LEFT JOIN means a ON a.code = currency_code AND a.month = month_start
        LEFT JOIN means b ON b.code = currency_code AND b.month = month_start - INTERVAL 1 YEAR)
    SELECT v.*, p.revenue_eur AS prior_eur, (v.revenue_eur - v.constant_eur)::DECIMAL(34,6) AS fx_effect_eur,
           (v.constant_eur - p.revenue_eur)::DECIMAL(34,6) AS real_growth_eur
    FROM valued v LEFT JOIN valued p
      ON p.currency_code = v.currency_code AND p.month_start = v.month_start - INTERVAL 1 YEAR"""


def open_order_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrealized EUR gain or loss on open orders since their order date, per currency."""
    return fx_effects.revalue_open_orders(
        *read_datasets(spark, data_dir, "shop_orders", "exchange_rates")
    )


OPEN_ORDER_REVALUATION_SQL = f"""
    WITH valued AS (
        SELECT currency_code, order_revenue_eur AS booked, {sql.convert_to_eur("newest")} AS today,
               booked IS NOT NULL AND today IS NOT NULL AS has_both
        FROM {sql.as_of_orders()} o
        LEFT JOIN (SELECT currency_code, arg_max(rate_to_eur, rate_date) AS newest
                   FROM exchange_rates WHERE rate_to_eur > 0 GROUP BY ALL) USING (currency_code)
        WHERE order_status IN ('pending', 'processing', 'on_hold'))
    SELECT currency_code, count(*) AS order_count, count(*) FILTER (has_both) AS valued_count,
           (sum(booked) FILTER (has_both))::DECIMAL(34,6) AS booked_eur,
           (sum(today) FILTER (has_both))::DECIMAL(34,6) AS current_eur,
           (current_eur - booked_eur)::DECIMAL(34,6) AS gain_eur
    FROM valued GROUP BY currency_code"""


def settlement_fx_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order-date and settlement-date EUR amounts and FX gain for each order settled after booking."""
    input_dfs = read_datasets(
        spark, data_dir, "shop_orders", "order_changes", "exchange_rates"
    )
    return fx_effects.compute_settlement_gains(*input_dfs)


SETTLEMENT_FX_GAIN_SQL = f"""
    WITH settling AS (
        FROM shop_orders JOIN (
            SELECT order_id, make_timestamp(epoch_us(min(changed_at)))::DATE AS settled_date
            FROM order_changes WHERE {sql.SETTLED_PREDICATE} AND change_type <> 'delete' GROUP BY ALL) USING (order_id)
        WHERE ({sql.SETTLED_PREDICATE}) IS NOT TRUE)
    SELECT order_id, a.settled_date, a.order_revenue_eur AS ordered_eur, b.order_revenue_eur AS settled_eur,
           (settled_eur - ordered_eur)::DECIMAL(25,6) AS gain_eur
    FROM {sql.as_of_orders("settling")} a JOIN {sql.as_of_orders("settling", "settled_date")} b USING (order_id)"""


def month_end_close(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Close each month using data known at month end and return the ledger of postings and later adjustments."""
    input_dfs = read_datasets(
        spark, data_dir, "shop_orders", "order_changes", "exchange_rates"
    )
    return close_months(create_storage_root(spark, data_dir), *input_dfs, run_date)


MONTH_END_CLOSE_SQL = f"""
    WITH events AS (
        SELECT {sql.ORDER_CORE_COLUMNS}, NULL AS changed_at, NULL AS change_id, 'booking' AS change_type,
               coalesce(make_timestamp(epoch_us(booked_at))::DATE, order_date) AS known_on FROM shop_orders
        UNION ALL
        SELECT {sql.ORDER_CORE_COLUMNS}, changed_at, change_id, change_type, make_timestamp(epoch_us(received_at))::DATE
        FROM order_changes),
    closes AS (SELECT DISTINCT date_trunc('month', known_on)::DATE AS close_month FROM events WHERE known_on NOTNULL),
    states AS (
        FROM closes JOIN events ON known_on <= last_day(close_month)
        QUALIFY row_number() OVER (
            PARTITION BY close_month, order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1),
    counted AS (
        SELECT * REPLACE ((close_month, order_id) AS order_id) FROM states
        WHERE change_type <> 'delete' AND {sql.SETTLED_PREDICATE} AND order_date IS NOT NULL),
    sums AS (
        SELECT close_month, date_trunc('month', order_date)::DATE AS order_month, sum(order_revenue_eur) AS euros
        FROM {sql.as_of_orders("counted")} GROUP BY ALL),
    totals AS (
        SELECT close_month, order_month, coalesce(euros, 0) AS total_eur
        FROM (FROM closes, (SELECT DISTINCT order_month FROM sums)) LEFT JOIN sums USING (close_month, order_month))
    SELECT close_month, order_month,
           total_eur - lag(total_eur, 1, 0) OVER (PARTITION BY order_month ORDER BY close_month) AS posted_eur,
           total_eur
    FROM totals QUALIFY posted_eur <> 0"""


def open_order_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-day 95% historical value at risk of open orders, per currency and for the portfolio."""
    return fx_risk.compute_value_at_risk(
        *read_datasets(spark, data_dir, "shop_orders", "exchange_rates")
    )


OPEN_ORDER_VALUE_AT_RISK_SQL = """
    WITH series AS (
        SELECT *, lag(rate_to_eur) OVER (PARTITION BY currency_code ORDER BY rate_date) AS previous
        FROM exchange_rates WHERE rate_to_eur > 0 AND currency_code <> 'EUR'),
    positions AS (
        SELECT currency_code, sum(revenue) / any_value(newest) AS exposure_eur
        FROM shop_orders JOIN (SELECT currency_code, arg_max(rate_to_eur, rate_date) AS newest
                               FROM series GROUP BY ALL HAVING count(*) > 1) USING (currency_code)
        WHERE order_status IN ('pending', 'processing', 'on_hold') AND revenue IS NOT NULL GROUP BY ALL),
    losses AS (
        SELECT currency_code, exposure_eur, rate_date, exposure_eur * (1 - previous / rate_to_eur) AS loss
        FROM positions JOIN series USING (currency_code) WHERE previous IS NOT NULL),
    scenarios AS (
        SELECT 'currency' AS level, currency_code, exposure_eur, loss FROM losses
        UNION ALL
        SELECT 'portfolio', NULL, (SELECT sum(exposure_eur) FROM positions), sum(loss) FROM losses GROUP BY rate_date)
    SELECT * EXCLUDE (worst), list_min(worst) AS value_at_risk_eur, list_avg(worst) AS shortfall_eur
    FROM (SELECT level, currency_code, exposure_eur, count(*) AS scenario_count,
                 list(loss ORDER BY loss DESC)[:(count(*) + 19) // 20] AS worst
          FROM scenarios GROUP BY 1, 2, 3)"""
