"""Ingestion queries that use the ``rate_feed`` table to simulate the feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cambist.plans import ingest, refresh
from cambist.queries import shared_sql as sql
from cambist.queries.inputs import RUN_DATE, create_table_feed, create_storage_root
from cambist.schemas import EUR_COLUMN, ORDER_CORE
from cambist.sources.datasets import read_dataset, read_datasets
from cambist.sources.feed import FEED_CURRENCIES

_IN_ORDER_SPAN = """time_period BETWEEN (SELECT min(order_date)::VARCHAR FROM shop_orders)
                                    AND (SELECT max(order_date)::VARCHAR FROM shop_orders)"""


def _fetched_load_sql(condition: str) -> str:
    return f"""(
        SELECT '20241003' AS load_day, {sql.parse_date("time_period")} AS time_period, currency,
               {sql.parse_rate("obs_value")} AS exchange_rate
        FROM {sql.DAILY_FEED} WHERE {sql.FEED_CURRENCY_PREDICATE} AND {condition}
         AND (exchange_rate IS NOT NULL OR coalesce(obs_value, 'NaN') = 'NaN'))"""


def feed_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 9, 20),
    currencies: Sequence[str] = FEED_CURRENCIES,
) -> DataFrame:
    """Read the feed's daily EUR rates for the given currencies and date range as unparsed strings."""
    observations = create_table_feed(spark, data_dir).between(start, end, currencies)
    return observations.select("freq", "currency", "time_period", "obs_value")


FEED_RANGE_SCAN_SQL = f"""
    SELECT freq, currency, time_period, obs_value FROM {sql.DAILY_FEED}
    WHERE {sql.FEED_CURRENCY_PREDICATE} AND time_period BETWEEN '2024-01-01' AND '2024-09-20'"""


def daily_rate_ingest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest the rates for the day before ``run_date`` as a raw CSV load and read it back."""
    root = create_storage_root(spark, data_dir)
    return root.raw.read_landed(
        [ingest.ingest_daily(root, create_table_feed(spark, data_dir), run_date)]
    )


DAILY_RATE_INGEST_SQL = f"""
    SELECT '20241003' AS load_day, * FROM {sql.DAILY_FEED} WHERE {sql.FEED_CURRENCY_PREDICATE} AND time_period = '2024-10-03'"""


def history_backfill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill rates for the full order date range as a single raw load and read it back."""
    root = create_storage_root(spark, data_dir)
    orders = read_dataset(spark, data_dir, "shop_orders")
    ingest.backfill_history(root, create_table_feed(spark, data_dir), orders, run_date)
    return root.raw.read_landed(root.raw.labels())


HISTORY_BACKFILL_SQL = f"""
    SELECT '20241003' AS load_day, * FROM {sql.DAILY_FEED} WHERE {sql.FEED_CURRENCY_PREDICATE} AND {_IN_ORDER_SPAN}"""


def catch_up_missed_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2022, 10, 3),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Backfill each business day that has no prepared or raw load and read the new loads back."""
    root = create_storage_root(spark, data_dir, "prepared_rates")
    holidays, pending_files = read_datasets(
        spark, data_dir, "feed_holidays", "rate_files"
    )
    feed = create_table_feed(spark, data_dir)
    labels = ingest.backfill_missed_loads(
        root, feed, holidays, first_day, run_date, other_loads=pending_files
    )
    return root.raw.read_landed(labels).select(
        "load_day", "freq", "currency", "time_period", "obs_value"
    )


CATCH_UP_MISSED_DAYS_SQL = f"""
    SELECT strftime(day, '%Y%m%d') AS load_day, freq, currency, time_period, obs_value
    FROM {sql.business_days("DATE '2022-10-03'", "DATE '2024-10-03'")}
    JOIN {sql.DAILY_FEED} ON time_period = day::VARCHAR
    WHERE {sql.FEED_CURRENCY_PREDICATE}
      AND strftime(day, '%Y%m%d') NOT IN (SELECT load_day FROM prepared_rates UNION SELECT load_day FROM rate_files)"""


def targeted_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and upsert only the missing rates that orders require, and report the fetch result for each."""
    root = create_storage_root(spark, data_dir, "exchange_rates")
    return ingest.backfill_missing_rates(
        root,
        create_table_feed(spark, data_dir),
        read_dataset(spark, data_dir, "shop_orders"),
    )


TARGETED_BACKFILL_SQL = f"""
    SELECT order_date AS rate_date, o.currency_code, count(*) AS order_count,
           max({sql.parse_rate("obs_value")}) AS fetched_rate
    FROM shop_orders o
    LEFT JOIN exchange_rates r ON r.rate_date = order_date AND r.currency_code = o.currency_code
    LEFT JOIN {sql.DAILY_FEED} ON time_period = order_date::VARCHAR AND currency = o.currency_code
    WHERE order_date IS NOT NULL AND o.currency_code <> 'EUR' AND rate_to_eur IS NULL
    GROUP BY order_date, o.currency_code"""


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored rates that differ from the current feed values, with the number of affected orders."""
    root = create_storage_root(spark, data_dir, "exchange_rates")
    return ingest.compare_with_feed(
        root,
        create_table_feed(spark, data_dir),
        read_dataset(spark, data_dir, "shop_orders"),
    )


FEED_RECONCILIATION_SQL = f"""
    SELECT rate_date, r.currency_code, count(*) AS order_count, rate_to_eur AS stored_rate,
           {sql.parse_rate("obs_value")} AS fetched_rate
    FROM shop_orders o
    JOIN exchange_rates r ON rate_date = order_date AND r.currency_code = o.currency_code
    JOIN {sql.DAILY_FEED} ON time_period = rate_date::VARCHAR AND currency = r.currency_code
    WHERE r.currency_code <> 'EUR' AND fetched_rate IS DISTINCT FROM rate_to_eur
    GROUP BY ALL"""


def daily_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest the previous day's rates, convert the orders and report revenue per currency."""
    root = create_storage_root(spark, data_dir, "exchange_rates", "shop_orders")
    return refresh.refresh_daily(root, create_table_feed(spark, data_dir), run_date)


DAILY_REFRESH_SQL = f"""
    SELECT currency_code, count(*) AS order_count, count(order_revenue_eur) AS converted_count,
           sum(revenue)::DECIMAL(28,2) AS total_revenue, sum(order_revenue_eur)::DECIMAL(34,6) AS total_revenue_eur
    FROM {sql.same_day_orders(sql.upserted_rates(_fetched_load_sql("time_period = '2024-10-03'")))}
    WHERE {sql.SETTLED_PREDICATE} GROUP BY currency_code"""


def history_bootstrap(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Bootstrap an empty root: backfill the order date range, build the rate table and convert all orders."""
    root = create_storage_root(spark, data_dir, date_folders=False)
    refresh.bootstrap(
        root,
        create_table_feed(spark, data_dir),
        read_dataset(spark, data_dir, "shop_orders"),
        run_date,
    )
    return root.orders.read().select(*ORDER_CORE, EUR_COLUMN)


HISTORY_BOOTSTRAP_SQL = f"""
    SELECT {sql.ORDER_CORE_COLUMNS}, order_revenue_eur
    FROM {sql.same_day_orders(sql.upserted_rates(_fetched_load_sql(_IN_ORDER_SPAN), "(FROM exchange_rates LIMIT 0)"))}"""
