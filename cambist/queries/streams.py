"""Streaming queries that process all available input and return the persisted result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull
from pyspark.sql.types import StructType

from cambist.operators.conversion import with_same_day_rate
from cambist.operators.lookup import lookup_join
from cambist.operators.rates import PREPARED_RATE_KEY, RATE_TABLE_KEY
from cambist.queries import shared_sql as sql
from cambist.queries.inputs import create_storage_root
from cambist.schemas import EUR_AMOUNT_TYPE, EUR_COLUMN, ORDER_CORE, ORDERS
from cambist.sources.datasets import read_dataset, stream_dataset
from cambist.streaming import order_changes, orders, rates


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally prepare and upsert raw rate files, then return each order with its rate and EUR amount."""
    root = create_storage_root(
        spark, data_dir, "exchange_rates", "shop_orders", date_folders=False
    )
    rates.load_new_files(root, stream_dataset(spark, data_dir, "rate_files"))
    return with_same_day_rate(root.orders.read(), root.rates.read()).select(
        "order_id", "rate_to_eur", EUR_COLUMN
    )


INCREMENTAL_LOAD_SQL = f"""
    SELECT order_id, rate_to_eur, order_revenue_eur FROM {sql.same_day_orders(sql.upserted_rates(sql.VALID_RECORDS))}"""


def reload_changed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream redelivered loads and return the rate table with each key's landing number and prepared row count."""
    root = create_storage_root(spark, data_dir, "exchange_rates", date_folders=False)
    rates.load_landings(root, stream_dataset(spark, data_dir, "rate_landings"))
    counts_df = (
        root.prepared.read()
        .groupBy(*PREPARED_RATE_KEY)
        .count()
        .toDF(*RATE_TABLE_KEY, "prepared_rows")
    )
    rates_df = lookup_join(
        root.rates.read().drop("action"),
        rates.open_current_landings_table(root).read(),
        ["load_day"],
        RATE_TABLE_KEY,
    )
    return rates_df.join(counts_df, list(RATE_TABLE_KEY), "left").withColumn(
        "prepared_rows", zeroifnull("prepared_rows")
    )


_LAST_LANDINGS = "(FROM rate_landings QUALIFY landing_no = max(landing_no) OVER (PARTITION BY load_day))"

RELOAD_CHANGED_LOADS_SQL = f"""
    WITH rate_files AS {_LAST_LANDINGS}, sound AS {sql.VALID_RECORDS}
    SELECT t.*, (SELECT max(landing_no) FROM rate_landings l WHERE l.load_day = t.load_day) AS landing_no,
           (SELECT count(*) FROM sound WHERE time_period = rate_date AND currency = currency_code) AS prepared_rows
    FROM {sql.upserted_rates("sound")} t"""


def stream_rate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed prepared rates into the rate table, keeping the latest load regardless of arrival order."""
    root = create_storage_root(spark, data_dir, "exchange_rates")
    rates.upsert_rate_stream(root, stream_dataset(spark, data_dir, "prepared_rates"))
    return root.rates.read().drop("action")


STREAM_RATE_UPSERT_SQL = f"FROM {sql.upserted_rates()}"


def stream_rate_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream prepared rates and return an alert for each rate whose revisions differ by more than 0.5%."""
    root = create_storage_root(spark, data_dir)
    rates.alert_on_revisions(root, stream_dataset(spark, data_dir, "prepared_rates"))
    return root.table(rates.REVISION_ALERTS).read()


STREAM_RATE_REVISION_ALERTS_SQL = """
    SELECT currency, time_period, min(exchange_rate) AS low_rate, max(exchange_rate) AS high_rate,
           min(load_day) AS first_load, max(load_day) AS last_load
    FROM prepared_rates WHERE time_period IS NOT NULL AND currency IS NOT NULL AND exchange_rate IS NOT NULL
    GROUP BY ALL HAVING (high_rate::DECIMAL(24,6) - low_rate) * 200 > abs(low_rate)"""


def stream_convert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert streamed orders to EUR at the as-of rate and write each to the output table exactly once."""
    root = create_storage_root(spark, data_dir)
    order_stream = stream_dataset(spark, data_dir, "shop_orders").select(*ORDER_CORE)
    orders.convert_order_stream(
        root, order_stream, read_dataset(spark, data_dir, "exchange_rates")
    )
    schema = StructType([ORDERS[name] for name in ORDER_CORE]).add(
        EUR_COLUMN, EUR_AMOUNT_TYPE
    )
    return spark.read.schema(schema).parquet(orders.converted_orders_path(root))


STREAM_CONVERT_ORDERS_SQL = (
    f"SELECT {sql.ORDER_CORE_COLUMNS}, order_revenue_eur FROM {sql.as_of_orders()}"
)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed orders into settled revenue by day and currency, with a count of late arrivals."""
    root = create_storage_root(spark, data_dir)
    order_stream = stream_dataset(spark, data_dir, "shop_orders")
    orders.track_daily_revenue(
        root, order_stream, read_dataset(spark, data_dir, "exchange_rates")
    )
    return root.table(orders.DAILY_REVENUE).read()


STREAM_DAILY_REVENUE_SQL = f"""
    SELECT order_date, currency_code, count(*) AS order_count,
           count(*) FILTER (make_timestamp(epoch_us(booked_at))::DATE > order_date) AS late_count,
           sum(revenue)::DECIMAL(28,2) AS revenue, sum(order_revenue_eur)::DECIMAL(34,6) AS revenue_eur
    FROM {sql.as_of_orders()} WHERE {sql.SETTLED_PREDICATE} GROUP BY 1, 2"""


def stream_orders_await_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and rate streams and report whether each order is converted or still awaiting a rate."""
    root = create_storage_root(spark, data_dir)
    order_stream = stream_dataset(spark, data_dir, "shop_orders").select(*ORDER_CORE)
    orders.join_order_and_rate_streams(
        root, order_stream, stream_dataset(spark, data_dir, "prepared_rates")
    )
    return (
        root.table(orders.VALUED_ORDERS)
        .read()
        .select("order_id", "state", "exchange_rate", EUR_COLUMN)
    )


STREAM_ORDERS_AWAIT_RATES_SQL = f"""
    SELECT order_id,
           CASE WHEN currency_code = 'EUR' THEN 'euro' WHEN exchange_rate > 0 THEN 'converted'
                ELSE 'waiting' END AS state,
           exchange_rate, {sql.convert_to_eur("exchange_rate")} AS order_revenue_eur
    FROM shop_orders o LEFT JOIN (FROM {sql.RATE_SERIES} WHERE currency <> 'EUR')
      ON time_period = order_date AND currency = currency_code"""


def stream_revenue_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update settled revenue by currency from the order change stream."""
    root = create_storage_root(spark, data_dir)
    change_stream = stream_dataset(spark, data_dir, "order_changes")
    order_changes.track_revenue(
        root, read_dataset(spark, data_dir, "shop_orders"), change_stream
    )
    return root.table(order_changes.REVENUE_BY_CURRENCY).read().drop("amount_count")


STREAM_REVENUE_FROM_CHANGES_SQL = f"""
    SELECT currency_code, count(*) AS order_count, sum(revenue)::DECIMAL(28,2) AS total_revenue
    FROM {sql.MERGED_ORDERS} WHERE {sql.SETTLED_PREDICATE} GROUP BY ALL"""
