"""Queries for order currency conversion, validation and table maintenance."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from cambist.errors import ZeroRateError
from cambist.operators import conversion, order_quality, point_in_time
from cambist.operators.order_changes import apply_updates, audit_changes
from cambist.plans import convert, order_table, refresh
from cambist.plans.rate_table import upsert_loads
from cambist.queries import shared_sql as sql
from cambist.queries.inputs import BAD_LOAD_LABEL, create_storage_root
from cambist.schemas import EUR_COLUMN, ORDER_CORE
from cambist.sources.datasets import read_dataset, read_datasets
from cambist.sources.root import StorageRoot

_LOG = logging.getLogger(__name__)


def orders_with_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to their same-day rates and flag whether each order matched."""
    orders, rates = read_datasets(spark, data_dir, "shop_orders", "exchange_rates")
    return conversion.with_same_day_rate(orders.select(*ORDER_CORE), rates)


ORDERS_WITH_RATES_SQL = f"SELECT {sql.ORDER_CORE_COLUMNS}, matched, rate_to_eur FROM {sql.same_day_orders()}"


def convert_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert orders at the stored same-day rate, leaving the EUR value null for unmatched orders."""
    orders, rates = read_datasets(spark, data_dir, "shop_orders", "exchange_rates")
    return conversion.convert_same_day(orders.select(*ORDER_CORE), rates)


CONVERT_SAME_DAY_SQL = (
    f"SELECT {sql.ORDER_CORE_COLUMNS}, order_revenue_eur FROM {sql.same_day_orders()}"
)


def convert_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert orders at the latest valid rate within a one-week lookback and include the rate used."""
    orders, rates = read_datasets(spark, data_dir, "shop_orders", "exchange_rates")
    eur_value = conversion.order_value_eur(col("rate_to_eur")).alias(EUR_COLUMN)
    return (
        conversion.RateCalendar(rates)
        .with_rate(orders)
        .select("order_id", "rate_date", "rate_to_eur", eur_value)
    )


CONVERT_AS_OF_SQL = f"SELECT order_id, rate_date, rate_to_eur, order_revenue_eur FROM {sql.as_of_orders()}"


def convert_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert orders using only the loads available at booking time, for point-in-time auditing."""
    converted = point_in_time.convert_point_in_time(
        *read_datasets(spark, data_dir, "shop_orders", "prepared_rates")
    )
    return converted.select(
        "order_id", "rate_date", "load_day", "exchange_rate", EUR_COLUMN
    )


CONVERT_AS_KNOWN_SQL = f"""
    WITH known AS (
        SELECT order_id, time_period AS rate_date, load_day, exchange_rate
        FROM (SELECT *, order_date - unnest(range(8))::INT AS candidate FROM shop_orders WHERE currency_code <> 'EUR')
        JOIN prepared_rates ON currency = currency_code AND time_period = candidate
         AND load_day < strftime(make_timestamp(epoch_us(booked_at)), '%Y%m%d')
        QUALIFY row_number() OVER (
            PARTITION BY order_id, time_period ORDER BY load_day DESC, exchange_rate DESC NULLS LAST) = 1),
    chosen AS (
        FROM known WHERE exchange_rate > 0
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rate_date DESC) = 1)
    SELECT order_id, rate_date, load_day, exchange_rate, {sql.convert_to_eur("exchange_rate")} AS order_revenue_eur
    FROM shop_orders o LEFT JOIN chosen USING (order_id)"""


def convert_keeps_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert orders, apply their latest updates and reconvert. Unmatched orders keep their previous EUR value."""
    orders, changes, rates = read_datasets(
        spark, data_dir, "shop_orders", "order_changes", "exchange_rates"
    )
    update_columns = ("order_date", "currency_code", "revenue")
    updated = apply_updates(
        conversion.convert_same_day(orders, rates), changes, update_columns
    )
    converted = conversion.convert_same_day(updated, rates, flag="matched")
    return converted.select("order_id", *update_columns, "matched", EUR_COLUMN)


CONVERT_KEEPS_PREVIOUS_SQL = f"""
    WITH updates AS (
        SELECT {sql.ORDER_CORE_COLUMNS} FROM order_changes WHERE change_type = 'update'
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1),
    edited AS (SELECT {sql.ORDER_CORE_COLUMNS} FROM shop_orders ANTI JOIN updates USING (order_id) UNION ALL FROM updates)
    SELECT order_id, b.order_date, b.currency_code, b.revenue, b.matched,
           if(b.matched, b.order_revenue_eur, a.order_revenue_eur) AS order_revenue_eur
    FROM {sql.same_day_orders()} a JOIN {sql.same_day_orders(orders="edited")} b USING (order_id)"""


def add_eur_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders and run the EUR column migration twice; the second run is a no-op."""
    root = create_storage_root(spark, data_dir)
    root.orders.replace(read_dataset(spark, data_dir, "shop_orders"))
    convert.ensure_eur_column(root)
    convert.ensure_eur_column(root)
    return root.orders.read()


ADD_EUR_COLUMN_SQL = (
    "SELECT *, NULL::DECIMAL(24,6) AS order_revenue_eur FROM shop_orders"
)


def load_and_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest prepared load into the rate table, then convert and write all orders."""
    root = create_storage_root(
        spark, data_dir, "prepared_rates", "exchange_rates", "shop_orders"
    )
    refresh.load_and_convert(
        root, root.prepared.read().agg(F.max("load_day")).first()[0]
    )
    return root.orders.read().select(*ORDER_CORE, EUR_COLUMN)


LOAD_AND_CONVERT_SQL = f"""
    WITH newest AS (FROM prepared_rates WHERE load_day = (SELECT max(load_day) FROM prepared_rates))
    SELECT {sql.ORDER_CORE_COLUMNS}, order_revenue_eur FROM {sql.same_day_orders(sql.upserted_rates("newest"))}"""


def convert_zero_rate_rollback(
    spark: SparkSession, data_dir: str, label: str = BAD_LOAD_LABEL
) -> DataFrame:
    """Convert, upsert a suspect load and reconvert. ``refused`` is true if a zero rate aborted the reconversion."""
    root = create_storage_root(
        spark, data_dir, "prepared_rates", "exchange_rates", "shop_orders"
    )
    convert.ensure_eur_column(root)
    _conversion_fails_on_zero_rate(root)
    upsert_loads(root, label)
    conversion_failed = _conversion_fails_on_zero_rate(root)
    return root.orders.read().select(
        "order_id", EUR_COLUMN, lit(conversion_failed).alias("refused")
    )


def _conversion_fails_on_zero_rate(root: StorageRoot) -> bool:
    """Try to convert the stored orders and return whether a zero rate aborted the conversion."""
    try:
        convert.convert_stored_orders(root)
    except ZeroRateError as exc:
        _LOG.warning("The conversion was refused: %s", exc)
        return True
    return False


_DIVIDES_BY_ZERO = "rate_to_eur = 0 AND currency_code <> 'EUR' AND revenue IS NOT NULL"

CONVERT_ZERO_RATE_ROLLBACK_SQL = f"""
    WITH a AS {sql.same_day_orders()},
    b AS {sql.same_day_orders(sql.upserted_rates(f"(FROM prepared_rates WHERE load_day = '{BAD_LOAD_LABEL}')"))}
    SELECT order_id,
           CASE WHEN b.matched AND NOT EXISTS (FROM b WHERE {_DIVIDES_BY_ZERO}) THEN b.order_revenue_eur
                WHEN NOT EXISTS (FROM a WHERE {_DIVIDES_BY_ZERO}) THEN a.order_revenue_eur END AS order_revenue_eur,
           EXISTS (FROM b WHERE {_DIVIDES_BY_ZERO}) AS refused
    FROM a JOIN b USING (order_id)"""


def reconvert_affected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert, upsert all prepared loads, then restate and log the orders whose EUR value changes."""
    root = create_storage_root(
        spark, data_dir, "prepared_rates", "exchange_rates", "shop_orders"
    )
    convert.convert_stored_orders(root)
    upsert_loads(root)
    return convert.restate_orders(root)


RECONVERT_AFFECTED_ORDERS_SQL = f"""
    SELECT order_id, a.order_date, a.currency_code, a.order_revenue_eur AS old_eur, b.order_revenue_eur AS new_eur,
           (coalesce(new_eur, 0) - coalesce(old_eur, 0))::DECIMAL(25,6) AS change_eur
    FROM {sql.same_day_orders()} a JOIN {sql.same_day_orders(sql.upserted_rates())} b USING (order_id)
    WHERE old_eur IS DISTINCT FROM new_eur"""


def merge_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the stored orders and return them with their as-of EUR values."""
    root = create_storage_root(spark, data_dir, "exchange_rates", "shop_orders")
    order_table.merge_into_orders(
        root, read_dataset(spark, data_dir, "order_changes"), convert.AS_OF
    )
    return root.orders.read().select(*ORDER_CORE, "customer_id", EUR_COLUMN)


MERGE_ORDER_CHANGES_SQL = f"""
    SELECT {sql.ORDER_CORE_COLUMNS}, customer_id, order_revenue_eur
    FROM {sql.as_of_orders(sql.MERGED_ORDERS)}
    LEFT JOIN (SELECT order_id, customer_id FROM shop_orders) USING (order_id)"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back each order's status history with validity intervals (SCD Type 2)."""
    tables = read_datasets(spark, data_dir, "shop_orders", "order_changes")
    return order_table.publish_status_history(
        create_storage_root(spark, data_dir), *tables
    )


ORDER_STATUS_HISTORY_SQL = """
    WITH events AS (
        SELECT order_id, 0 AS kind, booked_at AS moment, 0 AS change_id, order_status, false AS deleted FROM shop_orders
        UNION ALL
        SELECT DISTINCT order_id, 1, changed_at, change_id, if(change_type = 'delete', NULL, order_status),
               change_type = 'delete'
        FROM order_changes),
    starts AS (
        FROM events WINDOW w AS (PARTITION BY order_id ORDER BY kind, moment, change_id)
        QUALIFY deleted IS DISTINCT FROM lag(deleted) OVER w OR order_status IS DISTINCT FROM lag(order_status) OVER w)
    SELECT order_id, (row_number() OVER w)::INT AS version, order_status, deleted, moment AS valid_from,
           lead(moment) OVER w AS valid_to
    FROM starts WINDOW w AS (PARTITION BY order_id ORDER BY kind, moment, change_id)"""


def order_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the change log for duplicates, late arrivals and changes to unknown orders."""
    return audit_changes(
        *read_datasets(spark, data_dir, "order_changes", "shop_orders")
    )


ORDER_CHANGE_AUDIT_SQL = """
    WITH known AS (
        SELECT order_id FROM shop_orders UNION SELECT order_id FROM order_changes WHERE change_type = 'insert')
    SELECT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month_start, change_type,
           count(DISTINCT change_id) AS change_count, count(*) - change_count AS repeat_count,
           count(DISTINCT change_id) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400e6) AS late_count,
           count(DISTINCT change_id) FILTER (order_id NOT IN (FROM known)) AS unknown_order_count
    FROM order_changes GROUP BY 1, 2"""


def order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the orders and return one row per quarantined order and failure reason."""
    root = create_storage_root(spark, data_dir, "exchange_rates", "shop_orders")
    _, quarantined = order_table.validate_orders(root, root.orders.read())
    return quarantined.select("order_id", explode("reasons").alias("reason"))


ORDER_VALIDATION_SQL = f"""
    SELECT order_id, 'no_date' AS reason FROM shop_orders WHERE order_date IS NULL
    UNION ALL SELECT order_id, 'no_revenue' FROM shop_orders WHERE revenue IS NULL
    UNION ALL SELECT order_id, 'bad_code' FROM shop_orders
        WHERE regexp_full_match(currency_code, '[A-Z]{{3}}') IS NOT TRUE
    UNION ALL SELECT order_id, 'unknown_currency' FROM shop_orders ANTI JOIN exchange_rates USING (currency_code)
        WHERE regexp_full_match(currency_code, '[A-Z]{{3}}') AND currency_code <> 'EUR'
    UNION ALL SELECT order_id, 'status_spelling' FROM shop_orders
        WHERE NOT {sql.SETTLED_PREDICATE} AND regexp_full_match(order_status, '[ A-Za-z]*')
          AND lower(trim(order_status)) IN ('complete', 'closed')
    UNION ALL SELECT order_id, 'repeated' FROM shop_orders a WHERE EXISTS (
        FROM shop_orders b WHERE b.order_id < a.order_id AND b.customer_id = a.customer_id
         AND b.order_date = a.order_date AND b.currency_code = a.currency_code AND b.revenue = a.revenue)"""


def conversion_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by currency and same-day conversion outcome, including how many the as-of rule converts."""
    return order_quality.conversion_coverage(
        *read_datasets(spark, data_dir, "shop_orders", "exchange_rates")
    )


CONVERSION_COVERAGE_SQL = f"""
    SELECT o.currency_code,
           CASE WHEN order_date IS NULL OR o.currency_code IS NULL THEN 'no_key'
                WHEN o.currency_code = 'EUR' THEN 'euro'
                WHEN o.currency_code NOT IN (SELECT currency_code FROM exchange_rates) THEN 'unknown_currency'
                WHEN r.rate_date IS NULL THEN 'no_row' WHEN r.rate_to_eur IS NULL THEN 'null_rate'
                WHEN r.rate_to_eur <= 0 THEN 'bad_rate' ELSE 'ok' END AS outcome,
           count(*) AS order_count, count(order_revenue_eur) AS as_of_count,
           sum(revenue)::DECIMAL(28,2) AS revenue, sum(order_revenue_eur)::DECIMAL(34,6) AS as_of_eur
    FROM {sql.as_of_orders()} o
    LEFT JOIN exchange_rates r ON r.rate_date = order_date AND r.currency_code = o.currency_code
    GROUP BY 1, 2"""


def conversion_rule_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue differences between same-day and as-of conversion, by currency and cause."""
    return order_quality.compare_conversion_rules(
        *read_datasets(spark, data_dir, "shop_orders", "exchange_rates")
    )


CONVERSION_RULE_GAP_SQL = f"""
    SELECT month_start, a.currency_code,
           CASE WHEN NOT matched THEN 'no_row' WHEN s.rate_to_eur IS NULL THEN 'null_rate' ELSE 'bad_rate' END AS cause,
           count(*) AS order_count, sum(s.order_revenue_eur)::DECIMAL(34,6) AS same_day_eur,
           sum(a.order_revenue_eur)::DECIMAL(34,6) AS as_of_eur,
           (coalesce(as_of_eur, 0) - coalesce(same_day_eur, 0))::DECIMAL(34,6) AS gap_eur
    FROM {sql.DATED_SETTLED_EUR_ORDERS} a JOIN {sql.same_day_orders()} s USING (order_id)
    WHERE a.order_revenue_eur IS DISTINCT FROM s.order_revenue_eur
    GROUP BY 1, 2, 3"""
