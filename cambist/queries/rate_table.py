"""Queries that maintain and audit the prepared zone and the rate table."""

from pyspark.sql import DataFrame, SparkSession

from cambist.operators import load_audit, rate_coverage, rates
from cambist.plans import rate_table
from cambist.queries import shared_sql as sql
from cambist.queries.inputs import BAD_LOAD_LABEL, create_storage_root
from cambist.sources.datasets import read_dataset, read_datasets

_KEYED = "time_period IS NOT NULL AND currency IS NOT NULL"

_LOADS_IN_ORDER = f"""(
    SELECT *, row_number() OVER w = 1 AS is_first, lag(exchange_rate) OVER w AS previous_rate
    FROM (SELECT currency, time_period, load_day, max(exchange_rate) AS exchange_rate
          FROM prepared_rates WHERE {_KEYED} GROUP BY ALL)
    WINDOW w AS (PARTITION BY currency, time_period ORDER BY load_day))"""


def upsert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all prepared loads into the rate table and return it with the merge action for each row."""
    root = create_storage_root(spark, data_dir, "prepared_rates", "exchange_rates")
    rate_table.upsert_loads(root)
    return root.rates.read().drop("load_day")


UPSERT_RATES_SQL = f"""
    SELECT rate_date, currency_code, new.rate_to_eur,
           CASE WHEN load_day IS NULL THEN 'kept' WHEN old.rate_date IS NULL THEN 'inserted'
                WHEN old.rate_to_eur IS DISTINCT FROM new.rate_to_eur THEN 'updated' ELSE 'unchanged' END AS action
    FROM {sql.upserted_rates()} AS new LEFT JOIN exchange_rates AS old USING (rate_date, currency_code)"""


def restore_rate_table(
    spark: SparkSession, data_dir: str, bad_label: str = BAD_LOAD_LABEL
) -> DataFrame:
    """Rebuild the rate table from the loads that precede ``bad_label``."""
    root = create_storage_root(spark, data_dir, "prepared_rates")
    rate_table.restore_before_load(root, bad_label)
    return root.rates.read().drop("action")


RESTORE_RATE_TABLE_SQL = f"""
    SELECT time_period AS rate_date, currency AS currency_code, exchange_rate AS rate_to_eur, load_day
    FROM {sql.latest_rates(f"(FROM prepared_rates WHERE load_day < '{BAD_LOAD_LABEL}')")}"""


def rate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mismatches between the stored rate table and the prepared loads."""
    return rates.reconcile(
        *read_datasets(spark, data_dir, "exchange_rates", "prepared_rates")
    )


RATE_RECONCILIATION_SQL = f"""
    SELECT coalesce(t.rate_date, time_period) AS rate_date, coalesce(t.currency_code, currency) AS currency_code,
           CASE WHEN t.rate_date IS NULL THEN 'not_stored' WHEN time_period IS NULL THEN 'not_loaded'
                ELSE 'different' END AS finding,
           rate_to_eur AS stored_rate, exchange_rate AS loaded_rate, load_day
    FROM exchange_rates t FULL JOIN {sql.latest_rates()} ON t.rate_date = time_period AND t.currency_code = currency
    WHERE t.rate_date IS NULL OR time_period IS NULL OR rate_to_eur IS DISTINCT FROM exchange_rate"""


def rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive business days without a valid rate, with the number of orders in each gap."""
    return rate_coverage.rate_gaps(
        *read_datasets(
            spark, data_dir, "exchange_rates", "feed_holidays", "shop_orders"
        )
    )


RATE_GAPS_SQL = f"""
    WITH spans AS (
        SELECT currency_code, min(rate_date) AS low, max(rate_date) AS high
        FROM exchange_rates WHERE currency_code <> 'EUR' GROUP BY ALL),
    days AS (
        SELECT day, row_number() OVER (ORDER BY day) AS number
        FROM {sql.business_days("(SELECT min(low) FROM spans)", "(SELECT max(high) FROM spans)")}),
    missing AS (
        SELECT s.currency_code, day, number - row_number() OVER (PARTITION BY s.currency_code ORDER BY day) AS run
        FROM spans s JOIN days ON day BETWEEN low AND high
        ANTI JOIN exchange_rates r ON r.currency_code = s.currency_code AND rate_date = day AND rate_to_eur > 0),
    gaps AS (
        SELECT currency_code, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS working_days
        FROM missing GROUP BY currency_code, run)
    SELECT g.*, count(order_id) AS order_count
    FROM gaps g LEFT JOIN shop_orders o
      ON o.currency_code = g.currency_code AND order_date BETWEEN gap_start AND gap_end
    GROUP BY ALL"""


def scan_all_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each prepared load: row count, date range, null counts and conflicting keys."""
    return load_audit.summarize_loads(read_dataset(spark, data_dir, "prepared_rates"))


SCAN_ALL_LOADS_SQL = f"""
    SELECT load_day, count(*) AS row_count, min(time_period) AS first_date, max(time_period) AS last_date,
           count(DISTINCT (time_period, currency)) FILTER ({_KEYED}) AS key_count,
           count(*) FILTER (NOT ({_KEYED})) AS null_key_rows, count(*) - count(exchange_rate) AS null_rate_rows,
           count(DISTINCT (time_period, currency)) FILTER ({_KEYED} AND rates > 1) AS conflict_count
    FROM (SELECT *, count(DISTINCT exchange_rate) OVER (PARTITION BY load_day, time_period, currency) AS rates
          FROM prepared_rates)
    GROUP BY load_day"""


def upsert_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the loads in order and count the rates each one inserts, updates, sets to null or leaves unchanged."""
    return load_audit.count_load_changes(
        read_dataset(spark, data_dir, "prepared_rates")
    )


UPSERT_CHANGE_COUNTS_SQL = f"""
    SELECT load_day, rejected_rows, count(*) FILTER (is_first) AS inserted_keys,
           count(*) FILTER (NOT is_first AND exchange_rate IS DISTINCT FROM previous_rate) AS updated_keys,
           count(*) FILTER (NOT is_first AND exchange_rate IS NOT DISTINCT FROM previous_rate) AS unchanged_keys,
           count(*) FILTER (exchange_rate IS NULL AND previous_rate IS NOT NULL) AS blanked_keys
    FROM (SELECT load_day, count(*) FILTER (NOT ({_KEYED})) AS rejected_rows FROM prepared_rates GROUP BY ALL)
    LEFT JOIN {_LOADS_IN_ORDER} USING (load_day)
    GROUP BY load_day, rejected_rows"""


def rate_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rates that arrived on time, arrived late or never had a valid value, by currency and month."""
    return load_audit.compute_arrival_delays(
        read_dataset(spark, data_dir, "prepared_rates")
    )


RATE_ARRIVAL_DELAY_SQL = f"""
    SELECT currency, date_trunc('month', time_period)::DATE AS month_start,
           count(*) FILTER (delay <= 0) AS on_time_count, count(*) FILTER (delay > 0) AS late_count,
           count(*) - count(delay) AS unusable_count, max(delay)::INT AS longest_delay_days
    FROM (SELECT currency, time_period,
                 strptime(min(load_day) FILTER (exchange_rate > 0), '%Y%m%d')::DATE - time_period AS delay
          FROM prepared_rates WHERE {_KEYED} GROUP BY currency, time_period)
    GROUP BY 1, 2"""


def rate_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each rate, with the loads that introduced and superseded it."""
    return rate_table.publish_revisions(
        create_storage_root(spark, data_dir, "prepared_rates")
    )


RATE_REVISION_HISTORY_SQL = f"""
    SELECT currency, time_period, (row_number() OVER w)::INT AS version, exchange_rate,
           load_day AS from_load, lead(load_day) OVER w AS to_load
    FROM {_LOADS_IN_ORDER} WHERE is_first OR exchange_rate IS DISTINCT FROM previous_rate
    WINDOW w AS (PARTITION BY currency, time_period ORDER BY load_day)"""


def rate_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a daily rate calendar, forward-filling each rate for up to a week."""
    return rate_table.publish_calendar(
        create_storage_root(spark, data_dir, "prepared_rates")
    )


RATE_CALENDAR_FILL_SQL = f"""
    SELECT currency, time_period + age_days AS calendar_date, time_period AS rate_date, exchange_rate, age_days
    FROM (SELECT *, unnest(range(8))::INT AS age_days FROM {sql.RATE_SERIES})
    QUALIFY row_number() OVER (PARTITION BY currency, calendar_date ORDER BY age_days) = 1"""


def expire_superseded_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove fully superseded loads from the prepared zone and report the status of every load."""
    root = create_storage_root(spark, data_dir, date_folders=False)
    root.prepared.replace(read_dataset(spark, data_dir, "prepared_rates"))
    return rate_table.expire_superseded(root)


EXPIRE_SUPERSEDED_LOADS_SQL = f"""
    SELECT load_day, row_count, count(currency) AS live_keys, live_keys = 0 AS expired,
           if(expired, 0, row_count) AS rows_left
    FROM (SELECT load_day, count(*) AS row_count FROM prepared_rates GROUP BY ALL)
    LEFT JOIN {sql.latest_rates()} USING (load_day)
    GROUP BY load_day, row_count"""


def compact_prepared_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the prepared zone into one partition per observation month and return partition statistics."""
    return rate_table.compact_prepared(
        create_storage_root(spark, data_dir, "prepared_rates")
    )
