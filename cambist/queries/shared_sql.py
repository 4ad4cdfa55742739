"""Shared DuckDB fragments used to build the SQL statement for each query."""

SETTLED_PREDICATE = "order_status IN ('complete', 'closed')"
ORDER_CORE_COLUMNS = "order_id, order_date, currency_code, revenue, order_status"
FEED_CURRENCY_PREDICATE = "currency IN ('PLN', 'USD', 'JPY', 'GBP')"


def decimal_divide(dividend: str, divisor: str, precision: int = 24) -> str:
    """Build an exact division to scale 6, rounding half away from zero; DuckDB's decimal division uses doubles."""
    numerator = f"CAST(CAST({dividend} AS DECIMAL(38,8)) * 100000000 AS HUGEINT)"
    denominator = f"CAST(CAST({divisor} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    unscaled_quotient = f"sign({numerator}) * sign({denominator}) * ((20000 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator})))"
    return f"CAST(CAST({unscaled_quotient} AS DECIMAL(31,0)) * 0.000001 AS DECIMAL({precision},6))"


def convert_to_eur(rate: str, order_alias: str = "o") -> str:
    """Build an expression that converts the revenue of ``order_alias`` to EUR at ``rate``."""
    return f"""CASE WHEN {order_alias}.currency_code = 'EUR' THEN CAST({order_alias}.revenue AS DECIMAL(24,6))
               ELSE {decimal_divide(f"{order_alias}.revenue", rate)} END"""


def parse_rate(expr: str) -> str:
    """Build an expression that parses a plain decimal string as a rate, or yields null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,11}}(\.[0-9]+)?') THEN {expr}::DECIMAL(18,6) END"


def parse_date(expr: str) -> str:
    """Build an expression that parses a yyyy-MM-dd date, or yields null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'
               THEN TRY_CAST({expr} AS DATE) END"""


def latest_rates(source: str = "prepared_rates") -> str:
    """Build a subquery that deduplicates rates by key, keeping the highest rate from the latest load."""
    return f"""(
        SELECT time_period, currency, exchange_rate, load_day FROM {source}
        WHERE time_period IS NOT NULL AND currency IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY time_period, currency ORDER BY load_day DESC, exchange_rate DESC NULLS LAST) = 1)"""


def upserted_rates(
    source: str = "prepared_rates", target: str = "exchange_rates"
) -> str:
    """Build a subquery for the result of upserting ``source`` into the ``target`` rate table."""
    return f"""(
        SELECT coalesce(n.time_period, t.rate_date) AS rate_date,
               coalesce(n.currency, t.currency_code) AS currency_code,
               if(n.load_day IS NULL, t.rate_to_eur, n.exchange_rate) AS rate_to_eur, n.load_day
        FROM {target} t FULL JOIN {latest_rates(source)} n
          ON n.time_period = t.rate_date AND n.currency = t.currency_code)"""


def same_day_orders(rates: str = "exchange_rates", orders: str = "shop_orders") -> str:
    """Build a subquery of orders with ``matched``, ``rate_to_eur`` and the EUR amount at the same-day rate."""
    return f"""(
        SELECT o.*, r.rate_date IS NOT NULL AS matched, r.rate_to_eur,
               CASE WHEN matched THEN {convert_to_eur("nullif(coalesce(r.rate_to_eur, 1), 0)")} END AS order_revenue_eur
        FROM {orders} o LEFT JOIN {rates} r ON r.rate_date = o.order_date AND r.currency_code = o.currency_code)"""


def as_of_orders(orders: str = "shop_orders", date_col: str = "order_date") -> str:
    """Build a subquery of orders with the rate as of ``date_col`` and the EUR amount at that rate."""
    return f"""(
        SELECT o.*, r.rate_date, r.rate_to_eur, {convert_to_eur("r.rate_to_eur")} AS order_revenue_eur
        FROM {orders} o LEFT JOIN (FROM exchange_rates WHERE rate_to_eur > 0 AND currency_code <> 'EUR') r
          ON r.currency_code = o.currency_code AND r.rate_date BETWEEN o.{date_col} - 7 AND o.{date_col}
        QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY r.rate_date DESC) = 1)"""


def business_days(start_date: str, end_date: str) -> str:
    """Build a subquery listing each business ``day`` between two dates, inclusive."""
    return f"""(
        SELECT d::DATE AS day FROM generate_series({start_date}, {end_date}, INTERVAL 1 DAY) g(d)
        WHERE isodow(d) <= 5 AND d::DATE NOT IN (SELECT holiday_date FROM feed_holidays))"""


DATED_SETTLED_EUR_ORDERS = f"""(
    SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM {as_of_orders()}
    WHERE {SETTLED_PREDICATE} AND order_date IS NOT NULL)"""

DAILY_FEED = "(SELECT nullif(COLUMNS(*), '') AS \"\\0\" FROM rate_feed WHERE freq = 'D' AND base_currency = 'EUR')"

RATE_SERIES = f"""(
    SELECT currency, time_period, exchange_rate, row_number() OVER w AS point,
           lag(time_period) OVER w AS previous_date,
           ln(exchange_rate::DOUBLE / (lag(exchange_rate) OVER w)::DOUBLE) AS log_return
    FROM {latest_rates()} WHERE exchange_rate > 0
    WINDOW w AS (PARTITION BY currency ORDER BY time_period))"""

MERGED_ORDERS = f"""(
    SELECT {ORDER_CORE_COLUMNS} FROM shop_orders ANTI JOIN order_changes USING (order_id)
    UNION ALL
    SELECT {ORDER_CORE_COLUMNS} FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type <> 'delete')"""

# One row per non-empty line of the raw files, with a rejection reason for invalid records.
RAW_LINES = rf"""(
    WITH files AS (
        SELECT file_id, load_day, regexp_split_to_array(regexp_replace(payload, '^\x{{FEFF}}', ''), '\r?\n') AS lines
        FROM rate_files),
    numbered AS (
        SELECT file_id, load_day, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no FROM files),
    split AS (
        SELECT *, [if(f[2] = '"',
                      replace(regexp_extract(f, '^,"((?:[^"]|"")*)', 1), '""', '"')
                          || regexp_replace(f, '^,"(?:[^"]|"")*"?', ''),
                      f[2:])
                   FOR f IN regexp_extract_all(',' || line, ',(?:"(?:[^"]|"")*)?[^,]*')] AS fields
        FROM numbered WHERE line <> ''),
    headers AS (
        SELECT file_id, min(line_no) AS header_no, [lower(f) FOR f IN arg_min(fields, line_no)] AS names
        FROM split GROUP BY file_id),
    named AS (
        SELECT file_id, load_day, line_no, line, line_no > header_no AS is_record, len(fields) = len(names) AS fits,
               list_sort([n FOR n IN names IF n IN ('currency', 'freq', 'obs_value', 'time_period')])
                   = ['currency', 'freq', 'obs_value', 'time_period'] AS readable,
               nullif(fields[list_position(names, 'freq')], '') AS freq,
               nullif(fields[list_position(names, 'currency')], '') AS currency,
               nullif(fields[list_position(names, 'time_period')], '') AS time_period,
               nullif(fields[list_position(names, 'obs_value')], '') AS obs_value
        FROM split JOIN headers USING (file_id))
    SELECT *, {parse_date("time_period")} AS observed, {parse_rate("obs_value")} AS rate,
           CASE WHEN NOT readable THEN 'bad_header' WHEN NOT is_record THEN NULL WHEN NOT fits THEN 'field_count'
                WHEN currency IS NULL THEN 'no_currency' WHEN observed IS NULL THEN 'bad_date'
                WHEN rate IS NULL AND obs_value <> 'NaN' THEN 'bad_value' END AS reason
    FROM named)"""

VALID_RECORDS = f"""(
    SELECT load_day, observed AS time_period, currency, rate AS exchange_rate, freq AS frequency
    FROM {RAW_LINES} WHERE is_record AND reason IS NULL)"""
