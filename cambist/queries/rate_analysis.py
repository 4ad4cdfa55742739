"""Queries for exchange rate time series analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cambist.operators import currency_pairs, rate_filters, rate_series
from cambist.queries import shared_sql as sql
from cambist.queries.inputs import get_current_rate_series
from cambist.sources.datasets import read_dataset


def rate_trend(
    spark: SparkSession,
    data_dir: str,
    currency: str = "USD",
    before: date | None = rate_series.TREND_CUTOFF_DATE,
) -> DataFrame:
    """Return one currency's observations before a cutoff date, across all loads, sorted by date for plotting."""
    return rate_series.rate_trend(
        read_dataset(spark, data_dir, "prepared_rates"), currency, before
    )


RATE_TREND_SQL = """
    SELECT time_period::TIMESTAMP AS time_period, currency, exchange_rate FROM prepared_rates
    WHERE currency = 'USD' AND time_period < DATE '2023-05-01' ORDER BY 1"""


def rate_trend_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded rate for each currency and date, sorted by date."""
    return rate_series.get_latest_trends(
        read_dataset(spark, data_dir, "prepared_rates")
    )


RATE_TREND_LATEST_SQL = f"""
    SELECT currency, time_period, n.exchange_rate, n.load_day, count(DISTINCT p.load_day) AS load_count
    FROM {sql.latest_rates()} n JOIN prepared_rates p USING (currency, time_period)
    GROUP BY ALL ORDER BY time_period"""


def monthly_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly open, close, low, high and mean rates for each currency."""
    return rate_series.summarize_monthly_rates(get_current_rate_series(spark, data_dir))


MONTHLY_RATE_SUMMARY_SQL = f"""
    SELECT currency, date_trunc('month', time_period)::DATE AS month_start, count(*)::INT AS day_count,
           first(exchange_rate ORDER BY point) AS open_rate, last(exchange_rate ORDER BY point) AS close_rate,
           min(exchange_rate) AS low_rate, max(exchange_rate) AS high_rate,
           {sql.decimal_divide("sum(exchange_rate)", "count(*)", 18)} AS mean_rate
    FROM {sql.RATE_SERIES} GROUP BY 1, 2"""


def rate_moving_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the log return and the 20-observation rolling mean and volatility to each currency's series."""
    return rate_series.with_rolling_stats(get_current_rate_series(spark, data_dir))


RATE_MOVING_STATS_SQL = f"""
    SELECT currency, time_period, exchange_rate, log_return,
           CASE WHEN point >= 20 THEN avg(exchange_rate) OVER w END AS mean_20,
           CASE WHEN point >= 21 THEN stddev_samp(log_return) OVER w END AS volatility_20
    FROM {sql.RATE_SERIES} WINDOW w AS (PARTITION BY currency ORDER BY point ROWS 19 PRECEDING)"""


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rates that deviate more than 10% from their neighbours' median, with the number of affected orders."""
    return rate_series.detect_spikes(
        get_current_rate_series(spark, data_dir),
        read_dataset(spark, data_dir, "shop_orders"),
    )


RATE_SPIKES_SQL = f"""
    WITH series AS {sql.RATE_SERIES},
    compared AS (
        SELECT a.currency, a.time_period, a.exchange_rate, median(b.exchange_rate::DECIMAL(24,7)) AS middle
        FROM series a JOIN series b
          ON a.currency = b.currency AND b.point BETWEEN a.point - 5 AND a.point + 5 AND a.point <> b.point
        GROUP BY ALL HAVING count(*) >= 4)
    SELECT currency, time_period, exchange_rate, middle::DOUBLE AS neighbour_median, count(order_id) AS order_count
    FROM compared LEFT JOIN shop_orders ON order_date = time_period AND currency_code = currency
    WHERE abs(exchange_rate - middle) * 10 > middle GROUP BY ALL"""


def rate_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend for each currency and quarter."""
    return rate_series.fit_quarterly_trends(get_current_rate_series(spark, data_dir))


RATE_TREND_FIT_SQL = f"""
    SELECT currency, quarter_start, count(*)::INT AS point_count, regr_intercept(y, x) AS start_rate,
           regr_slope(y, x) AS slope_per_day, CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
    FROM (SELECT currency, date_trunc('quarter', time_period)::DATE AS quarter_start,
                 time_period - quarter_start AS x, exchange_rate::DOUBLE AS y FROM {sql.RATE_SERIES})
    GROUP BY ALL HAVING count(*) >= 10"""


def rate_smoothed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted moving average (EWMA) and volatility for each currency."""
    return rate_filters.with_ewma_stats(get_current_rate_series(spark, data_dir))


RATE_SMOOTHED_TREND_SQL = f"""
    WITH RECURSIVE series AS MATERIALIZED {sql.RATE_SERIES},
    walk AS (
        SELECT *, exchange_rate::DOUBLE AS smoothed_rate, NULL::DOUBLE AS variance FROM series WHERE point = 1
        UNION ALL
        SELECT s.*, 0.1 * s.exchange_rate::DOUBLE + 0.9 * smoothed_rate,
               coalesce(0.06 * s.log_return ** 2 + 0.94 * variance, s.log_return ** 2)
        FROM walk w JOIN series s ON s.currency = w.currency AND s.point = w.point + 1)
    SELECT currency, time_period, exchange_rate, smoothed_rate, sqrt(variance) AS volatility FROM walk"""


def rate_band_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject rates deviating more than 10% from the last accepted rate, but accept a third consecutive outlier."""
    return rate_filters.apply_band_filter(get_current_rate_series(spark, data_dir))


RATE_BAND_FILTER_SQL = f"""
    WITH RECURSIVE series AS MATERIALIZED {sql.RATE_SERIES},
    walk AS (
        SELECT *, true AS accepted, exchange_rate AS rate_in_force, 0 AS refusals FROM series WHERE point = 1
        UNION ALL
        SELECT s.*,
               refusals = 2 OR abs(s.exchange_rate::DECIMAL(24,6) - rate_in_force) * 10 <= rate_in_force AS passes,
               if(passes, s.exchange_rate, rate_in_force), if(passes, 0, refusals + 1)
        FROM walk w JOIN series s ON s.currency = w.currency AND s.point = w.point + 1)
    SELECT currency, time_period, exchange_rate, accepted, rate_in_force FROM walk"""


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cross rates for all pairs of quoted currencies by triangulating through EUR."""
    return currency_pairs.compute_cross_rates(get_current_rate_series(spark, data_dir))


CROSS_RATES_SQL = f"""
    WITH series AS {sql.RATE_SERIES},
    quotes AS (
        SELECT time_period, currency, exchange_rate::DOUBLE AS rate FROM series WHERE currency <> 'EUR'
        UNION SELECT time_period, 'EUR', 1 FROM series)
    SELECT time_period, a.currency AS from_currency, b.currency AS to_currency, b.rate / a.rate AS cross_rate
    FROM quotes a JOIN quotes b USING (time_period) WHERE a.currency <> b.currency"""


def rate_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the currencies' log returns against EUR."""
    return currency_pairs.compute_return_correlations(
        get_current_rate_series(spark, data_dir)
    )


RATE_RETURN_CORRELATION_SQL = f"""
    WITH series AS {sql.RATE_SERIES}
    SELECT a.currency AS currency_a, b.currency AS currency_b, count(*) AS shared_count,
           CASE WHEN count(DISTINCT a.log_return) > 1 AND count(DISTINCT b.log_return) > 1
                THEN corr(a.log_return, b.log_return) END AS correlation
    FROM series a JOIN series b USING (previous_date, time_period)
    WHERE a.currency < b.currency GROUP BY ALL HAVING count(*) >= 30"""
