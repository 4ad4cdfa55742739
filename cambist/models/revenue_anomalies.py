"""Anomaly detection for daily settled revenue per currency.

The baseline is the median of the same weekday over the six weeks before and after, which captures
both weekly seasonality and slow growth. A score is a day's deviation from the baseline divided by
the currency's typical deviation. Order count, typical order size and revenue are scored
separately to distinguish the causes:

- ``sales_peak``, ``lost_orders``: the order count is far above or below the baseline.
- ``amounts_too_high``, ``amounts_too_low``: all amounts shift together, e.g. due to a wrong rate.
- ``unconverted``: there are orders but no rate, in a currency that usually has one.
- ``outsized_order``: revenue is anomalous, and one order explains at least half of the deviation.
- ``unusual_revenue``: revenue is anomalous for none of these reasons.
- ``too_little_history``: the currency has too little history to compute a baseline.

Every currency is evaluated up to the last day with any settled order. A gap too long to be random
is an *outage*: all its days are classified as ``lost_orders`` and excluded from the baseline.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    exp,
    greatest,
    last,
    lead,
    lit,
    log,
    median,
    percentile,
    sqrt,
    unix_date,
    weekday,
    when,
)

from cambist.functions.dates import explode_date_range
from cambist.functions.neighbours import sorted_array_median, collect_neighbours
from cambist.operators.revenue import filter_dated_settled_orders
from cambist.schemas import EUR_COLUMN
from cambist.session import checkpoint

_WINDOW_RADIUS_WEEKS = 6
_MIN_WEEKS = 4
_MIN_ORDERS = 3
_RECENT_DAYS = 56
_VOLUME_COLUMNS = ("order_count", "valued", "sized", "revenue_eur")
_SIZE_COLUMNS = ("size", "largest")
_MIN_SIZE_SHIFT = math.log(2)
# 90% of normally distributed values lie within this many standard deviations of the mean.
_P90_Z_SCORE = 1.645


def detect_revenue_anomalies(
    converted_orders: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return each currency's days that score beyond ``threshold``, with the likely cause in ``kind``."""
    return (
        _with_scores(
            _with_baselines(
                _fill_missing_days(checkpoint(busy_days(converted_orders)), threshold)
            )
        )
        .select(
            "currency_code",
            "order_date",
            _classify_anomaly(threshold).alias("kind"),
            "order_count",
            "expected_orders",
            "revenue_eur",
            "expected_eur",
            "count_score",
            "size_score",
            "revenue_score",
        )
        .filter(col("kind").isNotNull())
    )


def busy_days(converted_orders: DataFrame) -> DataFrame:
    """Aggregate settled orders to one row per currency and ``busy_date`` (a date with orders)."""
    amount_eur = col(EUR_COLUMN).cast("double")
    log_amount = log(when(amount_eur > 0, amount_eur))
    metrics = (
        count("*"),
        count(EUR_COLUMN),
        count(log_amount),
        F.sum(EUR_COLUMN),
        avg(log_amount),
        F.max(F.abs(amount_eur)),
    )
    return (
        filter_dated_settled_orders(converted_orders)
        .filter(col("currency_code").isNotNull())
        .groupBy("currency_code", col("order_date").alias("busy_date"))
        .agg(
            *[
                metric.alias(name)
                for name, metric in zip(_VOLUME_COLUMNS + _SIZE_COLUMNS, metrics)
            ]
        )
    )


def _fill_missing_days(daily_metrics: DataFrame, threshold: float) -> DataFrame:
    """Fill date gaps from each currency's first order to the latest date overall, and flag any ``outage``."""
    max_date = lit(daily_metrics.agg(F.max("busy_date")).first()[0]).cast("date")
    date_window = Window.partitionBy("currency_code").orderBy(unix_date("busy_date"))
    fill_end_date = coalesce(date_sub(lead("busy_date").over(date_window), 1), max_date)
    active_day_ratio = (
        count("*").over(date_window.rangeBetween(-_RECENT_DAYS, -1)) / _RECENT_DAYS
    )
    has_orders = col("order_date") == col("busy_date")
    return (
        daily_metrics.withColumns(
            {
                "until": fill_end_date,
                "missed_days": active_day_ratio * datediff(fill_end_date, "busy_date"),
            }
        )
        .withColumn("order_date", explode_date_range(col("busy_date"), col("until")))
        .withColumns(
            {
                name: coalesce(when(has_orders, col(name)), lit(0))
                for name in _VOLUME_COLUMNS
            }
        )
        .withColumns({name: when(has_orders, col(name)) for name in _SIZE_COLUMNS})
        .withColumn(
            "outage",
            ~has_orders
            & (
                _anscombe_transform("missed_days") - _anscombe_transform("order_count")
                > threshold
            ),
        )
    )


def _with_baselines(daily_metrics: DataFrame) -> DataFrame:
    """Add each day's baselines and deviations from them. A baseline requires enough neighbouring days."""
    currency_window = Window.partitionBy("currency_code")
    weekday_window = Window.partitionBy("currency_code", weekday("order_date")).orderBy(
        "order_date"
    )
    neighbour_window = Window.partitionBy(
        "currency_code", weekday("order_date"), "outage"
    ).orderBy("order_date")
    revenue = col("revenue_eur").cast("double")
    window_stats = {
        "counts_around": collect_neighbours(
            col("order_count"), neighbour_window, _WINDOW_RADIUS_WEEKS
        ),
        "revenue_around": collect_neighbours(
            revenue, neighbour_window, _WINDOW_RADIUS_WEEKS
        ),
        "usual_size": median("size").over(currency_window),
        "usually_valued": 2 * F.sum("valued").over(currency_window)
        > F.sum("order_count").over(currency_window),
    }

    def compute_baseline(neighbours_column: str) -> Column:
        local_median = when(
            ~col("outage") & (array_size(neighbours_column) >= _MIN_WEEKS),
            sorted_array_median(col(neighbours_column)),
        )
        return last(local_median, ignorenulls=True).over(weekday_window)

    return (
        daily_metrics.withColumns(window_stats)
        .withColumns(
            {
                "expected_orders": compute_baseline("counts_around"),
                "expected_eur": compute_baseline("revenue_around"),
            }
        )
        .withColumn("excess", revenue - col("expected_eur"))
        .withColumn("size_shift", col("size") - col("usual_size"))
    )


def _with_scores(daily_metrics: DataFrame) -> DataFrame:
    # Low-volume currencies have no measurable dispersion, so floor the scale to avoid flagging a few typical orders.
    min_revenue_scale = (
        3 * exp("usual_size") * sqrt(greatest("expected_orders", lit(1)))
    )
    return daily_metrics.withColumns(
        {
            "count_score": _robust_z_score(
                _anscombe_transform("order_count")
                - _anscombe_transform("expected_orders"),
                lit(1.0),
            ),
            "size_score": _robust_z_score(col("size_shift") * sqrt("sized"), lit(0.5)),
            "revenue_score": _robust_z_score(
                col("excess"), coalesce(min_revenue_scale, lit(1.0))
            ),
        }
    )


def _robust_z_score(deviation: Column, min_scale: Column) -> Column:
    abs_deviation = when(~col("outage"), F.abs(deviation))
    scale = (
        percentile(abs_deviation, 0.9).over(Window.partitionBy("currency_code"))
        / _P90_Z_SCORE
    )
    return deviation / greatest(scale, min_scale)


def _anscombe_transform(count_column: str) -> Column:
    """Apply the Anscombe transform, which stabilizes the variance of a Poisson count at about 1."""
    return 2 * sqrt(col(count_column) + 3 / 8)


def _classify_anomaly(threshold: float) -> Column:
    has_size_shift = (col("sized") >= _MIN_ORDERS) & (
        F.abs("size_shift") > _MIN_SIZE_SHIFT
    )
    is_unconverted = (col("valued") == 0) & (col("order_count") >= _MIN_ORDERS)
    is_revenue_outlier = F.abs("revenue_score") > threshold
    return (
        when(col("count_score") > threshold, "sales_peak")
        .when(col("outage") | (col("count_score") < -threshold), "lost_orders")
        .when(has_size_shift & (col("size_score") > threshold), "amounts_too_high")
        .when(has_size_shift & (col("size_score") < -threshold), "amounts_too_low")
        .when(col("usually_valued") & is_unconverted, "unconverted")
        .when(
            is_revenue_outlier & (2 * col("largest") >= F.abs("excess")),
            "outsized_order",
        )
        .when(is_revenue_outlier, "unusual_revenue")
        .when(col("expected_orders").isNull(), "too_little_history")
    )
