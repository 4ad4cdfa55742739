"""Revenue reports over settled orders.

EUR reports expect orders that already have the EUR column, from either conversion rule. Each report
scans the orders once and uses map-side partial aggregation, so a high-volume day or a dominant
currency does not cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    grouping,
    inline,
    lit,
    month,
    row_number,
    struct,
    trunc,
    when,
    year,
)

from cambist.functions.dates import explode_date_range
from cambist.functions.statuses import SETTLED_STATUSES, has_status
from cambist.schemas import AMOUNT_TOTAL_TYPE, EUR_COLUMN, EUR_TOTAL_TYPE
from cambist.session import checkpoint


def filter_dated_settled_orders(orders: DataFrame) -> DataFrame:
    """Return settled orders with a non-null ``order_date``."""
    return orders.filter(has_status(SETTLED_STATUSES) & col("order_date").isNotNull())


def month_start() -> Column:
    """Return ``order_date`` truncated to the month, aliased as ``month_start``."""
    return trunc("order_date", "month").alias("month_start")


def explode_periods(grains: Sequence[str]) -> Column:
    """Explode ``order_date`` into one (``grain``, ``period_start``) row per grain. Weeks start on Monday."""
    periods = [
        struct(lit(g).alias("grain"), trunc("order_date", g).alias("period_start"))
        for g in grains
    ]
    return inline(array(*periods))


def order_date_bounds(orders: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum order date, regardless of status."""
    return orders.agg(
        F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date")
    )


def revenue_by_currency(
    orders: DataFrame,
    statuses: Sequence[str] = SETTLED_STATUSES,
    amount: str = "revenue",
) -> DataFrame:
    """Sum ``amount`` per currency code. Null codes form their own group."""
    return (
        orders.filter(has_status(statuses))
        .groupBy("currency_code")
        .agg(F.sum(amount).alias("total_revenue"))
    )


def revenue_over_time(
    orders: DataFrame,
    grain: str = "day",
    statuses: Sequence[str] = SETTLED_STATUSES,
    amount: str = "revenue",
) -> DataFrame:
    """Sum ``amount`` per day, week or month, sorted by date, with the period start as ``order_date``.

    Summing the recorded revenue mixes currencies; summing the EUR column does not.
    """
    total_col = {
        "day": "daily_revenue",
        "week": "weekly_revenue",
        "month": "monthly_revenue",
    }[grain]
    period = col("order_date") if grain == "day" else trunc("order_date", grain)
    return (
        orders.filter(has_status(statuses))
        .groupBy(period.alias("order_date"))
        .agg(F.sum(amount).alias(total_col))
        .orderBy(asc_nulls_last("order_date"))
    )


def converted_revenue_by_currency(converted: DataFrame) -> DataFrame:
    """Sum settled revenue per currency, as recorded and in EUR, with total and converted order counts."""
    return (
        converted.filter(has_status(SETTLED_STATUSES))
        .groupBy("currency_code")
        .agg(
            count("*").alias("order_count"),
            count(EUR_COLUMN).alias("converted_count"),
            F.sum("revenue").alias("total_revenue"),
            F.sum(EUR_COLUMN).alias("total_revenue_eur"),
        )
    )


def revenue_by_period(
    converted: DataFrame, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Sum settled revenue at each grain, as recorded and in EUR. Undated orders form a null period."""
    daily_totals = (
        converted.filter(has_status(SETTLED_STATUSES))
        .groupBy("order_date")
        .agg(
            count("*").alias("orders"),
            F.sum("revenue").alias("recorded"),
            F.sum(EUR_COLUMN).alias("euros"),
        )
    )
    return (
        daily_totals.select("*", explode_periods(grains))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("recorded").cast(AMOUNT_TOTAL_TYPE).alias("revenue"),
            F.sum("euros").cast(EUR_TOTAL_TYPE).alias("revenue_eur"),
        )
    )


def revenue_rollup(converted: DataFrame) -> DataFrame:
    """Sum EUR revenue by month and currency, with monthly, yearly and grand totals."""
    group_cols = ("order_year", "order_month", "currency_code")
    base_totals = (
        filter_dated_settled_orders(converted)
        .withColumns(
            {"order_year": year("order_date"), "order_month": month("order_date")}
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("orders"),
            count(EUR_COLUMN).alias("valued"),
            F.sum(EUR_COLUMN).alias("euros"),
        )
    )
    # A rollup over empty input returns no rows, so add a zero-count row to guarantee the grand total.
    placeholder = converted.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("orders"), lit(0).alias("valued")
    )
    level = (
        when(grouping("order_year") == 1, "total")
        .when(grouping("order_month") == 1, "year")
        .when(grouping("currency_code") == 1, "month")
        .otherwise("currency")
    )
    return (
        base_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*group_cols)
        .agg(
            level.alias("level"),
            F.sum("orders").alias("order_count"),
            F.sum("valued").alias("converted_count"),
            F.sum("euros").cast(EUR_TOTAL_TYPE).alias("revenue_eur"),
        )
        .filter((col("order_count") > 0) | (col("level") == "total"))
        .select("level", *group_cols, "order_count", "converted_count", "revenue_eur")
    )


def daily_eur_revenue(converted: DataFrame) -> DataFrame:
    """Sum the EUR amounts of settled orders per day as ``revenue_eur``."""
    return (
        filter_dated_settled_orders(converted)
        .groupBy("order_date")
        .agg(F.sum(EUR_COLUMN).alias("revenue_eur"))
    )


def fill_missing_days(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left-join a calendar to ``daily_eur_revenue`` output on ``order_date``, filling missing revenue with 0."""
    return calendar.join(daily, "order_date", "left").withColumn(
        "revenue_eur", coalesce("revenue_eur", lit(0))
    )


def running_totals(converted: DataFrame) -> DataFrame:
    """Return gap-filled daily EUR revenue with trailing-week, month-to-date and year-to-date totals.

    Windows are partitioned by year. The last six days of each year are duplicated into the next
    year's partition so that the trailing week can span the year boundary.
    """
    daily = checkpoint(daily_eur_revenue(converted))
    calendar = order_date_bounds(daily).select(
        explode_date_range(col("min_date"), col("max_date")).alias("order_date")
    )
    order_year = year("order_date")
    partition_years = array_distinct(array(order_year, year(date_add("order_date", 6))))
    year_window = Window.partitionBy("year").orderBy("order_date")
    month_window = Window.partitionBy("year", month("order_date")).orderBy("order_date")
    total = F.sum("revenue_eur")
    return (
        fill_missing_days(daily, calendar)
        .withColumn("year", explode(partition_years))
        .withColumn("trailing_week_eur", total.over(year_window.rowsBetween(-6, 0)))
        .filter(col("year") == order_year)
        .select(
            "order_date",
            "revenue_eur",
            "trailing_week_eur",
            total.over(month_window).alias("month_to_date_eur"),
            total.over(year_window).alias("year_to_date_eur"),
        )
    )


def top_orders(converted: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` orders by EUR amount, breaking ties by lowest ``order_id``.

    Spark pushes the limit on ``place`` below the shuffle, so each task shuffles only its local top N.
    """
    rank_window = Window.partitionBy("month_start").orderBy(
        desc(EUR_COLUMN), "order_id"
    )
    return (
        filter_dated_settled_orders(converted)
        .select(month_start(), "order_id", "currency_code", "revenue", EUR_COLUMN)
        .withColumn("place", row_number().over(rank_window))
        .filter((col("place") <= top_n) & col(EUR_COLUMN).isNotNull())
        .select(
            "month_start", "place", "order_id", "currency_code", "revenue", EUR_COLUMN
        )
    )
