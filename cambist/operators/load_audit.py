"""Audit metrics for prepared loads: their contents, changes to the rate table, and expiry status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    trunc,
    try_to_date,
    when,
)

from cambist.operators.rates import (
    PREPARED_RATE_KEY,
    has_key,
    deduplicate_rates_per_load,
    with_load_effect,
)


def summarize_loads(prepared_rates: DataFrame) -> DataFrame:
    """Return each load's size, date range, and counts of invalid rows and conflicting keys."""
    return (
        _aggregate_by_load_and_key(prepared_rates)
        .groupBy("load_day")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("time_period").alias("first_date"),
            F.max("time_period").alias("last_date"),
            count_if(has_key()).alias("key_count"),
            _count_rows_without_key().alias("null_key_rows"),
            F.sum("null_rates").alias("null_rate_rows"),
            count_if(has_key() & (col("lowest_rate") < col("exchange_rate"))).alias(
                "conflict_count"
            ),
        )
    )


def count_load_changes(prepared_rates: DataFrame) -> DataFrame:
    """Count the keys each load inserts, updates, sets to null or leaves unchanged, starting from an empty table."""
    action = when(has_key(), col("action"))
    return (
        with_load_effect(_aggregate_by_load_and_key(prepared_rates))
        .groupBy("load_day")
        .agg(
            _count_rows_without_key().alias("rejected_rows"),
            count_if(action == "inserted").alias("inserted_keys"),
            count_if(action == "updated").alias("updated_keys"),
            count_if(action == "unchanged").alias("unchanged_keys"),
            count_if((action == "updated") & col("exchange_rate").isNull()).alias(
                "blanked_keys"
            ),
        )
    )


def compute_load_liveness(prepared_rates: DataFrame) -> DataFrame:
    """Count the keys for which each load is the latest. Loads with no such keys are marked ``expired``."""
    latest_load_day = F.max("load_day").over(Window.partitionBy(*PREPARED_RATE_KEY))
    return (
        _aggregate_by_load_and_key(prepared_rates)
        .withColumn("live", has_key() & (col("load_day") == latest_load_day))
        .groupBy("load_day")
        .agg(F.sum("rows").alias("row_count"), count_if("live").alias("live_keys"))
        .withColumn("expired", col("live_keys") == 0)
    )


def compute_arrival_delays(prepared_rates: DataFrame) -> DataFrame:
    """Summarize, per currency and month, the delay from each rate date to the first load with a positive rate.

    A rate is on time if its load date is no later than its rate date.
    """
    load_date = try_to_date("load_day", "yyyyMMdd")
    delay = datediff(F.min(when(col("exchange_rate") > 0, load_date)), "time_period")
    return (
        deduplicate_rates_per_load(prepared_rates)
        .groupBy(*PREPARED_RATE_KEY)
        .agg(delay.alias("delay"))
        .groupBy("currency", trunc("time_period", "month").alias("month_start"))
        .agg(
            count_if(col("delay") <= 0).alias("on_time_count"),
            count_if(col("delay") > 0).alias("late_count"),
            count_if(col("delay").isNull()).alias("unusable_count"),
            F.max("delay").alias("longest_delay_days"),
        )
    )


def _aggregate_by_load_and_key(prepared_rates: DataFrame) -> DataFrame:
    """Aggregate to one row per load and key. Rows with null keys are retained so they can be counted."""
    return prepared_rates.groupBy("load_day", *PREPARED_RATE_KEY).agg(
        count("*").alias("rows"),
        count_if(col("exchange_rate").isNull()).alias("null_rates"),
        F.min("exchange_rate").alias("lowest_rate"),
        F.max("exchange_rate").alias("exchange_rate"),
    )


def _count_rows_without_key() -> Column:
    return F.sum(when(has_key(), 0).otherwise(col("rows")))
