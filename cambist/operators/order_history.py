"""Build order status history and revenue postings as of each month-end close."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    floor,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    trunc,
    unix_seconds,
    when,
)

from cambist.functions.dates import to_utc_date
from cambist.functions.statuses import SETTLED_STATUSES, has_status
from cambist.operators.conversion import convert_as_of
from cambist.operators.frames import compute_sort_partition_count
from cambist.operators.order_changes import CHANGE_SORT_KEY, is_delete
from cambist.schemas import EUR_COLUMN, ORDER_CORE

_SECONDS_PER_HOUR = 3600
_MIN_HOUR_SENTINEL = -(2**62)


def build_status_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order statuses, with ``version``, ``valid_from`` and ``valid_to``.

    An order's stored row comes first, followed by its changes in event-time order. ``valid_to`` is null
    for the current version, and a delete is a version with a null status. To limit skew from frequently
    changed orders, changes are sorted within hourly buckets that are then combined. Events are counted
    up front so that the partition count, rather than the partition size, grows with the input.
    """
    events = _build_status_events(orders, changes)
    num_partitions = compute_sort_partition_count(events)
    bucket_key = ["order_id", "hour"]
    bucket_window = Window.partitionBy(*bucket_key).orderBy("valid_from", "change_id")
    transitions = (
        events.repartition(num_partitions, *bucket_key)
        .withColumn(
            "repeats", col("state").eqNullSafe(lag("state").over(bucket_window))
        )
        .filter(~col("repeats"))
        .withColumns(
            {
                "step": row_number().over(bucket_window),
                "next_step_at": lead("valid_from").over(bucket_window),
            }
        )
    )
    bucket_summaries = transitions.groupBy(*bucket_key).agg(
        F.max("step").alias("steps"),
        min_by(struct("state", "valid_from", "next_step_at"), "step").alias("first"),
        max_by("state", "step").alias("last_state"),
    )
    order_window = Window.partitionBy("order_id").orderBy("hour")
    later_buckets_window = (
        Window.partitionBy("order_id")
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_version_start = when(
        col("carried") == 1, col("first.next_step_at")
    ).otherwise(col("first.valid_from"))
    bucket_offsets = (
        bucket_summaries.repartition(num_partitions, "order_id")
        .withColumn(
            "carried",
            col("first.state")
            .eqNullSafe(lag("last_state").over(order_window))
            .cast("int"),
        )
        .select(
            *bucket_key,
            "carried",
            (
                F.sum(col("steps") - col("carried")).over(order_window) - col("steps")
            ).alias("version_of_step_0"),
            last(first_version_start, ignorenulls=True)
            .over(later_buckets_window)
            .alias("next_start"),
        )
    )
    return (
        transitions.join(
            bucket_offsets.repartition(num_partitions, *bucket_key), bucket_key
        )
        .filter(col("step") > col("carried"))
        .select(
            "order_id",
            (col("version_of_step_0") + col("step")).cast("int").alias("version"),
            "state.*",
            "valid_from",
            coalesce("next_step_at", "next_start").alias("valid_to"),
        )
    )


def compute_revenue_postings(
    orders: DataFrame, changes: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute the net change in settled euro revenue per ``close_month`` and ``order_month``.

    A close includes the orders booked and the changes received by month end. When it includes a newer
    state of an order, it reverses the previous value and posts the new one. Events are pre-aggregated
    to one row per order and close before the per-order window is applied.
    """
    booked_orders = orders.select(
        *ORDER_CORE,
        coalesce(to_utc_date(col("booked_at")), "order_date").alias("known_on"),
    )
    received_changes = changes.withColumn("known_on", to_utc_date(col("received_at")))
    events = convert_as_of(
        received_changes.unionByName(booked_orders, allowMissingColumns=True).dropna(
            subset="known_on"
        ),
        rates,
    )
    settled_eur = when(has_status(SETTLED_STATUSES) & ~is_delete(), col(EUR_COLUMN))
    # Stored rows have a null sort key and nulls sort first, so any change takes precedence.
    state = struct(
        *CHANGE_SORT_KEY,
        trunc("order_date", "month").alias("order_month"),
        settled_eur.alias("euros"),
    )
    close_window = Window.partitionBy("order_id").orderBy("close_month")
    states_at_close = (
        events.groupBy("order_id", trunc("known_on", "month").alias("close_month"))
        .agg(F.max(state).alias("state"))
        .withColumn("new", F.max("state").over(close_window))
        .withColumn("old", lag("new").over(close_window))
    )
    return (
        states_at_close.select(
            "close_month",
            inline(array(_posting_struct("new", 1), _posting_struct("old", -1))),
        )
        .dropna()
        .groupBy("close_month", "order_month")
        .agg(F.sum("posted_eur").alias("posted_eur"))
    )


def _build_status_events(orders: DataFrame, changes: DataFrame) -> DataFrame:
    change_events = changes.select(
        "order_id",
        floor(unix_seconds("changed_at") / _SECONDS_PER_HOUR).alias("hour"),
        col("changed_at").alias("valid_from"),
        "change_id",
        _status_struct(is_delete()),
    )
    booking_events = orders.select(
        "order_id",
        lit(_MIN_HOUR_SENTINEL),
        "booked_at",
        lit(0),
        _status_struct(lit(False)),
    )
    return change_events.union(booking_events)


def _status_struct(is_deleted: Column) -> Column:
    status = when(~is_deleted, col("order_status"))
    return struct(status.alias("order_status"), is_deleted.alias("deleted")).alias(
        "state"
    )


def _posting_struct(state_column: str, sign: int) -> Column:
    return struct(
        col(f"{state_column}.order_month"),
        (col(f"{state_column}.euros") * sign).alias("posted_eur"),
    )
