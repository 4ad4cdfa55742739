"""Apply a change data capture (CDC) log of inserts, updates and deletes to orders.

Each change contains the order's full new state, so only the latest change per order matters.
Changes are ordered by ``changed_at`` and then ``change_id``, regardless of arrival time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    trunc,
    unix_micros,
    when,
)

from cambist.functions.dates import to_utc_date
from cambist.operators.lookup import lookup_join, estimated_bytes_agg
from cambist.schemas import ORDER_CORE, ORDER_VALUE_COLUMNS
from cambist.session import checkpoint

CHANGE_SORT_KEY = ("changed_at", "change_id")
CHANGE_FIELDS = (*CHANGE_SORT_KEY, "change_type", *ORDER_VALUE_COLUMNS)


def is_delete() -> Column:
    """Return whether a change is a delete."""
    return col("change_type").eqNullSafe("delete")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order. Map-side aggregation limits skew from frequently changed orders."""
    return (
        changes.groupBy("order_id")
        .agg(F.max(struct(*CHANGE_FIELDS)).alias("last"))
        .select("order_id", "last.*")
    )


def filter_changed_orders(orders: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the orders that appear in ``latest_changes``, which must have one row per order.

    Changes mostly affect recent orders, so filtering on their ID range lets the scan skip older files.
    """
    changed_ids = latest_changes.select("order_id")
    min_id, max_id, size_bytes = changed_ids.agg(
        F.min("order_id"), F.max("order_id"), estimated_bytes_agg(changed_ids)
    ).first()
    orders_in_range = orders.filter(col("order_id").between(lit(min_id), lit(max_id)))
    return lookup_join(
        orders_in_range,
        changed_ids,
        ["order_id"],
        spread_by=(),
        how="semi",
        size=size_bytes,
    )


def apply_updates(
    orders: DataFrame, changes: DataFrame, columns: Sequence[str] = ORDER_VALUE_COLUMNS
) -> DataFrame:
    """Overwrite ``columns`` of existing orders with their latest update, ignoring inserts and deletes."""
    updates = get_latest_changes(changes.filter(col("change_type") == "update"))
    return _apply_updates_and_deletes(orders, checkpoint(updates), columns)


def merge_changes(
    orders: DataFrame,
    latest_changes: DataFrame,
    deleted_orders: DataFrame | None = None,
) -> DataFrame:
    """Merge the stored or checkpointed output of ``get_latest_changes`` into orders.

    A delete removes the order. Any other change is upserted, including its null values. Columns absent
    from the change log are preserved for existing orders, restored from ``deleted_orders`` for reinserted
    orders, and null for new orders. New orders are identified by ID alone, since a full outer join would
    always shuffle entire order rows.
    """
    existing_ids = filter_changed_orders(orders.select("order_id"), latest_changes)
    inserts = (
        latest_changes.filter(~is_delete())
        .join(existing_ids, "order_id", "anti")
        .select(*ORDER_CORE)
    )
    if deleted_orders is not None:
        inserts = inserts.join(
            deleted_orders.drop(*ORDER_VALUE_COLUMNS), "order_id", "left"
        )
    return _apply_updates_and_deletes(
        orders, latest_changes, ORDER_VALUE_COLUMNS
    ).unionByName(inserts, allowMissingColumns=True)


def audit_changes(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Count changes by month and type, along with duplicates, changes over a day late, and those for unknown orders.

    An order is known if it exists in ``orders`` or has an insert in the change log.
    """
    month = trunc(to_utc_date(col("received_at")), "month").alias("month_start")
    is_late = unix_micros("received_at") - unix_micros("changed_at") > 86_400 * 10**6
    distinct_changes = changes.groupBy(
        "change_id", "order_id", "change_type", month, is_late.alias("late")
    ).count()
    # Pre-aggregate to one row per order, month and type to limit skew from frequently changed orders.
    counts_by_order = distinct_changes.groupBy(
        "order_id", "month_start", "change_type"
    ).agg(
        count("*").alias("changes"),
        F.sum("count").alias("deliveries"),
        count_if("late").alias("late"),
    )
    has_insert = bool_or(col("change_type") == "insert").over(
        Window.partitionBy("order_id")
    )
    return (
        counts_by_order.join(
            orders.select("order_id", lit(True).alias("stored")), "order_id", "left"
        )
        .withColumn("known", coalesce("stored", has_insert))
        .groupBy("month_start", "change_type")
        .agg(
            F.sum("changes").alias("change_count"),
            F.sum(col("deliveries") - col("changes")).alias("repeat_count"),
            F.sum("late").alias("late_count"),
            F.sum(when(col("known"), 0).otherwise(col("changes"))).alias(
                "unknown_order_count"
            ),
        )
    )


def _apply_updates_and_deletes(
    orders: DataFrame, latest_changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    staged_changes = latest_changes.select(
        "order_id",
        is_delete().alias("_deleted"),
        *[col(c).alias(f"_new_{c}") for c in columns],
    )
    is_unchanged = col("_deleted").isNull()
    return (
        lookup_join(orders, staged_changes, ["order_id"], spread_by=())
        .filter(is_unchanged | ~col("_deleted"))
        .withColumns(
            {c: when(is_unchanged, col(c)).otherwise(col(f"_new_{c}")) for c in columns}
        )
        .drop(*staged_changes.columns[1:])
    )
