"""Jobs that maintain and validate the orders table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, when
from pyspark.sql.types import StructType

from cambist.functions.dates import month_part
from cambist.operators.conversion import naming_zero_rates
from cambist.operators.order_changes import (
    CHANGE_FIELDS,
    is_delete,
    get_latest_changes,
    merge_changes,
    filter_changed_orders,
)
from cambist.operators.order_history import build_status_history
from cambist.operators.order_quality import with_validation_errors
from cambist.operators.sketches import daily_customer_sketches
from cambist.plans.convert import ConversionRule, Valuation, collect_month_partitions
from cambist.schemas import ORDER_CHANGES
from cambist.session import checkpoint
from cambist.sources.root import StorageRoot
from cambist.sources.table import PARTITION_COLUMN

_LAST_CHANGES = StructType(
    [ORDER_CHANGES[name] for name in ("order_id", *CHANGE_FIELDS)]
)
_FOLD_AFTER = 8


@naming_zero_rates()
def merge_into_orders(
    root: StorageRoot, changes: DataFrame, rule: ConversionRule | None = None
) -> None:
    """Apply inserts, updates and deletes to the stored orders, and keep their EUR amounts up to date.

    The latest change per order and the rows of deleted orders are persisted, so the result does not
    depend on how changes are batched. The only exception is under the same-day rule, where an order
    with no matching rate keeps its previous EUR amount. Only month partitions with changed orders or
    rates are rewritten.
    """
    latest = _upsert_latest_changes(root, changes.select(*_LAST_CHANGES.names))
    valuation = Valuation.of(root, rule)
    months = valuation.stale_parts(root.orders)
    if months is not None:
        months += collect_month_partitions(
            filter_changed_orders(root.orders.read(), latest)
        )
    orders = root.orders.read(months)
    merged = valuation.apply(
        merge_changes(orders, latest, _record_deleted_orders(root, orders, latest))
    )
    by_month = merged.withColumn(PARTITION_COLUMN, month_part(col("order_date"))).hint(
        "rebalance", PARTITION_COLUMN
    )
    root.orders.replace(by_month, months, valuation.notes)


def publish_status_history(
    root: StorageRoot, orders: DataFrame, changes: DataFrame
) -> DataFrame:
    """Write each order's full status history to the ``order_status_history`` table, and read it back."""
    table = root.table("order_status_history")
    table.replace(build_status_history(orders, changes))
    return table.read()


def validate_orders(
    root: StorageRoot, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate and store orders, returning the clean rows and the quarantined rows with their ``reasons``.

    Both are partitions of the ``checked_orders`` table and are written atomically, so every order is
    always in exactly one of them.
    """
    validation_status = when(array_size("reasons") == 0, "clean").otherwise(
        "quarantine"
    )
    table = root.table("checked_orders", split_by=validation_status)
    table.replace(with_validation_errors(orders, root.rates.read()))
    return table.read(["clean"]).drop("reasons"), table.read(["quarantine"])


def publish_customer_sketches(root: StorageRoot, orders: DataFrame) -> DataFrame:
    """Write mergeable sketches of paying customers per day and currency, and read them back."""
    table = root.table("customer_sketches")
    table.replace(daily_customer_sketches(orders))
    return table.read()


def _upsert_latest_changes(root: StorageRoot, changes: DataFrame) -> DataFrame:
    """Return the latest change across all batches for each order in ``changes``, persisting any that are new."""
    table = root.table("merged_changes", _LAST_CHANGES)
    if len(table.version().folders) >= _FOLD_AFTER:
        table.replace(get_latest_changes(table.read()))
    latest = checkpoint(get_latest_changes(changes))
    stored_changes = filter_changed_orders(table.read(), latest)
    if table.version().folders:
        latest = checkpoint(get_latest_changes(latest.unionByName(stored_changes)))
    if not (
        new_changes := latest.join(stored_changes, ["order_id", "change_id"], "anti")
    ).isEmpty():
        table.append(new_changes)
    return latest


def _record_deleted_orders(
    root: StorageRoot, orders: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Upsert the orders about to be deleted into ``deleted_orders``, and return that table, one row per order."""
    table = root.table("deleted_orders", orders.schema)
    if not (
        deletes := checkpoint(
            filter_changed_orders(orders, latest_changes.filter(is_delete()))
        )
    ).isEmpty():
        table.replace(
            deletes.unionByName(
                table.read().join(deletes, "order_id", "anti"), allowMissingColumns=True
            )
        )
    return table.read()
