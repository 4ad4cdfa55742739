"""Jobs that keep the EUR amounts of stored orders in sync with the rate table.

A converted table stores a fingerprint of each month's rates in its version metadata (``notes``).
The next conversion rewrites only the partitions whose fingerprint changed, with the same result as a
full conversion. The metadata is committed with the rows and cleared by any other write, so it cannot
become stale. If no rule is specified, jobs reuse the rule from the last conversion.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    lit,
    sequence,
    transform,
    xxhash64,
)

from cambist.errors import StorageError
from cambist.functions.dates import month_part
from cambist.operators.conversion import (
    MAX_RATE_AGE_DAYS,
    convert_as_of,
    convert_same_day,
    naming_zero_rates,
)
from cambist.operators.frames import require_columns, ensure_write_parallelism
from cambist.operators.rates import RATE_TABLE_KEY
from cambist.schemas import EUR_AMOUNT_TYPE, EUR_COLUMN, RATES
from cambist.sources.root import StorageRoot
from cambist.sources.table import PARTITION_COLUMN, Table

_REQUIRED_COLUMNS = ("order_date", "currency_code", "revenue")


@dataclass(frozen=True)
class ConversionRule:
    """A conversion strategy in which a rate applies to orders up to ``reach_days`` after its date.

    ``part_of`` maps an order date to its table partition.
    """

    name: str
    convert: Callable[[DataFrame, DataFrame], DataFrame]
    reach_days: int = 0
    part_of: Callable[[Column], Column] = month_part


SAME_DAY = ConversionRule("same_day", convert_same_day)
AS_OF = ConversionRule("as_of", convert_as_of, MAX_RATE_AGE_DAYS)


class Valuation:
    """A conversion rule bound to a snapshot of the rates."""

    def __init__(self, rule: ConversionRule, rates: DataFrame):
        self._rule, self._rates = rule, rates
        self.notes = {"rule": rule.name, "rates": _hash_rates_by_partition(rates, rule)}

    @classmethod
    def of(cls, root: StorageRoot, rule: ConversionRule | None = None) -> "Valuation":
        """Create a valuation from a root's rates. ``rule`` defaults to the last rule used, then ``SAME_DAY``."""
        rules_by_name = {r.name: r for r in (SAME_DAY, AS_OF)}
        versions = range(root.orders.version().number, 0, -1)
        previous_rules = (
            rules_by_name.get(root.orders.version(version).notes.get("rule"))
            for version in versions
        )
        return cls(
            rule or next(filter(None, previous_rules), SAME_DAY), root.rates.read()
        )

    def apply(self, orders: DataFrame) -> DataFrame:
        """Convert order revenue to EUR."""
        require_columns(orders, _REQUIRED_COLUMNS)
        return self._rule.convert(orders, self._rates)

    def stale_parts(self, table: Table) -> list[str] | None:
        """Return the partitions this valuation could change, or None for all partitions."""
        metadata = table.version().notes
        if metadata.get("rule") != self._rule.name:
            return None
        return sorted(
            {
                month
                for month, _ in metadata["rates"].items() ^ self.notes["rates"].items()
            }
        )

    @naming_zero_rates()
    def refresh(self, table: Table) -> None:
        """Convert and atomically overwrite the stale partitions of a table."""
        partitions = self.stale_parts(table)
        if partitions == []:
            return
        stale_orders = table.read(partitions)
        require_columns(stale_orders, _REQUIRED_COLUMNS)
        if not table.version().is_split:
            stale_orders = ensure_write_parallelism(
                stale_orders, self._rule.part_of(col("order_date"))
            )
        table.replace(self.apply(stale_orders), partitions, self.notes)

    @naming_zero_rates()
    def append(
        self, table: Table, new_orders: DataFrame, batch_id: int | None = None
    ) -> None:
        """Refresh stale partitions, then convert and append new orders so the whole table stays up to date."""
        if table.version().folders:
            self.refresh(table)
        table.append(self.apply(new_orders), self.notes, batch_id)


def ensure_eur_column(root: StorageRoot) -> bool:
    """Add the EUR column to the orders table if it is missing, and return whether it was added."""
    return root.orders.add_column(EUR_COLUMN, EUR_AMOUNT_TYPE)


def convert_stored_orders(
    root: StorageRoot, rule: ConversionRule | None = None
) -> None:
    """Convert all stored orders using the rate table. On failure, the orders are left unchanged."""
    Valuation.of(root, rule).refresh(root.orders)


def append_orders(
    root: StorageRoot, new_orders: DataFrame, rule: ConversionRule | None = None
) -> None:
    """Convert and append new orders. Unlike a plain append, this does not force a full conversion later."""
    Valuation.of(root, rule).append(root.orders, new_orders)


@naming_zero_rates()
def restate_orders(root: StorageRoot, rule: ConversionRule | None = None) -> DataFrame:
    """Convert like ``convert_stored_orders``, logging each order whose EUR amount changes.

    The ``restated_orders`` audit table is partitioned by the orders version being restated, so a
    retry after an interruption overwrites its own entries. Return the new entries.
    """
    ensure_eur_column(root)
    valuation = Valuation.of(root, rule)
    candidates = root.orders.read(valuation.stale_parts(root.orders))
    restated = (
        valuation.apply(candidates.withColumn("old_eur", col(EUR_COLUMN)))
        .select(
            "order_id",
            "order_date",
            "currency_code",
            "old_eur",
            col(EUR_COLUMN).alias("new_eur"),
        )
        .filter(~col("new_eur").eqNullSafe(col("old_eur")))
        .withColumn(
            "change_eur", coalesce("new_eur", lit(0)) - coalesce("old_eur", lit(0))
        )
    )
    audit_table = root.table("restated_orders")
    partition = str(root.orders.version().number)
    audit_table.replace(
        restated.withColumn(PARTITION_COLUMN, lit(partition)), [partition]
    )
    entries = audit_table.read([partition])
    months = (
        collect_month_partitions(entries) if root.orders.version().is_split else None
    )
    root.orders.replace(
        valuation.apply(root.orders.read(months)), months, valuation.notes
    )
    return entries


def collect_month_partitions(orders: DataFrame) -> list[str]:
    """Collect the distinct partitions of the given orders, at most one per calendar month."""
    return [
        month
        for (month,) in orders.select(month_part(col("order_date")))
        .distinct()
        .collect()
    ]


def _hash_rates_by_partition(rates: DataFrame, rule: ConversionRule) -> dict[str, int]:
    """Hash the rates that affect each partition. Raise on duplicate keys, which would fan out the orders join."""
    effective_dates = sequence("rate_date", date_add("rate_date", rule.reach_days))
    partitions = (
        rates.withColumn(
            "name", explode(array_distinct(transform(effective_dates, rule.part_of)))
        )
        .groupBy("name")
        .agg(
            bit_xor(xxhash64(*RATES.names)).alias("fingerprint"),
            (count("currency_code") > count_distinct(*RATE_TABLE_KEY)).alias("repeats"),
        )
        .collect()
    )
    if with_duplicates := [
        partition.name for partition in partitions if partition.repeats
    ]:
        raise StorageError(
            f"The rate table has several rows for one date and currency around {min(with_duplicates)}."
        )
    return {partition.name: partition.fingerprint for partition in partitions}
