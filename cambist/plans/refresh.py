"""End-to-end pipeline from the rate feed to converted orders.

Each stage is atomic and idempotent. A failed stage raises and stops downstream stages, and rerunning
the job from the start produces the same state as an uninterrupted run.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from cambist.operators.conversion import naming_zero_rates
from cambist.operators.revenue import converted_revenue_by_currency
from cambist.plans.convert import ConversionRule, Valuation, convert_stored_orders
from cambist.plans.ingest import backfill_history, ingest_daily
from cambist.plans.prepare import prepare_load
from cambist.plans.rate_table import upsert_loads
from cambist.sources.feed import FEED_CURRENCIES, RateFeed
from cambist.sources.root import StorageRoot


def load_and_convert(
    root: StorageRoot, label: str | None, rule: ConversionRule | None = None
) -> None:
    """Upsert one prepared load (all if ``label`` is None), then convert stored orders even if it was empty."""
    upsert_loads(root, label)
    convert_stored_orders(root, rule)


def refresh_daily(
    root: StorageRoot,
    feed: RateFeed,
    run_date: date | None = None,
    currencies: Sequence[str] = FEED_CURRENCIES,
    rule: ConversionRule | None = None,
) -> DataFrame:
    """Ingest, prepare and upsert the previous day's rates, convert the orders and report settled revenue."""
    label = ingest_daily(root, feed, run_date, currencies)
    prepare_load(root, label)
    load_and_convert(root, label, rule)
    return converted_revenue_by_currency(root.orders.read())


@naming_zero_rates()
def bootstrap(
    root: StorageRoot,
    feed: RateFeed,
    orders: DataFrame,
    run_date: date | None = None,
    currencies: Sequence[str] = FEED_CURRENCIES,
    rule: ConversionRule | None = None,
) -> None:
    """Initialize an empty root: backfill historical rates, build the rate table and write converted orders."""
    if label := backfill_history(root, feed, orders, run_date, currencies):
        prepare_load(root, label)
    upsert_loads(root, label)
    valuation = Valuation.of(root, rule)
    root.orders.replace(valuation.apply(orders), notes=valuation.notes)
