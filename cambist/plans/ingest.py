"""Jobs that ingest rates from the feed. A run loads the day before ``run_date``, which defaults to today."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from cambist.functions.dates import get_previous_day, format_load_label
from cambist.functions.money import EURO, parse_rate
from cambist.operators.rate_coverage import (
    find_missing_load_days,
    find_missing_rates,
    count_orders_per_rate,
)
from cambist.operators.rates import RATE_TABLE_KEY, upsert
from cambist.operators.revenue import order_date_bounds
from cambist.session import checkpoint
from cambist.sources.feed import FEED_CURRENCIES, RateFeed
from cambist.sources.root import StorageRoot


def ingest_daily(
    root: StorageRoot,
    feed: RateFeed,
    run_date: date | None = None,
    currencies: Sequence[str] = FEED_CURRENCIES,
) -> str:
    """Land the previous day's rates in the raw zone under that day's load label, and return the label."""
    day = get_previous_day(run_date)
    feed.land_between(root.raw, format_load_label(day), day, day, currencies)
    return format_load_label(day)


def backfill_history(
    root: StorageRoot,
    feed: RateFeed,
    orders: DataFrame,
    run_date: date | None = None,
    currencies: Sequence[str] = FEED_CURRENCIES,
) -> str | None:
    """Land rates for the order date range as one load and return its label, or None if no order has a date."""
    min_date, max_date = order_date_bounds(orders).first()
    if min_date is None:
        return None
    label = format_load_label(get_previous_day(run_date))
    feed.land_between(root.raw, label, min_date, max_date, currencies)
    return label


def backfill_missed_loads(
    root: StorageRoot,
    feed: RateFeed,
    holidays: DataFrame,
    start_date: date,
    run_date: date | None = None,
    currencies: Sequence[str] = FEED_CURRENCIES,
    other_loads: DataFrame | None = None,
) -> list[str]:
    """Backfill each business day since ``start_date`` that has no load, and return the new labels.

    A day counts as loaded if it is in the raw or prepared zone, or is a ``load_day`` in ``other_loads``.
    """
    loads = root.prepared.read().select("load_day")
    if other_loads is not None:
        loads = loads.union(other_loads.select("load_day"))
    unprepared = find_missing_load_days(
        loads, holidays, start_date, get_previous_day(run_date)
    )
    missing_loads = checkpoint(
        unprepared.filter(~col("load_day").isin(root.raw.labels()))
    )
    # Safe to collect: there is at most one label per scheduled day.
    labels = sorted(row.load_day for row in missing_loads.collect())
    if labels:
        rate_keys = missing_loads.select("day", explode(lit(list(currencies)))).toDF(
            *RATE_TABLE_KEY
        )
        feed.land_days(root.raw, labels, rate_keys)
    return labels


def backfill_missing_rates(
    root: StorageRoot, feed: RateFeed, orders: DataFrame
) -> DataFrame:
    """Fetch only the missing rates that orders need, upsert those found, and return all lookup results."""
    results = checkpoint(
        _with_fetched_rate(find_missing_rates(orders, root.rates.read()), feed, "left")
    )
    updates = results.filter(col("fetched_rate").isNotNull()).withColumns(
        {"rate_to_eur": col("fetched_rate"), "load_day": lit(None).cast("string")}
    )
    root.rates.replace(upsert(root.rates.read(), updates))
    return results


def compare_with_feed(
    root: StorageRoot, feed: RateFeed, orders: DataFrame
) -> DataFrame:
    """Return the stored rates used by orders that differ from the feed's current values.

    A daily load fetches only the previous day, so it misses revisions to older rates. The comparison
    is null-safe: a null and a number count as different. Keys missing from the feed are excluded.
    """
    stored = root.rates.read().select(
        *RATE_TABLE_KEY, col("rate_to_eur").alias("stored_rate")
    )
    in_use = count_orders_per_rate(orders.filter(col("currency_code") != EURO)).join(
        stored, list(RATE_TABLE_KEY)
    )
    return _with_fetched_rate(in_use, feed, "inner").filter(
        ~col("fetched_rate").eqNullSafe(col("stored_rate"))
    )


def _with_fetched_rate(rate_keys: DataFrame, feed: RateFeed, how: str) -> DataFrame:
    rate_keys = checkpoint(rate_keys)
    fetched = feed.matching(rate_keys).select(
        col("time_period").try_cast("date").alias("rate_date"),
        col("currency").alias("currency_code"),
        parse_rate(col("obs_value")).alias("fetched_rate"),
    )
    return rate_keys.join(fetched, list(RATE_TABLE_KEY), how)
