"""Deduplicate overlapping loads to one rate per date and currency.

Load volume is unbounded, but key cardinality is limited by the number of dates and currencies.
Every operator here therefore starts with an aggregate that reduces the loads map-side; windows
and joins only process the aggregated rows.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lag,
    lead,
    lit,
    lpad,
    max_by,
    octet_length,
    raise_error,
    row_number,
    struct,
    when,
)

from cambist.schemas import RATE_TYPE

PREPARED_RATE_KEY = ("time_period", "currency")
RATE_TABLE_KEY = ("rate_date", "currency_code")
RATE_PRECEDENCE_COLUMNS = ("load_day", "rate_to_eur")

_RATE_UPPER_BOUND = Decimal(10 ** (RATE_TYPE.precision - RATE_TYPE.scale))


def has_key() -> Column:
    """Return whether a prepared row has both a date and a currency."""
    return col("time_period").isNotNull() & col("currency").isNotNull()


def collect_load_labels(df: DataFrame) -> list[str]:
    """Collect the distinct ``load_day`` values in sorted order; there is at most one per calendar day."""
    return sorted(row.load_day for row in df.select("load_day").distinct().collect())


def deduplicate_rates_per_load(prepared_rates: DataFrame) -> DataFrame:
    """Keep the maximum rate per key and load, which is null only if all of its rates are null."""
    return (
        prepared_rates.filter(has_key())
        .groupBy(*PREPARED_RATE_KEY, "load_day")
        .agg(F.max("exchange_rate").alias("exchange_rate"))
    )


def get_latest_rates(prepared_rates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the maximum rate from each key's latest load, even if null, plus any ``extra_aggs``.

    Load day and rate are packed into one decimal sort key, since Spark can only hash-aggregate fixed-width values.
    """
    load_label = col("load_day")
    invalid_label_error = raise_error(
        concat(lit("A load label is a day written yyyyMMdd, not "), load_label)
    )
    load_day_int = coalesce(
        when(octet_length(load_label) == 8, load_label.try_cast("int")),
        invalid_label_error,
    )
    sort_key = load_day_int.cast("decimal(8,0)") * (4 * _RATE_UPPER_BOUND) + coalesce(
        "exchange_rate", lit(-_RATE_UPPER_BOUND)
    )
    latest_load_day = lpad(F.max(load_day_int).cast("string"), 8, "0")
    return (
        prepared_rates.filter(has_key())
        .groupBy(*PREPARED_RATE_KEY)
        .agg(
            max_by("exchange_rate", sort_key).alias("exchange_rate"),
            latest_load_day.alias("load_day"),
            *extra_aggs,
        )
    )


def to_rate_table_rows(prepared_rates: DataFrame) -> DataFrame:
    """Return the latest rates with columns renamed to match the rate table schema."""
    return get_latest_rates(prepared_rates).select(
        col("time_period").alias("rate_date"),
        col("currency").alias("currency_code"),
        col("exchange_rate").alias("rate_to_eur"),
        "load_day",
    )


def upsert(
    stored_rates: DataFrame,
    incoming_rates: DataFrame,
    precedence_columns: Sequence[str] = (),
) -> DataFrame:
    """Upsert incoming rates into the rate table without deleting rows. Both inputs must be unique by key.

    An incoming rate overwrites the stored one even if it is null. With ``precedence_columns``, it must
    rank at least as high on those columns, with nulls lowest; passing ``RATE_PRECEDENCE_COLUMNS`` makes
    the result independent of arrival order. ``action`` records the outcome for each row.
    """
    old, new = col("old"), col("new")
    use_incoming = new.isNotNull()
    if precedence_columns:
        old_rank, new_rank = (
            struct(*[side[name].alias(name) for name in precedence_columns])
            for side in (old, new)
        )
        use_incoming &= new_rank >= old_rank
    merged_row = when(use_incoming, new).otherwise(old)
    action = (
        when(~use_incoming, "kept")
        .when(old.isNull(), "inserted")
        .when(new["rate_to_eur"].eqNullSafe(old["rate_to_eur"]), "unchanged")
        .otherwise("updated")
    )
    rate_struct = struct(*RATE_PRECEDENCE_COLUMNS)
    return (
        stored_rates.select(*RATE_TABLE_KEY, rate_struct.alias("old"))
        .join(
            incoming_rates.select(*RATE_TABLE_KEY, rate_struct.alias("new")),
            list(RATE_TABLE_KEY),
            "full",
        )
        .select(
            *RATE_TABLE_KEY,
            merged_row["rate_to_eur"].alias("rate_to_eur"),
            merged_row["load_day"].alias("load_day"),
            action.alias("action"),
        )
    )


def reconcile(stored_rates: DataFrame, prepared_rates: DataFrame) -> DataFrame:
    """Return the keys where the rate table and the loads differ, for example after a lost upsert."""
    table_rates = stored_rates.select(
        *RATE_TABLE_KEY,
        col("rate_to_eur").alias("stored_rate"),
        lit(True).alias("stored"),
    )
    loaded_rates = to_rate_table_rows(prepared_rates).withColumnRenamed(
        "rate_to_eur", "loaded_rate"
    )
    finding = (
        when(col("stored").isNull(), "not_stored")
        .when(col("load_day").isNull(), "not_loaded")
        .when(~col("stored_rate").eqNullSafe(col("loaded_rate")), "different")
    )
    return (
        table_rates.join(loaded_rates, list(RATE_TABLE_KEY), "full")
        .select(
            *RATE_TABLE_KEY,
            finding.alias("finding"),
            "stored_rate",
            "loaded_rate",
            "load_day",
        )
        .filter(col("finding").isNotNull())
    )


def with_load_effect(rates_by_load: DataFrame) -> DataFrame:
    """Add ``previous_rate`` and ``action`` (inserted, updated or unchanged) relative to each key's previous load."""
    load_window = Window.partitionBy(*PREPARED_RATE_KEY).orderBy("load_day")
    action = (
        when(row_number().over(load_window) == 1, "inserted")
        .when(col("exchange_rate").eqNullSafe(col("previous_rate")), "unchanged")
        .otherwise("updated")
    )
    previous_rate = lag("exchange_rate").over(load_window)
    return rates_by_load.withColumn("previous_rate", previous_rate).withColumn(
        "action", action
    )


def build_revision_history(prepared_rates: DataFrame) -> DataFrame:
    """Return every version of each rate, with its validity range in ``from_load`` and ``to_load``."""
    load_window = Window.partitionBy(*PREPARED_RATE_KEY).orderBy("load_day")
    return (
        with_load_effect(deduplicate_rates_per_load(prepared_rates))
        .filter(col("action") != "unchanged")
        .select(
            "currency",
            "time_period",
            row_number().over(load_window).alias("version"),
            "exchange_rate",
            col("load_day").alias("from_load"),
            lead("load_day").over(load_window).alias("to_load"),
        )
    )
