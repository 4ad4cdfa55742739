"""Jobs that maintain the rate table and other tables derived from the prepared zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    trunc,
)

from cambist.functions.dates import checked_label
from cambist.operators.load_audit import compute_load_liveness
from cambist.operators.rate_series import filled_calendar, build_positive_rate_series
from cambist.operators.rates import (
    has_key,
    collect_load_labels,
    build_revision_history,
    to_rate_table_rows,
    upsert,
)
from cambist.schemas import PREPARED_RATES
from cambist.session import checkpoint
from cambist.sources.root import StorageRoot
from cambist.sources.table import PARTITION_COLUMN, Table


def open_null_key_rates_table(root: StorageRoot) -> Table:
    """Open the quarantine table for prepared rows excluded from upserts by a null date or currency."""
    return root.table("keyless_rates", PREPARED_RATES)


def quarantine_null_key_rates(
    root: StorageRoot, prepared: DataFrame, partition: str
) -> None:
    """Quarantine rows with a null key, overwriting ``partition`` so that reruns are idempotent."""
    open_null_key_rates_table(root).replace(
        prepared.filter(~has_key()).withColumn(PARTITION_COLUMN, lit(partition)),
        [partition],
    )


def upsert_loads(root: StorageRoot, label: str | None = None) -> None:
    """Upsert one prepared load into the rate table, or all loads with the latest taking precedence."""
    prepared = root.prepared.read(None if label is None else [checked_label(label)])
    quarantine_null_key_rates(root, prepared, label or "all")
    root.rates.replace(upsert(root.rates.read(), to_rate_table_rows(prepared)))


def restore_before_load(root: StorageRoot, bad_label: str) -> None:
    """Rebuild the rate table from the loads before ``bad_label``. The loads themselves are not modified."""
    earlier_loads = root.prepared.read().filter(
        col("load_day") < checked_label(bad_label)
    )
    root.rates.replace(
        to_rate_table_rows(earlier_loads).withColumn("action", lit("restored"))
    )


def expire_superseded(root: StorageRoot) -> DataFrame:
    """Expire loads whose keys are all superseded by later loads, and return a per-load report."""
    root.prepared.finish_pending()
    liveness = checkpoint(compute_load_liveness(root.prepared.read()))
    root.prepared.expire(collect_load_labels(liveness.filter("expired")))
    remaining_counts = root.prepared.read().groupBy("load_day").count()
    return liveness.join(remaining_counts, "load_day", "left").select(
        *liveness.columns, coalesce("count", lit(0)).alias("rows_left")
    )


def compact_prepared(root: StorageRoot) -> DataFrame:
    """Compact the prepared zone by observation month, and return statistics for each month partition."""
    root.prepared.compact()
    by_file_and_load = (
        root.prepared.compacted.read()
        .withColumns(
            {"month_start": trunc("time_period", "month"), "file": input_file_name()}
        )
        .groupBy("month_start", "file", "load_day")
        .agg(count("*").alias("rows"), F.sum("exchange_rate").alias("rates"))
    )
    return by_file_and_load.groupBy("month_start").agg(
        F.sum("rows").alias("row_count"),
        count_distinct("load_day").alias("load_count"),
        F.sum("rates").cast("decimal(28,6)").alias("rate_sum"),
        count_distinct("file").alias("file_count"),
    )


def publish_calendar(root: StorageRoot) -> DataFrame:
    """Write a rate for every calendar day to the ``rate_calendar`` table, and read it back."""
    table = root.table("rate_calendar")
    table.replace(filled_calendar(build_positive_rate_series(root.prepared.read())))
    return table.read()


def publish_revisions(root: StorageRoot) -> DataFrame:
    """Write each rate's full revision history to the ``rate_revisions`` table, and read it back."""
    table = root.table("rate_revisions")
    table.replace(build_revision_history(root.prepared.read()))
    return table.read()
