"""Streaming ingestion of exchange rates from raw files and prepared records."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cambist.operators.frames import ensure_parallelism
from cambist.operators.lookup import lookup_join
from cambist.operators.rates import (
    PREPARED_RATE_KEY,
    RATE_PRECEDENCE_COLUMNS,
    RATE_TABLE_KEY,
    has_key,
    collect_load_labels,
    to_rate_table_rows,
    upsert,
)
from cambist.operators.raw_records import get_rejected_lines, get_valid_records
from cambist.plans.convert import ConversionRule, convert_stored_orders
from cambist.plans.prepare import checked_once, prepare_files
from cambist.plans.rate_table import quarantine_null_key_rates
from cambist.schemas import RATE_LANDINGS, STORED_RATES
from cambist.sources.root import StorageRoot
from cambist.sources.table import Table
from cambist.streaming.runner import materialize_aggregate, run_stream

REVISION_ALERTS = "rate_revision_alerts"


def upsert_latest_rates(root: StorageRoot, prepared_df: DataFrame) -> None:
    """Idempotently upsert prepared rows, giving the latest load precedence regardless of arrival order."""
    root.rates.replace(
        upsert(
            root.rates.read(), to_rate_table_rows(prepared_df), RATE_PRECEDENCE_COLUMNS
        )
    )


def load_new_files(
    root: StorageRoot,
    file_stream: DataFrame | None = None,
    rule: ConversionRule | None = None,
) -> None:
    """Prepare and upsert unprocessed raw files, update the converted orders, then stop.

    Defaults to ``reload_changed_loads``, since a load in the raw zone may have been landed again.
    If an append-only ``file_stream`` is given, each file is read once and appended to its load.
    Orders are converted after the last batch, so they are not rewritten for every batch and are
    unaffected by a zero rate that a later file corrects.
    """
    if file_stream is None:
        return reload_changed_loads(root, rule)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with checked_once(ensure_parallelism(batch_df, "file_id")) as checked_df:
            _append_to_zones(root, checked_df, f"batch-{batch_id:010d}")
            upsert_latest_rates(root, get_valid_records(checked_df))

    run_stream(root, "raw_files", file_stream.writeStream.foreachBatch(process_batch))
    convert_stored_orders(root, rule)


def reload_changed_loads(root: StorageRoot, rule: ConversionRule | None = None) -> None:
    """Fully reprocess each raw load that has new files, update rates and orders, then stop.

    Rates from the previous contents of these loads are retracted from the rate table.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        labels = collect_load_labels(batch_df)
        prepare_files(root, root.raw.lines(labels), labels)
        _retract_and_upsert_rates(root, root.prepared.read(labels), labels)

    run_stream(
        root,
        "raw_loads",
        root.raw.stream().select("load_day").writeStream.foreachBatch(process_batch),
    )
    convert_stored_orders(root, rule)


def open_current_landings_table(root: StorageRoot) -> Table:
    """Open the table that tracks which ``landing_no`` each ``load_day`` was prepared from."""
    return root.table(
        "current_landings",
        StructType([RATE_LANDINGS[name] for name in ("load_day", "landing_no")]),
    )


def load_landings(
    root: StorageRoot, file_stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Sync the prepared zone and the rate table with each load's highest ``landing_no`` in a file stream.

    Files from a newer landing overwrite their load, files from the current landing are appended to it,
    and files from an older landing are skipped. No file is read twice.
    """
    landings_table = open_current_landings_table(root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= landings_table.version().batch_id:
            return
        # Safe to collect: both have at most one entry per calendar day.
        stored_landings = dict(landings_table.read().collect())
        batch_landings = dict(batch_df.groupBy("load_day").max("landing_no").collect())
        newer_landings = {
            label: landing_no
            for label, landing_no in batch_landings.items()
            if label not in stored_landings or landing_no > stored_landings[label]
        }
        map_literals = [
            lit(item)
            for entry in (stored_landings | newer_landings).items()
            for item in entry
        ]
        current_landings = create_map(*map_literals).cast("map<string, int>")
        is_current = col("landing_no") == current_landings[col("load_day")]
        with checked_once(
            ensure_parallelism(batch_df.filter(is_current), "file_id")
        ) as checked_df:
            is_replacement = col("load_day").isin(list(newer_landings))
            if newer_landings:
                root.quarantine.replace(
                    get_rejected_lines(checked_df.filter(is_replacement)),
                    newer_landings,
                )
                root.prepared.replace(
                    get_valid_records(checked_df.filter(is_replacement)), newer_landings
                )
            if batch_landings.items() & stored_landings.items():
                _append_to_zones(
                    root,
                    checked_df.filter(~is_replacement),
                    f"landings-{batch_id:010d}",
                )
            _retract_and_upsert_rates(
                root, get_valid_records(checked_df), list(newer_landings)
            )
        landings_df = root.spark.range(1, numPartitions=1).select(
            explode(current_landings)
        )
        # Commit last so that a batch replayed after an interruption makes the same decisions.
        landings_table.replace(
            landings_df.toDF("load_day", "landing_no"), batch_id=batch_id
        )

    return run_stream(
        root, "landings", file_stream.writeStream.foreachBatch(process_batch), every
    )


def upsert_rate_stream(
    root: StorageRoot, prepared_stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of prepared rows into the rate table; a late-arriving load never overwrites a newer one."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_null_key_rates(root, batch_df, f"batch-{batch_id}")
        upsert_latest_rates(root, batch_df)

    return run_stream(
        root,
        "prepared_rates",
        prepared_stream.writeStream.foreachBatch(process_batch),
        every,
    )


def alert_on_revisions(
    root: StorageRoot,
    prepared_stream: DataFrame,
    tolerance: Decimal = Decimal("0.005"),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``rate_revision_alerts`` table of keys whose relative rate spread exceeds ``tolerance``."""
    alerts_df = (
        prepared_stream.filter(has_key() & col("exchange_rate").isNotNull())
        .groupBy("currency", "time_period")
        .agg(
            F.min("exchange_rate").alias("low_rate"),
            F.max("exchange_rate").alias("high_rate"),
            F.min("load_day").alias("first_load"),
            F.max("load_day").alias("last_load"),
        )
        .filter(col("high_rate") - col("low_rate") > F.abs("low_rate") * tolerance)
    )
    return materialize_aggregate(root, REVISION_ALERTS, alerts_df, every)


def _append_to_zones(root: StorageRoot, checked_df: DataFrame, change_id: str) -> None:
    root.quarantine.extend(get_rejected_lines(checked_df), change_id)
    root.prepared.extend(get_valid_records(checked_df), change_id)


def _retract_and_upsert_rates(
    root: StorageRoot, prepared_df: DataFrame, replaced_loads: Sequence[str]
) -> None:
    """Retract the rates that came from ``replaced_loads``, then upsert the prepared rows.

    A retracted key takes its rate from the current prepared zone, falling back to the row it had
    before any load. If neither exists, the key is deleted.
    """
    stored_df = root.rates.read()
    baseline_table = root.table("rates_without_load", STORED_RATES)
    baseline_table.replace(
        upsert(baseline_table.read(), stored_df.filter(col("load_day").isNull()))
    )
    retracted_keys_df = stored_df.filter(
        col("load_day").isin(list(replaced_loads))
    ).select(*RATE_TABLE_KEY)
    if not retracted_keys_df.isEmpty():
        candidates_df = lookup_join(
            root.prepared.read(),
            retracted_keys_df.toDF(*PREPARED_RATE_KEY),
            PREPARED_RATE_KEY,
            ["load_day"],
            "semi",
        )
        restored_df = baseline_table.read().join(
            retracted_keys_df, list(RATE_TABLE_KEY), "semi"
        )
        stored_df = stored_df.join(
            retracted_keys_df, list(RATE_TABLE_KEY), "anti"
        ).unionByName(restored_df)
        prepared_df = prepared_df.unionByName(candidates_df)
    root.rates.replace(
        upsert(stored_df, to_rate_table_rows(prepared_df), RATE_PRECEDENCE_COLUMNS)
    )
