"""Incremental maintenance of the revenue report from a CDC stream of order changes.

Spark's state store holds the latest state of every order, including tombstones for deleted ones, so an
out-of-order change cannot restore a deleted order. The initial orders are streamed in once, as states
that any change supersedes. After that a micro-batch reads and writes only the state of its own orders,
retracting each order's previous value from the report and adding its new value.

Orders with adjacent ids share one state store entry (a block), so Python is called per block, not per order.
"""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, unix_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType

from cambist.functions.statuses import SETTLED_STATUSES, has_status
from cambist.operators.order_changes import CHANGE_SORT_KEY, is_delete
from cambist.schemas import AMOUNT_TOTAL_TYPE, build_schema
from cambist.session import setting, register_module_by_value
from cambist.sources.root import StorageRoot
from cambist.streaming.runner import run_stream

register_module_by_value(__name__)

REVENUE_BY_CURRENCY = "revenue_by_currency"

_REPORT_SCHEMA = build_schema(
    currency_code=StringType(),
    order_count=LongType(),
    total_revenue=AMOUNT_TOTAL_TYPE,
    amount_count=LongType(),
)
_DELTA_DDL = "currency_code string, revenue string, sign long"
_INITIAL_CHANGE_RANK = -(2**63)
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def track_revenue(
    root: StorageRoot,
    orders_df: DataFrame,
    changes_df: DataFrame,
    trigger_interval: str | None = None,
    block_bits: int = 10,
) -> StreamingQuery:
    """Maintain the ``revenue_by_currency`` table from the initial ``orders_df`` and the CDC stream ``changes_df``.

    ``orders_df`` is read on the first run only. Ids that differ only in their lowest ``block_bits`` bits share a
    state key, so that value must not change across restarts.
    """
    report_table = root.table(REVENUE_BY_CURRENCY)
    report_table.create(_REPORT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if report_table.version().batch_id < batch_id:
            report_table.replace(
                _sum_revenue_deltas(
                    report_table.read().unionByName(_to_revenue_deltas(batch_df))
                ),
                batch_id=batch_id,
            )
        else:
            # This batch is already in the report, but the state store commits it only if it is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    updates_df = _to_order_states(
        changes_df,
        unix_micros("changed_at"),
        col("change_id"),
        has_status(SETTLED_STATUSES) & ~is_delete(),
    )
    # Deduplicate map-side to the latest change per order, which limits skew from frequently updated orders.
    deduplicated_df = updates_df.mapInPandas(
        lambda batches: map(_get_latest_states, batches), updates_df.schema
    )
    states_df = deduplicated_df.unionByName(_bootstrap_state_stream(root, orders_df))
    keyed_df = states_df.withColumn("block", shiftright("order_id", block_bits))
    deltas_df = keyed_df.groupBy("block").applyInPandasWithState(
        _update_block_state,
        _DELTA_DDL,
        "orders binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    with setting(changes_df.sparkSession, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER):
        return run_stream(
            root,
            REVENUE_BY_CURRENCY,
            deltas_df.writeStream.foreachBatch(process_batch),
            trigger_interval,
        )


def _to_order_states(
    df: DataFrame, changed_at: Column, change_id: Column, is_reportable: Column
) -> DataFrame:
    """Select the order state columns the report needs. Amounts are cast to strings to avoid precision loss in pandas."""
    return df.select(
        col("order_id").cast("long"),
        changed_at.alias("changed_at"),
        change_id.cast("long").alias("change_id"),
        is_reportable.eqNullSafe(True).alias("counts"),
        "currency_code",
        col("revenue").cast("string"),
    )


def _bootstrap_state_stream(root: StorageRoot, orders_df: DataFrame) -> DataFrame:
    """Write the initial order states if they are not already stored, and return them as a stream."""
    seed_table = root.table("starting_order_states")
    if not seed_table.version().number:
        seed_table.replace(
            _to_order_states(
                orders_df,
                lit(_INITIAL_CHANGE_RANK),
                lit(0),
                has_status(SETTLED_STATUSES),
            )
        )
    (folder,) = seed_table.version().folders
    return root.spark.readStream.schema(seed_table.read().schema).parquet(
        f"{seed_table.path}/{folder}"
    )


def _get_latest_states(states: pd.DataFrame) -> pd.DataFrame:
    return states.sort_values(list(CHANGE_SORT_KEY), ascending=False).drop_duplicates(
        "order_id"
    )


def _update_block_state(
    block: tuple, batches: Iterator[pd.DataFrame], stored: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert one block's order states and yield report deltas: sign -1 for retractions and 1 for additions."""
    current_states = (
        [pa.ipc.deserialize_pandas(bytes(stored.get[0]), use_threads=False)]
        if stored.exists
        else []
    )
    for batch in batches:
        candidates = pd.concat(
            [*current_states, batch.assign(sign=1)], ignore_index=True
        )
        latest_states = _get_latest_states(candidates)
        is_delta = candidates.index.isin(latest_states.index) == (
            candidates["sign"] == 1
        )
        current_states = [latest_states.assign(sign=-1)]
        yield candidates.loc[
            is_delta & candidates["counts"], ["currency_code", "revenue", "sign"]
        ]
    stored.update(
        (
            pa.ipc.serialize_pandas(
                current_states[0], nthreads=1, preserve_index=False
            ).to_pybytes(),
        )
    )


def _to_revenue_deltas(signed_df: DataFrame) -> DataFrame:
    revenue = col("revenue").cast(AMOUNT_TOTAL_TYPE)
    return signed_df.select(
        "currency_code",
        col("sign").alias("order_count"),
        when(col("sign") > 0, revenue).otherwise(-revenue).alias("total_revenue"),
        when(revenue.isNotNull(), col("sign")).otherwise(0).alias("amount_count"),
    )


def _sum_revenue_deltas(deltas_df: DataFrame) -> DataFrame:
    """Sum deltas by currency. ``amount_count`` distinguishes a zero total from one with no non-null amounts left."""
    amount_count = F.sum("amount_count")
    return (
        deltas_df.groupBy("currency_code")
        .agg(
            F.sum("order_count").alias("order_count"),
            when(amount_count > 0, F.sum("total_revenue"))
            .cast(AMOUNT_TOTAL_TYPE)
            .alias("total_revenue"),
            amount_count.alias("amount_count"),
        )
        .where(col("order_count") > 0)
    )
