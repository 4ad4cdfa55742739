"""Streaming jobs for new orders. A query given a static ``rates_df`` picks up newer rates after a restart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from cambist.functions.dates import day_part, to_utc_date
from cambist.functions.money import EURO
from cambist.functions.statuses import SETTLED_STATUSES, has_status
from cambist.operators.conversion import (
    convert_as_of,
    order_value_eur,
    with_same_day_rate,
)
from cambist.operators.frames import clustered
from cambist.plans.convert import ConversionRule, Valuation
from cambist.schemas import EUR_AMOUNT_TYPE, EUR_COLUMN, RATE_TYPE, build_schema
from cambist.sources.root import StorageRoot
from cambist.sources.table import PARTITION_COLUMN
from cambist.streaming.rates import upsert_latest_rates
from cambist.streaming.runner import materialize_aggregate, run_stream

CONVERTED_ORDERS = "converted_orders"
DAILY_REVENUE = "daily_revenue"
VALUED_ORDERS = "valued_orders"


def converted_orders_path(root: StorageRoot) -> str:
    """Return the Parquet output path that ``convert_order_stream`` appends to."""
    return f"{root.path}/{CONVERTED_ORDERS}"


def convert_order_stream(
    root: StorageRoot,
    orders_df: DataFrame,
    rates_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each order with its as-of euro value. Spark's file sink guarantees exactly-once output."""
    writer = (
        convert_as_of(orders_df, rates_df)
        .writeStream.format("parquet")
        .option("path", converted_orders_path(root))
    )
    return run_stream(root, CONVERTED_ORDERS, writer, trigger_interval)


def track_daily_revenue(
    root: StorageRoot,
    orders_df: DataFrame,
    rates_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``daily_revenue`` table per currency. Late-arriving orders always count toward their order date."""
    totals_df = (
        convert_as_of(orders_df.filter(has_status(SETTLED_STATUSES)), rates_df)
        .groupBy("order_date", "currency_code")
        .agg(
            count("*").alias("order_count"),
            count_if(to_utc_date(col("booked_at")) > col("order_date")).alias(
                "late_count"
            ),
            F.sum("revenue").alias("revenue"),
            F.sum(EUR_COLUMN).alias("revenue_eur"),
        )
    )
    return materialize_aggregate(root, DAILY_REVENUE, totals_df, trigger_interval)


def convert_or_defer_orders(orders_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Convert orders at a positive same-day rate, setting ``state`` to euro, converted or waiting (no such rate yet)."""
    valid_rates_df = rates_df.filter(
        (col("rate_to_eur") > 0) & (col("currency_code") != EURO)
    )
    state = (
        when(col("currency_code") == EURO, "euro")
        .when(col("matched"), "converted")
        .otherwise("waiting")
    )
    rate = col("rate_to_eur")
    return (
        with_same_day_rate(orders_df, valid_rates_df)
        .withColumns(
            {"state": state, "exchange_rate": rate, EUR_COLUMN: order_value_eur(rate)}
        )
        .drop("matched", "rate_to_eur")
    )


def join_order_and_rate_streams(
    root: StorageRoot,
    orders_df: DataFrame,
    prepared_rates_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join a stream of orders with a stream of prepared rates into the ``valued_orders`` table.

    Any rate may be revised at any time, so a stream-stream join would keep every order in state
    indefinitely, under a skewed (date, currency) join key. Instead orders are held in the table itself,
    and a batch of rates rewrites only the affected daily partitions. Both streams run as one query, so they
    share a checkpoint and the table has a single writer.
    """
    table = root.table(VALUED_ORDERS, split_by=day_part(col("order_date")))
    orders_df = orders_df.drop(EUR_COLUMN)
    conversion_schema = build_schema(
        state=StringType(), exchange_rate=RATE_TYPE, **{EUR_COLUMN: EUR_AMOUNT_TYPE}
    )
    table.create(StructType([*orders_df.schema, *conversion_schema]))

    def convert_and_cluster_by_day(df: DataFrame, rates_df: DataFrame) -> DataFrame:
        return clustered(
            convert_or_defer_orders(df, rates_df).withColumn(
                PARTITION_COLUMN, day_part(col("order_date"))
            ),
            PARTITION_COLUMN,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.version().batch_id:
            return
        new_orders_df, new_rates_df = (
            batch_df.filter(col(column).isNotNull()).select(f"{column}.*")
            for column in batch_df.columns
        )
        if not new_rates_df.isEmpty():
            upsert_latest_rates(root, new_rates_df)
        valuation = Valuation(
            ConversionRule(
                "value_or_wait", convert_and_cluster_by_day, part_of=day_part
            ),
            root.rates.read(),
        )
        if new_orders_df.isEmpty():
            valuation.refresh(table)
        else:
            valuation.append(table, new_orders_df, batch_id)

    combined_df = orders_df.select(struct("*").alias("new_order")).unionByName(
        prepared_rates_df.select(struct("*").alias("new_rate")),
        allowMissingColumns=True,
    )
    return run_stream(
        root,
        VALUED_ORDERS,
        combined_df.writeStream.foreachBatch(process_batch),
        trigger_interval,
    )
