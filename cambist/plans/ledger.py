"""Ledger of settled EUR revenue. Closed months are immutable and are corrected by later postings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import DateType, DecimalType

from cambist.functions.dates import get_previous_day, month_part
from cambist.operators.order_history import compute_revenue_postings
from cambist.schemas import build_schema
from cambist.sources.root import StorageRoot

_LEDGER_AMOUNT_TYPE = DecimalType(38, 6)
_LEDGER_SCHEMA = build_schema(
    close_month=DateType(),
    order_month=DateType(),
    posted_eur=_LEDGER_AMOUNT_TYPE,
    total_eur=_LEDGER_AMOUNT_TYPE,
)


def close_months(
    root: StorageRoot,
    orders: DataFrame,
    changes: DataFrame,
    rates: DataFrame,
    run_date: date | None = None,
) -> DataFrame:
    """Write postings for all open periods to the ``revenue_ledger`` table, and return the full ledger.

    ``orders`` holds the rows as originally booked. Periods before the month of ``run_date`` (default:
    today) are then closed. If the inputs for a closed period change later, for example after a rate
    revision, the difference is posted as an adjustment in the first open period.
    """
    ledger = root.table(
        "revenue_ledger", _LEDGER_SCHEMA, split_by=month_part(col("close_month"))
    )
    version = ledger.version()
    open_from = version.notes.get("open_from", str(date.min))
    open_partitions = {
        partition for partition in version.folders.values() if partition >= open_from
    }
    closed_postings = ledger.read(set(version.folders.values()) - open_partitions).drop(
        "total_eur"
    )

    expected_postings = compute_revenue_postings(orders, changes, rates).withColumn(
        "due", col("posted_eur")
    )
    reversals = closed_postings.withColumns(
        {"posted_eur": -col("posted_eur"), "due": lit(0)}
    )
    close_month = greatest("close_month", lit(open_from).cast("date")).alias(
        "close_month"
    )
    cumulative_window = Window.partitionBy("order_month").orderBy("close_month")
    postings = (
        expected_postings.unionByName(reversals)
        .groupBy(close_month, "order_month")
        .agg(
            F.sum("posted_eur").cast(_LEDGER_AMOUNT_TYPE).alias("posted_eur"),
            F.sum("due").alias("due"),
        )
        .withColumn(
            "total_eur", F.sum("due").over(cumulative_window).cast(_LEDGER_AMOUNT_TYPE)
        )
        .filter(col("posted_eur") != 0)
    )
    current_month = str((get_previous_day(run_date) + timedelta(1)).replace(day=1))
    ledger.replace(
        postings.drop("due"),
        open_partitions,
        {"open_from": max(open_from, current_month)},
    )
    return ledger.read()
