"""Synthetic orders and rate loads with hand-computed expected results, plus helpers for building test data."""

from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampType

from cambist import StorageRoot, schemas

LOAD_A = """EXTRA_ID,FREQ,CURRENCY,TIME_PERIOD,OBS_VALUE,EXTRA_NOTE
1,D,USD,2023-04-27,1.10,"quoted, with a comma"
2,D,USD,2023-04-28,1.20,
3,D,GBP,2023-04-28,0.80,
4,D,JPY,2023-04-28,150,
5,D,PLN,2023-04-28,,no value
6,D,USD,2023-05-02,1.60,
"""

LOAD_B = """OBS_VALUE,TIME_PERIOD,CURRENCY,FREQ
1.25,2023-04-28,USD,D
1.50,2023-05-01,USD,D
"""

HEADER = "FREQ,CURRENCY,TIME_PERIOD,OBS_VALUE\n"

ORDERS = [
    (1, "2023-04-27", "USD", "110.00", "complete"),
    (2, "2023-04-28", "USD", "125.00", "closed"),
    (3, "2023-04-28", "GBP", "40.00", "pending"),
    (4, "2023-04-28", "JPY", "1000.00", "complete"),
    (5, "2023-04-28", "PLN", "90.00", "complete"),
    (6, "2023-04-28", "EUR", "70.00", "complete"),
    (7, "2023-04-29", "USD", "250.00", "complete"),
    (8, "2023-04-28", "CHF", "30.00", "closed"),
    (9, "2023-05-02", "USD", None, "complete"),
    (10, "2023-05-02", "USD", "-16.00", "Complete"),
    (11, "2023-04-26", "USD", "55.00", "complete"),
    (12, "2023-05-02", None, "5.00", "closed"),
]

RATES = [
    ("2023-04-27", "USD", "1.10"),
    ("2023-04-28", "USD", "1.25"),
    ("2023-04-28", "GBP", "0.80"),
    ("2023-04-28", "JPY", "150"),
    ("2023-04-28", "PLN", None),
    ("2023-05-01", "USD", "1.50"),
    ("2023-05-02", "USD", "1.60"),
]

SAME_DAY_EUROS = {1: 100, 2: 100, 3: 50, 4: Decimal("6.666667"), 5: 90, 10: -10}
AS_OF_EUROS = {1: 100, 2: 100, 3: 50, 4: Decimal("6.666667"), 6: 70, 7: 200, 10: -10}

_PARSERS_BY_TYPE = {
    DateType: date.fromisoformat,
    DecimalType: Decimal,
    TimestampType: lambda text: datetime.fromisoformat(text).replace(
        tzinfo=timezone.utc
    ),
}


def make_df(spark: SparkSession, schema: StructType, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame, parsing date, timestamp and decimal strings and padding short rows with nulls."""

    def parse_value(field, value):
        return (
            _PARSERS_BY_TYPE.get(type(field.dataType), str)(value)
            if isinstance(value, str)
            else value
        )

    records = [
        {field.name: parse_value(field, value) for field, value in zip(schema, row)}
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def orders(spark: SparkSession, rows: list[tuple] = ORDERS) -> DataFrame:
    return make_df(spark, schemas.ORDERS, rows)


def rates(spark: SparkSession, rows: list[tuple] = RATES) -> DataFrame:
    return make_df(spark, schemas.RATES, rows)


def prepared(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, schemas.PREPARED_RATES, rows)


def changes(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of order changes from rows that omit ``received_at``."""
    return make_df(
        spark, schemas.ORDER_CHANGES, [(*row[:4], row[3], *row[4:]) for row in rows]
    )


def make_feed_df(spark: SparkSession, rows: list[tuple] = RATES) -> DataFrame:
    return make_df(
        spark,
        schemas.FEED,
        [
            (f"D.{currency}.EUR", "D", currency, "EUR", day, rate)
            for day, currency, rate in rows
        ],
    )


def write_raw_file(
    root: StorageRoot, label: str, text: str, filename: str = "rates.csv"
) -> None:
    path = Path(root.raw.path, f"day={label}", filename)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def euros(converted: DataFrame) -> dict:
    """Return a mapping of order ID to EUR amount, excluding nulls."""
    return dict(converted.select("order_id", schemas.EUR_COLUMN).dropna().collect())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), with dates and timestamps converted to strings."""
    rows = df.select(*columns or df.columns).collect()
    normalized_rows = [
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in rows
    ]
    return sorted(
        normalized_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
