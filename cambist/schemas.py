"""Dataset schemas. Rates are always quoted in foreign currency units per euro."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RATE_TYPE = DecimalType(18, 6)
AMOUNT_TYPE = DecimalType(18, 2)
AMOUNT_TOTAL_TYPE = DecimalType(28, 2)
EUR_AMOUNT_TYPE = DecimalType(24, 6)
EUR_TOTAL_TYPE = DecimalType(34, 6)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FEED = build_schema(
    series_key=StringType(),
    freq=StringType(),
    currency=StringType(),
    base_currency=StringType(),
    time_period=StringType(),
    obs_value=StringType(),
    obs_status=StringType(),
    title=StringType(),
)

HOLIDAYS = build_schema(holiday_date=DateType(), holiday_name=StringType())

RATE_FILES = build_schema(
    file_id=LongType(),
    load_day=StringType(),
    file_name=StringType(),
    landed_at=TimestampType(),
    payload=StringType(),
)

# Files from redelivered loads; a higher landing_no replaces the entire load.
RATE_LANDINGS = StructType([*RATE_FILES, *build_schema(landing_no=IntegerType())])

REJECTED_LINES = build_schema(
    file_id=LongType(),
    file_name=StringType(),
    line_no=IntegerType(),
    load_day=StringType(),
    reason=StringType(),
    line=StringType(),
)

PREPARED_RATES = build_schema(
    load_day=StringType(),
    time_period=DateType(),
    currency=StringType(),
    exchange_rate=RATE_TYPE,
    frequency=StringType(),
)

RATES = build_schema(
    rate_date=DateType(), currency_code=StringType(), rate_to_eur=RATE_TYPE
)

# The stored table also records each rate's source load and last upsert action.
STORED_RATES = StructType(
    [*RATES, *build_schema(load_day=StringType(), action=StringType())]
)

ORDERS = build_schema(
    order_id=LongType(),
    order_date=DateType(),
    currency_code=StringType(),
    revenue=AMOUNT_TYPE,
    order_status=StringType(),
    customer_id=LongType(),
    payment_method=StringType(),
    booked_at=TimestampType(),
    note=StringType(),
)

ORDER_CHANGES = build_schema(
    change_id=LongType(),
    order_id=LongType(),
    change_type=StringType(),
    changed_at=TimestampType(),
    received_at=TimestampType(),
    order_date=DateType(),
    currency_code=StringType(),
    revenue=AMOUNT_TYPE,
    order_status=StringType(),
)

ORDER_VALUE_COLUMNS = ("order_date", "currency_code", "revenue", "order_status")
ORDER_CORE = ("order_id", *ORDER_VALUE_COLUMNS)
EUR_COLUMN = "order_revenue_eur"
