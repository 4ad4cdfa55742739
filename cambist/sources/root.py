"""The root directory for all job data and checkpoints."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cambist.functions.dates import month_part
from cambist.schemas import ORDER_VALUE_COLUMNS, RATES, STORED_RATES
from cambist.sources.parquet_zones import PreparedZone, Quarantine
from cambist.sources.raw_zone import RawZone
from cambist.sources.table import Table


class StorageRoot:
    """The zones, tables and streaming checkpoints under ``path``, which must be accessible to every executor.

    ``date_folders`` sets the layout of a new prepared zone: partitioned by load and observation
    date, or by load only, which produces far fewer files.
    """

    def __init__(self, spark: SparkSession, path: str, date_folders: bool = True):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._date_folders = date_folders

    @cached_property
    def raw(self) -> RawZone:
        """Unprocessed loads as fetched from the feed."""
        return RawZone(self.spark, f"{self.path}/raw")

    @cached_property
    def prepared(self) -> PreparedZone:
        """Loads parsed into typed rows."""
        return PreparedZone(self.spark, f"{self.path}/prepared", self._date_folders)

    @cached_property
    def quarantine(self) -> Quarantine:
        """Raw lines rejected during preparation."""
        return Quarantine(self.spark, f"{self.path}/quarantine")

    @cached_property
    def rates(self) -> Table:
        """The exchange rate table, with one row per date and currency."""
        return self.table("exchange_rates", STORED_RATES, required=RATES.names)

    @cached_property
    def orders(self) -> Table:
        """The orders table, partitioned by month so that a rate revision rewrites only the affected partition."""
        return self.table(
            "orders",
            split_by=month_part(col("order_date")),
            required=ORDER_VALUE_COLUMNS,
        )

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        split_by: Column | None = None,
        required: Sequence[str] = (),
    ) -> Table:
        """Open a table by name."""
        return Table(
            self.spark, f"{self.path}/tables/{name}", schema, split_by, required
        )

    def checkpoint_path(self, query_name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self.path}/checkpoints/{query_name}"
