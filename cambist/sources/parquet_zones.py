"""Parquet storage zones for prepared rates and quarantined raw lines."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64
from pyspark.sql.types import StringType, StructType

from cambist.errors import StorageError
from cambist.functions.dates import month_part
from cambist.operators.frames import clustered, union_all
from cambist.operators.rates import collect_load_labels
from cambist.schemas import PREPARED_RATES, REJECTED_LINES
from cambist.sources.load_folders import LoadFolders
from cambist.sources.table import PARTITION_COLUMN, Table


class ParquetZone:
    """A Parquet dataset with ``schema``, partitioned by ``load_day`` and sorted by ``sort_columns`` within a load."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_columns: tuple[str, ...],
    ):
        self._spark = spark
        self._schema = schema
        self._order = sort_columns
        self._loads = LoadFolders(spark, path)
        self.path = path

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read loads with the declared schema. If ``labels`` is given, list and scan only those partitions."""
        storage_schema = StructType(
            [f for f in self._schema if f.name != "load_day"]
        ).add("day", StringType())
        scans = self._loads.scans(
            self._spark.read.format("parquet").schema(storage_schema), labels
        )
        dfs = [self._from_folders(scan).select(*self._schema.names) for scan in scans]
        return union_all(self._spark, self._schema, dfs)

    def replace(self, df: DataFrame, labels: Collection[str] = ()) -> None:
        """Overwrite each load present in ``df``. Loads in ``labels`` that have no rows in ``df`` are truncated."""
        self._loads.replace(lambda output_path: self._write(df, output_path), labels)

    def extend(self, df: DataFrame, commit_id: str) -> None:
        """Append rows to their loads. The write is idempotent for a given ``commit_id``."""
        self._loads.extend(lambda output_path: self._write(df, output_path), commit_id)

    def _from_folders(self, df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("day", "load_day")

    def _for_folders(self, df: DataFrame) -> DataFrame:
        return df.select(*self._schema.names).withColumnRenamed("load_day", "day")

    def _write(self, df: DataFrame, output_path: str) -> None:
        df = self._for_folders(df)
        partition_columns = [
            name for name in df.columns if name not in self._schema.names
        ]
        clustered(df, *partition_columns, *self._order).write.partitionBy(
            *partition_columns
        ).parquet(output_path)


class Quarantine(ParquetZone):
    """Rejected raw lines, partitioned by load."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, REJECTED_LINES, ("file_id", "line_no"))


class PreparedZone(ParquetZone):
    """Prepared rates: recent loads in their own partitions, older ones compacted by month.

    With ``date_folders`` each load has a ``date=`` subpartition per observation date. The option only
    applies to a zone without loads; otherwise the existing layout is used. A load's partition takes
    precedence over its compacted rows, so a compacted load can be overwritten like any other.
    """

    def __init__(self, spark: SparkSession, path: str, date_folders: bool = True):
        super().__init__(spark, path, PREPARED_RATES, ("time_period", "currency"))
        self._date_folders = date_folders
        self.compacted = Table(
            spark, f"{path}_by_month", PREPARED_RATES, required=PREPARED_RATES.names
        )

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read all or selected loads from the load partitions and the compacted table."""
        recent_df = super().read(labels)
        snapshot = self.compacted.version()
        if not snapshot.folders:
            return recent_df
        excluded = {*self._loads.locations(), *snapshot.notes.get("expired", [])}
        load_day = col("load_day")
        # With an empty list the optimizer prunes the scan, so reading a recent load never scans compacted months.
        predicate = (
            ~load_day.isin(sorted(excluded))
            if labels is None
            else load_day.isin(sorted(set(labels) - excluded))
        )
        return recent_df.unionByName(
            self.compacted.read(version=snapshot.number).filter(predicate)
        )

    def extend(self, df: DataFrame, commit_id: str) -> None:
        """Append rows to their loads, first restoring compacted loads so a new partition does not shadow their rows."""
        if self.compacted.version().folders:
            self.replace(
                self.read(set(collect_load_labels(df)) - set(self._loads.locations()))
            )
        super().extend(df, commit_id)

    def finish_pending(self) -> None:
        """Complete any interrupted commits so that subsequent checks see all rows in the zone."""
        self._loads.finish_pending()

    def expire(self, labels: Collection[str]) -> None:
        """Expire entire loads. Their compacted rows are filtered out on read and dropped by the next compaction."""
        snapshot = self.compacted.version()
        if snapshot.folders and labels:
            self.compacted.annotate(
                {"expired": sorted({*snapshot.notes.get("expired", []), *labels})}
            )
        self._loads.retire(labels)

    def compact(self) -> None:
        """Compact the zone by observation month, and archive the load partitions once the checksums match."""
        self.finish_pending()
        labels = list(self._loads.locations())
        source_df = self.read()

        def verify_checksum(written_df: DataFrame) -> None:
            if _compute_checksum(written_df) != _compute_checksum(source_df):
                raise StorageError(
                    f"The compacted rows differ from those in {self.path}; the zone is unchanged."
                )

        monthly_df = source_df.withColumn(
            PARTITION_COLUMN, month_part(col("time_period"))
        )
        self.compacted.replace(
            clustered(monthly_df, PARTITION_COLUMN, *self._order, "load_day"),
            check=verify_checksum,
        )
        self._loads.retire(labels)

    def _from_folders(self, df: DataFrame) -> DataFrame:
        if "date" in df.columns:
            # Deriving time_period from the partition column enables partition pruning for filters on it.
            df = df.withColumn("time_period", col("date").cast("date"))
        return super()._from_folders(df)

    def _for_folders(self, df: DataFrame) -> DataFrame:
        df = super()._for_folders(df)
        return (
            df.withColumn("date", col("time_period"))
            if self._has_date_folders()
            else df
        )

    def _has_date_folders(self) -> bool:
        for partition_path in self._loads.locations().values():
            if names := self._loads.files.names(partition_path):
                return names[0].startswith("date=")
        return self._date_folders


def _compute_checksum(df: DataFrame) -> tuple:
    """Return the row count and sum of row hashes, an order-independent checksum that is sensitive to duplicates."""
    return tuple(
        df.agg(count("*"), F.sum(xxhash64(*df.columns).cast("decimal(28,0)"))).first()
    )
