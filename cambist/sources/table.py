"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be updated in place, and overwriting a directory loses the table if the job fails
midway. Each write therefore goes to a new directory under ``data/`` and is committed by a small manifest
under ``versions/`` that lists the table's current data directories. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from cambist.errors import StorageError
from cambist.operators.frames import require_columns, union_all
from cambist.session import limit_listing_parallelism
from cambist.sources.files import FileSystem

PARTITION_COLUMN = "table_part"


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Version 0 represents a table that has never been written.

    ``folders`` maps each data directory to its partition value, or to None if unpartitioned. ``notes`` holds
    metadata for this version only. ``batch_id`` is the last micro-batch applied, and carries over to later versions.
    """

    number: int = 0
    schema: dict | None = None
    folders: dict[str, str | None] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    batch_id: int = -1

    @property
    def is_split(self) -> bool:
        """Whether every data directory belongs to a known partition."""
        return None not in self.folders.values()

    def folders_of(self, parts: Collection[str] | None) -> list[str]:
        """List the data directories of the given partitions, or all directories if ``parts`` is None."""
        if parts is not None and not self.is_split:
            raise StorageError(
                "The table is not split into parts yet; it has to be written whole first."
            )
        return [
            folder
            for folder, partition in self.folders.items()
            if parts is None or partition in parts
        ]


class Table:
    """A versioned Parquet table at ``path``.

    With a declared ``schema`` it reads as empty until the first write. ``split_by`` is the partition
    expression, such as a month, which lets partitions be read and overwritten independently.
    ``required`` lists the columns that attached external data must have.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        split_by: Column | None = None,
        required: Collection[str] = (),
    ):
        self._spark = spark
        self._schema = schema
        self._split_by = split_by
        self._required = required
        self._files = FileSystem(spark, path)
        self._latest = 0
        self.path = path

    def version(self, number: int | None = None) -> Version:
        """Return the metadata of the given version, defaulting to the latest."""
        number = self._latest_number() if number is None else number
        return (
            Version(**json.loads(self._files.read_text(self._version_file(number))))
            if number
            else Version()
        )

    def read(
        self, parts: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or of selected partitions. Later writes do not affect the result."""
        snapshot = self.version(version)
        return self._scan(self._schema_of(snapshot), snapshot.folders_of(parts))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self._latest_number():
            self._publish(Version(), schema, {})

    def attach(self, parquet_path: str) -> None:
        """Register external Parquet data as the table's contents, without copying or ever modifying it."""
        external_df = self._spark.read.parquet(parquet_path)
        require_columns(external_df, self._required)
        location = FileSystem(self._spark, parquet_path).qualified(parquet_path)
        self._publish(
            self.version(),
            self._widened(Version(), external_df.schema),
            {location: None},
        )

    def replace(
        self,
        df: DataFrame,
        parts: Collection[str] | None = None,
        notes: dict | None = None,
        batch_id: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the whole table, or selected partitions, with ``df``.

        ``check`` receives the written rows and can abort the commit by raising.
        """
        snapshot = self.version()
        replaced_folders = set(snapshot.folders_of(parts))
        retained_folders = {
            folder: partition
            for folder, partition in snapshot.folders.items()
            if folder not in replaced_folders
        }
        schema = self._widened(
            snapshot if retained_folders else Version(),
            df.drop(PARTITION_COLUMN).schema,
        )
        new_folders = self._write(df)
        if check:
            check(self._scan(schema, list(new_folders)))
        self._publish(snapshot, schema, retained_folders | new_folders, notes, batch_id)

    def append(
        self, df: DataFrame, notes: dict | None = None, batch_id: int | None = None
    ) -> DataFrame:
        """Append ``df`` without rewriting existing data, and return the new rows as read back from storage."""
        snapshot = self.version()
        schema = self._widened(snapshot, df.drop(PARTITION_COLUMN).schema)
        new_folders = self._write(df)
        self._publish(snapshot, schema, snapshot.folders | new_folders, notes, batch_id)
        return self._scan(schema, list(new_folders))

    def add_column(self, name: str, data_type: DataType) -> bool:
        """Add a nullable column if it does not exist, and return whether it was added.

        No data is rewritten: columns missing from a Parquet file are read as null.
        """
        snapshot = self.version()
        schema = self._schema_of(snapshot)
        if name.lower() in (column.lower() for column in schema.names):
            return False
        self._publish(snapshot, schema.add(name, data_type), snapshot.folders)
        return True

    def annotate(self, notes: dict) -> None:
        """Commit a metadata-only version with new ``notes``."""
        snapshot = self.version()
        self._publish(snapshot, self._schema_of(snapshot), snapshot.folders, notes)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List the data directories not referenced by the last ``keep_versions`` versions, for a retention job."""
        latest_version = self._latest_number()
        retained_versions = range(
            max(1, latest_version - keep_versions + 1), latest_version + 1
        )
        referenced_folders = {
            folder.split(f"/{PARTITION_COLUMN}=")[0]
            for number in retained_versions
            for folder in self.version(number).folders
        }
        data_folders = (
            f"data/{name}" for name in self._files.names(f"{self.path}/data")
        )
        return [
            f"{self.path}/{folder}"
            for folder in data_folders
            if folder not in referenced_folders
        ]

    def _schema_of(self, snapshot: Version) -> StructType:
        if snapshot.schema is None and self._schema is None:
            raise StorageError(f"There is no table at {self.path} yet.")
        return StructType.fromJson(snapshot.schema or self._schema.jsonValue())

    def _widened(self, snapshot: Version, incoming_schema: StructType) -> StructType:
        """Merge schemas by appending new columns to the stored or declared ones. Type changes are rejected."""
        current_schema = (
            self._schema_of(snapshot) if snapshot.schema or self._schema else []
        )
        columns = {column.name.lower(): column for column in current_schema}
        for column in incoming_schema:
            stored_type = columns.setdefault(
                column.name.lower(), column
            ).dataType.simpleString()
            if stored_type != column.dataType.simpleString():
                raise StorageError(
                    f"Cannot add {column.simpleString()} to {self.path}, where it is {stored_type}."
                )
        return StructType(list(columns.values()))

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        """Read data directories. External ones are scanned separately, since they may have their own partitioning."""
        managed_paths = [
            f"{self.path}/{folder}" for folder in folders if folder.startswith("data/")
        ]
        external_paths = [
            folder for folder in folders if not folder.startswith("data/")
        ]
        with limit_listing_parallelism(self._spark):
            scans = [
                self._spark.read.schema(schema).parquet(*paths)
                for paths in (managed_paths, external_paths)
                if paths
            ]
        return union_all(self._spark, schema, scans)

    def _write(self, df: DataFrame) -> dict[str, str | None]:
        """Write ``df`` to a new data directory. Row order is preserved if it already has the partition column."""
        folder = f"data/{uuid.uuid4().hex}"
        if self._split_by is not None and PARTITION_COLUMN not in df.columns:
            df = df.withColumn(PARTITION_COLUMN, self._split_by)
        if PARTITION_COLUMN not in df.columns:
            df.write.parquet(f"{self.path}/{folder}")
            return {folder: None}
        df.write.partitionBy(PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
        partition_names = self._files.names(f"{self.path}/{folder}")
        return {
            f"{folder}/{name}": name.removeprefix(f"{PARTITION_COLUMN}=")
            for name in partition_names
        }

    def _publish(
        self,
        base_snapshot: Version,
        schema: StructType,
        folders: dict,
        notes: dict | None = None,
        batch_id: int | None = None,
    ) -> None:
        last_batch_id = base_snapshot.batch_id if batch_id is None else batch_id
        snapshot = Version(
            base_snapshot.number + 1,
            schema.jsonValue(),
            folders,
            notes or {},
            last_batch_id,
        )
        self._files.create_text(
            self._version_file(snapshot.number), json.dumps(asdict(snapshot))
        )

    def _latest_number(self) -> int:
        """Find the latest version by exponential search over the consecutive manifests, in O(log n) probes."""
        step = 1
        while step:
            if self._files.exists(self._version_file(self._latest + step)):
                self._latest, step = self._latest + step, step * 2
            else:
                step //= 2
        return self._latest

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"
