"""JDBC access to a relational database.

Rows are transferred only between the executors and the database. Changes are first written to a
staging table in parallel, then applied with set-based statements in a single transaction.
"""

import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

JDBC_URL_KEY = "spark.cambist.jdbcUrl"
NUM_JDBC_PARTITIONS = 8

_JDBC_BATCH_SIZE = "10000"
_MAX_LOAD_ATTEMPTS = 3
_MAX_TRANSACTION_ATTEMPTS = 5

# SQLSTATE classes for constraint violations and deadlocks, and the code Derby reports after dropping a database.
_SQLSTATE_CONSTRAINT_VIOLATION = "23"
_SQLSTATE_TRANSACTION_ROLLBACK = "40"
_SQLSTATE_CLEAN_SHUTDOWN = "08006"


def validate_identifier(name: str) -> str:
    """Return a table or column name, raising ``ValueError`` if it is unsafe to interpolate into SQL."""
    part_pattern = r'(?:[A-Za-z][A-Za-z0-9_]*|"[A-Za-z0-9_ ]+")'
    if not re.fullmatch(rf"{part_pattern}(?:\.{part_pattern})?", name):
        raise ValueError(f"Not a plain SQL name: {name!r}.")
    return name


@dataclass(frozen=True)
class Database:
    """JDBC client for the database at ``url``, with at most ``writers`` concurrent write tasks."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    writers: int = 8

    @property
    def text_type(self) -> str:
        """Return the SQL type Spark uses for unbounded strings."""
        return "CLOB" if self.url.startswith("jdbc:derby:") else "TEXT"

    def execute(self, *statements: str) -> list[int]:
        """Execute statements in one transaction and return their row counts, or roll back and raise.

        Transactions aborted by a deadlock or serialization conflict are retried.
        """
        for attempts_left in reversed(range(_MAX_TRANSACTION_ATTEMPTS)):
            try:
                with self._transaction() as stmt:
                    return [stmt.executeUpdate(sql) for sql in statements]
            except Py4JJavaError as error:
                if not attempts_left or not _get_sql_state(error).startswith(
                    _SQLSTATE_TRANSACTION_ROLLBACK
                ):
                    raise

    def columns(self, table: str) -> list[str]:
        """Return a table's column names in lowercase."""
        return self._scan(table).columns

    def read(
        self,
        table: str,
        key: str,
        num_partitions: int = NUM_JDBC_PARTITIONS,
        where: str = "1 = 1",
    ) -> DataFrame:
        """Read rows matching the SQL predicate ``where`` in about ``num_partitions`` ranges of the integer ``key``."""
        return self._scan(
            table,
            [
                f"({predicate}) AND ({where})"
                for predicate in self.slice_conditions(table, key, num_partitions)
            ],
        )

    def read_by_date(
        self, table: str, date_col: str, num_partitions: int = NUM_JDBC_PARTITIONS
    ) -> DataFrame:
        """Read a table in equal-width date partitions, assuming rows are evenly distributed over ``date_col``."""
        with self._transaction() as stmt:
            result_set = stmt.executeQuery(
                f"SELECT MIN({validate_identifier(date_col)}), MAX({date_col}) FROM {validate_identifier(table)}"
            )
            result_set.next()
            min_date = result_set.getString(1)
            max_date = result_set.getString(2)
        if min_date is None:
            return self._scan(table)
        return self._scan(
            table,
            partitionColumn=date_col,
            lowerBound=min_date,
            upperBound=max_date,
            numPartitions=str(num_partitions),
        )

    def slice_conditions(self, table: str, key: str, num_partitions: int) -> list[str]:
        """Return partition predicates on ``key`` that together match every row exactly once.

        Equal-width ranges are heavily skewed when the keys have gaps, so any range with about twice
        the target row count or more is split again between its own min and max key.
        """
        stats_query = f"SELECT MIN({validate_identifier(key)}), MAX({key}), COUNT({key}) FROM {validate_identifier(table)}"
        with self._transaction() as stmt:

            def get_key_stats(where_clause: str = "") -> tuple[int, ...]:
                result_set = stmt.executeQuery(f"{stats_query} {where_clause}")
                result_set.next()
                return tuple(result_set.getLong(col_index) for col_index in (1, 2, 3))

            pending_ranges, lower_bounds = [get_key_stats()], []
            target_rows = max(1, math.ceil(pending_ranges[0][2] / num_partitions))
            while pending_ranges:
                min_key, max_key, count = pending_ranges.pop()
                if count >= max(2, 2 * target_rows - 1) and min_key < max_key:
                    stride = (max_key - min_key) // math.ceil(count / target_rows) + 1
                    bounds = (
                        (start, min(max_key, start + stride - 1))
                        for start in range(min_key, max_key + 1, stride)
                    )
                    pending_ranges += [
                        get_key_stats(f"WHERE {key} BETWEEN {start} AND {end}")
                        for start, end in bounds
                    ]
                elif count:
                    lower_bounds.append(min_key)
        split_points = sorted(lower_bounds)[1:]
        if not split_points:
            return ["1 = 1"]
        inner_predicates = [
            f"{key} >= {start} AND {key} < {end}"
            for start, end in zip(split_points, split_points[1:])
        ]
        return [
            f"{key} < {split_points[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {split_points[-1]}",
        ]

    @contextmanager
    def temporary_table(
        self, df: DataFrame, columns_ddl: str, key_cols: Sequence[str]
    ) -> Iterator[str]:
        """Load ``df``, which must be unique on ``key_cols``, into a staging table that is dropped on exit.

        Each task commits independently, so a task that fails just after committing writes duplicates
        when retried. Adding the primary key afterwards detects this, and the load is restarted.
        """
        table = f"staged_{uuid.uuid4().hex[:20]}"
        writer = df.write.options(
            batchsize=_JDBC_BATCH_SIZE, numPartitions=self.writers
        )
        self.execute(f"CREATE TABLE {table} ({columns_ddl})")
        try:
            for attempts_left in reversed(range(_MAX_LOAD_ATTEMPTS)):
                writer.jdbc(self.url, table, "append", self.properties)
                try:
                    self.execute(
                        f"ALTER TABLE {table} ADD PRIMARY KEY ({', '.join(key_cols)})"
                    )
                    break
                except Py4JJavaError as error:
                    if not attempts_left or not _get_sql_state(error).startswith(
                        _SQLSTATE_CONSTRAINT_VIOLATION
                    ):
                        raise
                    self.execute(f"TRUNCATE TABLE {table}")
            yield table
        finally:
            self.execute(f"DROP TABLE {table}")

    def _scan(
        self, table: str, predicates: list[str] | None = None, **options: str
    ) -> DataFrame:
        properties = {"fetchsize": _JDBC_BATCH_SIZE} | self.properties | options
        df = self.spark.read.jdbc(
            self.url,
            validate_identifier(table),
            predicates=predicates,
            properties=properties,
        )
        return df.toDF(*[name.lower() for name in df.columns])

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        connection = _connect(self.spark, self.url, self.properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an empty in-memory Derby database in the driver JVM and drop it on exit.

    It needs no server but is not visible to other processes, so it requires a ``local`` session.
    """
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"Executors in other processes cannot reach an embedded database; set {JDBC_URL_KEY}."
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    _connect(spark, url, {"create": "true"}).close()
    try:
        # Additional writers would only contend for the table's last page.
        yield Database(spark, url, writers=2)
    finally:
        try:
            _connect(spark, url, {"drop": "true"})
        except Py4JJavaError as error:
            if _get_sql_state(error) != _SQLSTATE_CLEAN_SHUTDOWN:
                raise


def _connect(spark: SparkSession, url: str, properties: dict[str, str]) -> JavaObject:
    java_properties = spark._jvm.java.util.Properties()
    java_properties.putAll(properties)
    return spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)


def _get_sql_state(error: Py4JJavaError) -> str:
    return error.java_exception.getSQLState() or ""
