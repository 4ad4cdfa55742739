"""Test the database jobs against an embedded, in-process database."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from cambist.schemas import ORDER_CORE
from cambist.sources.database import embedded_database
from tests import rows
from tests.rows import euros, collect_sorted_rows

ORDER_COLUMNS = "order_id BIGINT NOT NULL, order_date DATE, currency_code CLOB, revenue DECIMAL(18,2), order_status CLOB"


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


@pytest.fixture
def orders(spark, database):
    with database.temporary_table(
        rows.orders(spark).select(*ORDER_CORE), ORDER_COLUMNS, ["order_id"]
    ) as table:
        yield table


@pytest.mark.parametrize("slices", [1, 2, 7, 50])
def test_partitioned_read_is_complete_and_balanced_with_sparse_keys(
    spark, database, slices
):
    ids = [-(2**63), *range(500), *range(10**12, 10**12 + 3000, 10), 2**63 - 1]
    source_df = spark.createDataFrame([(row_id,) for row_id in ids], "id long")
    with database.temporary_table(source_df, "id BIGINT NOT NULL", ["id"]) as table:
        result = database.read(table, "id", slices)
        assert collect_sorted_rows(result) == collect_sorted_rows(source_df)
        assert (
            result.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
            <= 2 * len(ids) / slices
        )


def test_read_includes_rows_with_null_or_duplicate_keys(database):
    database.execute(
        "CREATE TABLE numbers (id INT)",
        "INSERT INTO numbers VALUES NULL, 1, 1, 1, 1, 2, 3",
    )
    assert collect_sorted_rows(database.read("numbers", "id", 4)) == [
        (None,),
        (1,),
        (1,),
        (1,),
        (1,),
        (2,),
        (3,),
    ]


def test_reloads_table_when_task_retry_writes_duplicates(spark, database):
    original_jdbc = DataFrameWriter.jdbc
    write_counts = iter([2, 1])

    def write_with_simulated_retry(*args):
        for _ in range(next(write_counts)):
            original_jdbc(*args)

    with patch.object(DataFrameWriter, "jdbc", write_with_simulated_retry):
        with database.temporary_table(
            spark.range(3), "id BIGINT NOT NULL", ["id"]
        ) as table:
            assert collect_sorted_rows(database.read(table, "id")) == [(0,), (1,), (2,)]


def test_rejects_unsafe_sql_identifiers(database):
    # This SQL injection payload is synthetic test data.
    with pytest.raises(ValueError, match="SQL name"):
        database.read("orders; DROP TABLE orders", "order_id")
