"""Tests for stored tables and zones: atomic overwrites and consistency after a failure at any step."""

from datetime import date
from itertools import count
from pathlib import Path
from unittest.mock import MagicMock, patch

import pytest
from pyarrow import parquet
from pyspark.sql.functions import assert_true, col, lit
from pyspark.sql.types import LongType

from cambist import StorageRoot
from cambist.errors import MissingColumnsError, StorageError
from cambist.operators.rate_series import rate_trend
from cambist.plans import rate_table
from cambist.session import new_scratch_path, get_shared_dir
from tests import rows
from tests.rows import get_physical_plan, collect_sorted_rows
from tests.stops import run_with_rename_failure

OLD_ROWS = [
    ("20240101", "2023-12-29", "USD", "1"),
    ("20240101", "2024-01-01", "USD", "2"),
    ("20240102", "2024-01-02", "USD", "3"),
]
NEW_ROWS = [
    ("20240101", "2024-01-01", "GBP", "4"),
    ("20240103", "2024-01-03", "GBP", "5"),
]


def read_stored_rates(root):
    return [
        rate for (rate,) in collect_sorted_rows(root.prepared.read(), "exchange_rate")
    ]


def test_table_can_be_replaced_with_dataframe_derived_from_it(spark, root):
    table = root.table("numbers")
    table.replace(spark.range(2))
    original_df = table.read()
    table.replace(original_df.select((col("id") + 10).alias("id")))
    assert collect_sorted_rows(root.table("numbers").read()) == [(10,), (11,)]
    assert (
        collect_sorted_rows(original_df)
        == collect_sorted_rows(table.read(version=1))
        == [(0,), (1,)]
    )
    assert len(table.unused_folders(keep_versions=1)) == 1
    assert table.unused_folders(keep_versions=2) == []


def test_failed_write_is_not_committed(spark, root):
    table = root.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(99).filter(assert_true(col("id") < 90, "halfway").isNull())
        )
    assert run_with_rename_failure(lambda: table.replace(spark.range(5)), at_rename=0)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_concurrent_write_is_rejected(spark, root):
    with pytest.raises(StorageError, match="another job"):
        root.table("numbers").replace(
            spark.range(5),
            check=lambda _: root.table("numbers").replace(spark.range(1)),
        )
    assert collect_sorted_rows(root.table("numbers").read()) == [(0,)]


def test_replace_overwrites_only_selected_partitions(spark, root):
    table = root.table("numbers", split_by=col("id") % 3)
    table.replace(spark.range(6))
    untouched_folders = table.version().folders_of(["0"])
    table.replace(spark.range(7, 8), parts=["1", "2"])
    assert collect_sorted_rows(table.read()) == [(0,), (3,), (7,)]
    assert table.version().folders_of(["0"]) == untouched_folders


def test_add_column_preserves_values_without_rewriting_data(spark, root):
    table = root.table("numbers")
    table.replace(spark.range(1))
    folders = table.version().folders
    assert [
        table.add_column(name, LongType()) for name in ("extra", "EXTRA", "id")
    ] == [True, False, False]
    assert collect_sorted_rows(table.read()) == [(0, None)]
    assert table.version().folders == folders


def test_append_allows_missing_or_new_columns_but_rejects_type_changes(spark, root):
    table = root.table("numbers")
    table.replace(spark.range(1).withColumn("old", lit("a")))
    table.append(spark.range(1, 2).withColumn("new", lit("b")))
    with pytest.raises(StorageError, match="id:string"):
        table.append(spark.range(1).select(col("id").cast("string")))
    assert collect_sorted_rows(table.read()) == [(0, "a", None), (1, None, "b")]


def test_attach_preserves_partitions_and_validates_required_columns(
    spark, root, tmp_path
):
    source_path = str(tmp_path / "orders")
    rows.orders(spark).write.partitionBy("order_date").parquet(source_path)
    root.orders.attach(source_path)
    root.orders.append(rows.orders(spark, [(13, "2024-01-01")]))
    assert collect_sorted_rows(root.orders.read(), "order_id", "order_date") == [
        *(o[:2] for o in rows.ORDERS),
        (13, "2024-01-01"),
    ]
    with pytest.raises(MissingColumnsError, match="rate_date, rate_to_eur"):
        root.rates.attach(source_path)


def test_version_returns_latest_by_default(spark, root):
    table = root.table("numbers")
    table.create(spark.range(0).schema)
    for version_number in range(2, 20):
        table.annotate({"number": version_number})
        assert root.table("numbers").version().notes == {"number": version_number}


def test_reading_missing_table_fails(root):
    with pytest.raises(StorageError, match="no table"):
        root.orders.read()


def test_replacing_loads_is_atomic_at_every_failure_point(spark, tmp_path):
    for failure_point in count():
        root = StorageRoot(spark, tmp_path / str(failure_point))
        root.prepared.replace(rows.prepared(spark, OLD_ROWS))
        if not run_with_rename_failure(
            lambda: root.prepared.replace(rows.prepared(spark, NEW_ROWS)), failure_point
        ):
            break
        assert read_stored_rates(root) == ([3, 4, 5] if failure_point else [1, 2, 3])
        root.prepared.replace(rows.prepared(spark, NEW_ROWS))
        assert collect_sorted_rows(
            spark.read.parquet(root.prepared.path), "exchange_rate"
        ) == [(3,), (4,), (5,)]
    assert failure_point >= 4


def test_append_is_idempotent_at_every_failure_point(spark, tmp_path):
    for failure_point in count():
        root = StorageRoot(spark, tmp_path / str(failure_point))
        root.prepared.replace(rows.prepared(spark, OLD_ROWS))
        failed = run_with_rename_failure(
            lambda: root.prepared.extend(rows.prepared(spark, NEW_ROWS), "first"),
            failure_point,
        )
        root.prepared.extend(rows.prepared(spark, NEW_ROWS), "first")
        assert read_stored_rates(root) == [1, 2, 3, 4, 5]
        if not failed:
            break


@pytest.mark.parametrize("label", ["../20240101", "2024-01-01", ""])
def test_malformed_load_label_is_rejected(spark, root, label):
    with pytest.raises(ValueError, match="yyyyMMdd"):
        root.prepared.replace(rows.prepared(spark, []), [label])
    with pytest.raises(ValueError, match="yyyyMMdd"):
        root.prepared.replace(rows.prepared(spark, [(label, "2024-01-01", "USD", "1")]))
    assert read_stored_rates(root) == []


def test_zone_preserves_existing_partition_layout(spark, root):
    StorageRoot(spark, root.path, date_folders=False).prepared.replace(
        rows.prepared(spark, OLD_ROWS)
    )
    root.prepared.replace(rows.prepared(spark, NEW_ROWS))
    assert not list(Path(root.prepared.path).glob("day=*/date=*"))
    assert read_stored_rates(root) == [3, 4, 5]


def test_date_filter_prunes_partitions(spark, root):
    root.prepared.replace(
        rows.prepared(spark, [*OLD_ROWS, ("20240102", None, "USD", "9")])
    )
    trend_df = rate_trend(root.prepared.read(), before=date(2024, 1, 1))
    assert "PartitionFilters: [isnotnull(date" in get_physical_plan(trend_df)
    assert collect_sorted_rows(trend_df, "exchange_rate") == [(1,)]
    assert collect_sorted_rows(root.prepared.read(["20240102"]), "time_period") == [
        (None,),
        ("2024-01-02",),
    ]


def test_compaction_preserves_rows_and_keeps_loads_replaceable(spark, root):
    root.prepared.replace(
        rows.prepared(spark, [*OLD_ROWS, OLD_ROWS[2], ("20240102", None, None, None)])
    )
    original_rows = collect_sorted_rows(root.prepared.read())
    for _ in range(2):
        summary_df = rate_table.compact_prepared(root).drop("file_count")
        assert collect_sorted_rows(summary_df) == [
            (None, 1, 1, None),
            ("2023-12-01", 1, 1, 1),
            ("2024-01-01", 3, 2, 8),
        ]
        assert collect_sorted_rows(root.prepared.read()) == original_rows
    assert not list(Path(root.prepared.path).glob("day=*"))
    root.prepared.replace(rows.prepared(spark, NEW_ROWS))
    assert read_stored_rates(root) == [None, 3, 3, 4, 5]
    assert get_physical_plan(root.prepared.read(["20240103"])).count("FileScan") == 1
    root.prepared.expire(["20240101", "20240102"])
    assert read_stored_rates(root) == [5]
    root.prepared.compact()
    assert read_stored_rates(root) == [5]


def test_compacted_files_are_sorted_and_counted(spark, root, data_dirs):
    root.prepared.compacted.attach(f"{data_dirs['small']}/prepared_rates.parquet")
    summary_rows = rate_table.compact_prepared(root).collect()
    files = list(Path(root.prepared.compacted.path).glob("data/*/*/*.parquet"))
    assert sum(row.file_count for row in summary_rows) == len(files)
    for file in files:
        keys = parquet.ParquetFile(file).read(["time_period", "currency"])
        assert keys == keys.sort_by(
            [(name, "ascending") for name in keys.column_names],
            null_placement="at_start",
        )


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, root):
    root.prepared.replace(rows.prepared(spark, OLD_ROWS))
    for failure_point in range(3):
        assert run_with_rename_failure(root.prepared.compact, failure_point)
        assert read_stored_rates(root) == [1, 2, 3]


def test_late_file_is_appended_to_compacted_load(spark, root):
    root.prepared.replace(rows.prepared(spark, OLD_ROWS))
    root.prepared.compact()
    for _ in range(2):
        root.prepared.extend(rows.prepared(spark, NEW_ROWS), "late")
        assert read_stored_rates(root) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    "tidy", [rate_table.compact_prepared, rate_table.expire_superseded]
)
def test_maintenance_includes_rows_from_interrupted_append(spark, root, tidy):
    root.prepared.replace(
        rows.prepared(spark, [OLD_ROWS[1], ("20240102", "2024-01-01", "USD", "3")])
    )
    assert run_with_rename_failure(
        lambda: root.prepared.extend(rows.prepared(spark, NEW_ROWS), "late"),
        at_rename=1,
    )
    tidy(root)
    assert read_stored_rates(root) == [2, 3, 4, 5]


def test_compaction_with_missing_rows_is_not_committed(spark, root):
    root.prepared.replace(rows.prepared(spark, OLD_ROWS))
    with patch(
        "cambist.sources.parquet_zones.clustered", lambda df, *keys: df.limit(2)
    ):
        with pytest.raises(StorageError, match="differ"):
            root.prepared.compact()
    assert root.prepared.compacted.version().number == 0
    assert read_stored_rates(root) == [1, 2, 3]


def test_only_fully_superseded_loads_expire(spark, root):
    newer_rows = [
        ("20240105", "2024-01-02", "USD", None),
        ("20240105", "2024-01-01", "USD", "7"),
    ]
    root.prepared.replace(rows.prepared(spark, OLD_ROWS + newer_rows))
    retained_loads = [("20240101", 2, 1, False, 2), ("20240105", 2, 2, False, 2)]
    assert collect_sorted_rows(rate_table.expire_superseded(root)) == sorted(
        [*retained_loads, ("20240102", 1, 0, True, 0)]
    )
    assert collect_sorted_rows(rate_table.expire_superseded(root)) == retained_loads


def test_scratch_path_is_under_configured_shared_dir(spark):
    assert new_scratch_path(spark).startswith(get_shared_dir(spark))
    session = MagicMock()
    session.conf.get.return_value = "hdfs://cluster/shared/"
    assert get_shared_dir(session) == "hdfs://cluster/shared"


def test_shared_dir_has_no_local_fallback_on_cluster():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
