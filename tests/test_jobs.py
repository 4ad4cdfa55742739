"""Tests for the batch jobs, from feed ingestion to order conversion, using hand-written rows."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from cambist import StorageRoot
from cambist.errors import MissingColumnsError, StorageError, ZeroRateError
from cambist.functions.dates import get_previous_day
from cambist.operators.rate_series import rate_trend
from cambist.plans import convert, ledger, order_table, prepare, rate_table, refresh
from cambist.sources.datasets import dataset_path, read_dataset
from tests import rows
from tests.rows import HEADER, euros, write_raw_file, collect_sorted_rows
from tests.stops import run_with_rename_failure


@pytest.fixture
def converted_root(spark, root):
    root.orders.replace(rows.orders(spark))
    root.rates.replace(rows.rates(spark))
    convert.convert_stored_orders(root)
    return root


def upsert_rate(root, rate_date, rate):
    root.prepared.replace(
        rows.prepared(root.spark, [("20230601", rate_date, "USD", rate)])
    )
    rate_table.upsert_loads(root, "20230601")


def get_rewritten_months(root, base_version):
    return {
        month
        for folder, month in root.orders.version().folders.items()
        if folder not in base_version.folders
    }


def test_load_date_is_the_previous_day():
    assert get_previous_day(date(2024, 3, 1)) == date(2024, 2, 29)
    assert (
        timedelta(0)
        <= datetime.now(timezone.utc).date() - get_previous_day()
        <= timedelta(1)
    )


def test_two_loads_from_raw_files_to_converted_orders(spark, root):
    root.orders.replace(rows.orders(spark))
    for load_label, text in [("20230502", rows.LOAD_A), ("20230503", rows.LOAD_B)]:
        write_raw_file(root, load_label, text)
        prepare.prepare_load(root, load_label)
        refresh.load_and_convert(root, load_label)
    assert collect_sorted_rows(
        root.rates.read(), "rate_date", "currency_code", "rate_to_eur"
    ) == collect_sorted_rows(rows.rates(spark))
    assert euros(root.orders.read()) == rows.SAME_DAY_EUROS
    assert collect_sorted_rows(
        root.orders.read(), *rows.orders(spark).columns
    ) == collect_sorted_rows(rows.orders(spark))

    def collect_trend_rates(**options):
        return sorted(
            float(row.exchange_rate)
            for row in rate_trend(root.prepared.read(), **options).collect()
        )

    assert collect_trend_rates() == [1.1, 1.2, 1.25]
    assert collect_trend_rates(before=None, latest_only=True) == [1.1, 1.25, 1.5, 1.6]


def test_prepare_rerun_overwrites_entire_load(root):
    write_raw_file(
        root, "20230502", rows.LOAD_A + "a damaged line, made up for the test"
    )
    prepare.prepare_load(root, "20230502")
    files = sorted(
        Path(root.prepared.path, "day=20230502/date=2023-04-28").glob("*.parquet")
    )
    currencies = [
        code
        for file in files
        for code in parquet.ParquetFile(file).read()["currency"].to_pylist()
    ]
    assert currencies == ["GBP", "JPY", "PLN", "USD"]
    assert collect_sorted_rows(
        root.quarantine.read(), "file_name", "line_no", "reason"
    ) == [("rates.csv", 8, "field_count")]
    for text, expected_dates in [
        (rows.LOAD_B, [("2023-04-28",), ("2023-05-01",)]),
        ("", []),
    ]:
        write_raw_file(root, "20230502", text)
        prepare.prepare_load(root, "20230502")
        assert (
            collect_sorted_rows(root.prepared.read(), "time_period") == expected_dates
        )
        assert root.quarantine.read().isEmpty()


def test_load_without_files_is_prepared_as_empty(spark, root):
    root.prepared.replace(
        rows.prepared(spark, [("20230502", "2023-05-02", "USD", "1")])
    )
    Path(root.raw.path, "day=20230502").mkdir(parents=True)
    prepare.prepare_load(root, "20230502")
    assert root.prepared.read().isEmpty()


def test_missing_raw_load_raises_and_preserves_prepared_data(spark, root):
    root.prepared.replace(
        rows.prepared(spark, [("20230502", "2023-05-02", "USD", "1")])
    )
    with pytest.raises(StorageError, match="no load 20230502"):
        prepare.prepare_load(root, "20230502")
    assert root.prepared.read().count() == 1


def test_rejected_load_keeps_previous_version(spark, root):
    root.prepared.replace(
        rows.prepared(spark, [("20230502", "2023-05-02", "USD", "1")])
    )
    write_raw_file(root, "20230502", rows.LOAD_A)
    # Synthetic HTML error page.
    write_raw_file(root, "20230502", "<html>", "error.csv")
    write_raw_file(root, "20230503", rows.LOAD_B)
    report_df = prepare.prepare_files_strictly(root, root.raw.files())
    assert collect_sorted_rows(report_df) == [
        ("20230502", 2, 1, False, 1),
        ("20230503", 1, 0, True, 2),
    ]


def test_upsert_quarantines_null_keys_once_and_overwrites_rate_with_null(spark, root):
    root.rates.replace(rows.rates(spark, rows.RATES[:2]))
    root.prepared.replace(
        rows.prepared(
            spark, [("20230601", "2023-04-27", "USD"), ("20230601", None, "USD", "9")]
        )
    )
    for action in ("updated", "unchanged"):
        rate_table.upsert_loads(root)
        assert collect_sorted_rows(root.rates.read(), "rate_to_eur", "action") == [
            (None, action),
            (Decimal("1.25"), "kept"),
        ]
        assert collect_sorted_rows(
            rate_table.open_null_key_rates_table(root).read(), "exchange_rate"
        ) == [(9,)]


def test_empty_load_still_converts_orders(spark, root):
    root.orders.replace(rows.orders(spark))
    root.rates.replace(rows.rates(spark))
    write_raw_file(root, "20230506", HEADER)
    prepare.prepare_load(root, "20230506")
    refresh.load_and_convert(root, "20230506")
    assert euros(root.orders.read()) == rows.SAME_DAY_EUROS


def test_only_months_with_changed_rates_are_rewritten(converted_root):
    base_version = converted_root.orders.version()
    convert.convert_stored_orders(converted_root)
    assert converted_root.orders.version() == base_version
    upsert_rate(converted_root, "2023-05-02", "2")
    convert.convert_stored_orders(converted_root)
    assert get_rewritten_months(converted_root, base_version) == {"2023-05-01"}
    assert euros(converted_root.orders.read()) == rows.SAME_DAY_EUROS | {10: -8}


def test_as_of_rate_carries_forward_into_next_month(spark, root):
    root.orders.replace(
        rows.orders(spark, [(1, "2023-05-03", "USD", "10"), (2, None, "EUR", "3")])
    )
    for rate, expected in [("2", {1: 5, 2: 3}), ("5", {1: 2, 2: 3}), (None, {2: 3})]:
        upsert_rate(root, "2023-04-28", rate)
        convert.convert_stored_orders(root, convert.AS_OF)
        assert euros(root.orders.read()) == expected


def test_rule_change_or_external_write_triggers_full_reconversion(
    spark, converted_root
):
    convert.convert_stored_orders(converted_root, convert.AS_OF)
    assert euros(converted_root.orders.read()) == rows.AS_OF_EUROS
    converted_root.orders.append(rows.orders(spark, [(13, "2023-04-27", "USD", "11")]))
    assert euros(converted_root.orders.read()) == rows.AS_OF_EUROS
    convert.convert_stored_orders(converted_root, convert.AS_OF)
    assert euros(converted_root.orders.read()) == rows.AS_OF_EUROS | {13: 10}


def test_appended_orders_are_converted_without_rewriting_existing_orders(
    spark, converted_root
):
    base_version = converted_root.orders.version()
    convert.append_orders(
        converted_root, rows.orders(spark, [(13, "2023-04-27", "USD", "11")])
    )
    convert.convert_stored_orders(converted_root)
    assert base_version.folders.keys() < converted_root.orders.version().folders.keys()
    assert euros(converted_root.orders.read()) == rows.SAME_DAY_EUROS | {13: 10}


def test_duplicate_rate_key_is_rejected_before_join_fan_out(spark, converted_root):
    converted_root.rates.append(rows.rates(spark, rows.RATES[:1]))
    with pytest.raises(StorageError, match="several rows"):
        convert.convert_stored_orders(converted_root)


def test_zero_rate_is_stored_but_fails_conversion_until_table_is_restored(
    converted_root,
):
    base_version = converted_root.orders.version()
    upsert_rate(converted_root, "2023-04-27", "0")
    with pytest.raises(ZeroRateError):
        convert.convert_stored_orders(converted_root)
    assert converted_root.orders.version() == base_version
    assert converted_root.rates.read().filter("rate_to_eur = 0").count() == 1
    rate_table.restore_before_load(converted_root, "20230601")
    convert.convert_stored_orders(converted_root)
    assert euros(converted_root.orders.read()) == rows.SAME_DAY_EUROS
    assert converted_root.prepared.read().count() == 1


def test_restatement_logs_each_change_once_when_retried_after_failure(converted_root):
    base_version = converted_root.orders.version()
    upsert_rate(converted_root, "2023-04-29", "2.5")
    assert run_with_rename_failure(
        lambda: convert.restate_orders(converted_root), at_rename=1
    )
    assert collect_sorted_rows(convert.restate_orders(converted_root)) == [
        (7, "2023-04-29", "USD", None, 100, 100)
    ]
    assert convert.restate_orders(converted_root).isEmpty()
    assert converted_root.table("restated_orders").read().count() == 1
    assert euros(converted_root.orders.read()) == rows.SAME_DAY_EUROS | {7: 100}
    assert get_rewritten_months(converted_root, base_version) == {"2023-04-01"}


def test_merge_is_idempotent_and_handles_out_of_order_changes(spark, converted_root):
    convert.convert_stored_orders(converted_root, convert.AS_OF)
    base_version = converted_root.orders.version()
    newer = [
        (3, 10, "delete", "2023-06-02"),
        (4, 9, "update", "2023-06-02", "2023-07-01", "EUR", "8", "closed"),
    ]
    older = [
        (1, order_id, "update", "2023-06-01", "2023-05-02", "USD", "32", "closed")
        for order_id in (9, 10, 99)
    ]
    order_table.merge_into_orders(converted_root, rows.changes(spark, newer))
    assert get_rewritten_months(converted_root, base_version) == {
        "2023-05-01",
        "2023-07-01",
    }
    for batch in (older, newer):
        order_table.merge_into_orders(converted_root, rows.changes(spark, batch))
    expected = {
        order_id: amount
        for order_id, amount in rows.AS_OF_EUROS.items()
        if order_id != 10
    } | {9: 8, 99: 20}
    assert euros(converted_root.orders.read()) == expected
    assert converted_root.orders.read().count() == 12


def test_incremental_merges_match_single_merge_in_all_columns(
    spark, data_dirs, tmp_path
):
    changes_df = read_dataset(spark, data_dirs["awkward"], "order_changes")
    # Merge deletes first so that many orders are deleted and then reinserted.
    batch_id = when(col("change_type") == "delete", 0).otherwise(
        pmod(F.hash("change_id"), lit(2)) + 1
    )
    tables = []
    for batches in ([changes_df], [changes_df.filter(batch_id == i) for i in range(3)]):
        root = StorageRoot(spark, tmp_path / str(len(batches)))
        root.orders.attach(dataset_path(data_dirs["awkward"], "shop_orders"))
        root.rates.attach(dataset_path(data_dirs["awkward"], "exchange_rates"))
        for batch_df in batches:
            order_table.merge_into_orders(root, batch_df, convert.AS_OF)
        tables.append(collect_sorted_rows(root.orders.read()))
    assert tables[0] == tables[1]


def test_merged_changes_are_compacted_and_do_not_grow_on_rerun(spark, converted_root):
    with patch.object(order_table, "_FOLD_AFTER", 2):
        for change_id in (1, 2, 2):
            order_table.merge_into_orders(
                converted_root,
                rows.changes(spark, [(change_id, 9, "update", "2023-06-01")]),
            )
    assert collect_sorted_rows(
        converted_root.table("merged_changes").read(), "order_id", "change_id"
    ) == [(9, 2)]


def test_jobs_default_to_last_used_conversion_rule(spark, converted_root):
    convert.convert_stored_orders(converted_root, convert.AS_OF)
    converted_root.orders.append(rows.orders(spark, [(13, "2023-04-29", "USD", "5")]))
    refresh.load_and_convert(converted_root, None)
    assert euros(converted_root.orders.read()) == rows.AS_OF_EUROS | {13: 4}


def test_rate_revision_posts_to_open_month_and_preserves_finalized_closes(spark, root):
    def run_month_close(rate, run_date):
        orders_df = rows.orders(spark, rows.ORDERS[:1])
        rates_df = rows.rates(spark, [("2023-04-27", "USD", rate)])
        return collect_sorted_rows(
            ledger.close_months(
                root, orders_df, rows.changes(spark, []), rates_df, run_date
            )
        )

    april_entry = ("2023-04-01", "2023-04-01", 100, 100)
    assert run_month_close("1.1", date(2023, 5, 1)) == [april_entry]
    assert run_month_close("2", date(2023, 5, 9)) == [
        april_entry,
        ("2023-05-01", "2023-04-01", -45, 55),
    ]
    for day in (1, 2):
        assert run_month_close("1", date(2023, 6, day)) == [
            april_entry,
            ("2023-05-01", "2023-04-01", 10, 110),
        ]


def test_prepare_cleans_up_temporary_copy_of_lines(spark, root):
    write_raw_file(root, "20230502", rows.LOAD_A)
    with prepare.checked_once(root.raw.lines()) as validated_df:
        (temp_file,) = [
            Path(uri.removeprefix("file://")) for uri in validated_df.inputFiles()
        ]
        assert temp_file.exists()
    assert not temp_file.parent.exists()


def test_every_order_is_either_valid_or_quarantined(spark, root):
    root.rates.replace(rows.rates(spark))
    duplicates = [
        (order_id, "2023-04-27", "USD", "1", "closed", 77) for order_id in (14, 13)
    ]
    valid_df, quarantined_df = order_table.validate_orders(
        root, rows.orders(spark, rows.ORDERS + duplicates)
    )
    reasons = {
        8: ["unknown_currency"],
        9: ["no_revenue"],
        10: ["status_spelling"],
        12: ["bad_code"],
        14: ["repeated"],
    }
    assert dict(quarantined_df.select("order_id", "reasons").collect()) == reasons
    assert collect_sorted_rows(valid_df, "order_id") == [
        (order_id,) for order_id in range(1, 15) if order_id not in reasons
    ]
    with pytest.raises(MissingColumnsError, match="revenue"):
        order_table.validate_orders(root, rows.orders(spark).drop("revenue"))
