"""Test that streaming results match batch results regardless of arrival order, batching and failures."""

from datetime import date
from itertools import count
from pathlib import Path

import numpy as np
import pytest
from pyarrow import parquet
from cambist.operators.raw_records import validate_lines, get_rejected_lines
from cambist.plans.ingest import ingest_daily
from cambist.plans.refresh import refresh_daily
from cambist.queries import shared_sql, streams
from cambist.schemas import EUR_COLUMN, ORDER_CORE
from cambist.sources.datasets import dataset_path, read_dataset, stream_dataset
from cambist.streaming import order_changes, orders, rates
from tests import rows
from tests.compare import assert_matches_sql
from tests.rows import euros, collect_sorted_rows
from tests.stops import run_with_rename_failure, run_without_committing

NUM_BATCHES = 3


class StreamInputDir:
    """A streaming input directory that receives datasets in randomly shuffled batches."""

    def __init__(self, spark, source_dir: str, folder: Path):
        self.spark = spark
        self.source = source_dir
        self.folder = folder

    def stream(self, dataset_name):
        return stream_dataset(self.spark, self.folder, dataset_name)

    def whole(self, dataset_name):
        return read_dataset(self.spark, self.source, dataset_name)

    def feed(self, job, *dataset_names, stride=1):
        """Write each batch, inject failures at successively later renames until the job completes, then replay it."""
        for batch_index in range(NUM_BATCHES):
            for dataset_name in dataset_names:
                table = parquet.read_table(dataset_path(self.source, dataset_name))
                row_indices = np.random.default_rng(0).permutation(table.num_rows)[
                    batch_index::NUM_BATCHES
                ]
                target_dir = Path(dataset_path(self.folder, dataset_name))
                target_dir.mkdir(parents=True, exist_ok=True)
                parquet.write_table(
                    table.take(row_indices), target_dir / f"{batch_index}.parquet"
                )
            for failure_point in count(step=stride):
                if not run_with_rename_failure(
                    lambda: run_without_committing(job), failure_point
                ):
                    break
            job()


@pytest.fixture
def inbox(spark, data_dirs, tmp_path):
    return StreamInputDir(spark, data_dirs["awkward"], tmp_path / "inbox")


def test_rate_upserts(root, inbox):
    root.rates.attach(dataset_path(inbox.source, "exchange_rates"))
    inbox.feed(
        lambda: rates.upsert_rate_stream(root, inbox.stream("prepared_rates")),
        "prepared_rates",
    )
    assert_matches_sql(
        root.rates.read().drop("action"), streams.STREAM_RATE_UPSERT_SQL, inbox.source
    )


def test_revision_alerts(root, inbox):
    inbox.feed(
        lambda: rates.alert_on_revisions(root, inbox.stream("prepared_rates")),
        "prepared_rates",
    )
    assert_matches_sql(
        root.table(rates.REVISION_ALERTS).read(),
        streams.STREAM_RATE_REVISION_ALERTS_SQL,
        inbox.source,
    )


def test_raw_files_are_prepared_exactly_once(root, inbox):
    root.rates.attach(dataset_path(inbox.source, "exchange_rates"))
    root.orders.attach(dataset_path(inbox.source, "shop_orders"))
    inbox.feed(
        lambda: rates.load_new_files(root, inbox.stream("rate_files")), "rate_files"
    )
    expected_sql = (
        f"SELECT order_id, {EUR_COLUMN} FROM ({streams.INCREMENTAL_LOAD_SQL})"
    )
    assert_matches_sql(
        root.orders.read().select("order_id", EUR_COLUMN), expected_sql, inbox.source
    )
    assert_matches_sql(
        root.prepared.read(), f"FROM {shared_sql.VALID_RECORDS}", inbox.source
    )
    assert collect_sorted_rows(root.quarantine.read()) == collect_sorted_rows(
        get_rejected_lines(validate_lines(inbox.whole("rate_files")))
    )


def test_only_latest_landing_per_load_is_retained(root, inbox):
    root.rates.attach(dataset_path(inbox.source, "exchange_rates"))
    inbox.feed(
        lambda: rates.load_landings(root, inbox.stream("rate_landings")),
        "rate_landings",
        stride=7,
    )
    expected_sql = f"({streams.RELOAD_CHANGED_LOADS_SQL})"
    rates_sql = f"SELECT * EXCLUDE (landing_no, prepared_rows) FROM {expected_sql}"
    assert_matches_sql(root.rates.read().drop("action"), rates_sql, inbox.source)
    row_count_sql = f"SELECT sum(prepared_rows)::BIGINT AS count FROM {expected_sql}"
    assert_matches_sql(
        root.prepared.read().groupBy().count(), row_count_sql, inbox.source
    )


def test_converted_orders_are_appended_exactly_once(spark, root, inbox):
    def run_job():
        order_stream = inbox.stream("shop_orders").select(*ORDER_CORE)
        orders.convert_order_stream(root, order_stream, inbox.whole("exchange_rates"))

    inbox.feed(run_job, "shop_orders")
    run_job()
    stored_df = spark.read.parquet(orders.converted_orders_path(root))
    assert_matches_sql(stored_df, streams.STREAM_CONVERT_ORDERS_SQL, inbox.source)


def test_daily_revenue(root, inbox):
    rates_df = inbox.whole("exchange_rates")
    inbox.feed(
        lambda: orders.track_daily_revenue(root, inbox.stream("shop_orders"), rates_df),
        "shop_orders",
    )
    assert_matches_sql(
        root.table(orders.DAILY_REVENUE).read(),
        streams.STREAM_DAILY_REVENUE_SQL,
        inbox.source,
    )


def test_stream_join_handles_late_and_revised_rates(root, inbox):
    dataset_names = ("shop_orders", "prepared_rates")
    inbox.feed(
        lambda: orders.join_order_and_rate_streams(
            root, *map(inbox.stream, dataset_names)
        ),
        *dataset_names,
    )
    valued_df = (
        root.table(orders.VALUED_ORDERS)
        .read()
        .select("order_id", "state", "exchange_rate", EUR_COLUMN)
    )
    assert_matches_sql(valued_df, streams.STREAM_ORDERS_AWAIT_RATES_SQL, inbox.source)


@pytest.mark.parametrize("block_bits", [4, 10])
def test_order_changes_update_revenue(root, inbox, block_bits):
    def run_job():
        change_stream = inbox.stream("order_changes")
        order_changes.track_revenue(
            root, inbox.whole("shop_orders"), change_stream, block_bits=block_bits
        )

    inbox.feed(run_job, "order_changes")
    report_df = (
        root.table(order_changes.REVENUE_BY_CURRENCY).read().drop("amount_count")
    )
    assert_matches_sql(report_df, streams.STREAM_REVENUE_FROM_CHANGES_SQL, inbox.source)


def test_deletes_remove_amounts_and_empty_currency_groups(spark, root, tmp_path):
    initial_orders = [
        (1, None, "USD", "5", "closed"),
        (2, None, "USD", None, "closed"),
        (3, None, "GBP", "7", "closed"),
    ]
    deletes = [(2, 1, "delete", "2024-01-02"), (3, 3, "delete", "2024-01-02")]
    late_update = [(1, 3, "update", "2024-01-01", None, "GBP", "9", "closed")]
    for batch in (deletes, late_update):
        rows.changes(spark, batch).write.mode("append").parquet(
            dataset_path(tmp_path, "order_changes")
        )
        change_stream = stream_dataset(spark, tmp_path, "order_changes")
        order_changes.track_revenue(
            root, rows.orders(spark, initial_orders), change_stream
        )
        assert collect_sorted_rows(
            root.table(order_changes.REVENUE_BY_CURRENCY).read()
        ) == [("USD", 1, None, 0)]


def test_small_change_batch_processes_only_affected_orders(spark, root, tmp_path):
    def apply_change(snapshot_df, change):
        rows.changes(spark, [change]).write.mode("append").parquet(
            dataset_path(tmp_path, "order_changes")
        )
        change_stream = stream_dataset(spark, tmp_path, "order_changes")
        return order_changes.track_revenue(
            root, snapshot_df, change_stream
        ).lastProgress

    snapshot_df = rows.orders(
        spark, [(order_id, None, "USD", "1", "closed") for order_id in range(20_000)]
    )
    apply_change(snapshot_df, (1, 5, "delete", "2024-01-01"))
    progress = apply_change(
        snapshot_df.filter("raise_error('read again') IS NULL"),
        (2, 19_999, "delete", "2024-01-02"),
    )
    assert (progress.numInputRows, progress.stateOperators[0].numRowsUpdated) == (1, 1)
    assert collect_sorted_rows(
        root.table(order_changes.REVENUE_BY_CURRENCY).read(), "order_count"
    ) == [(19_998,)]


def test_new_rate_rewrites_only_its_date_partition_and_new_orders_do_not_write_rates(
    spark, root, tmp_path
):
    table = root.table(orders.VALUED_ORDERS)

    def process_batch(dataset_name, batch_df):
        previous_version = table.version()
        batch_df.write.mode("append").parquet(dataset_path(tmp_path, dataset_name))
        input_streams = (
            stream_dataset(spark, tmp_path, name)
            for name in ("shop_orders", "prepared_rates")
        )
        orders.join_order_and_rate_streams(root, *input_streams)
        return {
            day
            for folder, day in table.version().folders.items()
            if folder not in previous_version.folders
        }

    assert len(process_batch("shop_orders", rows.orders(spark))) == 5
    assert root.rates.version().number == 0
    assert process_batch(
        "prepared_rates",
        rows.prepared(spark, [("20230427", "2023-04-27", "USD", "1.1")]),
    ) == {"2023-04-27"}
    assert euros(table.read()) == {1: 100, 6: 70}


def test_long_running_stream_processes_successive_batches(spark, root, tmp_path):
    folder = dataset_path(tmp_path, "prepared_rates")
    query = rates.upsert_rate_stream(
        root,
        stream_dataset(spark, tmp_path, "prepared_rates"),
        every="100 milliseconds",
    )
    try:
        for label, rate, expected in [
            ("20240102", "2", 2),
            ("20240101", "9", 2),
            ("20240103", None, None),
        ]:
            rows.prepared(spark, [(label, "2024-01-01", "USD", rate)]).write.mode(
                "append"
            ).parquet(folder)
            query.processAllAvailable()
            assert collect_sorted_rows(root.rates.read(), "rate_to_eur") == [
                (expected,)
            ]
    finally:
        query.stop()
