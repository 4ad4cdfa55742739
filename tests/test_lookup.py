"""Tests for the size-aware lookup join and the physical plan properties needed at scale."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, repeat, spark_partition_id, when

from cambist.models.revenue_anomalies import busy_days
from cambist.operators.frames import clustered
from cambist.operators.lookup import (
    BROADCAST_LIMIT_CONF,
    lookup_join,
    estimate_size_bytes,
)
from cambist.operators.rates import get_latest_rates
from cambist.queries.catalog import all_queries
from cambist.queries.inputs import get_converted_orders
from cambist.session import checkpoint, setting
from cambist.sources import raw_zone
from tests import rows
from tests.rows import get_physical_plan, write_raw_file, collect_sorted_rows

NUM_ROWS = 60_000


def make_skewed_df(spark, hot_key=7):
    """Build a DataFrame in which a third of the rows share one hot key."""
    key = when(col("id") % 3 == 0, lit(hot_key).cast("long")).otherwise(
        col("id") % 1000
    )
    return spark.range(NUM_ROWS, numPartitions=8).select("id", key.alias("key"))


def make_lookup_df(spark):
    return spark.range(1, 900, 2).select(
        col("id").cast("int").alias("key"), (col("id") * 2).alias("value")
    )


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    "limit, strategy",
    [("1000000", "BroadcastHashJoin [key"), ("100", "SortMergeJoin [key")],
)
def test_both_join_strategies_match_plain_join(spark, how, limit, strategy):
    with setting(spark, BROADCAST_LIMIT_CONF, limit):
        joined_df = lookup_join(
            make_skewed_df(spark), make_lookup_df(spark), ["key"], ["id"], how
        )
    assert strategy in get_physical_plan(joined_df)
    assert joined_df.columns[:2] == ["id", "key"]
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        make_skewed_df(spark).join(make_lookup_df(spark), "key", how),
        *joined_df.columns,
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_spread_across_partitions(spark, hot_key):
    with setting(spark, BROADCAST_LIMIT_CONF, "0"), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        with setting(spark, "spark.sql.shuffle.partitions", "32"):
            assert (
                max_partition_size(
                    lookup_join(
                        make_skewed_df(spark, hot_key),
                        make_lookup_df(spark),
                        ["key"],
                        ["id"],
                    )
                )
                < NUM_ROWS / 12
            )


def test_identical_rows_are_spread_across_join_partitions(spark):
    identical_df = spark.range(NUM_ROWS, numPartitions=32).select(
        least("id", lit(7)).alias("key")
    )
    with setting(spark, BROADCAST_LIMIT_CONF, "0"), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        assert (
            max_partition_size(
                lookup_join(identical_df, make_lookup_df(spark), ["key"], ["key"])
            )
            < NUM_ROWS / 2
        )


def test_identical_rows_are_spread_across_write_partitions(spark):
    assert (
        max_partition_size(clustered(make_skewed_df(spark).drop("id"), "key"))
        < NUM_ROWS / 4
    )


def test_size_estimate_accounts_for_long_strings(spark):
    assert (
        estimate_size_bytes(spark.range(3).select(repeat(lit("é"), 1000).alias("text")))
        > 6000
    )


@pytest.mark.parametrize(
    "name", ["orders_with_rates", "convert_same_day", "convert_as_of"]
)
def test_conversion_avoids_order_shuffle_and_python_udfs(spark, data_dirs, name):
    plan = get_physical_plan(all_queries()[name](spark, data_dirs["small"]))
    assert "Exchange" not in plan.split("BroadcastExchange")[0]
    assert "Python" not in plan
    assert "note" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "revenue_weekly_monthly",
        "eur_revenue_rollup",
        "top_orders_by_month",
        "revenue_in_reporting_currencies",
        "constant_currency_growth",
        "open_order_revaluation",
        "conversion_coverage",
        "busy_days",
        "rate_gaps",
    ],
)
def test_reports_scan_orders_once_without_nested_loop_joins(spark, data_dirs, name):
    # Anomaly detection checkpoints its single scan of the orders, so check that aggregation's plan separately.
    reports = all_queries() | {
        "busy_days": lambda *args: busy_days(get_converted_orders(*args))
    }
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = get_physical_plan(reports[name](spark, data_dirs["small"]))
    assert plan.count("shop_orders.parquet") == 1
    assert not any(
        node in plan for node in ("NestedLoop", "Cartesian", "SinglePartition")
    )


def test_top_orders_apply_partial_limit_before_shuffle(spark, data_dirs):
    assert "10, Partial" in get_physical_plan(
        all_queries()["top_orders_by_month"](spark, data_dirs["small"])
    )


def test_trend_filters_are_pushed_down_to_scan(spark, data_dirs):
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = get_physical_plan(all_queries()["rate_trend"](spark, data_dirs["small"]))
    assert "EqualTo(currency,USD)" in plan
    assert "LessThan(time_period,2023-05-01)" in plan


def test_latest_rates_use_hash_aggregate_and_pick_latest_load_regardless_of_rate(spark):
    max_rate = "999999999999.999999"
    older = [("20240101", "2024-01-01", code, max_rate) for code in ("GBP", "USD")]
    newer = [
        ("20240102", "2024-01-01", *rate)
        for rate in [("GBP", None), ("USD", None), ("USD", f"-{max_rate}")]
    ]
    latest_df = get_latest_rates(rows.prepared(spark, older + newer))
    assert "HashAggregate" in get_physical_plan(
        latest_df
    ) and "Sort" not in get_physical_plan(latest_df)
    assert [
        str(rate)
        for _, rate in collect_sorted_rows(latest_df, "currency", "exchange_rate")
    ] == ["None", f"-{max_rate}"]


def test_file_splits_are_aggregated_without_sorting_lines(root, monkeypatch):
    plans = []

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(raw_zone, "checkpoint", checkpoint_spy)
    write_raw_file(root, "20230502", rows.LOAD_A)
    root.raw.lines()
    scan_stage = plans[0].rsplit("Exchange", 1)[1]
    assert "HashAggregate" in scan_stage and "Sort" not in scan_stage


def test_raw_lines_are_not_shuffled(root):
    write_raw_file(root, "20230502", rows.LOAD_A)
    assert (
        "Exchange"
        not in get_physical_plan(root.raw.lines()).split("BroadcastExchange")[0]
    )
