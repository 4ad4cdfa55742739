"""Tests for connected components, tiling and sampling on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from cambist.llm.components import connected_components
from cambist.llm.groups import (
    compute_group_totals,
    replicate_to_tiles,
    join_group_totals,
    sample_per_class,
)
from cambist.operators.lookup import BROADCAST_LIMIT_CONF
from cambist.session import setting
from tests.llm.corpora import reference_connected_components
from tests.rows import collect_sorted_rows


@pytest.mark.parametrize("broadcast_limit, length", [("0", 12), ("1000000", 99)])
def test_connected_components_of_shuffled_path_and_star_graphs(
    spark, broadcast_limit, length
):
    path = random.Random(0).sample(range(-50, 50), length)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(100, 400)],
        (50, 50),
        (60, 61),
        (61, 60),
    ]
    expected = reference_connected_components(
        [node for edge in edges for node in edge], edges
    )
    with setting(spark, BROADCAST_LIMIT_CONF, broadcast_limit):
        forest = connected_components(
            spark.createDataFrame(edges, "one long, other long")
        )
    actual = dict(forest.parents.select("node", "root").collect())
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_small_tiles_pair_rows_from_different_sides_exactly_once(spark):
    side = when(col("id") < 300, 0).otherwise(col("id") % 7)
    members_df = spark.range(345).select(
        "id", (col("id") >= 340).cast("long").alias("group"), side.alias("side")
    )
    tiles = defaultdict(list)
    for row in replicate_to_tiles(members_df, "id", lit(1), 20).collect():
        tiles[row.group, row.left, row.right].append(row)
    pair_counts = Counter(
        (a.id, b.id)
        for (_, *blocks), members in tiles.items()
        for a, b in combinations(sorted(members), 2)
        if a.side != b.side and sorted([a.block, b.block]) == blocks
    )
    all_pairs = combinations(members_df.collect(), 2)
    assert pair_counts == Counter(
        (a.id, b.id) for a, b in all_pairs if a.group == b.group and a.side != b.side
    )
    assert max(map(len, tiles.values())) < 60
    assert sum(map(len, tiles.values())) < 4 * 345


def test_hot_key_is_distributed_across_join_partitions(spark):
    df = spark.range(6000).withColumn("key", greatest(col("id") - 5000, lit(0)))
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = join_group_totals(
            df, compute_group_totals(df, "key"), "key", ["id"]
        )
        partition_sizes = Counter(
            row[0]
            for row in joined_df.filter("group_size = 5001")
            .select(spark_partition_id())
            .collect()
        )
    assert partition_sizes.total() == 5001 and max(partition_sizes.values()) < 4000


def test_identical_rows_are_distributed_across_join_partitions(spark):
    df = spark.range(6000, numPartitions=24).select(least("id", lit(1)).alias("key"))
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = join_group_totals(
            df, compute_group_totals(df, "key"), "key", ["key"]
        )
        partition_sizes = Counter(
            row[0] for row in joined_df.select(spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 6000 and max(partition_sizes.values()) < 4500


def test_sample_is_deduplicated_and_reaches_requested_size(spark):
    df = spark.range(50_000).select(
        least("id", lit(30)).alias("id"), lit("only").alias("label")
    )
    ids = [
        row.id for row in sample_per_class(df, "label", xxhash64("id"), 31).collect()
    ]
    assert sorted(ids) == list(range(31))


def test_sample_is_capped_per_class_and_keeps_all_rows_of_small_classes(spark):
    df = spark.range(5000).withColumn(
        "label", when(col("id") < 7, "rare").otherwise("common")
    )
    sample_df = sample_per_class(df, "label", xxhash64("id"), 20)
    assert collect_sorted_rows(sample_df.groupBy("label").count()) == [
        ("common", 20),
        ("rare", 7),
    ]
