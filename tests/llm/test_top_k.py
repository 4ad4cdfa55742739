"""Test norm-bucketed top-k retrieval against brute-force inner product search."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cambist.llm import top_k
from cambist.llm.batches import map_groups
from cambist.llm.top_k import (
    iter_norm_buckets,
    quantize,
    top_k_inner_products,
    within_coordinate_bounds,
)
from tests.llm.corpora import make_embeddings_df, with_conflicting_columns
from tests.rows import collect_sorted_rows

RNG = np.random.default_rng(0)
DIRECTIONS = RNG.normal(size=(12_000, 3))
VECTOR_DISTRIBUTIONS = {
    "spread lengths": RNG.normal(size=(3000, 8)) * RNG.lognormal(3, 1.5, (3000, 1)),
    "equal lengths": 5000
    * DIRECTIONS
    / np.linalg.norm(DIRECTIONS, axis=1, keepdims=True),
    "ties and zeros": RNG.integers(-1, 2, (2000, 3)),
    "only negative scores": np.vstack([[-9, -9], RNG.integers(1, 900, (49, 2))]),
    "beyond doubles": 10**9 + RNG.integers(0, 3, (400, 4)),
}


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_results_match_brute_force(spark, shape):
    vectors = VECTOR_DISTRIBUTIONS[shape].astype(np.int64)
    df = make_embeddings_df(spark, list(vectors), kind=pa.int64())
    expected = []
    for query_id in range(0, len(vectors), 50):
        scores = vectors @ vectors[query_id]
        top_ids = [
            candidate_id
            for candidate_id in np.argsort(-scores, kind="stable")[:6]
            if candidate_id != query_id
        ][:5]
        expected += [
            (query_id, rank, candidate_id, scores[candidate_id])
            for rank, candidate_id in enumerate(top_ids, 1)
        ]
    result = top_k_inner_products(
        df.filter("vec_id % 50 = 0"), df, 5, block_queries=25, shard_candidates=8000
    )
    assert collect_sorted_rows(result) == expected


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    vectors = [
        [1.0, -0.001],
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [1e30, 1.0],
        [0.5],
        [0.5],
        [],
        [9.0, 9.0],
    ]
    df = make_embeddings_df(spark, vectors, [0, 1, 2, 3, 4, 5, 5, 6, None])
    df = with_conflicting_columns(
        df.withColumn("embedding", quantize(col("embedding"), 256)),
        "id",
        "score",
        "rank",
    )
    queries = df.filter("vec_id < 5")
    result = top_k_inner_products(queries.union(queries), df, 5)
    assert collect_sorted_rows(result) == [
        (0, 1, 5, 32768),
        (0, 2, 5, 32768),
        (0, 3, 6, 0),
    ]
    assert top_k_inner_products(df, df.limit(0), 5).collect() == []
    assert top_k_inner_products(df.limit(0), df, 5).collect() == []


def test_skewed_key_does_not_create_oversized_shards(spark, monkeypatch):
    max_group_sizes = []

    def spy_map_groups(input_df, keys, *args):
        max_group_sizes.append(
            input_df.groupBy(*keys).count().agg(F.max("count")).first()[0]
        )
        return map_groups(input_df, keys, *args)

    monkeypatch.setattr(top_k, "map_groups", spy_map_groups)
    vectors = [[1, 0], [2000, 0], *[[1000, 0]] * 1000, *[[x, 1] for x in range(1000)]]
    df = make_embeddings_df(spark, vectors, [0, 9, *[7] * 2000], pa.int64())
    result = top_k_inner_products(df.filter("vec_id = 0"), df, 4, shard_candidates=100)
    assert collect_sorted_rows(result) == [
        (0, 1, 9, 2000),
        (0, 2, 7, 1000),
        (0, 3, 7, 1000),
        (0, 4, 7, 1000),
    ]
    assert max_group_sizes[0] <= 100


def test_coordinate_bounds_prune_most_pairs_without_false_negatives():
    unit_vectors = DIRECTIONS[:500] / np.linalg.norm(
        DIRECTIONS[:500], axis=1, keepdims=True
    )
    candidate_mask = within_coordinate_bounds(
        unit_vectors[:50], unit_vectors, np.full(50, 0.97)
    )
    assert (
        candidate_mask[unit_vectors[:50] @ unit_vectors.T >= 0.97].all()
        and candidate_mask.mean() < 0.05
    )


def test_buckets_split_on_norm_drop_or_size_limit():
    norms = np.array([100.0] * 40 + [80.0] * 600)
    assert [bucket.start for bucket in iter_norm_buckets(norms)] == [0, 40, 552]
