"""Tests comparing the pivot index with brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from cambist.llm.embedding_dedup import PivotIndex, find_near_duplicate_vectors
from cambist.operators.lookup import BROADCAST_LIMIT_CONF
from cambist.session import setting
from tests.llm.corpora import (
    make_embeddings_df,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.rows import collect_sorted_rows


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    """For each unit vector, generate a random vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )


@pytest.mark.parametrize("dimensions", [64, 256])
def test_high_recall_just_above_threshold_and_no_matches_just_below(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    near, far = (
        l2_normalize(rng.normal(size=(count, dimensions))) for count in (1000, 300)
    )
    vectors = np.vstack(
        [
            near,
            make_vectors_at_cosine(rng, near, 0.9501),
            far,
            make_vectors_at_cosine(rng, far, 0.9499),
        ]
    )
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, list(vectors)))
    )
    assert (
        np.mean(
            [row == (row[0], 1, row[0] % 1000, row[0] < 1000) for row in actual[:2000]]
        )
        >= 0.99
    )
    assert actual[2000:] == [(vec_id, 0, vec_id, True) for vec_id in range(2000, 2600)]


def test_large_clusters_of_duplicates_and_near_duplicates_are_counted_exactly(spark):
    rng = np.random.default_rng(0)
    centres = l2_normalize(rng.normal(size=(200, 32)))
    tight_cluster = make_vectors_at_cosine(
        rng, centres[[0] * 300], rng.uniform(0.97, 1, (300, 1))
    )
    loose_cluster = make_vectors_at_cosine(rng, centres[[1] * 100], 0.972)
    vectors = rng.permutation(
        np.vstack(
            [
                centres,
                tight_cluster,
                loose_cluster,
                loose_cluster[[0] * 80],
                7 * centres[2:9],
            ]
        )
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    roots = reference_connected_components(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, list(vectors)), index=PivotIndex(block_rows=64)
    )
    assert collect_sorted_rows(result_df) == [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_single_precision_vectors_are_compared_in_double_precision(
    spark, broadcast_bytes
):
    rng = np.random.default_rng(1)
    unit_vectors = l2_normalize(rng.normal(size=(100, 32)))
    # Rounding to float32 leaves each pair a few billionths above or below the threshold.
    vectors = np.vstack(
        [
            unit_vectors,
            make_vectors_at_cosine(rng, unit_vectors, 0.95),
            unit_vectors[:5],
        ]
    ).astype(np.float32)
    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.95
    )
    assert 20 < adjacency.diagonal(100).sum() < 80
    with setting(spark, BROADCAST_LIMIT_CONF, str(broadcast_bytes)):
        result_df = find_near_duplicate_vectors(
            make_embeddings_df(spark, list(vectors), kind=pa.float32())
        )
        assert collect_sorted_rows(result_df.select("vec_id", "n_links")) == list(
            enumerate(adjacency.sum(axis=1) - 1)
        )


def test_invalid_vectors_match_nothing_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    vectors = [
        *invalid_vectors,
        [1e300, 0.0],
        [1e-300, -0.0],
        [1.0, 0.0, 0.0],
        [0.0, 1.0],
        [0.0, 1.0],
        [0.0, 1.0],
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, vectors, [*range(16), 15, None]),
        "id",
        "vector",
        "n_links",
    )
    assert collect_sorted_rows(find_near_duplicate_vectors(df)) == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id in range(12)],
        *[
            (12, 1, 12, True),
            (13, 1, 12, False),
            (14, 0, 14, True),
            (15, 1, 15, True),
            (15, 1, 15, True),
        ],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
