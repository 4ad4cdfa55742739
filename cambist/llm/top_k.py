"""Exact top-k inner product search by norm-bucketed retrieval (Teflioudi, Gemulla and Mykytiuk, 2015).

Each query block is paired with every candidate shard. A shard is split into buckets of vectors with
similar norms, searched in descending norm order. A query's current k-th best score, divided by its norm
and the bucket's maximum norm, is the cosine similarity a candidate must reach: the *local threshold*.
Above 1 it prunes the bucket and all later ones; close to 1 it bounds individual coordinates; otherwise
candidates are pruned by norm. The remaining candidates are scored exactly and per-shard results are merged.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from cambist.llm.batches import map_groups
from cambist.llm.vectors import is_finite, to_padded_matrix

MAX_LENGTH = 3e9

_BUCKET_ROWS = (32, 512)
_BUCKET_LENGTH_RATIO = 0.9
_COORDINATE_THRESHOLD = 0.9
_FOCUS_COORDINATES = 4
_SPARSE_SHARE = 0.02
# Bounds are computed in floating point and widened by this much, so rounding never prunes a result or a tie.
_SLACK = 1e-6
_NO_SCORE = np.iinfo(np.int64).min + 1


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to ``floor(scale * x)``; return null if any component is null or non-finite."""
    return when(
        is_finite(vector), transform(vector, lambda x: floor(scale * x.cast("double")))
    )


def top_k_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    key: str = "vec_id",
    vector_col: str = "embedding",
    block_queries: int = 2**12,
    shard_candidates: int = 2**15,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank`` (1-based), ``key`` and ``score``.

    Keys and components are integers. Ties are broken by ascending key, and candidates with the query's key
    are excluded. If there are fewer than ``k`` candidates, all are returned. Shorter vectors are zero-padded.

    A row is dropped if its key, its vector or any component is null, or if the vector's norm exceeds
    ``MAX_LENGTH``, beyond which scores would overflow 64 bits. Duplicate candidates are ranked separately.
    Queries are deduplicated by key, keeping the maximum vector. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    num_blocks = queries_df.count() // block_queries + 1
    parallelism = candidates_df.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        candidates_df.count() // shard_candidates + 1,
        math.ceil(parallelism / num_blocks),
    )

    def hash_partition_id(num_partitions: int) -> Column:
        return pmod(xxhash64("id", "vector"), lit(num_partitions))

    def explode_partition_ids(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1).cast("long")))

    query_blocks_df = (
        _filter_valid_vectors(queries_df, key, vector_col)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    query_blocks_df = query_blocks_df.select(
        "*",
        lit(True).alias("asks"),
        hash_partition_id(num_blocks).alias("block"),
        explode_partition_ids(num_shards).alias("shard"),
    )
    candidate_shards_df = _limit_duplicate_candidates(
        _filter_valid_vectors(candidates_df, key, vector_col), k
    ).select(
        "*",
        lit(False),
        explode_partition_ids(num_blocks),
        hash_partition_id(num_shards),
    )
    cells_df = query_blocks_df.union(candidate_shards_df)
    scores_df = map_groups(
        cells_df,
        ["block", "shard"],
        partial(_search_shard, k=k),
        "query long, id long, score long",
    )
    rank = row_number().over(Window.partitionBy("query").orderBy(desc("score"), "id"))
    ranked_df = scores_df.select(
        col("query").alias("query_id"),
        rank.alias("rank"),
        col("id").alias(key),
        "score",
    )
    return ranked_df.filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        col(key).cast("long").alias("id"),
        col(vector_col).cast("array<long>").alias("vector"),
    )
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    return typed_df.filter(col("id").isNotNull() & (squared_norm <= MAX_LENGTH**2))


def _limit_duplicate_candidates(candidates_df: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` copies of each (key, vector) pair; extra copies cannot rank and would skew a shard."""
    counts_df = candidates_df.groupBy("id", "vector").agg(
        least(count("*"), lit(k)).cast("int").alias("copies")
    )
    return counts_df.select(
        "id", explode(array_repeat("vector", col("copies"))).alias("vector")
    )


def _search_shard(cell: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Find the top ``k`` candidates in one shard for each query in one block."""
    ids = cell["id"].to_numpy()
    vectors = to_padded_matrix(cell["vector"])
    is_query = cell["asks"].to_numpy(zero_copy_only=False)
    norms = np.linalg.norm(vectors, axis=1)
    candidate_idx = np.flatnonzero(~is_query)
    candidate_idx = candidate_idx[
        np.lexsort((ids[candidate_idx], -norms[candidate_idx]))
    ]
    search = _TopKSearch(ids[is_query], vectors[is_query], k)
    for bucket in iter_norm_buckets(norms[candidate_idx]):
        if not search.visit(
            ids[candidate_idx[bucket]],
            vectors[candidate_idx[bucket]],
            norms[candidate_idx[bucket]],
        ):
            break
    return search.results()


def iter_norm_buckets(norms: np.ndarray) -> Iterator[slice]:
    """Split descending norms at each 10% drop, into buckets sized to fit the CPU cache."""
    start, (min_rows, max_rows) = 0, _BUCKET_ROWS
    while start < len(norms):
        num_similar = np.count_nonzero(
            norms[start : start + max_rows] >= _BUCKET_LENGTH_RATIO * norms[start]
        )
        yield slice(start, start + max(num_similar, min_rows))
        start += max(num_similar, min_rows)


def within_coordinate_bounds(
    queries: np.ndarray, candidates: np.ndarray, min_cosines: np.ndarray
) -> np.ndarray:
    """Return a mask of candidates that may reach each query's cosine threshold, based on its largest coordinates.

    Expects unit vectors. The angles two vectors make with an axis differ by at most the angle between them.
    """
    max_angles = np.arccos(np.minimum(min_cosines, 1))[:, None] + _SLACK
    candidate_angles = np.arccos(np.clip(candidates.T, -1, 1))
    mask = np.ones((len(queries), len(candidates)), bool)
    for axes in np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES].T:
        query_angles = np.arccos(
            np.clip(np.take_along_axis(queries, axes[:, None], 1), -1, 1)
        )
        mask &= np.abs(candidate_angles[axes] - query_angles) <= max_angles
    return mask


class _TopKSearch:
    """Track the running top-k scores and candidate IDs, in rank order, for a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self._ids = ids
        self._vectors = vectors
        self._lengths = np.linalg.norm(vectors, axis=1)
        self._scores = np.full((len(ids), k), _NO_SCORE)
        self._winners = np.zeros((len(ids), k), np.int64)

    def visit(self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> bool:
        """Search one bucket; return False if the norm bound prunes it for every query."""
        min_scores = self._scores[:, -1] - _SLACK * np.abs(self._scores[:, -1])
        query_idx = np.flatnonzero(self._lengths * norms[0] >= min_scores)
        query_norms = self._lengths[query_idx, None]
        min_scores = min_scores[query_idx, None]
        pair_mask = query_norms * norms >= min_scores
        local_thresholds = (min_scores / np.maximum(query_norms * norms[0], 1))[:, 0]
        if (use_coord_bounds := local_thresholds >= _COORDINATE_THRESHOLD).any():
            unit_queries = (
                self._vectors[query_idx[use_coord_bounds]]
                / query_norms[use_coord_bounds]
            )
            unit_candidates = vectors / np.maximum(norms, 1)[:, None]
            pair_mask[use_coord_bounds] &= within_coordinate_bounds(
                unit_queries, unit_candidates, local_thresholds[use_coord_bounds]
            )
        pair_mask &= self._ids[query_idx, None] != ids
        if (unpruned := pair_mask.any(axis=0)).any():
            self._admit(
                query_idx,
                ids[unpruned],
                self._products(
                    query_idx, vectors[unpruned], norms[0], pair_mask[:, unpruned]
                ),
            )
        return len(query_idx) > 0

    def results(self) -> pa.RecordBatch:
        has_score = self._scores > _NO_SCORE
        query_ids = self._ids[np.nonzero(has_score)[0]]
        return pa.record_batch(
            {
                "query": query_ids,
                "id": self._winners[has_score],
                "score": self._scores[has_score],
            }
        )

    def _products(
        self,
        query_idx: np.ndarray,
        vectors: np.ndarray,
        max_norm: float,
        pair_mask: np.ndarray,
    ) -> np.ndarray:
        """Compute exact inner products for ``pair_mask``: pairwise if it is sparse, else by matrix multiplication."""
        query_vectors = self._vectors[query_idx]
        scores = np.full(pair_mask.shape, _NO_SCORE)
        if pair_mask.mean() < _SPARSE_SHARE:
            rows, columns = np.nonzero(pair_mask)
            scores[pair_mask] = np.einsum(
                "ij,ij->i", query_vectors[rows], vectors[columns]
            )
        else:
            exact_dtype = (
                np.float64 if self._lengths.max() * max_norm < 2**52 else np.int64
            )
            np.copyto(
                scores,
                query_vectors.astype(exact_dtype) @ vectors.T.astype(exact_dtype),
                "unsafe",
                pair_mask,
            )
        return scores

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self._scores.shape[1]
        kth_scores = self._scores[query_idx, -1:]
        is_better = (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self._winners[query_idx, -1:])
        )
        if scores.shape[1] > k:
            is_better &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
        rows, columns = np.nonzero(is_better)
        query_rows = np.append(np.repeat(np.arange(len(query_idx)), k), rows)
        all_scores = np.append(self._scores[query_idx], scores[is_better])
        all_ids = np.append(self._winners[query_idx], ids[columns])
        order = np.lexsort((all_ids, -all_scores, query_rows))
        top_k_idx = order[
            np.searchsorted(query_rows[order], np.arange(len(query_idx)))[:, None]
            + np.arange(k)
        ]
        self._scores[query_idx], self._winners[query_idx] = (
            all_scores[top_k_idx],
            all_ids[top_k_idx],
        )
