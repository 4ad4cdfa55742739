"""Near-duplicate detection for embeddings using a pivot-permutation index.

Each vector's signature is the ordered list of its nearest reference points, or *pivots*, and the vector is
added to the inverted lists of the first few. Two vectors in the same list form a candidate pair if their
signatures share enough pivots, and candidates are verified by exact cosine similarity. A pair is counted only
in the first list containing both vectors, and edge counts are aggregated locally, so pairs are never shuffled.

Dense clusters are handled efficiently. Identical vectors are deduplicated and indexed once with a count.
Vectors within half the threshold angle of a pivot form its *core*; they all match by the triangle inequality
and need no pairwise comparison. The remaining comparisons in a long inverted list are split into tiles.

Vectors are shuffled only twice, for deduplication and for tiling, and single-precision vectors are
upcast only within tasks. All other stages use a 128-bit fingerprint instead of the vector.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from cambist.llm.batches import map_groups
from cambist.llm.components import connected_components, find_local_roots
from cambist.llm.groups import (
    TILE_KEYS,
    compute_group_totals,
    replicate_to_tiles,
    join_group_totals,
    sample_rows,
)
from cambist.llm.vectors import is_finite, to_padded_matrix
from cambist.session import checkpoint

_ASSIGNMENT_BATCH_SIZE = 512
_CORE_MARGIN = 1e-9


class PivotIndex(NamedTuple):
    """Configuration for the pivot-permutation index.

    For ``n`` vectors, up to ``4 * sqrt(n)`` pivots, capped at ``max_pivots``, are chosen from a sample twice that size.
    A signature has ``described`` pivots, and the vector is indexed under the first ``listed``. Candidate pairs must
    share at least ``min_shared`` pivots. Each tile compares a pair of blocks of about ``block_rows`` rows each.
    """

    max_pivots: int = 8192
    described: int = 24
    listed: int = 6
    min_shared: int = 6
    block_rows: int = 512


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Match and cluster vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row with ``id_col`` (an integer), ``n_links`` (the number of other rows matched directly),
    ``component_id`` (the smallest id in the component) and ``kept`` (whether it has that id). Other columns are dropped.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, have no matches,
    and vectors of different dimensions never match. Duplicate rows match each other, and rows with the same
    id belong to the same component. A row with a null id has no matches, has a null component and is kept.
    Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and at most at 1.")
    vectors_df = embeddings_df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    if dict(vectors_df.dtypes)["vector"] != "array<float>":
        vectors_df = vectors_df.withColumn(
            "vector", col("vector").cast("array<double>")
        )
    is_valid = (
        col("id").isNotNull()
        & is_finite(col("vector"))
        & exists("vector", lambda x: x != 0)
    )
    distinct_df = compute_group_totals(
        vectors_df.filter(is_valid), "vector", F.min("id").alias("first")
    )
    indexed_df = _assign_pivots(
        distinct_df, _choose_pivots(distinct_df, threshold, index), threshold, index
    )
    matches_df = checkpoint(
        _search_inverted_lists(indexed_df, threshold, index).unionByName(
            _link_within_sides(indexed_df)
        )
    )

    match_counts_df = matches_df.groupBy("number").agg(F.sum("links").alias("n_links"))
    totals_df = checkpoint(
        indexed_df.select("number", _fingerprint(), "group_size", "first").join(
            match_counts_df, "number"
        )
    )
    fingerprints_df = checkpoint(
        vectors_df.select("id", is_valid.alias("usable"), _fingerprint())
    )
    valid_df = join_group_totals(
        fingerprints_df.filter("usable"), totals_df, "fingerprint", ["id"]
    )
    valid_df = checkpoint(valid_df.select("id", "first", "n_links"))
    forest = connected_components(
        matches_df.select("first", "root").union(valid_df.select("id", "first"))
    )
    invalid_df = fingerprints_df.filter(~col("usable")).select(
        "id", lit(0).alias("n_links")
    )
    return forest.find(
        valid_df.drop("first").unionByName(invalid_df),
        "id",
        "component_id",
        ["n_links"],
    ).select(
        col("id").alias(id_col),
        "n_links",
        "component_id",
        expr("id <=> component_id").alias("kept"),
    )


def _fingerprint() -> Column:
    """Compute a 128-bit fingerprint of ``vector`` from two hashes with different seeds."""
    hashes = [xxhash64(lit(seed), "vector").alias(seed) for seed in ("high", "low")]
    return struct(*hashes).alias("fingerprint")


def _choose_pivots(
    distinct_df: DataFrame, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Select sampled unit vectors more than twice the threshold angle apart, so a dense cluster yields only one pivot."""
    target_count = min(math.ceil(4 * math.sqrt(distinct_df.count())), index.max_pivots)
    if not target_count:
        return np.ones((1, 1))
    sample = (
        sample_rows(distinct_df.select("vector"), xxhash64("vector"), 2 * target_count)
        .toArrow()
        .sort_by("draw_order")
    )
    candidates = _l2_normalize(to_padded_matrix(sample["vector"].combine_chunks()))
    pivots = np.empty((target_count, candidates.shape[1]))
    num_pivots = 0
    for candidate in candidates:
        if (
            num_pivots < target_count
            and (pivots[:num_pivots] @ candidate < 2 * threshold**2 - 1).all()
        ):
            pivots[num_pivots] = candidate
            num_pivots += 1
    return pivots[:num_pivots]


def _assign_pivots(
    distinct_df: DataFrame, pivots: np.ndarray, threshold: float, index: PivotIndex
) -> DataFrame:
    """Assign each vector a unique ``number``, its ``nearest`` pivots and a ``side`` (its core id, or else a unique id)."""
    pivots_broadcast = distinct_df.sparkSession.sparkContext.broadcast(pivots)
    signature_size = min(index.described, len(pivots))
    core_threshold = math.sqrt((1 + threshold) / 2) + _CORE_MARGIN

    def compute_batch_signatures(vectors: pa.Array) -> pa.Array:
        normalized = _l2_normalize(to_padded_matrix(vectors))[
            :, : pivots_broadcast.value.shape[1]
        ]
        similarities = normalized @ pivots_broadcast.value[:, : normalized.shape[1]].T
        nearest = np.argpartition(-similarities, signature_size - 1, axis=1)[
            :, :signature_size
        ]
        nearest = np.take_along_axis(
            nearest,
            np.argsort(-np.take_along_axis(similarities, nearest, 1), axis=1),
            1,
        )
        signatures = pa.ListArray.from_arrays(
            np.arange(len(normalized) + 1) * signature_size,
            nearest.astype(np.int32).ravel(),
        )
        return pa.StructArray.from_arrays(
            [signatures, similarities.max(axis=1) >= core_threshold],
            ["nearest", "in_core"],
        )

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _ASSIGNMENT_BATCH_SIZE)
        return pa.concat_arrays(
            [
                compute_batch_signatures(
                    vectors[start : start + _ASSIGNMENT_BATCH_SIZE]
                )
                for start in starts
            ]
        )

    signature = arrow_udf(compute_signatures, "nearest array<int>, in_core boolean")(
        "vector"
    )
    indexed_df = distinct_df.withColumn("about", signature).withColumn(
        "number", monotonically_increasing_id()
    )
    core_id = _inverted_list_id(col("about.nearest")[0])
    side_id = when(col("about.in_core"), core_id).otherwise(-1 - col("number"))
    return checkpoint(
        indexed_df.select(
            "number",
            "first",
            "vector",
            "group_size",
            "about.nearest",
            side_id.alias("side"),
        )
    )


def _inverted_list_id(pivot: Column) -> Column:
    """Combine the vector dimension and pivot into an id, so each dimension has separate inverted lists."""
    return shiftleft(size("vector").cast("long"), 32) + pivot


def _link_within_sides(indexed_df: DataFrame) -> DataFrame:
    """Match each vector with its exact duplicates and the other vectors in its core."""
    members_df = indexed_df.select(
        "number", "first", "side", col("group_size").alias("copies")
    )
    totals_df = compute_group_totals(
        members_df,
        "side",
        (F.sum("copies") - 1).alias("links"),
        F.min("first").alias("root"),
    )
    return join_group_totals(members_df, totals_df, "side", ["number"]).select(
        "number", "first", "root", "links"
    )


def _search_inverted_lists(
    indexed_df: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    postings_df = indexed_df.withColumnRenamed("group_size", "copies")
    postings_df = postings_df.withColumn(
        "pivot", explode(F.slice("nearest", 1, index.listed))
    )
    postings_df = postings_df.withColumn("group", _inverted_list_id(col("pivot")))
    tiles_df = replicate_to_tiles(
        postings_df, "number", lit(1), index.block_rows, few_groups=True
    )
    link_tile = partial(_link_tile, threshold=threshold, index=index)
    return map_groups(
        tiles_df, TILE_KEYS, link_tile, "number long, first long, root long, links long"
    )


def _link_tile(
    tile: pa.RecordBatch, threshold: float, index: PivotIndex
) -> pa.RecordBatch:
    """Return the number of matching rows and the local component root for each matched vector in a tile."""
    block_ids, side_ids, row_counts, ids = (
        tile[name].to_numpy() for name in ("block", "side", "copies", "first")
    )
    left, right = (
        np.flatnonzero(block_ids == tile[block_col][0].as_py())
        for block_col in ("left", "right")
    )
    nearest = to_padded_matrix(tile["nearest"])
    earlier_lists = np.where(
        nearest[:, : index.listed] < tile["pivot"][0].as_py(),
        nearest[:, : index.listed],
        -1,
    )
    candidate_mask = _count_shared_pivots(nearest[left], nearest[right]) >= min(
        index.min_shared, nearest.shape[1]
    )
    candidate_mask &= (
        _count_shared_pivots(earlier_lists[left], earlier_lists[right]) == 0
    )
    candidate_mask &= side_ids[left, None] != side_ids[right]
    candidate_mask &= (block_ids[left, None] != block_ids[right]) | (
        left[:, None] < right
    )

    row_mask = candidate_mask.any(axis=1)
    column_mask = candidate_mask.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    vectors = _rescale(to_padded_matrix(tile["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    similarities = vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
    matches = np.nonzero(
        candidate_mask[row_mask][:, column_mask] & (similarities >= threshold)
    )
    src, dst = left[matches[0]], right[matches[1]]
    match_counts = np.bincount(
        np.append(src, dst), row_counts[np.append(dst, src)], len(tile)
    ).astype(np.int64)
    roots = ids[find_local_roots(len(tile), src, dst)]
    return pa.record_batch(
        {"number": tile["number"], "first": ids, "root": roots, "links": match_counts}
    ).filter(match_counts > 0)


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots that each row of ``left`` shares with each row of ``right``, ignoring the -1 sentinel."""
    membership = np.zeros(
        (max(left.max(initial=0), right.max(initial=0)) + 2, len(right)), np.uint8
    )
    membership[right, np.arange(len(right))[:, None]] = 1
    membership[-1] = 0
    return sum(
        (membership[pivots] for pivots in left.T),
        np.zeros((len(left), len(right)), np.uint16),
    )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Upcast rows to float64 and scale them exactly by powers of two to avoid overflow or underflow when squaring."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
