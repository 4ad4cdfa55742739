"""Near-duplicate detection using SuperMinHash (Ertl, 2017), LSH banding, verification and union-find.

Documents whose signatures match in a band share a bucket. Buckets are never expanded into all pairs:

1. Each member is verified against the bucket's smallest id, and the edges are merged into connected
   components. This resolves duplicate clusters of any size in linear time.
2. If a bucket still spans multiple components, all of its members from different components are
   compared in tiles of bounded size, so no match within a bucket is missed.

Edges are always verified on the full shingle sets, and a tile emits fewer edges than it has members.
Texts are assigned to tiles by *version*, a hash of key and text, so a key with many texts causes no skew.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from cambist.llm.batches import map_groups, counts_to_offsets, make_batched_udf
from cambist.llm.components import Forest, connected_components
from cambist.llm.fingerprints import GOLDEN_GAMMA, hash_ngrams, mix64, hash_words
from cambist.llm.groups import (
    TILE_KEYS,
    compute_group_totals,
    replicate_to_tiles,
    join_group_totals,
    release_shuffles,
)
from cambist.operators.lookup import lookup_join
from cambist.session import checkpoint

_BAND_SLOTS = 5
_UNSET = np.iinfo(np.uint64).max
_ELEMENTS_AT_ONCE = 2**16
_SEAT_WEIGHT = 256


def find_near_duplicate_groups(
    documents_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    false_negative_rate: float = 1e-6,
    block_shingles: int = 2**17,
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased, and shingles are identified by 64-bit
    hashes. The band count is chosen so that a pair at the threshold is missed with probability at most
    ``false_negative_rate``. Each input row yields ``key`` (an integer), ``n_shingles``, ``component_id`` (the
    smallest key in its component) and ``kept`` (whether the row has that key); other columns are dropped.

    A text shorter than a shingle counts as one shingle. A null or blank text has no shingles and never
    matches. Rows that share a key form one document, which can match through any of its texts. A row with
    a null key never matches, has a null component and is kept. Empty input produces empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie above 0 and at most at 1, and a shingle needs a word."
        )
    texts = documents_df.select(
        col(key).cast("long").alias("doc"),
        coalesce(col(text).cast("string"), lit("")).alias("text"),
    ).withColumn("version", xxhash64("doc", "text"))
    compute_sketch = partial(
        _sketch,
        shingle_words=shingle_words,
        bands=compute_band_count(threshold, false_negative_rate),
    )
    sketch_udf = make_batched_udf(
        compute_sketch, "n_shingles long, buckets array<long>"
    )
    nested_sketches_df = texts.select(
        "doc", "version", sketch_udf("text").alias("sketch")
    )
    sketches_df = checkpoint(nested_sketches_df.select("doc", "version", "sketch.*"))
    members_df = _get_bucket_members(sketches_df)
    candidate_versions_df = checkpoint(members_df.select("version").distinct())
    candidate_texts_df = checkpoint(
        lookup_join(
            texts, candidate_versions_df, ["version"], ["doc"], "semi"
        ).distinct()
    )
    release_shuffles(documents_df.sparkSession)
    link_tile = partial(
        _link_tile,
        shingle_words=shingle_words,
        threshold=Fraction(threshold).limit_denominator(10**6),
    )

    def verify_candidates(candidates_df: DataFrame) -> DataFrame:
        tiles_df = replicate_to_tiles(
            candidates_df, "version", col("n_shingles") + _SEAT_WEIGHT, block_shingles
        )
        return map_groups(
            tiles_df.join(candidate_texts_df.hint("merge"), "version"),
            TILE_KEYS,
            link_tile,
            "node long, root long",
        )

    is_pivot = (col("version") == col("pivot")).cast("long")
    pivot_groups_df = members_df.select(
        col("pivot").alias("group"), is_pivot.alias("side"), "version", "n_shingles"
    )
    forest = connected_components(
        verify_candidates(checkpoint(pivot_groups_df.distinct()))
    )
    if not (unresolved_df := _get_unresolved_candidates(members_df, forest)).isEmpty():
        forest = connected_components(
            verify_candidates(unresolved_df).unionByName(forest.parents)
        )
    return forest.find(
        sketches_df.drop("buckets"), "doc", "component_id", ["version"]
    ).select(
        col("doc").alias(key),
        "n_shingles",
        "component_id",
        expr("doc <=> component_id").alias("kept"),
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one full row per group from ``find_near_duplicate_groups``, plus all rows with a null key.

    The row with the smallest key is kept, with ties going to the text that sorts last.
    Only dropped or repeated keys are looked up, so other rows avoid a shuffle as long as those keys fit in a broadcast.
    """
    groups_df = find_near_duplicate_groups(
        documents_df, shingle_words, threshold, key, text
    )
    keep_flags_df = groups_df.select(col(key).alias("doc"), "kept").dropna()
    has_rows_to_drop = ~col("kept") | (col("group_size") > 1)
    duplicate_keys_df = compute_group_totals(
        keep_flags_df, "doc", F.max("kept").alias("kept"), keep=has_rows_to_drop
    )
    release_shuffles(documents_df.sparkSession)
    keyed_df = documents_df.select(
        col(key).cast("long").alias("doc"), struct("*").alias("row")
    )
    unaffected_df = lookup_join(
        keyed_df, duplicate_keys_df.select("doc"), ["doc"], ["doc"], "anti"
    )
    repeated_df = lookup_join(
        keyed_df,
        duplicate_keys_df.filter("kept").select("doc"),
        ["doc"],
        ["doc"],
        "semi",
    )
    # Wrap the text in a struct so that max_by does not skip null texts.
    last_row = max_by("row", struct(col("row")[text])).alias("row")
    return unaffected_df.unionByName(repeated_df.groupBy("doc").agg(last_row)).select(
        "row.*"
    )


def compute_band_count(threshold: float, false_negative_rate: float) -> int:
    """Return the band count at which a pair at the threshold is missed with probability at most ``false_negative_rate``."""
    return (
        1
        if threshold == 1
        else math.ceil(
            math.log(false_negative_rate) / math.log1p(-(threshold**_BAND_SLOTS))
        )
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, along with the count per text."""
    hashes, counts = hash_ngrams(*hash_words(pc.ascii_lower(texts)), shingle_words)
    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return hashes[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))


def super_minhash(
    elements: np.ndarray, sizes: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute one signature per set. Each value holds a rank in its high 32 bits and a random fraction in its low 32.

    Each element seeds a permutation of the slots and generates a rank-j value for the j-th slot. Since one
    element cannot give low values to many slots, estimates have lower variance than with independent hashes.
    A set terminates early once the next rank cannot lower any of its slots.
    """
    signatures = np.full((len(sizes), num_slots), _UNSET)
    all_set_ids = np.repeat(np.arange(len(sizes)), sizes)
    for start in range(0, len(elements), _ELEMENTS_AT_ONCE):
        states = elements[start : start + _ELEMENTS_AT_ONCE]
        set_ids = all_set_ids[start : start + _ELEMENTS_AT_ONCE]
        permutations = np.tile(
            np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(states)
        )
        offsets = np.arange(len(states)) * num_slots
        active_sets = np.unique(set_ids)
        is_active = np.ones(len(sizes), bool)
        for rank in range(num_slots):
            states = states + GOLDEN_GAMMA
            random_bits = mix64(states)
            swap_indices = (
                offsets
                + rank
                + ((random_bits >> 32) * (num_slots - rank) >> 32).view(np.int64)
            )
            np.minimum.at(
                signatures.reshape(-1),
                set_ids * num_slots + permutations[swap_indices],
                (random_bits & 0xFFFFFFFF) | rank << 32,
            )
            permutations[swap_indices] = permutations[offsets + rank]
            is_active[active_sets] = can_improve = (
                signatures[active_sets].max(axis=1) >> 32 > rank
            )
            if not can_improve.any():
                break
            if not can_improve.all():
                mask = is_active[set_ids]
                states = states[mask]
                set_ids = set_ids[mask]
                offsets = offsets[mask]
                active_sets = active_sets[can_improve]
    return signatures


def _sketch(texts: pa.Array, shingle_words: int, bands: int) -> pa.Array:
    """Return each text's shingle count and bucket keys: a hash of the full shingle set, then one hash per band."""
    elements, sizes = build_shingle_sets(texts, shingle_words)
    signatures = super_minhash(elements, sizes, bands * _BAND_SLOTS)
    slot_hashes = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(elements))[counts_to_offsets(sizes)]
    buckets = np.column_stack(
        [
            np.diff(prefix_sums),
            slot_hashes.reshape(len(sizes), bands, _BAND_SLOTS).sum(axis=2),
        ]
    )
    bucket_lists = pa.ListArray.from_arrays(
        np.arange(len(sizes) + 1) * (bands + 1), buckets.view(np.int64).ravel()
    )
    return pa.StructArray.from_arrays([sizes, bucket_lists], ["n_shingles", "buckets"])


def _get_bucket_members(sketches_df: DataFrame) -> DataFrame:
    """Return the members of all non-singleton buckets, with the bucket's size and the version of its ``pivot``."""
    members_df = sketches_df.filter(
        (col("n_shingles") > 0) & col("doc").isNotNull()
    ).select(
        "doc",
        "version",
        "n_shingles",
        col("buckets")[0].alias("content"),
        explode("buckets").alias("bucket"),
    )
    buckets_df = compute_group_totals(
        members_df,
        "bucket",
        min_by("version", "doc").alias("pivot"),
        keep=col("group_size") > 1,
    )
    return checkpoint(join_group_totals(members_df, buckets_df, "bucket", ["version"]))


def _get_unresolved_candidates(members_df: DataFrame, forest: Forest) -> DataFrame:
    """Return one candidate per distinct shingle set from the buckets that span multiple components.

    Buckets with the same smallest component form one group, so most pairs are compared once rather than once per band.
    """
    labeled_df = forest.find(
        members_df.filter(col("group_size") > 2).drop("group_size"),
        "doc",
        "side",
        ["version"],
    )
    unresolved_buckets_df = compute_group_totals(
        labeled_df,
        "bucket",
        F.min("side").alias("group"),
        F.max("side").alias("last"),
        keep=expr("`group` < last"),
    )
    candidate_groups = join_group_totals(
        labeled_df, unresolved_buckets_df, "bucket", ["version"]
    ).groupBy("group", "side", "content", "n_shingles")
    return checkpoint(
        candidate_groups.agg(F.min("version").alias("version")).drop("content")
    )


def _link_tile(
    tile: pa.RecordBatch, shingle_words: int, threshold: Fraction
) -> pa.RecordBatch:
    """Cluster similar documents across a tile's two blocks and map each non-root document to its cluster's smallest id."""
    doc_ids, sides, blocks = (
        tile[name].to_numpy() for name in ("doc", "side", "block")
    )
    elements, sizes = build_shingle_sets(tile["text"], shingle_words)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    is_candidate, bitsets = _build_shared_bitsets(elements, sizes, min_overlap)
    doc_ids, sides, blocks, sizes, min_overlap = (
        column[is_candidate] for column in (doc_ids, sides, blocks, sizes, min_overlap)
    )
    roots = doc_ids.copy()
    is_pending = blocks == tile["right"][0].as_py()
    for i in np.flatnonzero(blocks == tile["left"][0].as_py()):
        is_pending[i] = False
        needs_comparison = is_pending & (sides != sides[i]) & (roots != roots[i])
        if not len(
            candidates := np.flatnonzero(
                needs_comparison & (sizes >= min_overlap[i]) & (min_overlap <= sizes[i])
            )
        ):
            continue
        nonzero_words = np.flatnonzero(bitsets[i])
        overlap = np.bitwise_count(
            bitsets[candidates[:, None], nonzero_words] & bitsets[i, nonzero_words]
        ).sum(axis=1, dtype=np.int64)
        is_similar = (
            overlap * threshold.denominator
            >= (sizes[i] + sizes[candidates] - overlap) * threshold.numerator
        )
        if is_similar.any():
            roots_to_merge = np.append(roots[candidates[is_similar]], roots[i])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.record_batch(
        {"node": doc_ids[roots != doc_ids], "root": roots[roots != doc_ids]}
    )


def _build_shared_bitsets(
    elements: np.ndarray, sizes: np.ndarray, min_overlap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the sets with at least ``min_overlap`` elements found in other sets, and bitsets of those elements."""
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    codes = pa.array(elements).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    is_candidate = (
        np.bincount(set_ids[is_shared[codes]], minlength=len(sizes)) >= min_overlap
    )
    mask = is_shared[codes] & is_candidate[set_ids]
    rows = (np.cumsum(is_candidate) - 1)[set_ids[mask]]
    columns = (np.cumsum(is_shared) - 1)[codes[mask]]
    bitsets = np.zeros((is_candidate.sum(), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets.reshape(-1),
        rows * bitsets.shape[1] + (columns >> 6),
        np.uint64(1) << (columns & 63).view(np.uint64),
    )
    return is_candidate, bitsets
