"""Test near-duplicate grouping against brute force, and signatures against the published SuperMinHash algorithm."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cambist.llm import minhash
from cambist.llm.batches import map_groups
from cambist.llm.fingerprints import GOLDEN_GAMMA, mix64
from cambist.llm.minhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    super_minhash,
)
from cambist.operators.lookup import BROADCAST_LIMIT_CONF
from cambist.session import setting
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.rows import collect_sorted_rows


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_dedup(texts, size, percent):
    shingle_sets = [shingles(text, size) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
    ]
    roots = reference_connected_components(list(range(len(texts))), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


@pytest.mark.parametrize(
    "size, percent, block_shingles", [(3, 85, 5000), (5, 80, 2**17)]
)
def test_groups_match_brute_force_near_threshold(spark, size, percent, block_shingles):
    rng = random.Random(size)
    base = random_text(rng, 150)
    footer = random_text(rng, 80)
    long_text = random_text(rng, 80_000)
    edit_chain = [random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    words = random_text(rng, 99 + size).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            "Two Words",
            "two\twords",
            "É",
            "é",
            long_text,
            apply_random_edits(rng, long_text, 100),
            *edit_chain,
        ],
        *[
            " ".join(words[: num_shingles + size - 1])
            for num_shingles in (100, percent)
        ],
        *[apply_random_edits(rng, base, rng.randrange(1, 6)) for _ in range(90)],
        *[apply_random_edits(rng, base, 9)] * 30,
        *[f"{random_text(rng, rng.randrange(5, 30))} {footer}" for _ in range(40)],
    ]
    rng.shuffle(texts)
    df = with_conflicting_columns(documents(spark, texts), "doc", "kept", "group")
    groups = find_near_duplicate_groups(
        df, size, percent / 100, block_shingles=block_shingles
    )
    assert collect_sorted_rows(groups) == brute_force_dedup(texts, size, percent)


def test_skewed_key_does_not_create_oversized_tiles(spark, monkeypatch):
    max_tile_sizes = []

    def spy_map_groups(tiles, keys, *args):
        max_tile_sizes.append(
            tiles.groupBy(*keys).count().agg(F.max("count")).first()[0]
        )
        return map_groups(tiles, keys, *args)

    monkeypatch.setattr(minhash, "map_groups", spy_map_groups)
    rng = random.Random(0)
    hot_key_texts = [random_text(rng, 100) for _ in range(200)]
    unrelated_text = random_text(rng, 100)
    other_docs = {
        1: f"{hot_key_texts[0]} more",
        8: f"{hot_key_texts[199]} more",
        9: unrelated_text,
        10: unrelated_text,
    }
    df = documents(
        spark,
        [*hot_key_texts, *[hot_key_texts[0]] * 200, *other_docs.values()],
        [*[7] * 400, *other_docs],
    )
    groups = find_near_duplicate_groups(df).groupBy("doc_id", "component_id").count()
    assert collect_sorted_rows(groups) == [
        (1, 1, 1),
        (7, 1, 400),
        (8, 1, 1),
        (9, 9, 1),
        (10, 9, 1),
    ]
    assert max_tile_sizes == [2]


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_keeps_one_row_per_group_and_preserves_columns(spark, broadcast_limit):
    texts = ["a b", "A B", "c", "c", "d", None, None, None, None, "a b"]
    ids = [2, 1, 3, 3, 3, 3, 4, 4, 5, None]
    df = with_conflicting_columns(
        documents(spark, texts, ids), "doc", "row", "place", "kept", "version"
    )
    with setting(spark, BROADCAST_LIMIT_CONF, broadcast_limit):
        deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "a b"),
        (1, "A B"),
        (3, "d"),
        (4, None),
        (5, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_early_termination_matches_full_permutation_signatures():
    num_slots = 16
    set_sizes = np.array([1, 0, 3, 200])
    elements = np.random.default_rng(0).integers(0, 2**63, set_sizes.sum(), np.uint64)
    expected = np.full((len(set_sizes), num_slots), 2**64 - 1, np.uint64)
    for set_id, element in zip(np.repeat(range(len(set_sizes)), set_sizes), elements):
        permutation = list(range(num_slots))
        for rank, draw in enumerate(
            mix64(
                element + GOLDEN_GAMMA * np.arange(1, num_slots + 1, dtype=np.uint64)
            ).tolist()
        ):
            swap_index = rank + (draw >> 32) * (num_slots - rank) // 2**32
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            expected[set_id, permutation[rank]] = min(
                expected[set_id, permutation[rank]], rank << 32 | draw % 2**32
            )
    assert np.array_equal(super_minhash(elements, set_sizes, num_slots), expected)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(0, 2**63, (1000, 40), np.uint64)
    signatures_a, signatures_b = (
        super_minhash(subset.ravel(), np.full(1000, 30), 120)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (signatures_a == signatures_b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 120
