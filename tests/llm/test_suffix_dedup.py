"""Test substring deduplication against a brute-force sliding-window count."""

import random
from collections import Counter
from itertools import groupby

import pytest

from cambist.llm.disk_queue import SpillConfig
from cambist.llm.suffix_dedup import (
    SPILL_DIR_CONF,
    remove_duplicate_substrings,
    deduplicate_text_column,
)
from cambist.session import setting
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.rows import collect_sorted_rows


def brute_force_dedup(texts, ids, length):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    for doc_id, data in zip(ids, encoded):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        yield doc_id, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        ), sum(removed for removed, _ in groupby(removal_mask))


def assert_matches_brute_force(spark, texts, length, ids=None, **options):
    result = remove_duplicate_substrings(
        documents(spark, texts, ids), length, **options
    ).collect()
    actual = Counter(
        (row.doc_id, bytes(row.kept_bytes), len(row.removed_spans)) for row in result
    )
    assert actual == Counter(brute_force_dedup(texts, ids or range(len(texts)), length))


def test_matches_brute_force_on_duplicates_repeats_and_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    base = random_text(rng, 300)
    passage = random_text(rng, 60)[:200]
    long_text = random_text(rng, 90_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            base,
            base,
            apply_random_edits(rng, base, 5),
            f"A{passage}B",
            f"C{passage}D",
            f"E{passage[:199]}F",
        ],
        *[
            long_text,
            f"{long_text[70_000:120_000]}!{long_text[-300:]}",
            "z" * 200,
            "y" * 201,
            "é" * 3000,
            "abc" * 67,
            "xyw" * 68,
        ],
        (random_text(rng, 40) + "#") * 2,
    ]
    duplicate_text = random_text(rng, 50)
    null_id_text = random_text(rng, 50)
    ids = [*range(len(texts)), 500, 500, 500, None, None]
    texts += [
        duplicate_text,
        duplicate_text,
        random_text(rng, 50),
        null_id_text,
        f"{null_id_text} tail",
    ]
    assert_matches_brute_force(
        spark,
        texts,
        200,
        ids,
        shard_bytes=20_000,
        space=SpillConfig(str(tmp_path), 2**12, 2**12),
    )


def test_splits_skewed_group_from_common_line_without_losing_matches(spark):
    rng = random.Random(2)
    line = random_text(rng, 9)[:30]
    passage = random_text(rng, 12)
    texts = [
        random_text(rng, 5, "ab")
        + rng.choice([line, passage])
        + random_text(rng, 5, "ab")
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, texts, 40, shelf_passages=4)


def test_drops_partial_utf8_characters_and_preserves_other_columns(spark):
    df = with_conflicting_columns(
        documents(spark, ["1 same é", "2 same è", None]),
        "owner",
        "row",
        "kept_text",
        "data",
    )
    deduplicated_df = deduplicate_text_column(df, min_bytes=5)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_rows(deduplicated_df, "text", "kept_text") == [
        (None, "extra"),
        ("1", "extra"),
        ("2", "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_duplicate_substrings(
            with_conflicting_columns(documents(spark, []), "kept_bytes", "windows")
        ).collect()
        == []
    )


def test_rejects_spill_directory_that_cannot_be_memory_mapped(spark):
    with setting(spark, SPILL_DIR_CONF, "hdfs://cluster/spill"), pytest.raises(
        ValueError, match="mounted"
    ):
        remove_duplicate_substrings(documents(spark, []))
