"""Test splitting against full-text tokenization, and packing against capacity limits and a reference best-fit."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cambist.llm.packing import (
    DOT_PRODUCT,
    RESIDUAL_NORM,
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack,
)
from cambist.llm.pieces import tokenize_and_split
from cambist.llm.queries import PACKING_TOKENIZER
from cambist.llm.vocabularies import get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.rows import collect_sorted_rows


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fuzz_texts = ["".join(rng.choices("aSst'JI.,!1 \ń̌éÉ ", k=30)) for _ in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "a " * 63,
        "a " * 64,
        random_text(rng, 9000),
        "b" * 5000,
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (
                doc_id,
                start // 64,
                start,
                len(ids[start : start + 64]),
                ids[start : start + 64],
            )
            for start in range(0, len(ids), 64)
        ]
    pieces = tokenize_and_split(
        with_conflicting_columns(documents(spark, texts), "key", "length"),
        get_tokenizer_path(name),
        64,
        0,
    )
    assert [
        (*row[:4], unpack_token_ids(row[4])) for row in collect_sorted_rows(pieces)
    ] == expected


@pytest.mark.parametrize("rule", [RESIDUAL_NORM, DOT_PRODUCT])
def test_assigns_each_piece_to_best_fit_sequence_within_capacity(rule):
    capacity, weights, loads, expected = (
        np.array([64, 4, 2048]),
        (1.0, 0.5, 0.25),
        [],
        [],
    )
    lengths = np.random.default_rng(0).integers(1, 45, 200)

    def compute_fit_cost(load, demand):
        terms = (
            (capacity - load - demand) ** 2 if rule == RESIDUAL_NORM else -load * demand
        )
        return (weights * terms / capacity**2).sum()

    for length in lengths:
        demand = np.array([length, 1, length**2])
        feasible_bins = [
            index
            for index, load in enumerate(loads)
            if (load + demand <= capacity).all()
        ]
        best_bin = min(
            feasible_bins,
            key=lambda index: compute_fit_cost(loads[index], demand),
            default=len(loads),
        )
        loads += [np.zeros(3, int)] * (not feasible_bins)
        expected.append((best_bin, loads[best_bin][0]))
        loads[best_bin] = loads[best_bin] + demand
    assert (
        list(zip(*pack_best_fit(lengths, SequenceCapacity(*capacity), rule, weights)))
        == expected
    )


def test_pooled_packing_is_contiguous_with_high_utilization(spark):
    lengths = (
        np.random.default_rng(1)
        .lognormal(6, 1, 3000)
        .clip(1, 2048)
        .astype(int)
        .tolist()
    )
    pieces = with_conflicting_columns(
        spark.createDataFrame(enumerate(lengths), "id long, length long"),
        "offset",
        "pool",
        "row",
    )
    packed = collect_sorted_rows(
        pack(pieces, pool_pieces=1000), "sequence_id", "offset", "length", "id"
    )
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length, _ in packed:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(row[3] for row in packed) == list(range(3000))
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= 1.01 * sum(lengths) / 2048
    )


def test_packs_null_oversized_and_duplicate_pieces(spark):
    pieces = spark.createDataFrame([(None,), (11,), (5,), (5,)], "length long")
    assert collect_sorted_rows(pack(pieces, SequenceCapacity(10))) == [
        (None, 1, 10),
        (5, 1, 0),
        (5, 1, 5),
        (11, 0, 0),
    ]
    assert (
        pack(
            tokenize_and_split(
                documents(spark, []), get_tokenizer_path(PACKING_TOKENIZER), 8, 0
            )
        ).collect()
        == []
    )


def test_assemble_sequences_concatenates_pieces(spark):
    df = documents(
        spark, ["one two", "one two", None, "a b c d e f g h i"], [1, 1, None, 2]
    )
    packed = pack(
        tokenize_and_split(df, get_tokenizer_path(PACKING_TOKENIZER), 8, 0),
        SequenceCapacity(8),
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert sorted(
        len(unpack_token_ids(row.token_ids)) for row in sequences.values()
    ) == [1, 8, 8]
    for piece in packed.collect():
        assert piece.offset in sequences[piece.sequence_id].boundaries
        assert unpack_token_ids(sequences[piece.sequence_id].token_ids)[piece.offset :][
            : piece.length
        ] == unpack_token_ids(piece.token_ids)
