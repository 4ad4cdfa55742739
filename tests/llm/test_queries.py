"""Test the built-in queries on the sample tables against reference SQL or Python implementations."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pytest
from pyarrow import parquet
from tokenizers import Tokenizer

from cambist.llm import queries
from cambist.llm.vocabularies import get_tokenizer_path
from cambist.queries.catalog import get_reference_sql
from cambist.sources.datasets import dataset_path
from tests.compare import assert_same_table
from tests.llm.corpora import make_plain_encoding
from tests.rows import collect_sorted_rows


def read_texts(data_dir):
    table = parquet.read_table(dataset_path(data_dir, "documents"))
    return sorted((row["doc_id"], row["text"]) for row in table.to_pylist())


@pytest.fixture(scope="module")
def texts(data_dirs):
    return read_texts(data_dirs["small"])


def sha256_hex(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "query",
    [
        queries.pivot_embedding_dedup,
        queries.suffix_array_dedup,
        queries.norm_bucketed_top_k,
        queries.superminhash_dedup,
    ],
)
def test_query_matches_reference_sql(spark, data_dirs, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(dataset_path(data_dirs["small"], name)).create_view(
                name
            )
        assert_same_table(
            query(spark, data_dirs["small"]).toArrow(),
            connection.sql(get_reference_sql(query)).to_arrow_table(),
        )


def test_bpe_round_trip_digests_match_reference(spark, data_dirs, texts):
    encode = make_plain_encoding().encode_to_numpy
    encoded = [
        (doc_id, encode(text).astype("<u4"), text.encode()) for doc_id, text in texts
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(ids), sha256_hex(data))
        for doc_id, ids, data in encoded
    ]
    assert (
        collect_sorted_rows(queries.byte_bpe_round_trip(spark, data_dirs["small"]))
        == expected
    )


def test_packed_piece_checksums_match_reference(spark, data_dirs, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        ]
    packed = queries.vector_best_fit_packing(spark, data_dirs["small"])
    assert collect_sorted_rows(packed, "doc_id", "start", "ids_crc32") == expected


def test_secret_scan_counts_and_digests_match_spans(spark, data_dirs):
    results = sorted(
        queries.multipart_secret_scan(spark, data_dirs["medium"]).collect()
    )
    assert any(row.n_assign for row in results)
    for row, (_, text) in zip(results, read_texts(data_dirs["medium"]), strict=True):
        strong_spans = re.findall(r"\b(?:assign|access|hex):[0-9:]+", row.spans)
        hex_spans = [
            f"hex:{match.start()}:{match.end()}"
            for match in re.finditer("[0-9a-f]{24,}", text)
        ]
        assert [span for span in strong_spans if span.startswith("hex")] == hex_spans
        assert (row.n_hex, row.n_assign + row.n_access + row.n_hex) == (
            len(hex_spans),
            len(strong_spans),
        )
        assert row.base_sha256 == sha256_hex(",".join(strong_spans).encode())
