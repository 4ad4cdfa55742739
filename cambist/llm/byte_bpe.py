"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids are packed into one binary value per document, four little-endian bytes per id. This matches
the layout that training data loaders memory-map, and lets Spark transfer ids without per-element overhead.
Neither encoding nor decoding requires a shuffle.
"""

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from cambist.llm.batches import make_batched_udf, sanitize_text
from cambist.llm.vocabularies import SharedVocabulary

# Pre-tokenization pattern. Each match is BPE-encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that always end a pre-token: before the whitespace after a word, and between a letter or
# digit and punctuation. Only characters classified the same way in every Unicode version are listed.
_SAFE_BOUNDARY_RE = regex.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[0-9A-Za-z\u3041-\u3093\u4E00-\u9FA5])[!-/:-@、。，]"
)
_PRETOKEN_RE = regex.compile(SPLIT_PATTERN)

CHUNK_CHARACTERS = 2**16


def encode(
    documents_df: DataFrame,
    rank_file: str,
    text_col: str = "text",
    chunk_size: int = CHUNK_CHARACTERS,
) -> DataFrame:
    """Tokenize ``text_col`` into ``token_ids`` and ``n_tokens``, replacing any existing columns with those names.

    Null text is treated as empty and produces no tokens. Special token strings are encoded as ordinary text.
    Long text is encoded in chunks of about ``chunk_size`` characters, split only where the ids are unaffected.
    Rows are processed independently, so duplicates are preserved and empty input produces empty output.
    """
    codec = SharedVocabulary(documents_df.sparkSession, rank_file, _Codec)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [codec.get().encode(text, chunk_size) for text in texts.to_pylist()],
            pa.binary(),
        )

    # Mark the UDF nondeterministic so Spark does not inline it into every downstream UDF that reads the ids.
    encode_udf = make_batched_udf(encode_batch, "binary").asNondeterministic()
    encoded_df = documents_df.withColumn(
        "token_ids", encode_udf(sanitize_text(text_col))
    )
    return encoded_df.withColumn(
        "n_tokens", (octet_length("token_ids") / 4).cast("long")
    )


def decode(
    encoded_df: DataFrame, rank_file: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, replacing any existing column with that name.

    The output need not be valid UTF-8, so any slice of a document's ids can be decoded. Null input decodes
    to empty bytes. The job fails if an id is missing from the rank file.
    """
    codec = SharedVocabulary(encoded_df.sparkSession, rank_file, _Codec)

    def decode_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [codec.get().decode(token_ids or b"") for token_ids in batch.to_pylist()],
            pa.binary(),
        )

    return encoded_df.withColumn(
        "decoded", make_batched_udf(decode_batch, "binary")(token_ids_col)
    )


def iter_safe_chunks(text: str, chunk_size: int) -> Iterator[str]:
    """Yield chunks of text, splitting at the first safe pre-token boundary after every ``chunk_size`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY_RE.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Codec:
    def __init__(self, rank_data: bytes):
        lines = filter(None, map(bytes.split, rank_data.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def encode(self, text: str, chunk_size: int) -> bytes:
        chunks = iter_safe_chunks(text, chunk_size)
        return b"".join(
            np.asarray(self._ids(chunk), "<u4").tobytes() for chunk in chunks if chunk
        )

    def decode(self, token_ids: bytes) -> bytes:
        return self._encoding(SPLIT_PATTERN).decode_bytes(
            np.frombuffer(token_ids, "<u4").tolist()
        )

    def _ids(self, chunk: str) -> np.ndarray | list[int]:
        if len(chunk) <= 2 * CHUNK_CHARACTERS:
            return self._encoding(SPLIT_PATTERN).encode_to_numpy(
                chunk, disallowed_special=()
            )
        # A chunk this long can overflow tiktoken's regex backtracking stack, so pre-tokenize it here instead.
        no_split_encoding = self._encoding(r"(?s).+")
        return [
            token
            for match in _PRETOKEN_RE.finditer(chunk)
            for token in no_split_encoding.encode_ordinary(match[0])
        ]

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[pattern]
