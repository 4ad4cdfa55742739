"""Tokenize documents and split the token ids into pieces that each fit in one training sequence."""

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cambist.llm.batches import (
    flatten_bytes,
    iter_batch_slices,
    concat_ranges,
    sanitize_text,
)
from cambist.llm.fingerprints import find_word_spans
from cambist.llm.vocabularies import SharedVocabulary

_ID_BYTES = 4
_MAX_BATCH_BYTES = 2**22
_MAX_CACHED_WORDS = 2**19
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 2**12
_PROBE_TEXT = " One  TWO,\nthree\t4 it's \r\n Ünï. e.g., end. "


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode each text with a ``tokenizers`` file, append ``eos_id``, and split every ``max_tokens`` tokens.

    The result contains ``key``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``token_ids`` (four little-endian bytes each); other columns are dropped. A null or
    empty text produces one piece containing only ``eos_id``. Each row is treated as a separate document,
    even if its key is null or duplicated. Empty input produces no pieces.
    """
    encoder = SharedVocabulary(documents.sparkSession, tokenizer_path, _CachingEncoder)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], _MAX_BATCH_BYTES):
                encoded = [
                    ids + eos_bytes
                    for ids in encoder.get().encode(batch["text"][row_slice])
                ]
                yield _build_piece_batch(batch["key"][row_slice], encoded, max_tokens)

    texts_df = documents.select(
        col(key).alias("key"), sanitize_text(text).alias("text")
    )
    schema = f"key {texts_df.dtypes[0][1]}, piece int, start long, length long, token_ids binary"
    return texts_df.mapInArrow(tokenize_batches, schema).withColumnRenamed("key", key)


def _build_piece_batch(
    keys: pa.Array, encoded: list[bytes], max_tokens: int
) -> pa.RecordBatch:
    max_bytes = max_tokens * _ID_BYTES
    pieces = pa.array(
        [
            ids[start : start + max_bytes]
            for ids in encoded
            for start in range(0, len(ids), max_bytes)
        ]
    )
    piece_counts = np.array([-(-len(ids) // max_bytes) for ids in encoded])
    piece_indices = concat_ranges(0, piece_counts)
    return pa.record_batch(
        {
            "key": keys.take(np.repeat(np.arange(len(keys)), piece_counts)),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": pc.binary_length(pieces).to_numpy().astype(np.int64) // _ID_BYTES,
            "token_ids": pieces,
        }
    )


def _split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased words, with trailing periods and commas split off, and each text's first word index."""
    data, offsets = flatten_bytes(texts)
    # Skip uppercase letters before a combining mark, which may normalize differently when lowercased.
    is_upper = (data >= ord("A")) & (data <= ord("Z")) & (np.roll(data, -1) < 0x80)
    data = data | (is_upper * np.uint8(0x20))
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    trailing_punct = punct_indices[
        (data[punct_indices - 1] >= ord("a")) & (data[punct_indices - 1] <= ord("z"))
    ]
    starts, lengths = find_word_spans(data, np.concatenate([offsets, trailing_punct]))
    boundaries = np.append(np.column_stack([starts, starts + lengths]), len(data))
    words_and_gaps = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)), np.searchsorted(
        starts, offsets
    )


class _CachingEncoder:
    """A tokenizer with a bounded cache of encoded words.

    If the tokenizer ignores case and whitespace and splits on punctuation, a text can be encoded by
    concatenating the ids of its lowercased words, most of which are cache hits. A probe text checks this
    assumption. Other tokenizers, and texts containing an added token, fall back to full-text encoding.
    """

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = "|".join(
            rf"\Q{token.content}\E"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._known: dict[str, bytes] = {}
        self._goes_by_words = self._by_words(pa.array([_PROBE_TEXT])) == [
            self._whole(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._goes_by_words:
            return [self._whole(text) for text in texts.to_pylist()]
        encoded = self._by_words(texts)
        if self._added:
            for i in pc.indices_nonzero(
                pc.match_substring_regex(texts, self._added, ignore_case=True)
            ).to_pylist():
                encoded[i] = self._whole(texts[i].as_py())
        return encoded

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        words, first_word_indices = _split_normalized_words(texts)
        dict_encoded = words.dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return [
            ids[start:stop].tobytes()
            for start, stop in pairwise(word_offsets[first_word_indices])
        ]

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, words))
        cache_misses = {words[i]: i for i, ids in enumerate(encoded) if ids is None}
        for word, ids in self._each(cache_misses):
            encoded[cache_misses[word]] = ids
            if (
                len(self._known) < _MAX_CACHED_WORDS
                and len(word) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._known[word] = ids
        return pa.array(encoded, pa.large_binary())

    def _each(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Encode each word separately. Lowercase ASCII words need only merges, not normalization or splitting."""
        apply_merges = self._tokenizer.model.tokenize
        remaining_words = []
        for word in words:
            if word.isascii() and word.isalpha() and word.islower():
                yield word, _pack_ids([token.id for token in apply_merges(word)])
            else:
                remaining_words.append(word)
        for batch_start in range(0, len(remaining_words), _WORDS_PER_CALL):
            batch = remaining_words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids, starts = _pack_ids(encoding.ids), _ID_BYTES * np.searchsorted(
                encoding.word_ids, range(len(batch) + 1)
            )
            yield from zip(
                batch, (ids[start:stop] for start, stop in pairwise(starts.tolist()))
            )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
