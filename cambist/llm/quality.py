"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (2013). Executors train on shards of the examples in parallel,
and their states are averaged after each pass. Scoring takes one sparse dot product per text and
requires no shuffle.

N-grams are extracted from both the raw words and their *word shapes*, such as ``Aa,`` or ``a$$$``,
so that patterns learned from low-quality text generalize to unseen words.
"""

import math
import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, xxhash64

from cambist.llm.batches import (
    flatten_bytes,
    counts_to_offsets,
    iter_batch_slices,
    make_batched_udf,
    sanitize_text,
)
from cambist.llm.fingerprints import GOLDEN_GAMMA, hash_ngrams, hash_words
from cambist.llm.groups import sample_rows
from cambist.operators.lookup import lookup_join
from cambist.session import checkpoint

SLOT_BITS = 18
NGRAM_SIZES = (1, 2)

_BIAS = 0
_SHARD_EXAMPLES = 5000
_STORED_MODEL = "slot long, weight double"
_NON_ASCII = bytes(range(0x80, 0x100))
_SHAPES = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + _NON_ASCII,
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * len(_NON_ASCII),
)


class FtrlParams(NamedTuple):
    """Learning-rate schedule (``alpha``, ``beta``) and L1/L2 penalties for follow-the-regularized-leader."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss; ``l1`` keeps them sparse."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, slots: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update the ``z`` and ``n`` rows of ``state`` in place with one training example."""
        z, n = state[0, slots], state[1, slots]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        updated_n = n + gradient**2
        state[0, slots] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, slots] = updated_n


class SparseRows(NamedTuple):
    """Feature vectors in CSR format: row i spans ``offsets[i]:offsets[i + 1]`` of ``slots`` and ``values``."""

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = 40_000,
    passes: int = 4,
    ftrl: FtrlParams = FtrlParams(),
) -> np.ndarray:
    """Fit one weight per hash slot on the full texts of at most ``max_examples`` labeled keys, sampled by hash.

    Labels are 0 or 1. Null labels and labels with no matching document are ignored, and multiple labels
    for a key are averaged. If a key has multiple documents, the text that sorts last is used. With no
    examples, all weights are 0 and every text scores 0.5. The weights do not depend on input partitioning.
    """
    valid_labels_df = labels.select(
        col(key).alias("key"), col(label).cast("double").alias("label")
    ).dropna()
    sample_df = sample_rows(
        valid_labels_df.groupBy("key").agg(avg("label").alias("label")),
        xxhash64("key"),
        max_examples,
    )
    sample_df = checkpoint(sample_df)
    texts_df = documents.select(
        col(key).alias("key"), sanitize_text(text).alias("text")
    )
    num_shards = max(math.ceil(sample_df.count() / _SHARD_EXAMPLES), 1)
    matched_df = lookup_join(texts_df, sample_df, ["key"], ["text"], "inner")
    examples_df = matched_df.groupBy("draw_order", "label").agg(
        F.max("text").alias("text")
    )
    sharded_df = examples_df.repartitionById(num_shards, col("draw_order") % num_shards)
    examples_df = checkpoint(sharded_df.sortWithinPartitions("draw_order"))

    state = np.zeros((2, 2**SLOT_BITS))
    for _ in range(passes):
        broadcast_state = documents.sparkSession.sparkContext.broadcast(state)
        if shard_states := examples_df.mapInArrow(
            partial(_train_shard, start=broadcast_state, ftrl=ftrl), "state binary"
        ).collect():
            state = np.mean(
                [np.frombuffer(row.state, np.float32) for row in shard_states],
                0,
                np.float64,
            ).reshape(2, -1)
    return ftrl.weights(*state)


def save_quality_model(spark: SparkSession, weights: np.ndarray, path: str) -> None:
    """Write the nonzero weights to a new Parquet directory, so later crawls can be scored consistently."""
    slots = np.flatnonzero(weights)
    rows = list(zip(slots.tolist(), weights[slots].tolist()))
    spark.createDataFrame(rows, _STORED_MODEL).coalesce(1).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> np.ndarray:
    """Read the weights written by ``save_quality_model``."""
    model_table = spark.read.schema(_STORED_MODEL).parquet(path).toArrow()
    weights = np.zeros(2**SLOT_BITS)
    weights[model_table["slot"].to_numpy()] = model_table["weight"].to_numpy()
    return weights


def score_quality(
    documents: DataFrame, weights: np.ndarray, text: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column with the predicted probability of label 1.

    Null and empty texts are scored using only the bias; long texts are not truncated. Rows are scored
    independently, so duplicates are preserved and empty input produces empty output.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(weights)

    def score_batch(texts: pa.Array) -> pa.Array:
        rows = features(texts)
        return pa.array(
            _sigmoid(
                np.add.reduceat(
                    broadcast_weights.value[rows.slots] * rows.values, rows.offsets[:-1]
                )
            )
        )

    return documents.withColumn(
        "score", make_batched_udf(score_batch, "double")(sanitize_text(text))
    )


def features(texts: pa.Array) -> SparseRows:
    """Extract each text's features: a bias of 1 and the square root of each slot's relative n-gram frequency."""
    word_hashes, word_counts = hash_words(texts)
    equals_previous = np.append(False, word_hashes[1:] == word_hashes[:-1])[
        : len(word_hashes)
    ]
    equals_previous[counts_to_offsets(word_counts)[:-1][word_counts > 0]] = False
    shape_hashes = (
        hash_words(_to_word_shapes(texts))[0] + GOLDEN_GAMMA + equals_previous
    )

    base_keys = np.arange(len(texts) + 1, dtype=np.int64) << SLOT_BITS
    keys = [base_keys[:-1] + _BIAS]
    totals = np.ones(len(texts))
    for token_hashes in (word_hashes, shape_hashes):
        for size in NGRAM_SIZES:
            hashes, ngram_counts = hash_ngrams(token_hashes, word_counts, size)
            keys.append(
                np.repeat(base_keys[:-1], ngram_counts)
                + np.maximum(hashes >> (64 - SLOT_BITS), 1).view(np.int64)
            )
            totals += ngram_counts
    keys, key_counts = np.unique(
        np.concatenate(keys).astype(np.min_scalar_type(base_keys[-1])),
        return_counts=True,
    )
    offsets = np.searchsorted(keys, base_keys.astype(keys.dtype))
    values = np.sqrt(key_counts / np.repeat(totals, np.diff(offsets)))
    values[offsets[:-1]] = 1.0
    return SparseRows(offsets, (keys & (2**SLOT_BITS - 1)).astype(np.intp), values)


def _to_word_shapes(texts: pa.Array) -> pa.Array:
    """Collapse each run of lowercase letters to ``a``, uppercase letters to ``A`` and digits to ``0``."""
    data, offsets = flatten_bytes(texts)
    char_classes = np.frombuffer(data.tobytes().translate(_SHAPES), np.uint8)
    keep_mask = np.ones(len(char_classes) + 1, bool)
    is_collapsible = (
        (char_classes == ord("a"))
        | (char_classes == ord("A"))
        | (char_classes == ord("0"))
    )
    keep_mask[1:-1] = (char_classes[1:] != char_classes[:-1]) | ~is_collapsible[1:]
    keep_mask[offsets] = True
    keep_indices = np.flatnonzero(keep_mask[:-1])
    buffers = [
        None,
        pa.py_buffer(np.searchsorted(keep_indices, offsets)),
        pa.py_buffer(char_classes[keep_indices]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)


def _train_shard(
    batches: Iterable[pa.RecordBatch], start: Broadcast, ftrl: FtrlParams
) -> Iterator[pa.RecordBatch]:
    """Run one training pass over a shard and yield the updated state, or nothing if the shard is empty."""
    state, num_examples = start.value.copy(), 0
    for batch in batches:
        num_examples += len(batch)
        for row_slice in iter_batch_slices(batch["text"]):
            rows = features(batch["text"][row_slice])
            for (row_start, row_end), label in zip(
                pairwise(rows.offsets), batch["label"][row_slice].to_pylist()
            ):
                ftrl.learn(
                    state,
                    rows.slots[row_start:row_end],
                    rows.values[row_start:row_end],
                    label,
                )
    if num_examples:
        yield pa.record_batch({"state": [state.astype(np.float32).tobytes()]})


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
