"""Language identification by kernel ridge regression on a string kernel.

The kernel is the normalized blended-spectrum presence kernel: the number of character n-grams of
all lengths up to ``MAX_NGRAM`` that two texts share, divided by the geometric mean of their n-gram
counts. The Nystroem method restricts the regression to the span of a few *landmark* texts, so
executors accumulate small normal equations and one solve yields a one-vs-rest model per language.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from cambist.llm.batches import iter_batch_slices, make_batched_udf, sanitize_text
from cambist.llm.groups import sample_per_class
from cambist.session import checkpoint

UNDETERMINED = "und"
MAX_NGRAM = 4

_SLOT_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW_CHARACTERS = 2**18
_BATCH_ROWS = 64
_FITTING_TASKS = 8
_MODEL_SCHEMA = "language string, slots array<long>, weights array<float>"


class LanguageModel(NamedTuple):
    """Per-language weights for the n-gram hash slots that occur in the landmarks.

    The weights are the landmarks' presence vectors times their dual coefficients. Multiplying a
    batch by them is equivalent to evaluating the kernel against every landmark, but much cheaper.
    """

    languages: list[str]
    slots: np.ndarray
    weights: np.ndarray


_EMPTY_MODEL = LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32))


def fit_language_model(
    labeled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    examples_per_language: int = 2000,
    landmarks: int = 256,
    ridge_penalty: float = 0.01,
) -> LanguageModel:
    """Fit a model on at most ``examples_per_language`` distinct, untruncated texts per language, sampled by hash.

    Duplicate texts count once, so they cannot dominate the sample or the landmarks. Rows with a null label
    or no letters are ignored. If no rows remain, an empty model is returned.
    """
    valid_df = labeled_df.filter(
        col(label).isNotNull() & _has_letter(col(text).cast("string"))
    ).select(
        xxhash64(text).alias("draw"),
        col(label).cast("string").alias("label"),
        sanitize_text(text).alias("text"),
    )
    sample_df = sample_per_class(valid_df, "label", col("draw"), examples_per_language)
    sample_df = checkpoint(sample_df.repartition(_FITTING_TASKS))
    languages = sorted(
        row.label
        for row in sample_df.filter(col("draw_order") == 1).select("label").collect()
    )
    if not languages:
        return _EMPTY_MODEL

    slots, presence = _collect_landmarks(
        sample_df.orderBy("draw_order", "label").limit(landmarks)
    )
    gram, moments = np.hsplit(
        _build_normal_equations(sample_df, languages, slots, presence), [len(presence)]
    )
    basis = _normalize_rows(presence)
    # Use least squares instead of a direct solve, since landmarks with equal spectra make the system singular.
    coefficients = np.linalg.lstsq(
        gram + ridge_penalty * (basis @ basis.T), moments, rcond=1e-9
    )[0]
    return LanguageModel(languages, slots, basis.T @ coefficients.astype(np.float32))


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write a model to a new Parquet directory, one row per language, so later crawls are classified consistently."""
    rows = [
        (lang, model.slots.tolist(), weights.tolist())
        for lang, weights in zip(model.languages, model.weights.T)
    ]
    spark.createDataFrame(rows, _MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Read a model written by ``save_language_model``."""
    rows = sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
    if not rows:
        return _EMPTY_MODEL
    languages, slots, weights = zip(*rows)
    return LanguageModel(
        list(languages), np.array(slots[0]), np.array(weights, np.float32).T.copy()
    )


def identify_language(
    documents_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns without a shuffle.

    The score is the predicted language's share of all positive one-vs-rest outputs; ties go to the language
    that sorts first. Null texts and texts without letters are labeled ``und`` with score 0, as is every
    text if the model is empty. Long texts are not truncated. Rows are scored independently, so
    duplicates are preserved and empty input produces empty output.
    """
    if not model.languages:
        return documents_df.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(texts: pa.Array) -> pa.Array:
        languages, slots, weights = broadcast_model.value
        raw_scores = (_extract_features(texts, slots) @ weights).astype(np.float64)
        clipped_scores = np.maximum(raw_scores, 1e-9)
        predicted_languages = pa.array(languages).take(raw_scores.argmax(axis=1))
        scores = clipped_scores.max(axis=1) / clipped_scores.sum(axis=1)
        return pa.StructArray.from_arrays(
            [predicted_languages, pa.array(scores)], ["lang", "score"]
        )

    prediction = make_batched_udf(
        predict, "lang string, score double", max_rows=_BATCH_ROWS
    )(sanitize_text(text))
    has_letter = _has_letter(col(text).cast("string"))
    return documents_df.withColumns(
        {
            "lang_pred": when(has_letter, prediction["lang"]).otherwise(UNDETERMINED),
            "score": when(has_letter, prediction["score"]).otherwise(0.0),
        }
    )


def filter_identified_documents(
    documents_df: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = 0.4,
) -> DataFrame:
    """Return the original rows whose language is identified with a score of at least ``min_score``.

    An empty model cannot classify, so it only filters out null texts and texts without letters.
    """
    if not model.languages:
        return documents_df.filter(_has_letter(col(text).cast("string")))
    wrapped_df = documents_df.select(col(text).alias("text"), struct("*").alias("row"))
    scored_df = identify_language(wrapped_df, model)
    return scored_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def compute_ngram_presence(text: str) -> np.ndarray:
    """Return a boolean vector marking the hash slot of every character n-gram in the lowercased text."""
    presence = np.zeros(2**_SLOT_BITS, bool)
    padded = f" {text.lower()} "
    for start in range(0, len(padded), _WINDOW_CHARACTERS):
        window = padded[start : start + _WINDOW_CHARACTERS + MAX_NGRAM - 1]
        code_points = np.frombuffer(window.encode("utf-32-le"), "<u4")
        ngram_hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(MAX_NGRAM):
            ngram_hashes = (ngram_hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
            presence[(ngram_hashes >> (32 - _SLOT_BITS)).astype(np.intp)] = True
    return presence


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _extract_features(texts: pa.Array, slots: np.ndarray) -> np.ndarray:
    """L2-normalize each text's full presence vector and return the columns selected by ``slots``."""
    features = np.empty((len(texts), len(slots)), np.float32)
    for row, text in zip(features, texts.to_pylist()):
        presence = compute_ngram_presence(text)
        np.multiply(
            presence.take(slots),
            np.float32(np.count_nonzero(presence) ** -0.5),
            out=row,
        )
    return features


def _normalize_rows(presence: np.ndarray) -> np.ndarray:
    return presence / np.sqrt(presence.sum(axis=1, keepdims=True), dtype=np.float32)


def _collect_landmarks(landmarks_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the landmarks as fixed-size bitsets and return the slots in use and their presence matrix."""

    def pack_presence(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.packbits(compute_ngram_presence(text)).tobytes()
                for text in texts.to_pylist()
            ]
        )

    bitsets = [
        np.frombuffer(row[0], np.uint8)
        for row in landmarks_df.select(
            make_batched_udf(pack_presence, "binary")("text")
        ).collect()
    ]
    presence = np.unpackbits(np.stack(bitsets), axis=1).astype(bool)
    slots = np.flatnonzero(presence.any(axis=0))
    return slots, presence[:, slots]


def _build_normal_equations(
    sample_df: DataFrame, languages: list[str], slots: np.ndarray, presence: np.ndarray
) -> np.ndarray:
    """Sum ``K.T @ [K Y]``, where K is the kernel between examples and landmarks and Y holds one-hot language labels."""
    broadcast_landmarks = sample_df.sparkSession.sparkContext.broadcast(
        (slots, presence)
    )
    shape = (len(presence), len(presence) + len(languages))

    def accumulate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        landmark_slots, landmark_presence = broadcast_landmarks.value
        basis = _normalize_rows(landmark_presence)
        total = np.zeros(shape)
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], max_rows=_BATCH_ROWS):
                kernel = (
                    _extract_features(batch["text"][row_slice], landmark_slots)
                    @ basis.T
                ).astype(np.float64)
                targets = np.array(batch["label"][row_slice].to_pylist())[
                    :, None
                ] == np.array(languages)
                total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    partition_totals = sample_df.mapInArrow(
        accumulate_partition, "total binary"
    ).collect()
    return sum(np.frombuffer(row.total).reshape(shape) for row in partition_totals)
