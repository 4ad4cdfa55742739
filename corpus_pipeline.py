"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve their input columns, including extra ones, and update ``n_chars`` whenever ``text``
changes. Every stage returns an empty table for empty input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cambist.llm import language_id, minhash, packing, pieces, secret_scan, suffix_dedup
from cambist.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER, SEQUENCE_CAPACITY
from cambist.llm.vocabularies import get_tokenizer_path
from cambist.session import new_scratch_path
from cambist.sources.datasets import dataset_path
from cambist.sources.files import FileSystem


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents with an unknown language or no letters."""
    return language_id.filter_identified_documents(
        docs, language_id.fit_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id per group."""
    return minhash.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of at least 200 bytes. Documents are kept even if their text becomes empty."""
    return _recompute_char_counts(
        suffix_dedup.deduplicate_text_column(docs, min_bytes=200)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and their linked parts with a placeholder."""
    return _recompute_char_counts(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack documents, returning each piece with its token ids, sequence and offset."""
    pieces_df = pieces.tokenize_and_split(
        docs,
        get_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_CAPACITY.tokens,
        END_OF_DOCUMENT_ID,
    )
    return packing.pack(pieces_df, SEQUENCE_CAPACITY)


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, checkpointing each stage's output in the shared scratch folder."""
    return run_with_checkpoints(spark, sf_dir, new_scratch_path(spark))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage by name in ``folder``, which must not be reused for another input.

    Output is moved to its final path only once complete, so a rerun resumes after the last completed stage.
    """
    docs = spark.read.parquet(dataset_path(sf_dir, "documents"))
    fs = FileSystem(spark, folder)
    for name, stage in STAGES:
        checkpoint_path = f"{folder}/{name}"
        staging_path = f"{folder}/drafts/{uuid.uuid4().hex}"
        if not fs.exists(checkpoint_path):
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            fs.move(staging_path, checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
