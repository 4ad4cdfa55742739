"""End-to-end pipeline tests on sample documents with synthetic duplicates, repeated passages and a fake secret."""

import random

import pyarrow as pa
import pytest
from pyarrow import parquet

import corpus_pipeline
from cambist.sources.datasets import dataset_path
from tests.llm.corpora import apply_random_edits, with_conflicting_columns


def test_each_stage_handles_target_cases_and_preserves_clean_documents(
    spark, data_dirs, tmp_path
):
    sample = parquet.read_table(dataset_path(data_dirs["small"], "documents"))
    rng = random.Random(0)
    english_texts = [row["text"] for row in sample.to_pylist() if row["lang"] == "en"]
    words = [word for text in english_texts for word in text.split() if word.isalpha()]
    clean, duplicate, passage, first, second, secret_prefix = (
        " ".join(rng.choices(words, k=300)) for _ in range(6)
    )
    synthetic_rows = [
        *enumerate(
            [
                clean,
                None,
                "",
                "123",
                duplicate,
                duplicate,
                apply_random_edits(rng, duplicate, 2),
            ],
            1000,
        ),
        *enumerate(
            [
                f"{first}1{passage}",
                f"{passage}2{second}",
                f"{secret_prefix} password=madeup1",
            ],
            1007,
        ),
        (1000, clean),
        (None, " ".join(rng.choices(words, k=30_000))),
    ]
    synthetic_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in synthetic_rows],
        sample.schema,
    )
    docs = with_conflicting_columns(
        spark.createDataFrame(pa.concat_tables([sample, synthetic_table])),
        "score",
        "kept",
        "row",
        "length",
    )
    expected_dtypes, stage_inputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage_inputs.append(
            [
                (row.doc_id, row.text)
                for row in docs.filter("doc_id >= 1000").orderBy("doc_id").collect()
            ]
        )
        num_length_mismatches = docs.filter("NOT n_chars <=> length(text)").count()
        stage(spark, docs, data_dirs["small"]).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))

    assert [doc_id for doc_id, _ in stage_inputs[1]] == [1000, 1000, *range(1004, 1010)]
    assert [doc_id for doc_id, _ in stage_inputs[2]] == [1000, 1004, 1007, 1008, 1009]
    assert [text for _, text in stage_inputs[4]] == [
        clean,
        duplicate,
        f"{first}1",
        f"2{second}",
        f"{secret_prefix} [REDACTED]",
    ]
    assert num_length_mismatches == 0
    assert docs.filter("piece = 0 AND (doc_id >= 1000 OR doc_id IS NULL)").count() == 6
    assert docs.filter(
        "offset + length > 2048 OR 4 * length <> length(token_ids)"
    ).isEmpty()


def test_all_stages_handle_empty_input(spark, data_dirs, tmp_path):
    sample = parquet.read_table(dataset_path(data_dirs["small"], "documents"))
    parquet.write_table(sample[:0], dataset_path(tmp_path, "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dirs, tmp_path, monkeypatch
):
    started_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs, data_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, stage

    first_stage = make_filter_stage("first", "doc_id BETWEEN 1 AND 6")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("second", "assert_true(doc_id < 4) IS NULL")],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run_with_checkpoints(spark, data_dirs["small"], str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("second", "doc_id % 2 = 0")],
    )
    result = corpus_pipeline.run_with_checkpoints(
        spark, data_dirs["small"], str(tmp_path)
    )
    assert sorted(row.doc_id for row in result.collect()) == [2, 4, 6]
    assert started_stages == ["first", "second", "second"]
