"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from askcast.llm.tables import DOCUMENTS
from askcast.operators import relational
from askcast.sources.folders import materialize
from tests.comparison import assert_same_table
from tests.failures import fail_first_attempt, stopped_at
from tests.llm.corpora import (
    document,
    make_documents,
    generate_prose,
    read_table,
    with_clashing_columns,
    split_words,
    write_corpus,
)


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_column_name_collisions(
    spark, request, tables, name, stage
):
    data_dir = request.getfixturevalue(tables)
    docs = with_clashing_columns(DOCUMENTS.load(spark, data_dir))
    result_df = materialize(stage(spark, docs, data_dir))
    input_rows = read_table(data_dir)
    output_rows = result_df.collect()
    if name == "sentencepiece":
        assert Counter(row.doc_id for row in output_rows) == Counter(
            row["doc_id"] for row in input_rows
        )
    else:
        assert result_df.columns == docs.columns and bool(output_rows) == bool(
            input_rows
        )
        assert {row[:5] for row in output_rows} <= {
            tuple(row.values()) for row in input_rows
        }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_output_is_unchanged_with_task_retries_and_broadcast_disabled(
    spark, odd_corpus, monkeypatch, configure, name, stage
):
    docs = DOCUMENTS.load(spark, odd_corpus)
    expected_df = materialize(stage(spark, docs, odd_corpus))
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    actual_df = stage(spark, fail_first_attempt(docs.repartition(5)), odd_corpus)
    assert_same_table(materialize(actual_df), expected_df)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_docs = [*make_documents(300), document(300, generate_prose(300, words=2000))]
    noisy_docs = [
        document(301, "12345 !!!"),
        document(302, "αβγ δεζ ηθι", lang=None),
        document(303, clean_docs[0]["text"].replace(" ", "\n")),
        document(304, clean_docs[-1]["text"] + " The end."),
    ]
    data_dir = write_corpus(tmp_path, clean_docs + noisy_docs, [])
    docs = DOCUMENTS.load(spark, data_dir)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(docs.collect())

    ids = [sorted(row.doc_id for row in rows) for rows in stage_outputs]
    assert ids[:3] == [[*range(301), 303, 304], [*range(301), 304], [*range(301)]]
    word_counts = Counter(
        row.source for row in stage_outputs[3] for _ in split_words(row.text)
    )
    weights = {
        source: 7 * count / word_counts.total() for source, count in word_counts.items()
    }
    assert weights == pytest.approx(
        {"Zines": 1, "books": 2, "web": 3, "éditions": 1}, rel=0.05
    )
    assert ids[4] == ids[3] and all(
        len(row.ids) == row.n_tokens > 0 for row in stage_outputs[4]
    )
    assert_same_table(corpus_pipeline.run(spark, data_dir), docs)


def test_cli_writes_output_and_leaves_no_intermediate_files(spark, odd_corpus, output):
    existing_checkpoints = set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
    corpus_pipeline.main(["--data", odd_corpus, "--output", output])
    assert spark.read.parquet(output).where("n_tokens > 0").count() > 0
    assert (
        set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
        == existing_checkpoints
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, odd_corpus, output, tmp_path, monkeypatch
):
    argv = [
        "--data",
        odd_corpus,
        "--output",
        output,
        "--resume-in",
        str(tmp_path / "stages"),
    ]
    with stopped_at(corpus_pipeline, "mix_documents"):
        corpus_pipeline.main(argv)
    with monkeypatch.context() as patch:
        for completed_operator in (
            "LanguageFilters",
            "drop_exact_copies",
            "drop_near_copies",
        ):
            patch.delattr(corpus_pipeline, completed_operator)
        corpus_pipeline.main(argv)
    assert_same_table(
        spark.read.parquet(output), corpus_pipeline.run(spark, odd_corpus)
    )


def test_rejects_existing_output_before_reading_input(spark, tmp_path):
    with pytest.raises(FileExistsError):
        corpus_pipeline.write_result(spark, str(tmp_path / "missing"), str(tmp_path))
