"""Test the label model on simulated labellers and the quality classifier on held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from askcast.llm.kernels.text_signals import TextSignals
from askcast.llm.quality import QualityClassifier
from askcast.llm.queries import score_quality
from askcast.llm.weak_labels import LabelModel
from tests.llm.corpora import (
    to_dataframe,
    document,
    make_documents,
    generate_prose,
    read_table,
    with_clashing_columns,
    split_words,
)


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted prose as a low-quality test sample."""
    words = generate_prose(seed).split()
    variants = (
        "!! ".join(words).upper(),
        " | ".join(words),
        "### ".join(words),
        f"{words[0]} " * 90,
    )
    return variants[seed % len(variants)]


def test_label_model_recovers_simulated_labeller_accuracies(spark):
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    specificity = np.array([0.6, 0.9, 0.85, 0.75, 0.5])
    is_good = rng.random((30_000, 1)) < 0.7
    is_correct = rng.random((30_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((30_000, 5)) < 0.8)
    df = spark.createDataFrame(
        pa.table({"good": is_good[:, 0], "votes": votes.tolist()})
    )

    model = LabelModel.fit(df, "votes", list("abcde"))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(sensitivity, abs=0.03)
    assert model.right_on_junk == pytest.approx(specificity, abs=0.03)
    num_correct = df.where((model.posterior(df.votes) > 0.5) == df.good).count()
    assert num_correct > ((votes.sum(1) >= 0) == is_good[:, 0]).sum()


def test_quality_predictions_match_held_out_labels(spark, medium_data):
    predictions = {
        row.doc_id: row.keep for row in score_quality(spark, medium_data).collect()
    }
    labels = read_table(medium_data, "labels")
    for quality in (0, 1):
        is_correct = [
            predictions[row["doc_id"]] == quality
            for row in labels
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) > 0.97


def test_scores_every_row_and_rejects_blank_texts(spark, corpus):
    actual = score_quality(spark, corpus).collect()
    assert all(0 <= row.score <= 1 and row.keep == (row.score >= 0.5) for row in actual)
    expected = Counter(
        (row["doc_id"], bool(split_words(row["text"]))) for row in read_table(corpus)
    )
    assert Counter((row.doc_id, row.score > 0) for row in actual) == expected


def test_fit_on_bounded_sample_generalizes_regardless_of_partitioning(spark):
    rows = [
        *make_documents(300),
        *(document(None, generate_corrupted_text(seed)) for seed in range(100)),
    ]
    rows += [document(7, generate_corrupted_text(0))] * 200
    partitioned_dfs = (
        with_clashing_columns(to_dataframe(spark, rows, num_partitions))
        for num_partitions in (1, 5)
    )
    model, repartitioned_model = (
        QualityClassifier.fit(docs, max_training_texts=150) for docs in partitioned_dfs
    )
    np.testing.assert_allclose(model.weights, repartitioned_model.weights, atol=1e-3)
    unseen_rows = [
        document(n, generate_prose(n, "de") if n < 1020 else generate_corrupted_text(n))
        for n in range(1000, 1040)
    ]
    filtered_df = to_dataframe(spark, unseen_rows).where(model.judge("text")["keep"])
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(1000, 1020)
    )


@pytest.mark.parametrize("documents", [0, 60])
def test_clean_corpus_retains_all_documents(spark, documents):
    classifier = QualityClassifier.fit(to_dataframe(spark, make_documents(documents)))
    docs = to_dataframe(spark, make_documents(90))
    assert docs.where(classifier.judge("text")["keep"]).count() == 90


def test_text_signals_match_hand_computed_values():
    texts = pa.array(["", "go go go go go | 42 NOW! Done.", "go"])
    actual = {
        name: values[1] for name, values in TextSignals.of(texts).measures().items()
    }
    assert actual == {
        "words": 9,
        "symbol_share": 3 / 22,
        "digit_share": 2 / 22,
        "capital_share": 4 / 17,
        "letterless_words": 2 / 9,
        "plain_words": 6 / 9,
        "short_words": 5 / 9,
        "sentence_ends": 1 / 9,
        "stutters": 4 / 9,
        "repeated_triples": 2 / 9,
        "commonest_word": 5 / 9,
        "richness": np.log2(6) / np.log2(10),
    }
