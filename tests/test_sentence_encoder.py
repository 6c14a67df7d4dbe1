"""Tests for the sentence encoder on a real ONNX runtime, using a stub model with a known formula."""

import numpy as np
import pytest
from tokenizers import normalizers, pre_tokenizers

from askcast.models.neural import TrainingConfig
from askcast.models.sentence_encoder import SentenceEncoder
from askcast.models.storage import load_classifier
from askcast.plans.training import train_neural
from askcast.scoring.evaluation import accuracy_by
from askcast.sources.tables import EXAMPLES, WORD_VECTORS
from tests.brute_force import read_rows
from tests.comparison import assert_same_table
from tests.rows import to_dataframe, learnable_examples, word_vectors
from tests.stand_in_encoder import write_encoder


@pytest.mark.parametrize("tables", ["small_data", "odd_data", "empty_data"])
def test_embedding_is_mean_pooled_over_all_tokens(spark, request, output, tables):
    data_folder = request.getfixturevalue(tables)
    hidden_states = {
        r["word"]: np.tanh(r["embedding"]) for r in read_rows(data_folder, WORD_VECTORS)
    }
    write_encoder(spark, WORD_VECTORS.load(spark, data_folder), output)
    encoded_df = SentenceEncoder(spark, output).encode(
        EXAMPLES.load(spark, data_folder)
    )
    encoded_by_id = {r.example_id: r.encoded for r in encoded_df.collect()}
    for row in read_rows(data_folder, EXAMPLES):
        text = normalizers.Lowercase().normalize_str(row["question"] or "")
        tokens = [
            token for token, _ in pre_tokenizers.Whitespace().pre_tokenize_str(text)
        ]
        total = sum((hidden_states.get(token, 0) for token in tokens), np.zeros(512))
        result = encoded_by_id.pop(row["example_id"])
        assert result.tokens == len(tokens)
        np.testing.assert_allclose(
            result.embedding, total / max(len(tokens), 1), atol=1e-5
        )
    assert not encoded_by_id


def test_classifier_learns_from_embeddings_and_is_saved_with_encoder(spark, output):
    write_encoder(
        spark, to_dataframe(spark, WORD_VECTORS, word_vectors(32)), f"{output}/encoder"
    )
    encoder = SentenceEncoder(spark, f"{output}/encoder", dimensions=32, window=8)
    splits_df = to_dataframe(spark, EXAMPLES, learnable_examples(1000))
    metrics_df = train_neural(
        splits_df, encoder, output, f"{output}/metrics", TrainingConfig(max_epochs=10)
    )
    assert min(row.accuracy for row in metrics_df.collect()) > 0.85

    scored_df = load_classifier(spark, f"{output}/neural").score(splits_df)
    assert_same_table(
        accuracy_by(scored_df, "split").select(*metrics_df.columns), metrics_df
    )
