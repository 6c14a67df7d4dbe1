"""Tests for embeddings from pretrained vectors, corpus-trained vectors and a sentence encoder."""

import random
from itertools import batched, product
from string import ascii_lowercase
from types import SimpleNamespace

import numpy as np
import pytest

from askcast.models import sentence_encoder
from askcast.models.corpus_vectors import learn_word_vectors, word_bucket
from askcast.models.word_vectors import WordVectorEncoder
from askcast.operators import relational
from askcast.queries import features
from askcast.sources.tables import EXAMPLES, WORD_VECTORS
from tests import brute_force, odd_tables
from tests.comparison import get_physical_plan
from tests.rows import make_example, to_dataframe, word_vectors, write_file


@pytest.mark.parametrize(
    ("tables", "broadcast_bytes"),
    [
        ("small_data", relational.BROADCAST_BYTES),
        ("small_data", 400_000),
        ("odd_data", relational.BROADCAST_BYTES),
        ("odd_data", 5000),
        ("odd_data", 0),
    ],
)
def test_embedding_is_mean_of_known_word_vectors_for_any_broadcast_limit(
    spark, request, monkeypatch, tables, broadcast_bytes
):
    is_fully_broadcast = broadcast_bytes == relational.BROADCAST_BYTES
    monkeypatch.setattr(relational, "BROADCAST_BYTES", broadcast_bytes)
    data_folder = request.getfixturevalue(tables)
    vectors = {
        r["word"]: r["embedding"]
        for r in brute_force.read_rows(data_folder, WORD_VECTORS)
    }
    embedded = features.embed_documents(spark, data_folder)
    assert ("Join" in get_physical_plan(embedded)) != is_fully_broadcast

    results_by_id = {row["example_id"]: row for row in embedded.toArrow().to_pylist()}
    for row in brute_force.read_rows(data_folder, EXAMPLES):
        known_word_count, mean = brute_force.mean_vector(row["question"], vectors)
        result = results_by_id.pop(row["example_id"])
        assert result["known_words"] == known_word_count
        np.testing.assert_allclose(result["embedding"], mean, atol=1e-6)
    assert not results_by_id


def test_learned_vectors_match_scaled_singular_vectors_of_corpus(spark):
    rng = random.Random(0)
    topics = ("red green blue pink".split(), "cat dog cow".split(), "one two".split())
    texts = [" ".join(rng.choices(rng.choice(topics), k=12)) for _ in range(200)]
    texts += [None, "", "rare"]
    df = to_dataframe(
        spark, EXAMPLES, [make_example(*pair) for pair in enumerate(texts)]
    )
    encoder = learn_word_vectors(df, dimensions=3, passes=8)
    words = sorted(
        [*(word for topic in topics for word in topic), "rare"], key=word_bucket
    )
    assert encoder.buckets.tolist() == [word_bucket(word) for word in words]

    counts = np.array(
        [[(text or "").split().count(word) for word in words] for text in texts]
    )
    doc_freq = (counts > 0).sum(axis=0)
    vectors = encoder.vectors
    idf = np.log1p(len(texts) / doc_freq) * np.minimum(doc_freq / 5, 1)
    tfidf = counts[counts.any(axis=1)] * idf
    _, singular_values, vt = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1)[:, None]
    )
    expected = vt[:3].T * singular_values[:3] * idf[:, None]
    expected /= np.linalg.norm(expected, axis=1).mean()
    np.testing.assert_allclose(
        np.inner(vectors, vectors), np.inner(expected, expected), atol=1e-3
    )


def test_learns_vector_for_every_word_in_large_vocabulary(spark):
    words = ["".join(letters) for letters in product(ascii_lowercase[:15], repeat=4)]
    tokens = [
        word
        for seed in range(5)
        for word in random.Random(seed).sample(words, len(words))
    ]
    texts = [*map(" ".join, batched(tokens, 125)), "solitary"]
    df = to_dataframe(
        spark, EXAMPLES, [make_example(*pair) for pair in enumerate(texts)]
    )
    assert len(words) > 50_000
    for row in learn_word_vectors(df, dimensions=32).encode(df).collect():
        assert row.encoded.known_words == len(row.question.split()) and any(
            row.encoded.embedding
        )


@pytest.mark.parametrize(
    ("dimensions", "is_joined"), [(4, False), (512, False), (1024, True)]
)
def test_broadcast_decision_uses_actual_vector_dimensions(
    spark, monkeypatch, dimensions, is_joined
):
    monkeypatch.setattr(
        relational, "BROADCAST_BYTES", 3000 if dimensions == 4 else 70_000
    )
    encoder = WordVectorEncoder(
        to_dataframe(spark, WORD_VECTORS, word_vectors(dimensions))
    )
    encoded = encoder.encode(to_dataframe(spark, EXAMPLES, [make_example(1, "a")]))
    assert ("Join" in get_physical_plan(encoded)) == is_joined


def test_held_out_texts_are_embedded_but_excluded_from_training(
    spark, odd_data, tmp_path
):
    train = [row for row in odd_tables.examples() if row["split"] == "train"]
    held_out = [
        make_example(-1000 - i, "sky code unseen", split="val") for i in range(30)
    ]
    write_file(tmp_path / "labelled_examples.parquet", EXAMPLES, train + held_out)

    def compute_embeddings(data_folder, split):
        rows = sorted(features.learn_corpus_embeddings(spark, data_folder).collect())
        return np.array([row.embedding for row in rows if row.split == split])

    before = compute_embeddings(odd_data, "train")
    after = compute_embeddings(str(tmp_path), "train")
    assert before.shape == (len(train), 512) and before.any()
    np.testing.assert_allclose(before, after, atol=1e-4)
    assert compute_embeddings(str(tmp_path), "val").any(axis=1).sum() == len(held_out)


def test_empty_input_produces_no_embeddings(spark, empty_data):
    assert features.embed_documents(spark, empty_data).isEmpty()
    assert features.learn_corpus_embeddings(spark, empty_data).isEmpty()


class OneHotSession:
    """Fake inference session that returns one-hot encoded token IDs as hidden states."""

    def get_inputs(self):
        return [
            SimpleNamespace(name="input_ids"),
            SimpleNamespace(name="attention_mask"),
        ]

    def run(self, outputs, inputs):
        assert inputs["input_ids"].shape[1] <= 4 and inputs["attention_mask"].all()
        return [np.eye(3)[inputs["input_ids"]]]


def test_sentence_encoder_includes_tokens_beyond_max_sequence_length():
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "a": 1, "b": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(4)

    texts = ["a " * 199 + "b", "", "b other"]
    encoded = sentence_encoder._encode(OneHotSession(), tokenizer, texts, dimensions=3)
    assert encoded.field("tokens").to_pylist() == [200, 0, 2]
    expected = [[0, 0.995, 0.005], [0, 0, 0], [0.5, 0, 0.5]]
    np.testing.assert_allclose(
        encoded.field("embedding").to_pylist(), expected, atol=1e-6
    )
    with pytest.raises(ValueError, match="3 values, not 512"):
        sentence_encoder._encode(OneHotSession(), tokenizer, texts, dimensions=512)
