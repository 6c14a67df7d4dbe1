"""Test that fitted corpus models give the same results after a save/load round trip."""

import pytest

from askcast.llm.language_id import LanguageFilters
from askcast.llm.language_model import MarkovLanguageModel
from askcast.llm.quality import QualityClassifier
from askcast.llm.tables import DOCUMENTS
from tests.comparison import assert_same_table


@pytest.mark.parametrize(
    ("kind", "apply"),
    [
        (LanguageFilters, LanguageFilters.predict),
        (QualityClassifier, QualityClassifier.judge),
    ],
)
def test_classifier_round_trip_preserves_predictions(
    spark, odd_corpus, output, kind, apply
):
    docs = DOCUMENTS.load(spark, odd_corpus)
    model = kind.fit(docs)
    model.save(spark, output)
    predictions = docs.select(
        apply(model, "text"), apply(kind.load(spark, output), "text")
    ).collect()
    assert all(before == after for before, after in predictions)


def test_language_model_round_trip_preserves_scores(spark, odd_corpus, output):
    docs = DOCUMENTS.load(spark, odd_corpus)
    model = MarkovLanguageModel.fit(docs, iterations=1, word_symbols=50, head_words=500)
    model.save(output)
    assert_same_table(
        MarkovLanguageModel.load(spark, output).score(docs), model.score(docs)
    )
