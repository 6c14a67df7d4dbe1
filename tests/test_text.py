"""Tests for tokenization, word normalization, stemming, term frequencies and IDF weights."""

import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askcast.functions import text
from askcast.functions.porter import stem
from askcast.operators import features
from askcast.sources.tables import EXAMPLES
from tests import brute_force, odd_tables
from tests.rows import STOP_LIST, make_example, to_dataframe

# Example words from Porter's paper, each with its final stem.
STEMS = """
caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre bled:bled
plastered:plaster motoring:motor sing:sing conflated:conflat troubled:troubl sized:size
hopping:hop tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail filing:file happy:happi
sky:sky relational:relat conditional:condit rational:ration digitizer:digit conformabli:conform
vietnamization:vietnam decisiveness:decis sensibiliti:sensibl triplicate:triplic formative:form
electrical:electr hopeful:hope goodness:good allowance:allow replacement:replac adoption:adopt
communism:commun effective:effect probate:probat rate:rate cease:ceas controll:control roll:roll
generalizations:gener oscillators:oscil
"""

# One word and its final stem per suffix in steps 2, 3 and 4, in the order the paper lists them.
STEMS_BY_SUFFIX = """
relational:relat conditional:condit valenci:valenc hesitanci:hesit digitizer:digit
conformabli:conform radicalli:radic differentli:differ vileli:vile analogousli:analog
vietnamization:vietnam predication:predic operator:oper feudalism:feudal decisiveness:decis
hopefulness:hope callousness:callous formaliti:formal sensitiviti:sensit sensibiliti:sensibl
operational:oper functionalism:function formativeness:form functionaliti:function

triplicate:triplic formative:form formalize:formal electriciti:electr electrical:electr
hopeful:hope goodness:good authenticate:authent nationalize:nation

revival:reviv allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop adjustable:adjust
defensible:defens irritant:irrit replacement:replac adjustment:adjust dependent:depend
adoption:adopt homologou:homolog communism:commun activate:activ angulariti:angular
homologous:homolog effective:effect bowdlerize:bowdler opinion:opinion
"""


def create_examples_df(spark, texts):
    return to_dataframe(
        spark, EXAMPLES, [make_example(i, question) for i, question in enumerate(texts)]
    )


def test_stem_matches_porter_paper_examples():
    expected = dict(pair.split(":") for pair in (STEMS + STEMS_BY_SUFFIX).split())
    assert {word: stem(word) for word in expected} == expected


@pytest.mark.parametrize(
    ("word", "expected"),
    [
        ("is", "is"),
        ("apology", "apologi"),
        ("possibly", "possibli"),
        ("a++ed", "a+"),
        ("üs", "üs"),
    ],
)
def test_stem_follows_original_algorithm_and_handles_edge_cases(word, expected):
    assert stem(word) == expected


@settings(database=None, deadline=None)
@given(st.text("aeiouysdlngtz+é", min_size=1, max_size=12))
def test_stem_is_never_empty_or_longer_than_input(word):
    assert 0 < len(stem(word)) <= len(word)


def test_preprocessing_stages_produce_expected_output(spark):
    examples_df = create_examples_df(
        spark, ["Why don't (C++) models, e.g. k2-NN, run?Running für 42!"]
    )
    actual_df = features.with_content_words(examples_df, STOP_LIST).select(
        text.tokens("question"),
        text.words("question"),
        "words",
        text.stems("question", STOP_LIST),
    )
    assert [" ".join(stage) for stage in actual_df.first()] == [
        "Why don't ( C++ ) models , e.g . k2-NN , run?Running für 42 !",
        "Why dont C++ models eg kNN runRunning für",
        "dont C++ models eg kNN runRunning für",
        "dont c++ model eg knn runrun für",
    ]


def test_preprocessing_matches_brute_force_on_random_texts(spark):
    characters = ".,;:!?*-()\"' \t\n\x0b\f\r+1_/\u00a0\x1c\u0301😀𝒜İΣß模"
    fragments = [*characters, "The", "is", "ing", "Run"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(4000)]
    texts += odd_tables.EDGE_CASE_TEXTS
    actual_df = features.with_content_words(
        create_examples_df(spark, texts), STOP_LIST
    ).select(
        "question",
        text.document("question")["end"],
        text.tokens("question"),
        text.words("question"),
        text.lower_case_words("question"),
        "words",
        text.stems("question", STOP_LIST),
    )
    for question, *stages in actual_df.collect():
        words = brute_force.words(question)
        assert stages == [
            len(question or "") - 1,
            brute_force.tokens(question),
            words,
            [word.lower() for word in words],
            [word for word in words if word.lower() not in STOP_LIST],
            brute_force.stems(question, STOP_LIST),
        ], repr(question)


def test_look_up_words_handles_sliced_arrow_array():
    texts = pa.array(["skipped words", " One two ", "", "two  THREE"]).slice(1)
    actual = text.look_up_words(texts, {"two": 2, "three": 3}.get, pa.int64())
    assert actual.to_pylist() == [[2], [], [2, 3]]


def test_term_counting_does_not_truncate_long_text(spark):
    features_df = features.with_terms(
        create_examples_df(spark, ["code " * 400_000 + "learning"]), STOP_LIST
    )
    assert dict(features.explode_terms(features_df).collect()) == {420: 400_000, 967: 1}


def test_idf_requires_min_document_frequency_of_five(spark):
    texts = ["code learn learn model", *["code learn model"] * 3, "code learn", "code"]
    features_df = features.with_terms(create_examples_df(spark, texts), STOP_LIST)
    weights = features.idf_weights(features.document_frequencies(features_df)).collect()
    assert sorted(row.bucket for row in weights) == list(range(1000))
    assert {
        row.bucket: (row.doc_freq, row.idf)
        for row in weights
        if row.doc_freq or row.idf
    } == {
        420: (6, 0),
        967: (5, pytest.approx(math.log(7 / 6))),
    }
