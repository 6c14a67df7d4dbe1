"""Brute-force reference implementations using plain lists and dense matrices."""

import re
from collections.abc import Callable, Collection, Sequence
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from askcast.functions.porter import stem
from askcast.models.logistic import LogisticModel
from askcast.sources.tables import Table

_PUNCTUATION = ".,;:!?*-()\"'"

# HTML tags stripped during cleaning, in order: tags with attributes first, then bare tags.
ATTRIBUTE_TAGS = ("<a href", "<img src", "<pre class")
BARE_TAG_NAMES = (
    "a b p pre blockquote del dd dl dt em h1 h2 h3 i img kbd li ol s sup sub strong ul br hr"
).split()
BARE_TAGS = [f"<{slash}{name}>" for name in BARE_TAG_NAMES for slash in ("", "/")]


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table.name}.parquet")).to_pylist()


def _replace_matches(
    text: str, matcher: Callable[[str, int], int], replacement: str = ""
) -> str:
    """Replace matches in one pass. ``matcher`` returns a match's end offset, or 0 for no match."""
    result, position = [], 0
    while position < len(text):
        end = matcher(text, position)
        result.append(replacement if end else text[position])
        position = end or position + 1
    return "".join(result)


def _make_span_matcher(opening: str, closing: str = "") -> Callable[[str, int], int]:
    def match_span(text: str, start: int) -> int:
        closing_index = (
            text.find(closing, start + len(opening))
            if text.startswith(opening, start)
            else -1
        )
        return closing_index + len(closing) if closing_index >= 0 else 0

    return match_span


def _match_url(text: str, start: int) -> int:
    end = start + len("http")
    while (
        text.startswith("http", start) and end < len(text) and not text[end].isspace()
    ):
        end += 1
    return end if end > start + len("http") else 0


def clean_text(text: str) -> str:
    text = _replace_matches(
        text, _make_span_matcher("<code>", "</code>"), " code shown here "
    )
    literals = ("\n", "-", *BARE_TAGS, "$", "#", "=")
    for matcher in (
        _match_url,
        *(_make_span_matcher(tag, ">") for tag in ATTRIBUTE_TAGS),
        *map(_make_span_matcher, literals),
    ):
        text = _replace_matches(text, matcher)
    return text


def _split_on_whitespace(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def tokens(text: str | None) -> list[str]:
    result = []
    for raw_token in _split_on_whitespace(text):
        stripped = raw_token.strip(_PUNCTUATION)
        result += filter(
            None, raw_token.partition(stripped) if stripped else [raw_token]
        )
    return result


def words(text: str | None) -> list[str]:
    cleaned = (
        "".join(c for c in raw_token if c.isalpha() or c == "+")
        for raw_token in _split_on_whitespace(text)
    )
    return list(filter(None, cleaned))


def stems(text: str | None, stop_words: Collection[str]) -> list[str]:
    return [
        stem(word.lower()) for word in words(text) if word.lower() not in stop_words
    ]


def bucket(term: str, num_buckets: int = 1000) -> int:
    """Return MurmurHash3 (x86, 32-bit, seed 42, standard constants) modulo ``num_buckets``."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> 32 - bits) % 2**32

    data, state = term.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for bits, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> bits) * factor % 2**32
    return (state - (state >> 31 << 32)) % num_buckets


def term_matrix(
    texts: Sequence[str | None], stop_words: Collection[str], num_buckets: int = 1000
) -> np.ndarray:
    counts = np.zeros((len(texts), num_buckets))
    for row, text in enumerate(texts):
        for term in stems(text, stop_words):
            counts[row, bucket(term, num_buckets)] += 1
    return counts


def margins(model: LogisticModel, counts: np.ndarray) -> np.ndarray:
    return model.intercept + (counts * model.idf) @ model.coefficients


def predict_probabilities(
    model: LogisticModel, texts: Sequence[str | None]
) -> np.ndarray:
    counts = term_matrix(texts, model.stop_words, len(model.idf))
    return np.exp(-np.logaddexp(0, -margins(model, counts)))


def fit_exact_model(
    train: Sequence[dict],
    stop_words: Sequence[str],
    reg_param: float = 0.3,
    num_buckets: int = 1000,
    min_doc_freq: int = 5,
) -> LogisticModel:
    """Minimise the logistic objective using Newton's method with the full Hessian."""
    counts = term_matrix([row["question"] for row in train], stop_words, num_buckets)
    labels = np.array([row["outcome"] for row in train])
    n = len(train)
    doc_freq = (counts > 0).sum(axis=0)
    idf = np.where(doc_freq >= min_doc_freq, np.log((n + 1) / (doc_freq + 1)), 0)
    variances = (counts * idf).var(axis=0, ddof=1)
    x = np.column_stack([(counts * idf)[:, variances > 0], np.ones(n)])
    penalty = np.append(reg_param * variances[variances > 0], 0)
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) / n + np.diag(penalty)
        weights -= np.linalg.solve(hessian, x.T @ (p - labels) / n + penalty * weights)
    coefficients = np.zeros(num_buckets)
    coefficients[variances > 0] = weights[:-1]
    return LogisticModel(weights[-1], idf, coefficients, stop_words)


def objective(
    model: LogisticModel, train: Sequence[dict], reg_param: float = 0.3
) -> float:
    counts = term_matrix([row["question"] for row in train], model.stop_words)
    z = margins(model, counts)
    labels = np.array([row["outcome"] for row in train])
    scaled_weights = (counts * model.idf).std(axis=0, ddof=1) * model.coefficients
    return (
        np.mean(np.logaddexp(0, z) - labels * z)
        + reg_param / 2 * scaled_weights @ scaled_weights
    )


def accuracy_range(
    model: LogisticModel, examples: Sequence[dict]
) -> tuple[float, float]:
    """Return accuracy bounds, counting predictions near 0.5 as all incorrect or all correct."""
    probabilities = predict_probabilities(model, [row["question"] for row in examples])
    true_class_probs = np.where(
        [row["outcome"] for row in examples], probabilities, 1 - probabilities
    )
    return np.mean(true_class_probs > 0.5001), np.mean(true_class_probs > 0.4999)


def mean_vector(
    text: str | None, vectors: dict[str, Sequence[float]]
) -> tuple[int, np.ndarray]:
    embeddings = [
        vectors[word.lower()] for word in words(text) if word.lower() in vectors
    ]
    dimensions = len(next(iter(vectors.values())))
    return len(embeddings), (
        np.mean(embeddings, axis=0) if embeddings else np.zeros(dimensions)
    )
