"""Builders for small input tables of synthetic test data."""

import json
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from askcast.models.logistic import LogisticModel
from askcast.settings import NUM_BUCKETS
from askcast.sources.tables import Table

STOP_LIST = ("a", "don't", "i", "is", "the", "why")

_START = datetime(2021, 3, 1, tzinfo=UTC)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}

# Words more frequent in unanswered (0) and answered (1) questions, followed by neutral words.
_PREDICTIVE_WORDS = (
    "vague broken urgent please anyone somehow stuck everything".split(),
    "minimal example expected output reproduces tried version precisely".split(),
)
_NEUTRAL_WORDS = (
    "the a model models layer arrays loss training data value batch network".split()
)
VOCABULARY = (*_PREDICTIVE_WORDS[0], *_PREDICTIVE_WORDS[1], *_NEUTRAL_WORDS)


def at(hours: float) -> datetime:
    """Return the timestamp offset by ``hours`` from 2021-03-01 00:00 UTC."""
    return _START + timedelta(hours=hours)


def to_arrow(table: Table, rows: Sequence[dict]) -> pa.Table:
    fields = [field.split() for field in table.schema.split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def to_dataframe(spark: SparkSession, table: Table, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows), table.schema)


def write_file(path: Path, table: Table, rows: Sequence[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(table, rows), path)
    return str(path)


def item(question_id: int | None, **overrides: object) -> dict:
    return {
        "question_id": question_id,
        "title": f"Title {question_id}?",
        "body": "<p>Some body</p>",
        "is_answered": True,
        "tags": ["machine-learning"],
        "creation_date": 1_500_000_000,
        "last_activity_date": 1_600_000_000,
    } | overrides


def question(question_id: int, hours: float = 0, **overrides: object) -> dict:
    return (
        item(question_id, search_tag="machine-learning", fetched_at=at(hours))
        | overrides
    )


def make_response_payload(
    items: Sequence[dict], has_more: bool = True, quota: int = 100
) -> str:
    return json.dumps({"items": items, "has_more": has_more, "quota_remaining": quota})


def response(
    response_id: int, payload: str | None, hours: float = 0, **overrides: object
) -> dict:
    return {
        "response_id": response_id,
        "feed_id": response_id,
        "search_tag": "machine-learning",
        "page": 1,
        "fetched_at": at(hours),
        "payload": payload,
    } | overrides


def make_example(
    example_id: int, text: str | None, outcome: int = 1, split: str = "train"
) -> dict:
    return {
        "example_id": example_id,
        "question_id": str(example_id),
        "question": text,
        "outcome": outcome,
        "split": split,
    }


def make_request(
    request_id: int, text: object, hours: float = 0, **overrides: object
) -> dict:
    payload = json.dumps({"data": text})
    return {
        "request_id": request_id,
        "received_at": at(hours),
        "payload": payload,
    } | overrides


def random_feeds(rng: random.Random, num_feeds: int) -> list[dict]:
    """Generate responses with out-of-order, duplicate, unparseable and missing pages."""
    pages = [(feed_id, page) for feed_id in range(num_feeds) for page in range(1, 6)]
    fetched_pages = [
        page for page in pages for _ in range(rng.choice((0, 1, 1, 1, 1, 1, 2, 3)))
    ]
    rng.shuffle(fetched_pages)
    responses = []
    for i, (feed_id, page) in enumerate(fetched_pages):
        items = [item(rng.randrange(50)) for _ in range(rng.randrange(4))]
        payload = make_response_payload(
            items, has_more=rng.random() < 0.9, quota=rng.randrange(10)
        )
        is_valid = rng.random() < 0.85
        responses.append(
            response(i, payload if is_valid else None, feed_id=feed_id, page=page)
        )
    rng.shuffle(responses)
    return responses


def generate_predictive_text(rng: random.Random, outcome: int) -> str:
    """Generate text whose words predict the outcome well, but not perfectly."""
    word_groups = (
        _PREDICTIVE_WORDS[outcome],
        _PREDICTIVE_WORDS[1 - outcome],
        _NEUTRAL_WORDS,
    )
    sampled_groups = rng.choices(word_groups, weights=(5, 1, 6), k=rng.randint(4, 30))
    return " ".join(map(rng.choice, sampled_groups))


def learnable_examples(n: int, seed: int = 0) -> list[dict]:
    """Generate a 60/20/20 train/val/test split with a few null, empty or wordless texts."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        outcome = rng.randint(0, 1)
        text = {0: None, 1: "", 2: "42 - ?"}.get(
            i % 97, generate_predictive_text(rng, outcome)
        )
        split = ("train", "train", "train", "val", "test")[i % 5]
        rows.append(make_example(i, text, outcome, split))
    return rows


def learnable_items(ids: Sequence[int], seed: int = 0) -> list[dict]:
    rng, items = random.Random(seed), []
    for question_id in ids:
        outcome = rng.randint(0, 1)
        body = f"<p> {generate_predictive_text(rng, outcome)}</p>"
        items.append(item(question_id, body=body, is_answered=bool(outcome)))
    return items


def learnable_responses(n: int, seed: int = 0) -> list[dict]:
    """Generate well-formed responses with ten valid items each, fetched six hours apart."""
    items = learnable_items(range(10 * n), seed)
    return [
        response(i, make_response_payload(items[10 * i : 10 * i + 10]), hours=6 * i)
        for i in range(n)
    ]


def word_vectors(dimensions: int, words: Sequence[str] = VOCABULARY) -> list[dict]:
    rng = random.Random(1)
    return [
        {"word": word, "embedding": [rng.gauss(0, 1) for _ in range(dimensions)]}
        for word in words
    ]


def make_saved_model(model_id: int, hours: float = 0) -> dict:
    """Build a saved-model row with random parameters and an IDF of 0 in every tenth bucket."""
    rng = random.Random(model_id)
    return {
        "model_id": model_id,
        "saved_at": at(hours),
        "intercept": rng.uniform(-0.5, 0.5),
        "idf": [
            rng.uniform(0.1, 4) if bucket % 10 else 0.0 for bucket in range(NUM_BUCKETS)
        ],
        "coefficients": [rng.gauss(0, 0.2) for _ in range(NUM_BUCKETS)],
    }


def random_model(model_id: int = 1) -> LogisticModel:
    model_row = make_saved_model(model_id)
    return LogisticModel(
        model_row["intercept"],
        model_row["idf"],
        model_row["coefficients"],
        [*STOP_LIST],
    )
