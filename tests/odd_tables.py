"""Build a data directory of edge-case rows. The malformed markup and payloads are synthetic."""

import json
from itertools import cycle
from pathlib import Path

from askcast.settings import SearchSettings
from askcast.sources import tables
from tests import rows
from tests.rows import item, question, make_response_payload, make_request, response

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "42 - ?!",
    "The the A is",
    "Why don't (C++) models, e.g. k2-NN, run?Running für 42!",
    "<p>Use <code>a=1\nb=2</code> now</p>\n<pre class='x'><code>ValueError</code></pre>",
    '<p>See <a href="https://x.test">here</a> for more.</p><p>Next</p>',
    "<<b>p>nested <<p>b>tags <P>upper</P> <code>never closed",
    "got a TypeError",
    "Er-ror formed by cleaning",
    "http://x.test\u00a0next\u2003word httpd http",
    "İstanbul ΟΔΟΣ Straße 模型 نموذج cafe\u0301 😀 𝒜lpha",
    "ponies Hopping generalizations sky " * 400,
    "models model learning learn code code code",
)
MALFORMED_PAYLOADS = (
    None,
    "",
    "null",
    "<html>502</html>",
    '{"error_id": 502, "error_name": "throttled"}',
    '{"items": [], "has_more": true}',
    '{"items": null, "has_more": true, "quota_remaining": 9}',
    '{"Items": [], "has_more": true, "quota_remaining": 9}',
    make_response_payload([item(1)])[:-1],
    make_response_payload([item(1)]) + " trailing",
    f"[{make_response_payload([item(1)])}]",
)
SEARCH_TAGS = ("machine-learning", "python", "Python", "c#", "a/b =%", "", "007")


def questions() -> list[dict]:
    tag_lists = (
        ["machine-learning", "machine-learning", "python"],
        None,
        [],
        [None],
        ["Machine-Learning", " python", None, "machine-learning-model"],
    )
    titles = ("k-means <b>$5</b>?", "", "An Error?", "Plain", "See http", None)
    cutoff = SearchSettings.created_until
    base_rows = [
        question(
            2**40 + i,
            hours=11.5 * i,
            body=body,
            search_tag=SEARCH_TAGS[i % 7] if i % 2 else "machine-learning",
            title=titles[i % 11 % 6],
            is_answered=(True, False, False, None)[i % 4],
            tags=tag_lists[i % 7 % 5],
            creation_date=(cutoff, cutoff + 1, 0, None)[i % 13 % 4],
            last_activity_date=(5, 5, 7, None)[i % 9 % 4],
        )
        for i, body in zip(range(60), cycle(EDGE_CASE_TEXTS))
    ]
    refetched_rows = [
        question(-1, hours=1, is_answered=False, body="older"),
        question(-1, hours=2, search_tag="python", body="tie lost"),
        question(-1, hours=2, search_tag="Python", is_answered=False, body="tie won"),
        question(2, hours=5, title=None, tags=None, last_activity_date=None),
        question(2, hours=4, is_answered=False),
        question(3, hours=-500_000.5),
    ]
    return [*base_rows, *refetched_rows, *base_rows[5:12], *base_rows[5:8]]


def responses() -> list[dict]:
    items = [
        item(i, body=body, is_answered=None) for i, body in enumerate(EDGE_CASE_TEXTS)
    ]
    incomplete_items = [
        {},
        item(None),
        item(20, title=None),
        item(21, creation_date=None),
    ]
    feeds = [
        [
            (1, make_response_payload(items)),
            (2, make_response_payload([])),
            (3, make_response_payload(incomplete_items, quota=50)),
            (4, make_response_payload(items)),
        ],
        [(1, make_response_payload(items[:3], has_more=False))],
        [
            (1, make_response_payload([item(-1), item(-1, body="last")], quota=51)),
            (3, make_response_payload(items)),
        ],
        [
            (2, make_response_payload(items, quota=0)),
            (1, make_response_payload([item(2)], quota=-1)),
            (3, make_response_payload(items)),
        ],
        [
            (1, make_response_payload(items)),
            (1, make_response_payload(items[:2])),
            (1, "cut"),
            (2, "cut"),
            (3, make_response_payload(items)),
        ],
        [
            (1, make_response_payload(items)),
            (1, make_response_payload([], has_more=False, quota=0)),
        ],
        [
            (
                1,
                json.dumps(
                    json.loads(make_response_payload(items)) | {"extra": {"items": 1}},
                    indent=1,
                ),
            )
        ],
        [(1, payload) for payload in MALFORMED_PAYLOADS],
        [(40, make_response_payload(items))],
    ]
    fetched_pages = [
        (feed_id, *page) for feed_id, pages in enumerate(feeds) for page in pages
    ]
    single_tag_responses = [
        response(i, payload, hours=2 * i, feed_id=feed_id, page=page)
        for i, (feed_id, page, payload) in enumerate(fetched_pages)
    ]
    mixed_tag_responses = [
        response(
            100, make_response_payload(items[3:6]), feed_id=99, search_tag="python"
        ),
        response(101, make_response_payload(items[4:9]), feed_id=99, page=2),
        response(
            102,
            make_response_payload([item(2, body="as late as the stored row")]),
            hours=5,
        ),
    ]
    return single_tag_responses + mixed_tag_responses


def examples() -> list[dict]:
    splits = ("train",) * 5 + ("val", "test")
    return [
        rows.make_example(7 * i - 20, text, i % 3 % 2, splits[i % 7])
        | {"question_id": str(i % 100)}
        for i, text in zip(range(125), cycle(EDGE_CASE_TEXTS))
    ]


def requests() -> list[dict]:
    text_requests = [
        make_request(i, text, hours=7 * i - 8) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    non_text_requests = [
        make_request(50 + i, data)
        for i, data in enumerate((1, True, ["a"], {"data": "a"}))
    ]
    payloads = (
        None,
        "",
        "text",
        '"text"',
        '{"Data": "a"}',
        '{"data": "a"',
        '[{"data": "a"}]',
    )
    malformed_requests = [
        make_request(60 + i, "", hours=0.5 * i, payload=raw)
        for i, raw in enumerate(payloads)
    ]
    nested_request = make_request(
        70, "", hours=48, payload='{"meta": {"data": 1},\n"data": "caf\\u00e9 sky"}'
    )
    return [
        *text_requests,
        *non_text_requests,
        *malformed_requests,
        nested_request,
        *text_requests[4:7],
        malformed_requests[0],
    ]


def saved_models() -> list[dict]:
    return [
        rows.make_saved_model(*args)
        for args in ((3, 6), (9, 30), (4, 48), (7, 48), (5, 50))
    ]


def edge_case_rows() -> dict[tables.Table, list[dict]]:
    """Return edge-case rows for every table that is not fixed-size reference data."""
    return {
        tables.QUESTIONS: questions(),
        tables.RESPONSES: responses(),
        tables.EXAMPLES: examples(),
        tables.REQUESTS: requests(),
        tables.DOCUMENTS: [
            {"doc_id": i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
    }


def edge_case_and_learnable_rows() -> dict[tables.Table, list[dict]]:
    """Return the edge-case rows plus enough regular rows to train a classifier."""
    rows_by_table = edge_case_rows()
    for i, record in enumerate(rows.learnable_items(range(1000, 1300))):
        record["creation_date"] = SearchSettings.created_until + (i % 5 == 0)
        rows_by_table[tables.QUESTIONS].append(
            question(**record, search_tag=SEARCH_TAGS[i % 3])
        )
    for i, record in enumerate(rows.learnable_responses(60), start=1000):
        rows_by_table[tables.RESPONSES].append(
            record | {"response_id": i, "feed_id": i}
        )
    for i, record in enumerate(rows.learnable_examples(600), start=1000):
        rows_by_table[tables.EXAMPLES].append(record | {"example_id": i})
    return rows_by_table


def write(data_dir: Path, rows_by_table: dict[tables.Table, list[dict]]) -> str:
    """Write the given tables plus saved models, stop words and word vectors to ``data_dir``."""
    words = (*rows.VOCABULARY, "c++", "οδος", "sky")
    reference_data = {
        tables.SAVED_MODELS: saved_models(),
        tables.STOP_WORDS: [{"word": word} for word in rows.STOP_LIST],
        tables.WORD_VECTORS: rows.word_vectors(512, words),
    }
    for table, records in (rows_by_table | reference_data).items():
        rows.write_file(data_dir / f"{table.name}.parquet", table, records)
    return str(data_dir)
