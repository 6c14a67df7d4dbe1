"""Tests for parsing JSON requests and responses. The malformed payloads are synthetic."""

import json
import random

from askcast.operators.responses import (
    explode_items,
    with_quota_status,
    parse_paging,
    parse_responses,
)
from askcast.scoring.requests import parse_requests
from askcast.sources.tables import REQUESTS, RESPONSES
from tests import odd_tables
from tests.rows import to_dataframe, item, make_response_payload, make_request, response

REQUEST_TEXTS = {
    '{"data": "plain"}': "plain",
    '{"data": ""}': "",
    '\n {"other": [1, {"data": 2}],\r\n "data": " a\\n\\u00e9\\ud83d\\ude00 "}\t': " a\né😀 ",
    '{"data": 1, "data": "last"}': "last",
    '{"data": {"a": 1, "a": 2}, "data": "last"}': "last",
    '{"data": "x", "other": 1, "other": 2}': "x",
    '{"data": "_x", "_data": "y", "broken": 1, "seal": [2], "list": 3}': "_x",
    '{"d\\u0061ta": "ends in \\\\", "other": ":"}': "ends in \\",
    '{"data": "42"}': "42",
    '{"data": "true"}': "true",
    '{"data": "{\\"a\\": [1]}"}': '{"a": [1]}',
    '{"data": "first", "data": 2}': None,
    '{"data": "first", "data": null}': None,
    '{"data": 42}': None,
    '{"data": true}': None,
    '{"data": ["a"]}': None,
    '{"data": {"data": "a"}}': None,
    '{"DATA": "a"}': None,
    '[{"data": "a"}]': None,
    '"a"': None,
    '{"data": "a"': None,
    '{"data": "a"}}': None,
    '{"data": "a"} x': None,
    '{"data": "a"}{"data": "b"}': None,
    '{"data": "a"},{"data": "b"}': None,
    '{"data": "a"},{"seal":"0"}]}': None,
    '{"data": "a"}],"other":[1': None,
    '{}],"list":[{},{"data": "a"}': None,
    '{"data": "a",}': None,
    "{'data': 'a'}": None,
    '{data: "a"}': None,
    '{"data": "a", "n": NaN}': None,
    '{"data": "a", "n": 01}': None,
    '{"data": "line\nbreak"}': None,
    '{"data": "a", "other": "\\x"}': None,
    '{"data": "a"} // comment': None,
    "": None,
    None: None,
}


def test_valid_request_requires_well_formed_object_with_string_data(spark):
    rows = [
        make_request(request_id, "", payload=raw)
        for request_id, raw in enumerate(REQUEST_TEXTS)
    ]
    parsed = parse_requests(to_dataframe(spark, REQUESTS, rows)).collect()
    assert {row.payload: row.question for row in parsed} == REQUEST_TEXTS
    assert all(row.valid == (row.question is not None) for row in parsed)


def generate_corrupted_payloads(payload: str, n: int) -> list[str]:
    """Return n payload variants, each with one or two random insertions, deletions or replacements."""
    rng, variants = random.Random(0), []
    fragments = [
        *'{}[]",:\\ \n\t\f\x00-.0e/_\ufeff',
        "",
        "",
        "null",
        "\\u00",
        '"data":',
        "NaN",
    ]
    for _ in range(n):
        text = payload
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start] + rng.choice(fragments) + text[start + rng.randrange(3) :]
            )
        variants.append(text)
    return variants


def parse_json_object_or_empty(payload: str) -> dict:
    """Parse the payload as standard JSON, returning an empty dict unless it is a valid object."""
    try:
        value = json.loads(payload, parse_constant=int)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def test_corrupted_request_parsing_matches_standard_parser(spark):
    payloads = generate_corrupted_payloads(
        json.dumps({"n": [1.5, {"data": "in"}], "data": 'a "é"', "k": True}), 20_000
    )
    requests_df = to_dataframe(
        spark, REQUESTS, [make_request(0, "", payload=raw) for raw in payloads]
    )
    for row in parse_requests(requests_df).collect():
        data = parse_json_object_or_empty(row.payload).get("data")
        assert row.question == (data if isinstance(data, str) else None), row.payload


def test_corrupted_responses_are_readable_only_if_standard_parser_accepts_them(spark):
    payloads = generate_corrupted_payloads(
        make_response_payload([{"title": 'a "b"', "other": [1.5, "é"]}, {"body": ""}]),
        20_000,
    )
    responses_df = to_dataframe(
        spark, RESPONSES, [response(0, raw) for raw in payloads]
    )
    for row in (
        parse_responses(responses_df).collect() + parse_paging(responses_df).collect()
    ):
        fields = parse_json_object_or_empty(row.payload)
        field_types = [
            type(fields.get(name)) for name in ("items", "has_more", "quota_remaining")
        ]
        matches_schema = field_types == [list, bool, int] and all(
            isinstance(element, dict | None) for element in fields["items"]
        )
        assert row.readable == matches_schema, row.payload


def test_very_long_request_is_parsed_in_full(spark):
    text = 'a "quoted" é\n' * 100_000 + "x" * 20_000_000
    truncated = make_request(2, text)["payload"][:-2]
    requests_df = to_dataframe(
        spark, REQUESTS, [make_request(1, text), make_request(2, "", payload=truncated)]
    )
    assert [row.question for row in parse_requests(requests_df).collect()] == [
        text,
        None,
    ]


def test_very_long_numbers_and_keys_in_unused_fields_are_ignored(spark):
    key, text = "k" * 50_001, 'a "b": ' + "c" * 60_000
    field_validity = {
        f'"n": {"1" * 1001}': True,
        f'"n": 0.{"1" * 100_000}e-5': True,
        f'"{key}": 1': True,
        f'"deep": [{{"\\"\\u00e9{key}" \n: "{key}"}}], "{key * 40}": null': True,
        f'"{key}\\x": 1': False,
        f'"{key}\n": 1': False,
        f'"{key}" 1': False,
    }

    def prepend_field(row, field):
        return row | {"payload": f"{{{field}, {row['payload'][1:]}"}

    requests_df = to_dataframe(
        spark,
        REQUESTS,
        [prepend_field(make_request(1, text), field) for field in field_validity],
    )
    page = response(1, make_response_payload([item(1, body=text)]))
    responses_df = to_dataframe(
        spark, RESPONSES, [prepend_field(page, field) for field in field_validity]
    )
    expected = [text if is_valid else None for is_valid in field_validity.values()]
    assert [row.question for row in parse_requests(requests_df).collect()] == expected
    assert [
        r.items and r.items[0].body for r in parse_responses(responses_df).collect()
    ] == expected


def test_unreadable_responses_have_null_fields_and_no_items(spark):
    payloads = [
        *odd_tables.MALFORMED_PAYLOADS,
        make_response_payload([item(1)]).replace("Some body", "\\q"),
    ]
    responses_df = to_dataframe(
        spark, RESPONSES, [response(*args) for args in enumerate(payloads)]
    )
    for parsed_df in (parse_responses(responses_df), parse_paging(responses_df)):
        fields = parsed_df.select(
            "readable", "has_more", "quota_remaining", "item_count"
        ).collect()
        assert fields == [(False, None, None, None)] * len(payloads)
    assert explode_items(parse_responses(responses_df)).isEmpty()


def test_explode_items_preserves_order_nulls_and_html_entities(spark):
    sample_item = item(
        2**40, title="a &amp; é😀", tags=["b", None, "b"], owner={"title": 1}
    )
    payload = json.dumps(
        json.loads(make_response_payload([sample_item, {}, sample_item])),
        indent=2,
        sort_keys=True,
    )
    items_df = explode_items(
        parse_responses(to_dataframe(spark, RESPONSES, [response(1, payload)]))
    )
    del sample_item["owner"]
    assert [row.asDict() for row in items_df.collect()] == [
        {"item_position": 1} | sample_item,
        {"item_position": 2} | dict.fromkeys(sample_item),
        {"item_position": 3} | sample_item,
    ]


def test_quota_thresholds(spark):
    expected = {0: "exhausted", -1: "low", 1: "low", 50: "low", 51: "ok"}
    responses = [
        response(quota, make_response_payload([], quota=quota)) for quota in expected
    ]
    status_df = with_quota_status(to_dataframe(spark, RESPONSES, responses))
    assert dict(status_df.select("quota_remaining", "status").collect()) == expected
