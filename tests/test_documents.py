"""Check that JSON parsing matches Python's strict parser on corrupted documents."""

from __future__ import annotations

import json
import random
import re
from datetime import date

from tests.support import to_sorted_rows, create_df
from tillcast.serving.documents import validate_requests, decode_predictions


def make_corrupted_documents(key: str, value_field: str) -> list[str]:
    """Generate synthetic JSON documents, each with up to three random mutations."""
    records = [
        {"ds": "2024-02-29", value_field: 10.25},
        {value_field: -3, "ds": "2023-12-31T00:00:00", "tags": [1, {"a": None}]},
    ]
    tokens = [
        *"{}[],:\" \n\t\x0c\\-+.e09/'",
        "",
        "",
        "null",
        "true",
        "NaN",
        '"7"',
        "[]",
        "{}",
        "7,",
        ',"ds":1',
    ]
    rng, documents = random.Random(11), []
    for _ in range(4000):
        text = json.dumps({key: records})
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(tokens)
                + text[offset + rng.choice((0, 0, 1, 2, 5)) :]
            )
        documents.append(text)
    return documents


def parse_array_elements(text: str, key: str) -> list[dict] | None:
    """Return the array under ``key`` with non-objects replaced by ``{}``, or None if the document is malformed."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_int=float, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    elements = document[key] if isinstance(document.get(key), list) else []
    return [element if isinstance(element, dict) else {} for element in elements]


def parse_element_date(element: dict) -> date | None:
    date_match = re.match(r"\d{4}-\d\d-\d\d", str(element.get("ds")))
    try:
        return date_match and date.fromisoformat(date_match[0])
    except ValueError:
        return None


def test_request_validation_matches_python_parser(spark):
    documents = list(enumerate(make_corrupted_documents("dataframe_records", "y")))
    expected = []
    for call_id, text in documents:
        records = parse_array_elements(text, "dataframe_records")
        n_bad_ds = sum(parse_element_date(record) is None for record in records or [])
        n_bad_y = sum(
            not isinstance(record.get("y"), float | None) for record in records or []
        )
        expected.append(
            (call_id, records is None, len(records or []), n_bad_ds, n_bad_y)
        )
    validated_df = validate_requests(
        create_df(spark, documents, "call_id int, request string")
    )
    actual_df = validated_df.selectExpr(
        "call_id",
        "verdict = 'malformed' AS malformed",
        "n_records",
        "n_bad_ds",
        "n_bad_y",
    )
    assert to_sorted_rows(actual_df) == expected
    assert validated_df.select("verdict").distinct().count() == 4


def test_response_decoding_matches_python_parser(spark):
    documents = list(enumerate(make_corrupted_documents("predictions", "yhat")))
    expected = [
        (
            call_id,
            pos,
            parse_element_date(element),
            element["yhat"] if isinstance(element.get("yhat"), float) else None,
        )
        for call_id, text in documents
        for pos, element in enumerate(
            parse_array_elements(text, "predictions") or [], 1
        )
    ]
    decoded_df = decode_predictions(
        create_df(spark, documents, "call_id int, response string")
    )
    assert to_sorted_rows(decoded_df.select("call_id", "pos", "ds", "yhat")) == expected


def test_duplicate_keys_with_type_mismatch_do_not_affect_valid_fields(spark):
    array_json = r"""[{"ds": "2024-01-01", "y": "7", "yhat": "7", "n": 1, "n": 2}, {"ds": 1, "ds": "2024-01-02", "y": 8,
        "yhat": 8}, "{\"ds\": \"2024-01-03\", \"yhat\": 9}"]"""
    documents = [
        f'{{"id": 1, "id": 2, "{key}": {array_json}}}'
        for key in ("dataframe_records", "predictions")
    ]
    calls_df = create_df(spark, [documents], "request string, response string")
    assert to_sorted_rows(validate_requests(calls_df).drop("request", "response")) == [
        (3, 1, 1, "bad_records")
    ]
    decoded_df = decode_predictions(calls_df).select("pos", "ds", "yhat")
    assert to_sorted_rows(decoded_df) == [
        (1, date(2024, 1, 1), None),
        (2, date(2024, 1, 2), 8.0),
        (3, None, None),
    ]
