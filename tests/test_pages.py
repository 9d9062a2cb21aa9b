"""Test that page parsing matches a strict JSON parser, including on malformed bodies."""

import json
from collections import Counter
from random import Random

import pytest

from tests.support import make_df, collect_rows, collect_sorted_rows, parse_utc
from viewtide.operators.pages import profile_fields, flatten_pages, with_links
from viewtide.schemas import API_PAGE

VALID_BODY = json.dumps(
    {
        "data": [
            {
                "id": "1",
                "title": 'say "hi"\t]} é',
                "tags": ["a", None],
                "viewer_count": 12,
            },
            {"id": None, "rating": {"level": [1.5]}, "is_mature": True},
        ],
        "pagination": {"cursor": "c"},
    }
)
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


@pytest.fixture(scope="module")
def bodies():
    """Fuzz a valid body with truncation at every offset, trailing data and random mutations."""
    rng = Random(8)

    def mutate(text):
        offset = rng.randrange(len(text))
        replacement = rng.choice(["", *'[]{}",:\\1x '])
        return text[:offset] + replacement + text[offset + rng.randint(0, 3) :]

    truncated = [VALID_BODY[:length] for length in range(len(VALID_BODY) + 1)]
    suffixes = [
        "]}",
        "]} <html>502</html>",
        '],"x":[1',
        f'],"bodies":[{VALID_BODY}',
        ",{}",
        " \n",
    ]
    suffixes += [',{"seal": "0"}]}', f'],"bodies":[{{}},{VALID_BODY}']
    extended = [VALID_BODY + suffix for suffix in suffixes]
    return truncated + extended + [mutate(VALID_BODY) for _ in range(4000)]


@pytest.fixture(scope="module")
def pages(spark, bodies):
    poll_ts = parse_utc("2024-03-05")
    rows = [
        {"poll_ts": poll_ts, "page_no": page_no, "body": body}
        for page_no, body in enumerate(bodies)
    ]
    return make_df(spark, rows, API_PAGE)


def read_page(body):
    """Return a body's records (None if the JSON is invalid) and its pagination status."""
    try:
        page = json.loads(body)
    except ValueError:
        return None, "broken"
    records = page.get("data")
    pagination = page.get("pagination")
    if not (isinstance(records, list) and records):
        return [], "empty"
    if not isinstance(pagination, dict):
        return records, "broken"
    return records, "more" if pagination.get("cursor") else "last"


def test_pagination_status_and_record_counts_match_reference_parser(pages, bodies):
    parsed_pages = map(read_page, bodies)
    expected = [
        (None if records is None else len(records), status)
        for records, status in parsed_pages
    ]
    actual = collect_sorted_rows(with_links(pages).select("page_no", "records", "link"))
    assert {status for _, status in expected} == {"more", "last", "empty", "broken"}
    assert [row[1:] for row in actual] == expected


def test_flatten_pages_returns_all_records_from_parseable_pages(pages, bodies):
    expected = [
        (page_no, record_no, record.get("title"))
        for page_no, body in enumerate(bodies)
        for record_no, record in enumerate(read_page(body)[0] or [], start=1)
    ]
    assert (
        collect_sorted_rows(
            flatten_pages(pages).select("page_no", "record_no", "title")
        )
        == expected
    )


def test_profile_fields_counts_by_name_and_json_type(pages, bodies):
    expected = Counter(
        (name, JSON_TYPES[type(value)])
        for body in bodies
        for record in read_page(body)[0] or []
        for name, value in record.items()
    )
    assert {row[:2]: row[2] for row in collect_rows(profile_fields(pages))} == expected
