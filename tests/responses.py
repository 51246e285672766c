"""Builders for valid synthetic responses from the paged and board feeds."""

import json

from hirelake.schemas import BOARD_RESPONSES, PAGED_RESPONSES
from tests.support import NOW, TODAY, make_df


def make_paged_response(
    response_id: int, page_number: int, *ids: str, **overrides
) -> dict:
    results = [
        {"id": posting_id, "title": "Cook", "company": {"name": "Acme"}}
        for posting_id in ids
    ]
    body = json.dumps({"results": results})
    return (
        _make_base_response(response_id)
        | {"country": "us", "page": page_number, "body": body}
        | overrides
    )


def make_board_json_response(response_id: int, *titles: str, **overrides) -> dict:
    body = json.dumps(
        [{"notice": "x"}, *({"id": title, "position": title} for title in titles)]
    )
    return (
        _make_base_response(response_id) | {"format": "json", "body": body} | overrides
    )


def make_board_html_response(response_id: int, title: str, **overrides) -> dict:
    body = f'<tr class="job" data-id="{title}"><h2 itemprop="title">{title}</h2></tr>'
    return (
        _make_base_response(response_id) | {"format": "html", "body": body} | overrides
    )


def make_paged_df(spark, *responses: dict):
    return make_df(spark, PAGED_RESPONSES, responses)


def make_board_df(spark, *responses: dict):
    return make_df(spark, BOARD_RESPONSES, responses)


def _make_base_response(response_id: int) -> dict:
    return dict(
        response_id=response_id, run_date=TODAY, crawl_id=1, status=200, fetched_at=NOW
    )
