"""Brute-force Python reference implementations of jobs that cannot be expressed in SQL."""

import html
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import combinations

KEYWORDS = ("data", "engineer", "analyst", "pipeline", "spark", "airflow", "python")


def as_text(value, default=None):
    if value is None or isinstance(value, str):
        return default if value is None else value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def has_keyword(*texts) -> bool:
    return any(
        keyword in text.lower() for text in texts if text for keyword in KEYWORDS
    )


def is_ok(response: dict | None) -> bool:
    return (
        bool(response) and response["status"] is not None and response["status"] < 400
    )


def parse_json_body(response: dict | None):
    try:
        return json.loads(response["body"]) if is_ok(response) else None
    except (TypeError, ValueError):
        return None


def latest_responses(
    responses: list[dict], group_keys: tuple[str, ...], dedup_key: str
) -> dict:
    latest = defaultdict(dict)
    for response in sorted(
        responses, key=lambda row: (row["fetched_at"], row["response_id"])
    ):
        latest[tuple(response[name] for name in group_keys)][
            response[dedup_key]
        ] = response
    return latest


def iter_paged_results(responses: list[dict]) -> Iterable[tuple[dict, int, dict]]:
    crawls = latest_responses(responses, ("run_date", "crawl_id", "country"), "page")
    for (_, _, country), pages in crawls.items():
        for page in range(1, 5) if country in ("br", "us", "gb", "at") else ():
            body = parse_json_body(pages.get(page))
            results = body.get("results") if isinstance(body, dict) else None
            if not (isinstance(results, list) and results):
                break
            for index, record in enumerate(results):
                if isinstance(record, dict):
                    yield pages[page], index, record


def paged_records(responses: list[dict]) -> list[dict]:
    def get_name(value) -> str:
        return as_text(value.get("name"), "") if isinstance(value, dict) else ""

    return [
        {
            **_provenance(
                response, response["country"], "paged", "paged", response["page"]
            ),
            **_common_fields(record, "created"),
            "item": index,
            "title": as_text(record.get("title"), ""),
            "company": get_name(record.get("company")),
            "location": get_name(record.get("location")),
        }
        for response, index, record in iter_paged_results(responses)
    ]


def listings(page_html: str | None) -> list[dict]:
    """Parse data job listings from HTML. Assumes all rows, headings, links and spans are closed."""

    def find_elements(
        markup: str, tag: str, attribute: str = "", value: str = ""
    ) -> list[tuple[dict, str]]:
        elements = []
        for raw_attributes, inner in re.findall(
            rf"<{tag}\b([^>]*)>(.*?)</{tag}>", markup, re.I | re.S
        ):
            pairs = re.findall(r"""([\w-]+)=(["'])(.*?)\2""", raw_attributes)
            attributes = {key: html.unescape(text) for key, _, text in pairs}
            if not attribute or value in attributes.get(attribute, "").split():
                elements.append((attributes, inner))
        return elements

    def extract_texts(elements: list[tuple[dict, str]]) -> list[str]:
        text_nodes = [re.split("<[^>]*>", inner) for _, inner in elements]
        return [
            "".join(html.unescape(node).strip() for node in nodes)
            for nodes in text_nodes
        ]

    visible_html = re.sub(
        r"<script.*?</script>|<!--.*?-->", "", page_html or "", flags=re.S
    )
    jobs = [
        {
            "item": index,
            "id": row.get("data-id", ""),
            "title": [
                *extract_texts(find_elements(inner, "h2", "itemprop", "title")),
                "",
            ][0],
            "company": [
                *extract_texts(find_elements(inner, "h3", "itemprop", "name")),
                "",
            ][0],
            "tags": [
                text
                for _, link in find_elements(inner, "a", "class", "tag")
                for text in extract_texts(find_elements(link, "span"))
            ],
            "url": "https://board.example" + row.get("data-url", ""),
        }
        for index, (row, inner) in enumerate(
            find_elements(visible_html, "tr", "class", "job")
        )
    ]
    return [job for job in jobs if has_keyword(job["title"])]


def unfiltered_board_records(responses: list[dict]) -> list[dict]:
    records = []
    for by_format in latest_responses(
        responses, ("run_date", "crawl_id"), "format"
    ).values():
        body = parse_json_body(by_format.get("json"))
        if isinstance(body, (list, dict)):
            route, response = "api", by_format["json"]
            jobs = [
                _parse_board_job(*pair) for pair in enumerate(body) if _is_job(pair[1])
            ]
        else:
            route, response = "html", by_format.get("html")
            jobs = listings(response["body"]) if is_ok(response) else []
        for job in jobs:
            defaults = {
                "location": "Remote",
                "country": "REMOTE",
                **_common_fields({}, "date"),
            }
            records.append(
                defaults | job | _provenance(response, "remote", "board", route, 0)
            )
    return records


def board_records(responses: list[dict]) -> list[dict]:
    records = unfiltered_board_records(responses)
    return [
        record for record in records if has_keyword(record["title"], *record["tags"])
    ]


def file_records(archive: list[dict]) -> Iterable[dict]:
    """Yield the raw records of valid JSON files, ordered by path and then position in the file."""
    for file in sorted(archive, key=lambda row: row["file_path"]):
        content = (
            parse_json_body(file | {"status": 200})
            if file["file_path"].endswith(".json")
            else None
        )
        records = content if isinstance(content, list) else [content]
        if all(isinstance(record, dict) for record in records):
            for record in records:
                tags = record.get("tags")
                fields = {name: as_text(value) for name, value in record.items()}
                fields["tags"] = (
                    list(map(as_text, tags)) if isinstance(tags, list) else None
                )
                yield fields | {"file_path": file["file_path"]}


def connected_components(
    nodes: Iterable[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _is_job(element) -> bool:
    return isinstance(element, dict) and "id" in element


def _parse_board_job(index: int, record: dict) -> dict:
    tags = record.get("tags")
    return {
        **_common_fields(record, "date"),
        "item": index,
        "title": as_text(record.get("title")) or as_text(record.get("position"), ""),
        "company": as_text(record.get("company"), ""),
        "tags": list(map(as_text, tags)) if isinstance(tags, list) else [],
    }


def _common_fields(record: dict, date_key: str) -> dict:
    return {
        **{
            name: as_text(record.get(name), "") for name in ("id", "description", "url")
        },
        **{name: as_text(record.get(name)) for name in ("salary_min", "salary_max")},
        "posted_date": as_text(record.get(date_key), ""),
    }


def _provenance(
    response: dict, country: str, source: str, route: str, page: int
) -> dict:
    return {
        "run_date": response["run_date"],
        "crawl_id": response["crawl_id"],
        "page": page,
        "route": route,
        "_ingested_at": response["fetched_at"],
        "_country": country,
        "_source": source,
    }
