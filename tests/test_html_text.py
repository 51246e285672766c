"""Tests for HTML listing parsing. All pages, including malformed ones, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.config import ListingMarkup, Selector
from hirelake.functions.html_text import parse_listings

TITLE_OPEN_TAG = '<h2 itemprop="title">'


def parts(page: str, field: str) -> list:
    return [listing[field] for listing in parse_listings(page, ListingMarkup())]


def test_parses_all_listing_fields():
    page = """<TR CLASS='new job' data-id=1 data-url="/j?a=1&amp;b=2"><td><img alt="a > b">
        <h2>Featured</h2><h2 itemprop='title'> Data Engineer </h2><br>
        <h2 itemprop="title">Second</h2><h3 itemprop="name">A &amp; B</h3>
        <a class="tag"><span>Spark</span><span></span></a>
        <a class="tags"><span>no</span></a></TR>"""
    assert parse_listings(page, ListingMarkup()) == [
        {
            "id": "1",
            "path": "/j?a=1&b=2",
            "title": "Data Engineer",
            "company": "A & B",
            "tags": ["Spark", ""],
        }
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("Lead <b>Analyst</b>", "LeadAnalyst"),
        ("&nbsp;R&amp;D &#128640;\u3000", "R&D 🚀"),
        ("a < b", "a < b"),
        ("a <!-- note --> b", "ab"),
        ("a <script>var b</script>", "a"),
        ("a <![odd]> b", "ab"),
        ("a&#" + "9" * 5000 + ";", "a\ufffd"),
    ],
)
def test_text_nodes_are_stripped_and_joined(markup, text):
    assert parts(f'<tr class="job">{TITLE_OPEN_TAG}{markup}</h2></tr>', "title") == [
        text
    ]


def test_ignores_scripts_comments_and_partial_class_matches():
    row = '<tr class="job" data-id="0"></tr>'
    page = f"<script>'{row}'</script><!-- {row} --><tr class='jobless job-ad'></tr><!-- cut {row}"
    assert parts(page, "id") == []


def test_unclosed_row_ends_at_next_row():
    row = '<tr class="job"><td><a class="tag"><span>{}'
    assert parts("<table>" + row.format("a") + row.format("b"), "tags") == [
        ["a"],
        ["b"],
    ]


def test_nested_table_does_not_end_listing():
    page = f'<tr class="job"><td><table><tr><td>logo</tr></table>{TITLE_OPEN_TAG}Analyst</h2></td></tr>'
    assert parts(page, "title") == ["Analyst"]


def test_truncated_page_returns_partial_listing():
    assert parts(f'<tr class="job">{TITLE_OPEN_TAG}Data R&amp', "title") == ["Data R&"]


def test_markup_is_configurable():
    markup = ListingMarkup(
        row=Selector("article"), title=Selector("h1"), id_attribute="id"
    )
    (listing,) = parse_listings('<article id="7"><h1>Cook</h1></article>', markup)
    assert (listing["id"], listing["title"]) == ("7", "Cook")


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                '<tr class="job">',
                "</tr>",
                TITLE_OPEN_TAG,
                "<a class=tag>",
                "<span>",
                "<table>",
                "</table>",
            ]
            + [
                "<",
                ">",
                "<!",
                "<![",
                "<!--",
                "<?",
                "</",
                "&#",
                "&#x",
                '"',
                "<script>",
                "\0",
                "x",
            ]
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    assert all(isinstance(title, str) for title in parts("".join(fragments), "title"))
