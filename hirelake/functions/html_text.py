"""Extract job listings from HTML.

Spark's XPath functions require well-formed XML, which web pages are not. This is therefore the only
parser that runs in Python, on Arrow batches of pages.
"""

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from hirelake.config import ListingMarkup, Selector
from hirelake.schemas import TEXT, TEXTS, build_schema

LISTINGS = ArrayType(
    build_schema(id=TEXT, title=TEXT, company=TEXT, tags=TEXTS, path=TEXT)
)

# HTML elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# HTML elements whose content is code, not text.
_RAW_TEXT_TAGS = frozenset(("script", "style"))
# Start tag -> the open elements that it implicitly closes within the same table.
_IMPLIED_END_TAGS = {"tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "a": ("a",)}
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


def page_listings(page: Column, markup: ListingMarkup) -> Column:
    """Extract all listings from an HTML page, in document order. Missing fields are empty."""
    arrow_type = to_arrow_type(LISTINGS)

    @arrow_udf(LISTINGS)
    def find_listings(pages: pa.Array) -> pa.Array:
        return pa.array(
            [parse_listings(text.as_py(), markup) for text in pages], arrow_type
        )

    return find_listings(page)


def parse_listings(page: str | None, markup: ListingMarkup) -> list[dict]:
    """Parse listings from a possibly malformed page, ignoring truncated tags and comments."""
    if not page:
        return []
    parser = _ListingParser(markup)
    # HTMLParser raises on '<![word', which browsers treat as a comment, and on character references
    # with thousands of digits. The trailing newline flushes buffered text that ends in an entity.
    parser.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", page.replace("<![", "<! [")) + "\n")
    parser.end_text()
    return [
        {
            **listing,
            "title": "".join(listing.get("title", ())),
            "company": "".join(listing.get("company", ())),
            "tags": ["".join(buffer) for buffer in listing["tags"]],
        }
        for listing in parser.listings
    ]


def _matches_selector(selector: Selector, tag: str, attributes: dict) -> bool:
    if tag != selector.tag:
        return False
    if selector.attribute == "class":
        return selector.value in (attributes.get("class") or "").split()
    return (
        selector.attribute is None
        or attributes.get(selector.attribute) == selector.value
    )


class _Element:
    """An open HTML element and the parser state inherited from its ancestors."""

    def __init__(
        self, tag: str, listings: tuple = (), texts: tuple = (), in_link: bool = False
    ):
        self.tag = tag
        self.listings = listings
        self.texts = texts
        self.in_link = in_link

    def collect_text(self) -> list[str]:
        buffer: list[str] = []
        self.texts += (buffer,)
        return buffer


class _ListingParser(HTMLParser):
    def __init__(self, markup: ListingMarkup):
        super().__init__()
        self.markup = markup
        self.listings: list[dict] = []
        self.open = [_Element("")]
        self.text: list[str] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.end_text()
        if tag in _VOID_TAGS:
            return
        if tag in _IMPLIED_END_TAGS:
            self._end(_IMPLIED_END_TAGS[tag])
        markup = self.markup
        attributes = dict(attrs)
        parent = self.open[-1]
        element = _Element(tag, parent.listings, parent.texts, parent.in_link)
        self.open.append(element)
        for listing in element.listings:
            for field, selector in (
                ("title", markup.title),
                ("company", markup.company),
            ):
                if field not in listing and _matches_selector(
                    selector, tag, attributes
                ):
                    listing[field] = element.collect_text()
            if element.in_link and _matches_selector(markup.tag_text, tag, attributes):
                listing["tags"].append(element.collect_text())
        element.in_link |= _matches_selector(markup.tag_link, tag, attributes)
        if _matches_selector(markup.row, tag, attributes):
            listing = {
                "id": attributes.get(markup.id_attribute) or "",
                "path": attributes.get(markup.path_attribute) or "",
                "tags": [],
            }
            self.listings.append(listing)
            element.listings += (listing,)

    def handle_endtag(self, tag: str) -> None:
        self.end_text()
        self._end((tag,))

    def handle_comment(self, data: str) -> None:
        self.end_text()

    def handle_data(self, data: str) -> None:
        if self.open[-1].texts and self.open[-1].tag not in _RAW_TEXT_TAGS:
            self.text.append(data)

    def end_text(self) -> None:
        """Strip the pending text node and flush it to every active text buffer."""
        if self.text:
            for buffer in self.open[-1].texts:
                buffer.append("".join(self.text).strip())
            self.text.clear()

    def _end(self, tags: tuple[str, ...]) -> None:
        """Close the innermost element matching `tags` in the current table, and its descendants."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag == "table":
                return
