"""Pipeline business rules and their default values."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

# The board feed has no country field, so its postings are assigned this value.
BOARD_COUNTRY = "remote"

# Countries queried in the paged feed.
PAGED_COUNTRIES = ("br", "us", "gb", "at")

# Keywords that identify a posting as a data job.
DATA_KEYWORDS = (
    "data",
    "engineer",
    "analyst",
    "pipeline",
    "spark",
    "airflow",
    "python",
)

# Title patterns per seniority level. They match anywhere in a title; the first match wins.
SENIORITY_PATTERNS = (
    ("mid", "mid.level|pleno|middle"),
    ("junior", "junior|jr|entry.level|associate|trainee|intern"),
    ("senior", "senior|sr|lead|principal|staff"),
)

# Keywords that identify a location as remote.
REMOTE_WORDS = ("remote", "anywhere", "worldwide")

# Exchange rates in USD per unit of local currency. Other countries are assumed to pay in USD.
USD_FACTORS = {"br": 0.20, "gb": 1.27, "at": 1.09}

# Raw field -> source JSON paths in a feed's records, in priority order.
PAGED_FIELDS = {
    "id": ("id",),
    "title": ("title",),
    "company": ("company.name",),
    "location": ("location.name",),
    "salary_min": ("salary_min",),
    "salary_max": ("salary_max",),
    "description": ("description",),
    "url": ("url",),
    "posted_date": ("created",),
}
BOARD_FIELDS = {
    "id": ("id",),
    "title": ("title", "position"),
    "company": ("company",),
    "salary_min": ("salary_min",),
    "salary_max": ("salary_max",),
    "description": ("description",),
    "tags": ("tags",),
    "url": ("url",),
    "posted_date": ("date",),
}

# Tiebreaker column for raw rows with no record number; normalization derives it from their content.
CONTENT_HASH = "content_hash"

# Defaults and upper bounds for serving query parameters.
DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE = 100, 500
DEFAULT_TOP_N, MAX_TOP_N = 20, 100
DEFAULT_LOOKBACK_DAYS, MAX_LOOKBACK_DAYS = 30, 365


class Selector(NamedTuple):
    """An HTML element selector: a tag and an optional attribute value (or one `class` token)."""

    tag: str
    attribute: str | None = None
    value: str | None = None


class ListingMarkup(NamedTuple):
    """Selectors and attributes that locate listing fields in the board's HTML page."""

    row: Selector = Selector("tr", "class", "job")
    title: Selector = Selector("h2", "itemprop", "title")
    company: Selector = Selector("h3", "itemprop", "name")
    tag_link: Selector = Selector("a", "class", "tag")
    tag_text: Selector = Selector("span")
    id_attribute: str = "data-id"
    path_attribute: str = "data-url"


@dataclass(frozen=True)
class FeedRules:
    """Rules for extracting records from captured responses during ingestion.

    Fields added to `paged_fields` or `board_fields` are ingested as strings. `extra_fields` maps
    additional record keys to their SQL types in the raw layer. All other keys are dropped.
    """

    countries: tuple[str, ...] = PAGED_COUNTRIES
    page_cap: int = 4
    keywords: tuple[str, ...] = DATA_KEYWORDS
    paged_fields: Mapping[str, tuple[str, ...]] = field(
        default_factory=PAGED_FIELDS.copy
    )
    board_fields: Mapping[str, tuple[str, ...]] = field(
        default_factory=BOARD_FIELDS.copy
    )
    extra_fields: Mapping[str, str] = field(default_factory=dict)
    board_url: str = "https://board.example"
    markup: ListingMarkup = ListingMarkup()

    def __post_init__(self) -> None:
        if self.page_cap < 1:
            raise ValueError(f"page_cap must be at least 1, not {self.page_cap}")

    @property
    def feeds(self) -> tuple[str, ...]:
        """Feed names used to partition the raw layer."""
        return (*self.countries, BOARD_COUNTRY)


@dataclass(frozen=True)
class CurationRules:
    """Rules for transforming raw rows into trusted postings.

    `tiebreak` lists raw columns that uniquely identify a record, or `CONTENT_HASH`; among versions
    with the same ingestion timestamp, the highest value wins. These columns pass through to the
    trusted layer, as do `extra_columns` and `extra_fields`. `extra_fields` maps additional raw JSON
    keys to their SQL types; values of another type become null. `extra_checks` are (reason, SQL
    condition) pairs that a normalized row must pass after the built-in checks, such as
    `("missing_id", "id <> ''")`.
    """

    countries: tuple[str, ...] = (*PAGED_COUNTRIES, BOARD_COUNTRY)
    min_title_length: int = 3
    extra_checks: tuple[tuple[str, str], ...] = ()
    seniority_patterns: tuple[tuple[str, str], ...] = SENIORITY_PATTERNS
    default_seniority: str = "mid"
    remote_words: tuple[str, ...] = REMOTE_WORDS
    usd_factors: Mapping[str, float] = field(default_factory=USD_FACTORS.copy)
    tiebreak: tuple[str, ...] = ("seq",)
    extra_columns: tuple[str, ...] = ()
    extra_fields: Mapping[str, str] = field(default_factory=dict)

    @property
    def carried_columns(self) -> tuple[str, ...]:
        """Raw columns that pass through normalization unchanged."""
        return tuple(
            dict.fromkeys((*self.tiebreak, *self.extra_columns, *self.extra_fields))
        )

    @property
    def version_order(self) -> tuple[str, ...]:
        """Columns that order a posting's versions; the highest value is the current version."""
        return ("ingested_at", *self.tiebreak)


FEED_RULES = FeedRules()
CURATION_RULES = CurationRules()
