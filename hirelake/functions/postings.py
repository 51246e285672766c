"""Row-level column expressions that derive attributes of a job posting."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat_ws,
    lit,
    lower,
    when,
)

from hirelake.config import BOARD_COUNTRY, CURATION_RULES, CurationRules
from hirelake.functions.common import first_matching_label
from hirelake.functions.text import contains_any


def title_or_position(title: Column, position: Column) -> Column:
    """Return the title, falling back to the position when the title is null or empty."""
    return when(title != "", title).otherwise(coalesce(position, title))


def title_and_tags(title: Column, tags: Column) -> Column:
    """Concatenate title and tags for keyword search. Newlines prevent matches across values."""
    return concat_ws("\n", title, tags)


def find_keywords(text: Column, keywords: Iterable[str]) -> Column:
    """Return the keywords that are case-insensitive substrings of `text`, sorted alphabetically."""
    lowered = lower(text)
    sorted_keywords = sorted({keyword.lower() for keyword in keywords})
    return array_compact(
        array(*(when(lowered.contains(word), word) for word in sorted_keywords))
    )


def seniority_of(title: Column, rules: CurationRules = CURATION_RULES) -> Column:
    """Return the first seniority level whose pattern occurs in the title, ignoring ASCII case."""
    matches = [
        (level, title.rlike(f"(?i){pattern}"))
        for level, pattern in rules.seniority_patterns
    ]
    return first_matching_label(matches, rules.default_seniority)


def is_remote(
    country: Column, location: Column, rules: CurationRules = CURATION_RULES
) -> Column:
    """Flag postings from the job board or with a remote keyword in their location. Never null."""
    remote = (country == BOARD_COUNTRY) | contains_any(location, rules.remote_words)
    return coalesce(remote, lit(False))


def to_usd(
    amount: Column, country: Column, rules: CurationRules = CURATION_RULES
) -> Column:
    """Convert an amount from the country's currency to US dollars, without rounding."""
    factors = [
        when(country == code, float(rate)) for code, rate in rules.usd_factors.items()
    ]
    return amount * coalesce(*factors, lit(1.0))
