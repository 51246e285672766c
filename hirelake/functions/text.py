"""Column expressions for free text: titles, names, tags and descriptions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    transform,
    translate,
    trim,
    unhex,
    when,
)

from hirelake.functions.common import any_of

# Regex character class contents: Unicode letters and decimal digits.
WORD_CHARACTERS = r"\p{L}\p{Nd}"

# Legal entity suffixes in company names.
LEGAL_FORMS = ("inc", "ltd", "llc", "gmbh", "ltda", "sa", "ag")

DIGEST_BYTES = 32


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """Check whether any of `words` is a substring of `text`, ignoring case."""
    lowered = lower(text)
    return any_of(lowered.contains(word.lower()) for word in words)


def normalize_text(text: Column) -> Column:
    """Lowercase the text, trim surrounding spaces and collapse repeated spaces."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")


def normalize_company_name(name: Column) -> Column:
    """Lowercase a company name and strip periods, commas and its legal suffix so variants match."""
    normalized = normalize_text(translate(lower(name), ".,", ""))
    return regexp_replace(normalized, rf" (?:{'|'.join(LEGAL_FORMS)})\z", "")


def clean_tags(tags: Column) -> Column:
    """Lowercase, trim and deduplicate tags, dropping null and empty ones. Never returns null."""
    cleaned = transform(coalesce(tags, array()), lambda tag: trim(lower(tag)))
    return array_distinct(F.filter(cleaned, lambda tag: tag != ""))


def words(text: Column) -> Column:
    """Tokenize the full text into lowercase words, in order. Null yields an empty array."""
    lowered = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowered, lit(f"[{WORD_CHARACTERS}]+"), 0)


def compact_key(text: Column) -> Column:
    """Build a bounded-size key for equality comparisons on `text` that is cheap to shuffle.

    Short strings use their raw bytes; all others use their SHA-256 digest.
    """
    return when(octet_length(text) < DIGEST_BYTES, text.cast("binary")).otherwise(
        unhex(sha2(text, 256))
    )
