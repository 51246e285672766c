"""Credential detection and redaction using only built-in DataFrame functions.

Each rule's regex is compiled to a Boolean query over a trigram index and evaluated only on the
candidate documents it returns. Rules with no required trigrams fall back to a full scan.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hirelake.functions.common import let
from hirelake.llm import trigram_index as trigrams
from hirelake.llm.grouping import checkpoint_rows
from hirelake.llm.spans import merge_spans, replace_spans, prefix_scan


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret by leftmost, non-overlapping matching.

    The pattern must not match the empty string. A match is dropped if its capture group
    `value_group` is shorter than `min_length` characters.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented token and key formats.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"
    ),
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
)
RULES = BASE_RULES + FORMAT_RULES
PLACEHOLDER = "[REDACTED]"


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a `secrets` array with each full match's `start`, `end` (in code points) and `kind`.

    Matches are sorted by start offset, then by their order in `rules`. `index` may be a precomputed
    `trigram_index` of the documents; otherwise only the trigrams used by the rules are indexed.

    Each row is scanned independently, including duplicates and rows with a null `doc_id`. Null or
    empty text has no secrets. An existing `secrets` column is overwritten and other columns are
    preserved. Texts are never truncated, and empty input returns an empty result.
    """
    rows, candidate_flags = _prefilter_documents(documents, rules, index)
    secrets = _scan_candidates(col("row.text"), rules, candidate_flags, length)
    return rows.select(col("row").withField("secrets", secrets).alias("row")).select(
        "row.*"
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = PLACEHOLDER,
    index: DataFrame | None = None,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in `text` with one `placeholder`.

    Null texts, texts without secrets and all other columns are unchanged.
    """
    rows, candidate_flags = _prefilter_documents(documents, rules, index)
    text = col("row.text")

    def redact(secrets: Column) -> Column:
        redacted = replace_spans(text.cast("binary"), merge_spans(secrets), placeholder)
        return when(size(secrets) > 0, redacted.cast("string")).otherwise(text)

    cleaned = let(_scan_candidates(text, rules, candidate_flags, octet_length), redact)
    return rows.select(col("row").withField("text", cleaned).alias("row")).select(
        "row.*"
    )


def _prefilter_documents(
    documents: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> tuple[DataFrame, list[Column]]:
    """Return the documents as `row` structs, and one flag per rule marking the rows to scan."""
    rows = documents.select(struct("*").alias("row"))
    queries = [trigrams.trigram_query(rule.pattern) for rule in rules]
    selective_queries = [query for query in queries if query != trigrams.MATCH_ALL]
    if selective_queries:
        if index is None:
            vocabulary = set().union(*(query.trigrams() for query in selective_queries))
            index = trigrams.trigram_index(documents, vocabulary)
        blocks = checkpoint_rows(trigrams.candidate_blocks(index, selective_queries))
        rows = rows.join(
            blocks, trigrams.block_of("row.doc_id") == col("block"), "left"
        )

    def is_candidate(query: trigrams.Query) -> Column:
        if query == trigrams.MATCH_ALL:
            return lit(True)
        bitmap = col("candidates")[selective_queries.index(query)]
        return bitmap.bitwiseAND(trigrams.member_bit("row.doc_id")) != 0

    return rows, [
        col("row.text").isNotNull() & is_candidate(query) for query in queries
    ]


def _scan_candidates(
    text: Column,
    rules: Sequence[SecretRule],
    candidate_flags: Sequence[Column],
    length_fn: Callable[[Column], Column],
) -> Column:
    """Return matches of the flagged rules in text order, with offsets measured by `length_fn`."""
    empty = array().cast("array<struct<start: int, rule: int, end: int>>")
    hits_by_rule = [
        when(
            is_candidate, _find_rule_matches(text, rule, rule_idx, length_fn)
        ).otherwise(empty)
        for rule_idx, (rule, is_candidate) in enumerate(zip(rules, candidate_flags))
    ]
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")
    return transform(
        sort_array(concat(empty, *hits_by_rule)),
        lambda hit: struct(
            hit["start"].alias("start"),
            hit["end"].alias("end"),
            kinds[hit["rule"]].alias("kind"),
        ),
    )


def _find_rule_matches(
    text: Column, rule: SecretRule, rule_idx: int, length_fn: Callable[[Column], Column]
) -> Column:
    """Find one rule's matches, computing end offsets as a prefix sum of gap and match lengths."""
    pattern = lit(rule.pattern)

    def build_hit(match: Column, end: Column) -> Column:
        start = (end - length_fn(match)).alias("start")
        return struct(start, lit(rule_idx).alias("rule"), end.alias("end"))

    def null_if_too_short(hit: Column, value: Column) -> Column:
        return when(length(value) >= rule.min_length, hit)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        hits = zip_with(matches, prefix_scan(lengths, operator.add), build_hit)
        values = regexp_extract_all(text, pattern, rule.value_group)
        valid_hits = F.filter(zip_with(hits, values, null_if_too_short), isnotnull)
        return when(size(matches) > 0, valid_hits).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), locate_matches)
