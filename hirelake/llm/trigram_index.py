"""Trigram inverted index and the Boolean queries used to prefilter a regex search.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase
printable ASCII. Posting lists are stored as bitmaps over blocks of 64 consecutive document ids,
so intersection and union are single bitwise operations.
"""

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    shiftright,
    struct,
    try_element_at,
)

# A subpattern that expands to more strings than this is treated as matching anything.
MAX_EXPANSIONS = 8


@dataclass(frozen=True)
class Query:
    """Boolean query over trigrams and subqueries: AND if `needs_all` is set, otherwise OR."""

    needs_all: bool
    parts: tuple["str | Query", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query and its subqueries."""
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams() for p in self.parts)
        )


MATCH_ALL = Query(True, ())


def trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that matches `pattern`.

    The pattern must have the same semantics in Python and Java. Returns `MATCH_ALL` if no trigram
    is required or the pattern uses Java-only syntax.
    """
    try:
        return _sequence_query(regex_syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigram_index(
    documents: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build posting lists (`trigram`, `block`, `members`), optionally limited to `vocabulary`."""
    pattern = "[ -~]{3}" if vocabulary is None else _alternation(sorted(vocabulary))
    trigrams = regexp_extract_all("text", lit(f"(?i)(?=({pattern}))"), 1)
    postings = documents.select(
        block_of("doc_id").alias("block"),
        member_bit("doc_id").alias("member"),
        explode(array_distinct(trigrams)).alias("trigram"),
    )
    return postings.groupBy(lower("trigram").alias("trigram"), "block").agg(
        bit_or("member").alias("members")
    )


def candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each `block` that matches any query, with one bitmap per query in `candidates`."""
    trigrams = sorted(Query(False, tuple(queries)).trigrams())
    postings = map_from_entries(collect_list(struct("trigram", "members")))
    return (
        index.filter(col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", array(*map(_query_bitmap, queries)).alias("candidates"))
        .filter(exists("candidates", lambda bitmap: bitmap != 0))
    )


def block_of(id_col: str) -> Column:
    """Return a document's block. Null or duplicate ids collide, which only adds false positives."""
    return shiftright(_doc_position(id_col), 6)


def member_bit(id_col: str) -> Column:
    """Return a document's bitmask within its block."""
    offset = _doc_position(id_col).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), offset)


def _doc_position(id_col: str) -> Column:
    return coalesce(col(id_col).cast("long"), lit(0))


def _query_bitmap(query: str | Query) -> Column:
    if isinstance(query, str):
        return coalesce(try_element_at("postings", lit(query)), lit(0))
    bitmap = lit(-1 if query.needs_all else 0).cast("long")
    for operand in map(_query_bitmap, query.parts):
        bitmap = (
            bitmap.bitwiseAND(operand) if query.needs_all else bitmap.bitwiseOR(operand)
        )
    return bitmap


def _alternation(literals: Sequence[str]) -> str:
    """Build a trie regex from sorted, equal-length strings, testing each common prefix once."""
    if not literals:
        return "(?!)"
    if not literals[0]:
        return ""
    branches = [
        re.escape(first_char) + _alternation([literal[1:] for literal in group])
        for first_char, group in groupby(literals, key=itemgetter(0))
    ]
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else branches[0]


def _all_of(parts: Iterable[str | Query]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(parts))
    return MATCH_ALL if MATCH_ALL in alternatives else Query(False, alternatives)


def _contains_one_of(literals: set[str]) -> Query:
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(literals)
    )


def _sequence_query(items) -> Query:
    """Expand runs of regex items into up to `MAX_EXPANSIONS` literals and AND their queries."""
    clauses, literals = [], {""}
    for item in items:
        expansions = _expand_literals([item])
        if expansions and len(literals) * len(expansions) <= MAX_EXPANSIONS:
            literals = {prefix + suffix for prefix in literals for suffix in expansions}
        else:
            clauses += [
                _contains_one_of(literals),
                MATCH_ALL if expansions else _item_query(*item),
            ]
            literals = expansions or {""}
    return _all_of([*clauses, _contains_one_of(literals)])


def _item_query(opcode, operand) -> Query:
    if opcode is regex_syntax.SUBPATTERN:
        return _sequence_query(operand[-1])
    if opcode is regex_syntax.BRANCH:
        return _any_of(map(_sequence_query, operand[-1]))
    if opcode in (regex_syntax.MAX_REPEAT, regex_syntax.MIN_REPEAT) and operand[0] > 0:
        return _sequence_query(list(operand[-1]) * min(operand[0], 3))
    return MATCH_ALL


def _expand_literals(items) -> set[str] | None:
    """Return all strings the items can match, or None if unsupported or over `MAX_EXPANSIONS`."""
    literals = {""}
    for opcode, operand in items:
        if opcode is regex_syntax.LITERAL and " " <= chr(operand) <= "~":
            alternatives = [{chr(operand).lower()}]
        elif opcode is regex_syntax.IN:
            alternatives = [_expand_literals([member]) for member in operand]
        elif opcode is regex_syntax.SUBPATTERN:
            alternatives = [_expand_literals(operand[-1])]
        elif opcode is regex_syntax.BRANCH:
            alternatives = [_expand_literals(branch) for branch in operand[-1]]
        elif opcode is regex_syntax.MAX_REPEAT and operand[:2] == (0, 1):
            alternatives = [{""}, _expand_literals(operand[-1])]
        else:
            return None
        if None in alternatives:
            return None
        literals = {
            prefix + suffix
            for prefix in literals
            for suffix in set().union(*alternatives)
        }
        if len(literals) > MAX_EXPANSIONS:
            return None
    return literals
