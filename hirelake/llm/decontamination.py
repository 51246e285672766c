"""Detect benchmark contamination in a corpus using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum k-gram hash of each word window
as its fingerprint. Identical windows have the same fingerprint, so joining on fingerprints finds
every shared window. Each match is then expanded to the surrounding candidate windows, which are
verified against the benchmark word by word.

A word is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    explode,
    least,
    lit,
    octet_length,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from hirelake.llm import arrays
from hirelake.llm.spans import covered_length

WINDOW_WORDS = 13
# Broadcast benchmarks up to this size to avoid shuffling the corpus.
MAX_BROADCAST_BYTES = 16 << 20
WORD_BYTES = arrays.byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_OVERLAP = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def with_benchmark_overlap(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add an `overlap` struct with the text's `n_words`, matched word `spans` and `item_ids`.

    A window is any `window_words` consecutive words of a benchmark item, or the entire item if it
    is shorter. A word matches if it is part of an occurrence of a window. `item_ids` lists the IDs
    of items with a matching window, as sorted strings.

    Each row is evaluated on its own text, including duplicates and rows without an ID. Null text
    has no words, and items without words match nothing. Items without an ID still match but are
    omitted from `item_ids`. An existing `overlap` column is replaced; other columns are preserved.
    Texts are never truncated. Empty input gives an empty result; an empty benchmark matches nothing.
    """
    items_df = benchmark_df.select(col("item_id").cast("string"), "text").where(
        col("text") != ""
    )
    total_bytes = F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    if (items_df.agg(total_bytes).first()[0] or 0) <= max_broadcast_bytes:
        return documents_df.withColumn(
            "overlap", _broadcast_overlap(items_df, window_words)
        )
    return _shuffle_join_fingerprints(documents_df, items_df, window_words)


def is_contaminated(overlap: Column, min_percent: int = 5) -> Column:
    """Check whether the overlap is non-empty and covers at least `min_percent` percent of words."""
    matched_count = covered_length(overlap["spans"])
    return (matched_count > 0) & (
        100 * matched_count >= min_percent * overlap["n_words"]
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, min_percent: int = 5
) -> DataFrame:
    """Filter out contaminated rows, leaving the rest unchanged."""
    packed_df = documents_df.select("doc_id", "text", struct("*").alias("row"))
    overlap_df = with_benchmark_overlap(packed_df, benchmark_df)
    return overlap_df.where(~is_contaminated(col("overlap"), min_percent)).select(
        "row.*"
    )


def fingerprints(
    word_hashes: np.ndarray, window_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the k-grams winnowing selects for `window_length`."""
    ngram_size = _ngram_size(window_length)
    hashes = arrays.ngram_hashes(word_hashes, ngram_size)
    min_positions = arrays.window_minima(hashes, window_length - ngram_size + 1)
    positions = min_positions[arrays.run_starts(min_positions)]
    return positions, hashes[positions]


def _ngram_size(window_length: int) -> int:
    return window_length // 2 + 1


class _WindowIndex(NamedTuple):
    """Index of benchmark windows of a single length, sorted by hash."""

    length: int
    fingerprints: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray


class _BenchmarkIndex:
    """In-memory index of benchmark items for looking up document fingerprints."""

    def __init__(self, items: pa.StructArray, window_words: int):
        self.ids = items.field("item_id")
        self.words = arrays.split_words(items.field("text"), WORD_BYTES)
        word_counts = np.diff(self.words.bounds)
        window_lengths = np.repeat(np.minimum(word_counts, window_words), word_counts)
        is_valid_start = arrays.remaining_lengths(self.words.bounds) >= window_lengths
        self.tables = [
            self._windows(
                length, np.flatnonzero(is_valid_start & (window_lengths == length))
            )
            for length in np.unique(window_lengths).tolist()
        ]

    def overlaps(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's overlap with the indexed items."""
        words = arrays.split_words(texts, WORD_BYTES)
        is_matched = np.zeros(len(words.hashes), bool)
        matches_by_row = [[] for _ in range(len(texts))]
        for table in self.tables:
            starts, entries = self._occurrences(words, table)
            for offset in range(table.length):
                is_matched[starts + offset] = True
            for row, start in set(
                zip(arrays.text_indices(starts, words.bounds), entries)
            ):
                end = table.hashes.searchsorted(table.hashes[start], "right")
                matches_by_row[row].append(table.starts[start:end])
        return pa.array(
            [
                (
                    end - start,
                    _true_runs(is_matched[start:end]) if matches else [],
                    self._item_ids(matches),
                )
                for (start, end), matches in zip(
                    pairwise(words.bounds.tolist()), matches_by_row
                )
            ],
            _OVERLAP,
        )

    def _windows(self, window_length: int, starts: np.ndarray) -> _WindowIndex:
        _, fingerprint_hashes = fingerprints(self.words.hashes, window_length)
        hashes = _window_hashes(self.words, starts, window_length)
        order = np.argsort(hashes)
        return _WindowIndex(
            window_length,
            arrays.sorted_distinct(fingerprint_hashes),
            hashes[order],
            starts[order],
        )

    def _occurrences(
        self, words: arrays.Words, table: _WindowIndex
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each matching window's start position in `words` and its first index in `table`."""
        positions, fingerprint_hashes = fingerprints(words.hashes, table.length)
        match_positions = positions[
            arrays.is_member(fingerprint_hashes, table.fingerprints)
        ]
        ngram_offsets = np.arange(table.length - _ngram_size(table.length) + 1)
        starts = arrays.sorted_distinct(
            np.maximum(match_positions[:, None] - ngram_offsets, 0).ravel()
        )
        text_ends = words.bounds[arrays.text_indices(starts, words.bounds) + 1]
        starts = starts[starts + table.length <= text_ends]

        entries = table.hashes.searchsorted(_window_hashes(words, starts, table.length))
        entries = np.minimum(entries, len(table.hashes) - 1)
        for offset in range(table.length):
            expected = self.words.values.take(table.starts[entries] + offset)
            is_equal = np.asarray(
                pc.equal(words.values.take(starts + offset), expected)
            )
            starts = starts[is_equal]
            entries = entries[is_equal]
        return starts, entries

    def _item_ids(self, window_starts: list[np.ndarray]) -> list[str]:
        if not window_starts:
            return []
        rows = np.unique(
            arrays.text_indices(np.concatenate(window_starts), self.words.bounds)
        )
        return sorted(set(self.ids.take(rows).drop_null().to_pylist()))


def _window_hashes(words: arrays.Words, starts: np.ndarray, length: int) -> np.ndarray:
    return arrays.ngram_hashes(
        words.hashes[np.arange(length)[:, None] + starts], length
    )[0]


def _true_runs(mask: np.ndarray) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def _broadcast_overlap(items_df: DataFrame, window_words: int) -> Column:
    """Compute overlap with a map-side fingerprint join against the broadcast benchmark."""
    table = items_df.toArrow()
    columns = [column.combine_chunks() for column in table.columns]
    items = pa.StructArray.from_arrays(columns, table.column_names)
    broadcast_items = items_df.sparkSession.sparkContext.broadcast(items)

    @arrow_udf(from_arrow_type(_OVERLAP))
    def compute_overlap(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _BenchmarkIndex(broadcast_items.value, window_words)
        for texts in batches:
            yield pa.concat_arrays(
                [index.overlaps(texts[chunk]) for chunk in arrays.chunks(texts)]
            )

    return compute_overlap("text")


def _shuffle_join_fingerprints(
    documents_df: DataFrame, items_df: DataFrame, window_words: int
) -> DataFrame:
    """Shuffle join on fingerprints to find each document's candidate items, then compute overlap."""

    @arrow_udf(from_arrow_type(_OVERLAP))
    def compute_overlap(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _BenchmarkIndex(candidates[chunk].flatten(), window_words).overlaps(
                    texts[chunk]
                )
                for chunk in arrays.chunks(texts)
            ]
        )

    n_words = regexp_count("text", lit(r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"))
    window_lengths = (
        items_df.select(least(n_words, lit(window_words))).distinct().collect()
    )
    fingerprint = explode(
        _fingerprint_lists([length for (length,) in window_lengths if length])
    ).alias("print")
    keyed_documents_df = documents_df.select(
        xxhash64("doc_id", "text").alias("key"), "text", struct("*").alias("row")
    )
    keyed_items_df = items_df.distinct().withColumn("item", xxhash64("item_id", "text"))
    candidates_df = (
        keyed_documents_df.select("key", fingerprint)
        .join(keyed_items_df.select("item", fingerprint), "print")
        .select("key", "item")
        .distinct()
        .join(keyed_items_df, "item")
        .groupBy("key")
        .agg(collect_list(struct("item_id", "text")).alias("suspects"))
    )
    row_with_overlap = col("row").withField(
        "overlap", compute_overlap("row.text", "suspects")
    )
    return (
        keyed_documents_df.join(candidates_df, "key", "left")
        .select(row_with_overlap.alias("row"))
        .select("row.*")
    )


def _fingerprint_lists(window_lengths: Sequence[int]) -> Column:
    """Return the distinct fingerprints of each text across all `window_lengths`."""

    def fingerprint_text(word_hashes: np.ndarray) -> np.ndarray:
        hashes = [fingerprints(word_hashes, length)[1] for length in window_lengths]
        return arrays.sorted_distinct(np.concatenate([word_hashes[:0], *hashes])).view(
            np.int64
        )

    @arrow_udf("array<long>")
    def winnow(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in arrays.chunks(texts):
            words = arrays.split_words(texts[chunk], WORD_BYTES)
            results += [
                fingerprint_text(words.hashes[start:end])
                for start, end in pairwise(words.bounds)
            ]
        return pa.array(results, pa.list_(pa.int64()))

    return winnow("text")
