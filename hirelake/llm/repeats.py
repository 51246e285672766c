"""Exact substring deduplication using bucketed suffix sorting.

A corpus-wide suffix array would not fit in memory, and is not needed: suffixes only have to be
sorted together if their fixed-length prefixes (windows) could be equal.

1. Group windows by their minimizer (minimum-hash q-gram). Adjacent windows usually share one, so
   they are shuffled as runs, initially without their bytes. A run is unique if its minimizer
   occurs only once.
2. Count and deduplicate identical runs.
3. Join the distinct runs back to their bytes and sort each group in a single task using
   bucket-pointer refinement. A suffix that still shares its bucket at full depth is a duplicate.
4. Split groups that are too large for one task by longer q-grams, up to the full window length.

Repeated word sequences are found the same way, using word hashes instead of bytes as symbols.
Offsets and lengths are measured in symbols, and `width` is the number of bytes per symbol.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hirelake.llm import arrays
from hirelake.llm.grouping import checkpoint_rows, with_group_totals
from hirelake.llm.spans import merge_spans, replace_spans, span
from hirelake.llm.suffix_buckets import repeated_windows, window_runs
from hirelake.operators.joins import union_all
from hirelake.sources.scratch import release

MIN_BYTES = 400
# Target bytes per sort. Larger groups are split, and long texts are chunked to about this size.
GROUP_BYTES = 1 << 17

# Each pass over oversized groups reduces the number of q-grams per window by this factor.
_NARROWING = 16
# Word windows start with few q-grams, so the factor above would produce one run per window.
_WORD_NARROWING = 4
_WORD_WIDTH = 8
# Rows are keyed by id and text hash because ids may be null or duplicated.
_DOCUMENT = "document struct<id: long, version: long>"
_SPANS = f"{_DOCUMENT}, start int, end int"
_RUNS = f"{_SPANS}, base int, gram long, occurrences int, digest binary"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    group_bytes: int = GROUP_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove repeated substrings, returning `doc_id`, `n_bytes`, `removed` spans and `kept` bytes.

    A UTF-8 byte is removed if it is part of a substring of length `min_bytes` that also occurs
    elsewhere, in the same document or another one. All occurrences are removed. Spans are merged
    and sorted. They may split a multi-byte character, so `kept` is binary.

    A passage of many short words can be shorter than `min_bytes`. Setting `min_words` adds a
    `passages` column with the merged word spans covered by repeated sequences of that many words.
    These are informational and do not affect `kept`. Words are split on ASCII whitespace,
    lowercased (A-Z only) and compared by 64-bit hash.

    Null text is treated as empty. Every input row produces an output row, even if its id is null,
    and duplicate rows count as repeats of each other. Other columns are ignored. Texts are never
    truncated, and empty input returns an empty result.
    """
    key = struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("version")
    )
    data = coalesce(col("text").cast("binary"), lit(b""))
    texts = documents.select(key.alias("document"), data.alias("data"))
    byte_repeats = _repeats_by_document(texts, min_bytes, group_bytes, width=1)
    annotated = texts.join(byte_repeats.toDF("document", "removed"), "document", "left")

    removed = coalesce("removed", array())
    columns = [
        col("document.id").alias("doc_id"),
        octet_length("data").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        replace_spans(col("data"), removed).alias("kept"),
    ]
    if min_words is not None:
        passages = _repeats_by_document(
            _hashed_words(texts), min_words, group_bytes, _WORD_WIDTH
        )
        annotated = annotated.join(
            passages.toDF("document", "passages"), "document", "left"
        )
        columns.append(coalesce("passages", array()).alias("passages"))
    return annotated.select(*columns)


def _hashed_words(texts: DataFrame) -> DataFrame:
    """Replace each text's `data` with the concatenated hashes of its words."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.chunks(batch["data"]):
                words = arrays.split_words(batch["data"][rows], arrays.NOT_SPACE)
                data = arrays.unflatten(words.hashes, words.bounds * _WORD_WIDTH).cast(
                    pa.binary()
                )
                yield pa.record_batch(
                    {"document": batch["document"][rows], "data": data}
                )

    return texts.mapInArrow(hash_words, f"{_DOCUMENT}, data binary")


def _repeats_by_document(
    texts: DataFrame, length: int, group_bytes: int, width: int
) -> DataFrame:
    """Return a checkpointed DataFrame of merged `spans` per document with repeated windows."""
    excerpts = _split_excerpts(texts, length, max(group_bytes // width, 1), width)
    span_dfs = _repeated_spans(excerpts, length, group_bytes, width)
    merged = merge_spans(collect_list(span(col("start"), col("end"))))
    doc_spans = checkpoint_rows(
        union_all(span_dfs).groupBy("document").agg(merged.alias("spans"))
    )
    release(*span_dfs)
    return doc_spans


def _split_excerpts(
    texts: DataFrame, length: int, stride: int, width: int
) -> DataFrame:
    """Split texts into overlapping excerpts at offset `base`, with each window in exactly one."""
    last_start = (octet_length("data") / width).cast("int") - length
    bases = explode(sequence(lit(0), last_start, lit(stride)))
    excerpt = col("data").substr(
        col("base") * width + 1, lit((stride + length - 1) * width)
    )
    return (
        texts.filter(last_start >= 0)
        .withColumn("base", bases)
        .withColumn("data", excerpt)
    )


def _repeated_spans(
    excerpts: DataFrame, length: int, group_bytes: int, width: int
) -> list[DataFrame]:
    """Return checkpointed DataFrames of spans whose union covers exactly the repeated windows."""
    span_dfs, n_grams = [], max(2 * length // 3, 1)
    reduction_factor = _WORD_NARROWING if width == _WORD_WIDTH else _NARROWING
    while True:
        runs = _shared_runs(excerpts, length, n_grams, width)
        span_dfs.append(checkpoint_rows(_duplicate_run_spans(runs)))
        unresolved = checkpoint_rows(_unresolved_runs(runs, excerpts, width))
        release(runs, excerpts)

        # With one q-gram per window, it spans the whole window and groups cannot be split further.
        fits = (col("group_bytes") <= group_bytes) | lit(n_grams == 1)
        totals = unresolved.agg(F.sum(when(fits, col("size"))), count_if(~fits))
        sortable_bytes, n_oversized = totals.first()
        if sortable_bytes:
            n_partitions = sortable_bytes // group_bytes + 1
            span_dfs.append(
                checkpoint_rows(
                    _sort_groups(unresolved.filter(fits), length, n_partitions, width)
                )
            )
        if not n_oversized:
            release(unresolved)
            return span_dfs
        excerpts = checkpoint_rows(
            unresolved.filter(~fits).select("document", "base", "data")
        )
        n_grams = max(n_grams // reduction_factor, 1)
        release(unresolved)


def _shared_runs(
    excerpts: DataFrame, length: int, n_grams: int, width: int
) -> DataFrame:
    """Return runs whose minimizer occurs more than once, with a 128-bit digest of their bytes."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.chunks(batch["data"], GROUP_BYTES):
                yield _describe_runs(batch[rows], length, n_grams, width)

    runs = checkpoint_rows(excerpts.mapInArrow(extract_runs, _RUNS))
    aggs = {"is_shared": F.sum("occurrences") > 1}
    shared = with_group_totals(runs, ["gram"], aggs, ["document"], col("is_shared"))
    shared = checkpoint_rows(shared.drop("is_shared"))
    release(runs)
    return shared


def _duplicate_run_spans(runs: DataFrame) -> DataFrame:
    """Return the spans of runs that have an exact duplicate, meaning all their windows repeat."""
    aggs = {"copies": count("*")}
    duplicates = with_group_totals(
        runs, ["digest"], aggs, ["document"], col("copies") > 1
    )
    return duplicates.select("document", "start", "end")


def _unresolved_runs(runs: DataFrame, excerpts: DataFrame, width: int) -> DataFrame:
    """Return deduplicated runs as excerpts, for groups containing a run that occurs only once."""
    size = ((col("end") - col("start")) * width).alias("size")
    distinct_runs = runs.groupBy("gram", "digest", size).agg(
        count("*").alias("copies"),
        F.min(struct("document", "base", "start")).alias("place"),
    )
    aggs = {"group_bytes": F.sum("size"), "is_open": F.min("copies") == 1}
    unresolved = with_group_totals(
        distinct_runs, ["gram"], aggs, ["digest"], col("is_open")
    )
    run_bytes = col("data").substr(
        (col("start") - col("base")) * width + 1, col("size")
    )
    return (
        unresolved.select("place.*", "size", "gram", "group_bytes")
        .join(excerpts, ["document", "base"])
        .withColumns({"base": col("start"), "data": run_bytes})
        .drop("start")
    )


def _sort_groups(
    runs: DataFrame, length: int, n_partitions: int, width: int
) -> DataFrame:
    """Find spans of repeated windows, hash-partitioning so small groups are sorted together."""

    def find_repeats(partition: pa.Table) -> pa.Table:
        (excerpts,) = partition.combine_chunks().to_batches()
        data, bounds = _flatten_symbols(excerpts, width)
        hits = repeated_windows(data, bounds, length)
        span_idx = arrays.run_starts(
            hits - np.arange(len(hits)), arrays.text_indices(hits, bounds)
        )
        starts = hits[span_idx]
        ends = starts + np.diff(span_idx, append=len(hits)) + length - 1
        return pa.table(_locate_ranges(excerpts, bounds, starts, ends)).drop_columns(
            "base"
        )

    partition_key = pmod(xxhash64("gram"), lit(n_partitions)).alias("cell")
    grouped = runs.select(partition_key, "document", "base", "data").groupBy("cell")
    return grouped.applyInArrow(find_repeats, _SPANS)


def _flatten_symbols(
    excerpts: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of symbols and the boundary offsets of the excerpts."""
    data, bounds = arrays.flatten(excerpts["data"])
    return data.view(f"u{width}"), bounds // width


def _describe_runs(
    excerpts: pa.RecordBatch, length: int, n_grams: int, width: int
) -> pa.RecordBatch:
    data, bounds = _flatten_symbols(excerpts, width)
    runs = window_runs(data, bounds, length, n_grams)
    buffer = data.tobytes()
    byte_ranges = zip((runs.starts * width).tolist(), (runs.ends * width).tolist())
    digests = [xxhash.xxh3_128_digest(buffer[start:end]) for start, end in byte_ranges]
    run_columns = {
        "gram": runs.grams.view(np.int64),
        "occurrences": runs.occurrences.astype(np.int32),
        "digest": pa.array(digests, pa.binary()),
    }
    return pa.record_batch(
        _locate_ranges(excerpts, bounds, runs.starts, runs.ends) | run_columns
    )


def _locate_ranges(
    excerpts: pa.RecordBatch, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Map ranges in the flattened excerpts to columns of document keys and offsets."""
    rows = arrays.text_indices(starts, bounds)
    bases = excerpts["base"].to_numpy()[rows]
    shift = bases - bounds[rows]
    return {
        "document": excerpts["document"].take(rows),
        "start": (starts + shift).astype(np.int32),
        "end": (ends + shift).astype(np.int32),
        "base": bases,
    }
