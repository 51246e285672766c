"""Select marker words and stems that discriminate between positive and negative texts.

A discriminative word can have many inflected forms, most of which never appear in the labelled
data. Using their common prefix (the stem) pools their counts and also matches unseen forms.
A trailing space is appended to each word so that whole words can be treated as stems too.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit, try_divide

from hirelake.llm import arrays

LETTERS = arrays.byte_class([*string.ascii_letters.encode(), *range(128, 256)])
STEM_BYTES = (*range(4, 13), 64)
# The top markers each get their own feature; the rest are summed into one extra feature.
MAX_MARKER_FEATURES = 256
# A marker's count in positive texts must be at least five standard deviations above expectation.
MIN_CHI_SQUARED = 25.0


class Markers(NamedTuple):
    """Marker stems and the probability that each matches a distinct word in a negative text."""

    stems: Sequence[bytes] = ()
    chances: Sequence[float] = ()


def learn_markers(examples: DataFrame, n_examples: int, n_positives: int) -> Markers:
    """Return non-overlapping stems significantly associated with a true `label`, ranked by score.

    `examples` must have `n_examples` rows of `text` and `label`, with both classes present.
    """
    counts = examples.select("text", "label").mapInArrow(
        _count_stems, "stem binary, texts long, positives long, negative_words long"
    )
    sums = (F.sum(name).alias(name) for name in counts.columns[1:])
    rate = n_positives / n_examples
    n_texts = col("texts")
    # Subtracting 0.5 applies Yates's continuity correction for small counts.
    excess = greatest(col("positives") - n_texts * rate - 0.5, lit(0))
    chi_squared = try_divide(
        excess * excess, n_texts * (1 - n_texts / n_examples) * rate * (1 - rate)
    )
    candidates = (
        counts.groupBy("stem")
        .agg(*sums)
        .filter(chi_squared >= MIN_CHI_SQUARED)
        .withColumns({"score": chi_squared, "size": F.length("stem")})
        .toArrow()
        .sort_by(
            [("score", "descending"), ("size", "descending"), ("stem", "ascending")]
        )
    )
    negative_counts = dict(
        zip(*candidates.select(["stem", "negative_words"]).to_pydict().values())
    )
    stems = _drop_overlapping_stems(negative_counts)

    @arrow_udf("long")
    def count_distinct_words(texts: pa.Array) -> pa.Array:
        chunks = (
            arrays.split_words(texts[rows], LETTERS) for rows in arrays.chunks(texts)
        )
        return pa.array(
            np.concatenate([_Vocabulary(words).per_text for words in chunks])
        )

    n_words = (
        examples.filter(~col("label"))
        .agg(F.sum(count_distinct_words("text")))
        .first()[0]
        or 1
    )
    return Markers(stems, [(negative_counts[stem] + 0.5) / n_words for stem in stems])


def marker_surprisals(
    words: arrays.Words, marker_sets: Sequence[Markers]
) -> list[np.ndarray]:
    """Return a text-by-marker surprisal matrix, in nats, for each marker set.

    Each value measures how unlikely the number of matching word forms would be in a negative text,
    adjusted so that long texts are not penalized for chance matches. Counts are modelled as
    geometric rather than Poisson because a stem's forms tend to co-occur in texts of its language.

    Markers beyond the first `MAX_MARKER_FEATURES` are summed into a final column, so every marker
    contributes while the matrix width stays bounded.
    """
    vocabulary = _Vocabulary(words)
    word_counts = vocabulary.per_text
    stems_by_set = [
        pa.array(markers.stems, vocabulary.words.type) for markers in marker_sets
    ]
    probs_by_set = [np.array(markers.chances) for markers in marker_sets]
    matrices = [
        np.zeros((len(word_counts), min(len(marker_stems), MAX_MARKER_FEATURES + 1)))
        for marker_stems in stems_by_set
    ]
    for stems, rows, codes in vocabulary.stems():
        for matrix, marker_stems, probs in zip(matrices, stems_by_set, probs_by_set):
            marker_ids = (
                pc.index_in(stems, marker_stems).fill_null(-1).to_numpy()[codes]
            )
            text_ids = rows[marker_ids >= 0]
            marker_ids = marker_ids[marker_ids >= 0]
            surprisal = np.log1p(1 / (word_counts[text_ids] * probs[marker_ids]))
            np.add.at(
                matrix,
                (text_ids, np.minimum(marker_ids, MAX_MARKER_FEATURES)),
                surprisal,
            )
    return matrices


class _Vocabulary:
    """Dictionary-encoded distinct words for each text in a batch."""

    def __init__(self, words: arrays.Words):
        encoded = words.values.dictionary_encode()
        lengths = np.diff(words.bounds)
        empty, space = (
            pa.scalar(value, encoded.dictionary.type) for value in (b"", b" ")
        )
        self.words = pc.binary_join_element_wise(encoded.dictionary, empty, space)
        text_ids = np.repeat(np.arange(len(lengths)), lengths)
        self.rows, self.codes = _distinct_pairs(text_ids, encoded.indices.to_numpy())
        self.per_text = np.bincount(self.rows, minlength=len(lengths))

    def stems(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield (stem of each word, text indices, word codes) for each stem length.

        (text, word) pairs are omitted once a shorter stem has covered the whole word.
        """
        rows = self.rows
        codes = self.codes
        sizes = pc.binary_length(self.words).to_numpy()
        for prev_length, length in pairwise((0, *STEM_BYTES)):
            is_longer = sizes[codes] > prev_length
            rows, codes = rows[is_longer], codes[is_longer]
            yield pc.binary_slice(self.words, 0, length), rows, codes


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.chunks(batch["text"]):
            labels = batch["label"][chunk].to_numpy(zero_copy_only=False)
            vocabulary = _Vocabulary(arrays.split_words(batch["text"][chunk], LETTERS))
            for stems, rows, codes in vocabulary.stems():
                encoded = stems.cast(pa.binary()).dictionary_encode()
                word_stem_ids = encoded.indices.to_numpy()[codes]
                text_ids, text_stem_ids = _distinct_pairs(rows, word_stem_ids)
                occurrences = {
                    "texts": text_stem_ids,
                    "positives": text_stem_ids[labels[text_ids]],
                    "negative_words": word_stem_ids[~labels[rows]],
                }
                n_stems = len(encoded.dictionary)
                counts = {
                    name: np.bincount(ids, minlength=n_stems)
                    for name, ids in occurrences.items()
                }
                yield pa.record_batch({"stem": encoded.dictionary} | counts).filter(
                    counts["texts"] > 0
                )


def _distinct_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = arrays.sorted_distinct(rows << 32 | codes)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _drop_overlapping_stems(ranked_stems: Iterable[bytes]) -> list[bytes]:
    """Drop prefixes and extensions of higher-ranked selected stems, so no word is counted twice."""
    selected, seen_prefixes = {}, set()
    for stem in ranked_stems:
        prefixes = [stem[:length] for length in STEM_BYTES]
        if stem not in seen_prefixes and selected.keys().isdisjoint(prefixes):
            selected[stem] = None
            seen_prefixes.update(prefixes)
    return list(selected)
