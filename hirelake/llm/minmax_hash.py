"""Arrow UDFs that compute word shingle sets and their min-max hash signatures.

Min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013) keeps both the minimum and the maximum of a set
under each random permutation. Each matches between two sets with a probability equal to their
Jaccard similarity, so a signature needs half as many permutations as MinHash. The two values are
slightly anticorrelated, which lowers the variance.

Texts are split into words on ASCII whitespace, and A to Z are lowercased. A set is represented as
a sorted array of 64-bit shingle hashes.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from hirelake.llm import arrays

_SIGNATURE = pa.struct(
    [("size", pa.int64()), ("digest", pa.binary()), ("buckets", pa.list_(pa.int64()))]
)


def signature(text_col: str, shingle_words: int, bands: int, band_rows: int) -> Column:
    """Return the `size`, 128-bit `digest` and per-band LSH `buckets` of a text's shingle set."""
    if bands % 2:
        raise ValueError("Bands come in pairs, of minima and of maxima")

    @arrow_udf(from_arrow_type(_SIGNATURE))
    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = []
        for sets in _shingle_sets_by_chunk(texts, shingle_words):
            values = min_max_values(sets, bands * band_rows // 2)
            by_band = values.reshape(bands, band_rows, len(sets)).swapaxes(0, 1)
            buckets = arrays.ngram_hashes(by_band, band_rows)[0].view(np.int64).T
            signatures += zip(
                map(len, sets), map(xxhash.xxh3_128_digest, sets), buckets.tolist()
            )
        return pa.array(signatures, _SIGNATURE)

    return compute_signatures(text_col)


def shingle_set(text_col: str, shingle_words: int) -> Column:
    """Return the distinct shingle hashes of a text.

    A text shorter than `shingle_words` produces one shingle, or none if it has no words.
    """

    @arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = [
            shingles
            for chunk in _shingle_sets_by_chunk(texts, shingle_words)
            for shingles in chunk
        ]
        return pa.array(sets, pa.list_(pa.int64()))

    return compute_shingles(text_col)


def min_max_values(sets: Sequence[np.ndarray], n_permutations: int) -> np.ndarray:
    """Return a matrix with one column per set: its per-permutation minima, then its maxima."""
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    non_empty = np.flatnonzero(sizes)
    values = np.zeros((2 * n_permutations, len(sets)), np.uint32)
    if not len(non_empty):
        return values
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    elements = np.concatenate(sets).astype(np.uint32)
    for i in range(n_permutations):
        factor, shift = divmod(
            xxhash.xxh3_64_intdigest(b"permutation", seed=i), 1 << 32
        )
        permuted = elements * np.uint32(factor | 1) + np.uint32(shift)
        values[i, non_empty] = np.minimum.reduceat(permuted, starts)
        values[n_permutations + i, non_empty] = np.maximum.reduceat(permuted, starts)
    return values


def _shingle_sets_by_chunk(
    texts: pa.Array, shingle_words: int
) -> Iterator[list[np.ndarray]]:
    for rows in arrays.chunks(texts):
        words = arrays.split_words(texts[rows], arrays.NOT_SPACE)
        shingles = arrays.ngram_hashes(words.hashes, shingle_words).view(np.int64)
        yield [
            (
                arrays.sorted_distinct(shingles[start : end - shingle_words + 1])
                if end - start >= shingle_words
                else arrays.ngram_hashes(words.hashes[start:end], end - start).view(
                    np.int64
                )
            )
            for start, end in pairwise(words.bounds.tolist())
        ]
