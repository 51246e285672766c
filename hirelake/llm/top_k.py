"""Exact inner-product search using the threshold algorithm of Fagin, Lotem and Naor (2001).

Vectors and queries are hash-partitioned into blocks of bounded size, and each pair of blocks is
processed independently. Vectors are sorted along every dimension, and each query scans the sorted
lists until no unseen vector can enter its top k. The per-block results are then merged.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from hirelake.functions.common import is_finite

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096

_HIT_COLUMNS = ("query_id", "vec_id", "score")


def quantize(vector_col: str, scale: int = 1024) -> Column:
    """Multiply components by `scale` and round down. Return null if any is null or non-finite."""
    scaled = transform(
        vector_col, lambda component: floor(component.cast("double") * scale)
    )
    return when(forall(vector_col, is_finite), scaled)


def top_k_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    vectors_per_block: int = VECTORS_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer `vector`. The score is the inner product, ties go to
    the smaller id, and vectors with the query's own id are excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate
    vector rows are ranked separately. Queries are deduplicated by id, keeping the lexicographically
    smallest vector. Components large enough to overflow a 64-bit score raise an error. Other
    columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = _filter_valid_vectors(vectors)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    n_vector_blocks = vectors.count() // vectors_per_block + 1
    n_query_blocks = queries.count() // queries_per_block + 1

    def search(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _search_block(query_block, vector_block, k)

    query_groups = _group_by_block_pair(
        queries, "query_block", n_query_blocks, "vector_block", n_vector_blocks
    )
    vector_groups = _group_by_block_pair(
        vectors, "vector_block", n_vector_blocks, "query_block", n_query_blocks
    )
    hits = query_groups.cogroup(vector_groups).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedLists:
    """Index of vectors sorted along each dimension, in both descending and ascending order."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        ascending = np.argsort(matrix.T, axis=1)
        self.lists = np.concatenate([ascending[:, ::-1], ascending])
        self.vectors_scored = 0

    def best(
        self, query: np.ndarray, k: int, exclude: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows and scores not masked by `exclude`. Earlier rows win ties."""
        dimensions = np.arange(len(query))
        list_idx = dimensions + len(query) * (query < 0)
        seen = exclude.copy()
        rows = scores = np.empty(0, np.int64)
        depth = 0
        while not seen.all():
            next_depth = min(max(2 * depth, k), len(seen))
            in_batch = np.zeros_like(seen)
            in_batch[self.lists[list_idx, depth:next_depth]] = True
            unseen = np.flatnonzero(in_batch & ~seen)
            seen, depth = seen | in_batch, next_depth
            self.vectors_scored += len(unseen)
            rows = np.append(rows, unseen)
            scores = np.append(scores, self.matrix[unseen] @ query)
            rows, scores = _select_top_k(rows, scores, k)
            # The last entries read bound unseen scores. Use > as an unseen vector could win a tie.
            threshold = self.matrix[self.lists[list_idx, depth - 1], dimensions] @ query
            if len(rows) == k and scores[-1] > threshold:
                break
        return rows, scores


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _group_by_block_pair(
    df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other_blocks: int
) -> GroupedData:
    """Hash rows into blocks, replicate them per block of the other side and group by block pair."""
    block_id = pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
    other_block_ids = explode(sequence(lit(0), lit(n_other_blocks - 1)))
    replicated = df.withColumn(block_col, block_id).withColumn(
        other_col, other_block_ids
    )
    return replicated.groupBy("vector_block", "query_block")


def _search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    hits = [np.empty((0, len(_HIT_COLUMNS)), np.int64)]
    if len(queries) and len(vectors):
        vectors = vectors.sort_by("vec_id")
        ids = vectors["vec_id"].to_numpy()
        query_matrix, vector_matrix = _to_padded_matrices(
            queries["vector"], vectors["vector"]
        )
        max_abs = [
            np.abs(x, dtype=float).max(axis=0) for x in (query_matrix, vector_matrix)
        ]
        if np.dot(*max_abs) >= 2.0**63:
            raise OverflowError("The components are too large for 64-bit scores")
        index = SortedLists(vector_matrix)
        for query_id, query in zip(queries["vec_id"].to_numpy(), query_matrix):
            rows, scores = index.best(query, k, ids == query_id)
            hits.append(
                np.column_stack([np.full(len(rows), query_id), ids[rows], scores])
            )
    return pa.table(dict(zip(_HIT_COLUMNS, np.concatenate(hits).T)))


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each vector column to a matrix, zero-padded to a common width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(sizes.max() for sizes in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, sizes in zip(matrices, columns, lengths):
        matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(column).to_numpy()
    return matrices
