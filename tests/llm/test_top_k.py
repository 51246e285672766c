import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import ArrayType

from hirelake.llm import queries
from hirelake.llm.top_k import SortedLists, quantize, top_k_neighbours
from hirelake.schemas import DOUBLE, LONG, build_schema
from tests.llm.corpus import assert_matches_sql, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_column, rows

VECTORS_SCHEMA = build_schema(vec_id=LONG, vector=ArrayType(LONG))


def test_threshold_algorithm_terminates_early():
    rng = np.random.default_rng(0)
    matrix = rng.integers(-1000, 1000, (20_000, 3))
    query = np.array([5, -2, 1])
    sorted_lists = SortedLists(matrix)
    top_indices, _ = sorted_lists.best(query, 10, np.zeros(len(matrix), bool))
    assert (
        top_indices.tolist() == np.argsort(-matrix @ query, kind="stable")[:10].tolist()
    )
    assert sorted_lists.vectors_scored < len(matrix) / 4


@pytest.mark.parametrize(("k", "per_block"), [(3, 1000), (3, 7), (500, 40)])
def test_neighbours_match_brute_force_search(spark, k, per_block):
    rng = random.Random(6)
    valid_rows = [(n, [rng.randint(-2, 2) for _ in range(3)]) for n in range(100)]
    valid_rows += [
        (100, [0, 0, 0]),
        (101, []),
        (102, [9]),
        (102, [9]),
        (103, [1] * 2000),
    ]
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, (None, [9, 9, 9]), (200, None), (201, [9, None, 9])],
    )
    vectors_df = with_conflicting_columns(vectors_df)

    expected = []
    for query_id, query in dict(valid_rows[80:]).items():
        candidates = [
            (-sum(map(math.prod, zip(query, v))), n)
            for n, v in valid_rows
            if n != query_id
        ]
        for rank, (neg_score, n) in enumerate(sorted(candidates)[:k], 1):
            expected.append(
                {"query_id": query_id, "rank": rank, "vec_id": n, "score": -neg_score}
            )
    actual_df = top_k_neighbours(
        vectors_df.filter("vec_id >= 80"), vectors_df, k, per_block, per_block
    )
    assert_same_rows(actual_df, expected)


def test_empty_queries_or_candidates_return_no_neighbours(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    single_row_df = table(spark, VECTORS_SCHEMA, [(1, [1])])
    assert (
        rows(top_k_neighbours(empty_df, single_row_df))
        == rows(top_k_neighbours(single_row_df, empty_df))
        == []
    )


def test_score_overflow_raises(spark):
    large_values_df = table(spark, VECTORS_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="too large"):
        top_k_neighbours(large_values_df, large_values_df).collect()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [], [1.0, None], [math.nan], [-math.inf], None]
    embeddings_df = table(
        spark, build_schema(embedding=ArrayType(DOUBLE)), zip(vectors)
    )
    actual = collect_column(
        embeddings_df.select(quantize("embedding").alias("vector")), "vector"
    )
    assert actual == [[512, -1], [], None, None, None, None]


def test_nearest_vectors_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_dir), sample_dir, "nearest_vectors"
    )
