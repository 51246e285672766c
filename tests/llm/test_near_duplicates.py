import random

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from hirelake.llm import near_duplicates, queries
from hirelake.llm.minmax_hash import min_max_values, signature
from hirelake.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_matches_sql,
    make_documents_df,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows


def make_near_duplicate_texts() -> list[str]:
    """Build near-threshold clusters, a transitive chain, and texts that share only boilerplate."""
    rng, texts = random.Random(3), []
    for cluster in range(4):
        for variant in range(25):
            edited = words(cluster, 80)
            for position in rng.sample(range(80), rng.randint(1, 3)):
                edited[position] = f"edit{variant % 20}"
            texts.append(" ".join(edited))
    texts += [" ".join(words(9, 200)[start : start + 60]) for start in range(0, 140, 7)]
    texts += [prose(10, 70) + " " + prose(100 + n, 5 + n) for n in range(40)]
    rng.shuffle(texts)
    return texts


def assert_matches_brute_force(spark, texts: list[str | None]) -> None:
    components = brute_force.find_duplicate_components(dict(enumerate(texts)))
    expected = [
        {
            "doc_id": n,
            "n_shingles": len(brute_force.shingles(text)),
            "component_id": components[n],
        }
        for n, text in enumerate(texts)
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(near_duplicate_components(input_df), expected)


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    elements = np.random.default_rng(0).integers(0, 2**62, (200, 100))
    left, right = (
        min_max_values(list(sets), 64) for sets in (elements[:, :80], elements[:, 20:])
    )
    for matches in np.split(left == right, 2):
        assert matches.mean() == pytest.approx(0.6, abs=0.02)


def test_components_match_brute_force(spark):
    edge_cases = [None, None, "", " \t", "a b", "A\n\vB", "a b c", "É", "é", "a\u00a0b"]
    edge_cases += ["x " * 50, "X " * 5]
    threshold_cases = [prose(20, 7), prose(20, 8), prose(21, 6), prose(21, 7)]
    assert_matches_brute_force(
        spark, edge_cases + threshold_cases + make_near_duplicate_texts()
    )


@pytest.mark.usefixtures("as_if_large")
def test_components_match_brute_force_with_single_lsh_bucket(spark, monkeypatch):
    def single_bucket_signature(*args):
        return signature(*args).withField("buckets", array(lit(0)))

    monkeypatch.setattr(near_duplicates, "signature", single_bucket_signature)
    assert_matches_brute_force(spark, make_near_duplicate_texts())


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = prose(5, 200_000)
    records = [
        (7, long_text),
        *[(3, "start " + long_text)] * 2,
        (None, "a"),
        (8, None),
        (9, ""),
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, records))
    assert_same_rows(
        drop_near_duplicates(input_df), [rows(input_df)[i] for i in (1, 4, 5)]
    )


def test_empty_input_has_no_components(spark):
    assert rows(near_duplicate_components(make_documents_df(spark, []))) == []


def test_matches_sql_on_sample_data(spark, sample_dir):
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, "near_duplicate_groups")
