import random

import numpy as np
import pytest

from hirelake.llm import queries
from hirelake.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    fingerprints,
    with_benchmark_overlap,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    BENCHMARK,
    assert_matches_sql,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_column, rows

BENCHMARK_ITEM = words(1, 30)
BOTH_JOIN_STRATEGIES = pytest.mark.parametrize("limit", [MAX_BROADCAST_BYTES, -1])


@pytest.mark.parametrize("length", [1, 2, 5, 13])
def test_window_fingerprints_are_context_independent(length):
    hashes = np.random.default_rng(0).integers(0, 3, 300).astype(np.uint64)
    selected = set(zip(*fingerprints(hashes, length)))
    for start in range(len(hashes) - length + 1):
        (position,), (value,) = fingerprints(hashes[start : start + length], length)
        assert (start + position, value) in selected
    assert length < 13 or len(selected) < len(hashes) / 3


@BOTH_JOIN_STRATEGIES
def test_overlaps_match_brute_force(spark, limit):
    rng = random.Random(2)

    def make_random_text(count: int) -> str:
        return " ".join(rng.choices(["x", "Y"], [4, 1], k=count))

    items = [
        (10, " ".join(BENCHMARK_ITEM)),
        (9, " ".join(BENCHMARK_ITEM[5:20])),
        (9, "Été, à 2!"),
        (None, "no name"),
    ]
    items += [(1, None), (2, ""), (3, "?!"), (4, "solo"), (4, "solo")]
    items += [(100 + count, make_random_text(count)) for count in range(8, 20)]
    texts = [
        None,
        "",
        "--",
        "ÉTÉ à 2",
        "Été_à\t2 SOLO solos",
        "no\nname",
        " ".join(BENCHMARK_ITEM[:12]),
    ]
    texts += [
        " ".join(BENCHMARK_ITEM[12:]),
        "-".join(BENCHMARK_ITEM[3:19]).upper(),
        prose(3, 200_000) + " solo",
    ]
    records = [*enumerate(texts), (None, "solo"), (3, "solo"), (3, "solo")]
    records += [(n, make_random_text(rng.randrange(40))) for n in range(50, 200)]

    input_df = with_conflicting_columns(make_documents_df(spark, records))
    result_df = with_benchmark_overlap(
        input_df, table(spark, BENCHMARK, items), max_broadcast_bytes=limit
    )
    expected = [
        {"doc_id": n, "overlap": brute_force.find_benchmark_overlap(text, items)}
        for n, text in records
    ]
    assert_same_rows(result_df.select("doc_id", "overlap"), expected)
    assert result_df.columns == input_df.columns


@BOTH_JOIN_STRATEGIES
def test_empty_tables_have_no_overlap(spark, limit):
    def collect_overlaps(records: list, items: list) -> list:
        inputs = make_documents_df(spark, records), table(spark, BENCHMARK, items)
        return collect_column(
            with_benchmark_overlap(*inputs, max_broadcast_bytes=limit), "overlap"
        )

    assert collect_overlaps([], [(1, "a b")]) == []
    assert collect_overlaps([(1, "a b")], []) == [
        {"n_words": 2, "spans": [], "item_ids": []}
    ]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    records = [
        (1, prose(4, 19) + " solo"),
        (2, prose(4, 20) + " solo"),
        (3, None),
        (4, ""),
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, records))
    assert (
        rows(drop_contaminated(input_df, table(spark, BENCHMARK, [(1, "solo")])))
        == rows(input_df)[1:]
    )


def test_matches_sql_on_sample_data(spark, sample_dir):
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, "benchmark_overlap")
