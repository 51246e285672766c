"""Tests for document quality scoring. All junk text and toxic terms are synthetic."""

import random
from itertools import product
from statistics import mean
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import avg, col

from hirelake.llm.quality import score_documents, with_site_priors
from hirelake.llm.queries import read_corpus_table
from hirelake.schemas import DOUBLE, LONG, TEXT, build_schema
from tests.llm.corpus import (
    LABELS,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_column, rows

OUTCOMES_SCHEMA = build_schema(doc_id=LONG, host=TEXT, path=TEXT, junk=DOUBLE)


def run_scoring(input_df, labels_df, **options):
    return score_documents(input_df, labels_df, col("source"), col("lang"), **options)


def compute_priors(spark, sites: dict[tuple, list[int]]) -> dict[tuple, float]:
    records = [(0, *site, float(outcome)) for site in sites for outcome in sites[site]]
    priors_df, _ = with_site_priors(table(spark, OUTCOMES_SCHEMA, records), ["junk"])
    means_df = priors_df.groupBy("host", "path").agg(avg("junk_prior"))
    return {(host, path): prior for host, path, prior in means_df.collect()}


def test_sparse_site_priors_shrink_toward_parent_level(spark):
    sites = {(f"good{n}", path): [0] * 38 + [1] * 2 for n in range(6) for path in "ab"}
    sites |= {("farm", path): [1] * 38 + [0] * 2 for path in "ab"}
    sites |= {
        ("good0", "forum"): [1] * 36 + [0] * 4,
        ("farm", None): [0],
        (None, "a"): [1],
    }
    priors = compute_priors(spark, sites)
    assert priors["good1", "a"] < 0.1 and priors["good0", "forum"] > 0.8
    assert priors["farm", None] > 0.9
    assert priors[None, "a"] == pytest.approx(mean(sum(sites.values(), [])))


def test_sites_with_same_base_rate_get_similar_priors(spark):
    rng = random.Random(5)
    sites = {
        (str(n // 3), str(n)): [rng.random() < 0.2 for _ in range(20)]
        for n in range(90)
    }
    assert all(0.12 < prior < 0.28 for prior in compute_priors(spark, sites).values())


def test_scoring_uses_text_and_site_features_and_handles_edge_cases(spark):
    text_generators = [
        prose,
        prose,
        lambda n: prose(n).upper(),
        lambda n: prose(n) + " you dunderhead",
    ]
    records = [(n, text_generators[n % 4](n), "en", "usual") for n in range(200)]
    labels = [(n, int(n % 4 != 2), int(n % 4 == 3)) for n in range(160)]
    labels += [(0, None, None), (0, 1, 0), (None, 0, 1), (9999, 0, 1)]
    # This site's junk is indistinguishable from clean text, so only the site prior can flag it.
    records += [(n, prose(n), "en", "farm") for n in range(200, 230)]
    labels += [(n, 0, 0) for n in range(200, 229)]
    edge_cases = [
        (None, None),
        (300, ""),
        (300, ""),
        (301, prose(1, 200_000) + " dunderhead"),
    ]

    input_df = with_conflicting_columns(make_documents_df(spark, records + edge_cases))
    results = rows(
        run_scoring(input_df, table(spark, LABELS, labels), max_examples=170)
    )
    assert len(results) == len(records + edge_cases)
    assert all(
        0 <= row["junk_risk"] <= 1 and 0 <= row["toxic_risk"] <= 1 for row in results
    )
    keep_by_id = {row["doc_id"]: row["keep"] for row in results}
    assert [keep_by_id[n] for n in range(160, 200)] == [True, True, False, False] * 10
    assert not keep_by_id[229] and not keep_by_id[301]


def test_rejects_unseen_inflections_of_toxic_terms(spark):
    suffixes = ["".join(pair) for pair in product("aeiouyäö", "bcdfghklmnprstvwxz")]
    random.Random(2).shuffle(suffixes)
    # Each inflection occurs once, and a benign word shares a prefix with the toxic term.
    extra_words = [
        f"Dünderkopf{suffix}" if n % 4 == 0 else "dünn"
        for n, suffix in enumerate(suffixes)
    ]
    records = [(n, f"{prose(n)} {word}") for n, word in enumerate(extra_words)]
    labels_df = table(spark, LABELS, [(n, 1, int(n % 4 == 0)) for n in range(100)])
    rejected_df = run_scoring(make_documents_df(spark, records), labels_df).filter(
        "doc_id >= 100 AND NOT keep"
    )
    assert sorted(collect_column(rejected_df, "doc_id")) == list(
        range(100, len(records), 4)
    )


def test_heavily_duplicated_toxic_text_is_counted_once(spark):
    rng = random.Random(3)
    benign_words = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(400)]
    texts = [prose(n) + " dunderhead" * (n % 4 == 0) for n in range(200)]
    # Some clean, unlabeled texts share benign words with the duplicated toxic text.
    for n in range(161, 200, 4):
        texts[n] = " ".join([prose(n, 50), *rng.sample(benign_words, 10)])
    duplicated_text = " ".join([*benign_words, "dunderhead"])
    texts += [duplicated_text] * 50 + [
        f"{duplicated_text} {prose(n, 5)}" for n in range(50)
    ]
    labels = [(n, 1, int(n % 4 == 0)) for n in range(160)] + [
        (n, 1, 1) for n in range(200, 300)
    ]
    scored_df = run_scoring(
        make_documents_df(spark, enumerate(texts)), table(spark, LABELS, labels)
    )
    rejected_ids = collect_column(
        scored_df.filter("doc_id >= 160 AND NOT keep"), "doc_id"
    )
    assert sorted(rejected_ids) == [*range(160, 200, 4), *range(200, 300)]


def test_keeps_all_documents_when_labels_are_empty(spark):
    empty_labels_df = table(spark, LABELS, [])
    scored_df = run_scoring(
        make_documents_df(spark, [(1, "$$$"), (2, None)]), empty_labels_df
    )
    assert collect_column(scored_df, "keep") == [True, True]
    assert rows(run_scoring(make_documents_df(spark, []), empty_labels_df)) == []


def test_held_out_accuracy_exceeds_thresholds(spark, sample_dir):
    input_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    scored_df = run_scoring(input_df, labels_df.filter(~is_held_out))
    results = rows(scored_df.join(labels_df.filter(is_held_out), "doc_id"))
    assert (
        mean((row["junk_risk"] > 0.5) == (row["quality"] == 0) for row in results)
        > 0.97
    )
    assert (
        mean((row["toxic_risk"] > 0.5) == (row["toxic"] == 1) for row in results) > 0.9
    )
    assert (
        mean(row["keep"] for row in results if row["quality"] and not row["toxic"])
        > 0.98
    )
