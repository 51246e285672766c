import random
import re
from collections import Counter
from unittest.mock import Mock

import pytest

from hirelake.analytics.duplicates import company_aliases
from hirelake.operators import components
from hirelake.queries import market
from tests.brute_force import connected_components
from tests.support import (
    assert_same_rows,
    collect_column,
    rows,
    sql_rows,
    read_table_rows,
    make_warehouse,
)


def compute_components(
    spark, num_nodes: int, pairs: list[tuple[int, int]]
) -> dict[int, int]:
    edges_df = components.edges_from_pairs(
        spark.createDataFrame(pairs, "a long, b long"), "a", "b"
    )
    components_df = components.with_component(
        spark.range(num_nodes), "id", edges_df, "least"
    )
    return {row["id"]: row["least"] for row in rows(components_df)}


def normalize_company_name(name: str | None) -> str:
    words = re.sub("[.,]", "", (name or "").lower()).split(" ")
    return re.sub(
        r" (inc|ltd|llc|gmbh|ltda|sa|ag)\Z", "", " ".join(filter(None, words))
    )


def are_aliases(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) < 8 or len(longer) > len(shorter) + 1:
        return left == right != ""
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def expected_aliases(companies: list[dict], facts: list[dict]) -> list[dict]:
    normalized = {
        company["id"]: normalize_company_name(company["name"]) for company in companies
    }
    group_by_id = connected_components(
        normalized, lambda a, b: are_aliases(normalized[a], normalized[b])
    )
    group_sizes = Counter(group_by_id.values())
    posting_counts = Counter(group_by_id.get(f["company_id"]) for f in facts)
    return [
        {
            "company_id": company["id"],
            "name": company["name"],
            "group_id": (group_id := group_by_id[company["id"]]),
            "group_size": group_sizes[group_id],
            "group_postings": posting_counts[group_id],
        }
        for company in companies
    ]


@pytest.mark.parametrize("links", [60, 110, 300])
def test_components_match_brute_force_on_random_graph(spark, links):
    rng = random.Random(links)
    pairs = {(rng.randrange(200), rng.randrange(200)) for _ in range(links)}
    expected = connected_components(
        range(200), lambda a, b: (a, b) in pairs or (b, a) in pairs
    )
    assert compute_components(spark, 200, sorted(pairs)) == expected


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_converges_in_few_iterations(spark, monkeypatch, shuffled):
    nodes = random.Random(0).sample(range(2000), 2000) if shuffled else range(2000)
    large_star = Mock(wraps=components._large_star)
    monkeypatch.setattr(components, "_large_star", large_star)
    assert set(
        compute_components(spark, 2000, list(zip(nodes, nodes[1:]))).values()
    ) == {0}
    assert large_star.call_count <= 12


def test_repost_groups_match_brute_force(spark, data_dir):
    postings = {posting["seq"]: posting for posting in sql_rows(data_dir, "curate")}

    def are_linked(left: int, right: int) -> bool:
        def field_matches(name: str) -> bool:
            return (
                bool(postings[left][name])
                and postings[left][name] == postings[right][name]
            )

        return field_matches("url") or (
            field_matches("company") and field_matches("description")
        )

    group_by_seq = connected_components(postings, are_linked)
    group_sizes = Counter(group_by_seq.values())
    date_group_pairs = [
        (p["posted_date"], group_by_seq[seq])
        for seq, p in postings.items()
        if p["posted_date"]
    ]
    first_posted = {
        group_seq: day for day, group_seq in sorted(date_group_pairs, reverse=True)
    }
    expected = [
        {name: postings[seq][name] for name in ("seq", "id", "country")}
        | {
            "group_seq": group_seq,
            "group_size": group_sizes[group_seq],
            "first_posted": first_posted.get(group_seq),
        }
        for seq, group_seq in group_by_seq.items()
    ]
    assert max(group_sizes.values()) > 2
    assert_same_rows(market.repost_groups(spark, data_dir), expected)


def test_alias_groups_match_brute_force(spark, data_dir):
    tables = read_table_rows(data_dir, "dim_company"), read_table_rows(
        data_dir, "fact_job_postings"
    )
    assert_same_rows(
        market.company_alias_groups(spark, data_dir), expected_aliases(*tables)
    )


def test_alias_groups_match_brute_force_on_near_duplicate_names(spark):
    rng = random.Random(3)
    names = ["".join(rng.choices("aaaaa🚀É", k=rng.randint(7, 10))) for _ in range(250)]
    names += [
        "Acme, Inc.",
        " ACME  S.A.",
        "acme inc ltd",
        "Inc",
        "inc.",
        "",
        ".",
        None,
        None,
    ]
    names += [
        "x" * 40 + "a",
        "x" * 40 + "b",
        "x" * 40,
        "abcdefgh",
        "abcdefhg",
        "abcdefg",
    ]
    companies = [{"id": -i, "name": name} for i, name in enumerate(names)]
    aliases_df = company_aliases(make_warehouse(spark, dim_company=companies))
    assert max(collect_column(aliases_df, "group_size")) > 5
    assert_same_rows(aliases_df, expected_aliases(companies, []))


def test_very_long_names_are_compared_in_full(spark):
    long_name = "".join(random.Random(5).choices("abcdef", k=60_000))
    names = [long_name, long_name[:40_000] + long_name[40_001:], long_name[:-2] + "xy"]
    companies = [{"id": i, "name": name} for i, name in enumerate(names)]
    aliases_df = company_aliases(make_warehouse(spark, dim_company=companies))
    assert collect_column(aliases_df.orderBy("company_id"), "group_id") == [0, 0, 2]
