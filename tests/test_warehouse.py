"""Tests for loading and maintaining the star schema."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, pmod

from hirelake.config import CurationRules
from hirelake.operators import dimensions, keys
from hirelake.operators.star import DIMENSIONS, LISTING_COLUMNS
from hirelake.plans.warehouse import load_warehouse, merge_dimensions, relabel_seniority
from hirelake.queries import steps, streams, warehouse
from hirelake.queries.inputs import trusted
from hirelake.sources.scratch import materialize
from hirelake.sources.warehouse import check_schemas, read_warehouse, write_tables
from tests.support import (
    assert_same_rows,
    collect_column,
    project,
    rows,
    sql_rows,
    get_file_mtimes,
    read_table_rows,
    make_warehouse,
)

NATURAL_KEYS = {
    "company_id": ["company"],
    "location_id": ["city", "country"],
    "date_id": ["posted_date"],
}


def expected_facts(data_dir: str) -> list[dict]:
    return [
        row | {"job_id": row["seq"], "city": row["location"], "posting_id": row["id"]}
        for row in sql_rows(data_dir, "curate")
    ]


def get_dimension_members(posting: dict) -> list[tuple]:
    candidates = [
        ("company", posting["company"], None),
        ("date", posting["posted_date"], None),
    ]
    non_null_members = [
        (dimension, str(value), country)
        for dimension, value, country in candidates
        if value is not None
    ]
    return [*non_null_members, ("location", posting["city"], posting["country"])]


def member_key(row: dict) -> tuple:
    return row["dimension"], row["member"], row["country"]


@pytest.fixture
def own_copy(spark, odd_dir, tmp_path) -> str:
    write_tables(read_warehouse(spark, odd_dir).tables(), str(tmp_path))
    return str(tmp_path)


@pytest.fixture
def colliding_hashes(monkeypatch):
    """Limit first-attempt hashes to 20 values to simulate collisions among billions of keys."""
    hashed_key = keys.hashed_key

    def colliding_hashed_key(parts, attempt=0):
        return (
            hashed_key(parts, attempt) if attempt else pmod(hashed_key(parts), lit(20))
        )

    for module in (keys, dimensions):
        monkeypatch.setattr(module, "hashed_key", colliding_hashed_key)


def test_star_schema_round_trips_trusted_postings(spark, data_dir):
    loaded = rows(warehouse.load_star_schema(spark, data_dir))
    expected = project(expected_facts(data_dir), LISTING_COLUMNS)
    assert_same_rows(project(loaded, LISTING_COLUMNS), expected)
    for id_column, key_columns in NATURAL_KEYS.items():
        key_pairs = {
            (row[id_column], tuple(row[column] for column in key_columns))
            for row in loaded
        }
        surrogate_keys, natural_keys = map(set, zip(*key_pairs))
        assert len(key_pairs) == len(surrogate_keys) == len(natural_keys)
        assert all(
            (surrogate_key is None) == (natural_key == (None,))
            for surrogate_key, natural_key in key_pairs
        )


def test_independently_built_facts_and_dimensions_have_matching_keys(spark, data_dir):
    members = rows(steps.build_dimensions(spark, data_dir))
    ids = {member_key(row): row["id"] for row in members}
    postings = expected_facts(data_dir)
    facts = steps.build_fact(spark, data_dir)
    expected_counts = Counter(
        member for posting in postings for member in get_dimension_members(posting)
    )
    assert {member_key(row): row["postings"] for row in members} == expected_counts
    expected_rows = [
        p | {"id": p["seq"]} | {f"{m[0]}_id": ids[m] for m in get_dimension_members(p)}
        for p in postings
    ]
    assert_same_rows(facts, project(expected_rows, facts.columns))


def test_reload_is_idempotent(spark, odd_dir, tmp_path):
    postings = trusted(spark, odd_dir)
    initial_tables = [
        rows(table)
        for table in load_warehouse(postings, str(tmp_path)).tables().values()
    ]
    reloaded = load_warehouse(postings.repartition(3), str(tmp_path))
    for table, expected in zip(reloaded.tables().values(), initial_tables):
        assert_same_rows(table, expected)


def test_load_with_duplicate_ids_fails_without_modifying_warehouse(
    spark, odd_dir, own_copy
):
    mtimes_before = get_file_mtimes(own_copy)
    with pytest.raises(dimensions.IntegrityError):
        load_warehouse(
            trusted(spark, odd_dir).withColumn("seq", lit(1)), own_copy, "seq"
        )
    assert get_file_mtimes(own_copy) == mtimes_before


@pytest.mark.usefixtures("colliding_hashes")
def test_keys_are_unique_despite_hash_collisions(spark, odd_dir, tmp_path):
    batch_df = load_warehouse(
        materialize(trusted(spark, odd_dir)), str(tmp_path)
    ).listing()
    streamed_df = streams.stream_star_load(spark, odd_dir)
    for result in (batch_df, streamed_df):
        assert len(set(collect_column(result, "job_id"))) == result.count()
        actual_df = result.drop("job_id")
        assert_same_rows(actual_df, project(expected_facts(odd_dir), actual_df.columns))


def test_streaming_load_matches_trusted_postings(spark, data_dir):
    loaded_df = streams.stream_star_load(spark, data_dir)
    actual_df = loaded_df.drop("job_id")
    assert_same_rows(actual_df, project(expected_facts(data_dir), actual_df.columns))
    assert len(set(collect_column(loaded_df, "job_id")) - {None}) == loaded_df.count()


@pytest.mark.parametrize(
    "tables",
    [
        {"fact_job_postings": [{"id": 1}, {"id": 1}]},
        {"dim_date": [{"id": 1}, {"id": 1}]},
        {
            "fact_job_postings": [{"id": 1, "company_id": 2}],
            "dim_location": [{"id": 2}],
        },
    ],
)
def test_rejects_duplicate_ids_and_orphaned_foreign_keys(spark, tables):
    with pytest.raises(dimensions.IntegrityError):
        dimensions.check_keys(make_warehouse(spark, **tables).tables())


def test_merge_reuses_lowest_existing_id_or_assigns_unused_id(spark, data_dir):
    companies, locations, dates = (
        read_table_rows(data_dir, f"dim_{name}") for name in DIMENSIONS
    )
    existing = [
        *((row["id"], ("company", row["name"], None)) for row in companies),
        *((row["id"], ("location", row["city"], row["country"])) for row in locations),
        *((row["id"], ("date", str(row["date"]), None)) for row in dates),
    ]
    merged = rows(warehouse.merge_dimensions(spark, data_dir))
    expected_counts = Counter(
        member
        for fact in expected_facts(data_dir)
        for member in get_dimension_members(fact)
    )
    assert {member_key(row): row["postings"] for row in merged} == expected_counts
    assert (
        len({(row["dimension"], row["id"]) for row in merged})
        == len(merged)
        == len(expected_counts)
    )
    for row in merged:
        min_id = min(
            (member_id for member_id, key in existing if key == member_key(row)),
            default=None,
        )
        assert row["existing_id"] == min_id
        assert (
            row["id"] == min_id
            if min_id is not None
            else row["id"] not in [None, *dict(existing)]
        )


def test_in_place_merge_is_insert_only_and_idempotent(spark, odd_dir, own_copy):
    def read_members() -> Counter:
        return Counter(
            dimensions.existing_members(read_warehouse(spark, own_copy)).collect()
        )

    before = read_members()
    merge_dimensions(trusted(spark, odd_dir), own_copy, own_copy + "/")
    after = read_members()
    rerun_df = merge_dimensions(trusted(spark, odd_dir), own_copy, own_copy)
    assert before < after == read_members()
    assert None not in collect_column(rerun_df, "existing_id")


def test_in_place_relabel_changes_only_seniority_and_is_idempotent(
    spark, odd_dir, own_copy
):
    rules = CurationRules(
        seniority_patterns=(("chef", "cook"),), default_seniority="other"
    )
    changed_df = relabel_seniority(spark, own_copy, own_copy, rules)
    assert set(collect_column(changed_df, "new_seniority")) == {"chef", "other"}
    assert relabel_seniority(spark, own_copy, own_copy, rules).count() == 0
    before, after = (
        read_warehouse(spark, folder).facts for folder in (odd_dir, own_copy)
    )
    assert_same_rows(after.drop("seniority"), before.drop("seniority"))


def test_schema_mismatch_error_names_table_and_columns(spark, own_copy):
    write_tables(
        {"dim_location": spark.sql("SELECT 'x' AS id, 'Wien' AS city")}, own_copy
    )
    with pytest.raises(
        TypeError, match="location.id is string.*location.country is missing"
    ):
        check_schemas(spark, own_copy)


def test_tables_and_denormalized_view_are_queryable_with_sql(spark, odd_dir):
    read_warehouse(spark, odd_dir).register_views(prefix="odd_")
    joined_df = spark.sql(
        "SELECT * FROM odd_job_postings JOIN odd_fact_job_postings ON job_id = id"
    )
    assert joined_df.count() == len(read_table_rows(odd_dir, "fact_job_postings"))
