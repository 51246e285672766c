import random
import re

import pytest
from pyspark.sql.functions import isnull

from hirelake.operators import joins
from hirelake.schemas import LONG, TEXT, build_schema
from hirelake.session import with_settings
from hirelake.sources import batch_tables, buckets
from hirelake.sources.batch_tables import (
    TOMBSTONE_COLUMN,
    BatchTable,
    UpsertTable,
    CompactedTable,
    OverwriteTable,
)
from tests.support import collect_column, make_df, rows

SCHEMA = build_schema(key=TEXT, value=LONG)


def make_key_value_df(spark, values: dict):
    return make_df(
        spark, SCHEMA, ({"key": key, "value": value} for key, value in values.items())
    )


def collect_sorted_pairs(df) -> list[tuple]:
    return sorted(((row["key"], row["value"]) for row in rows(df)), key=str)


@pytest.fixture(autouse=True)
def early_merges(monkeypatch):
    monkeypatch.setattr(batch_tables, "MERGE_FACTOR", 2)


def test_upserts_match_dict_semantics_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    rng, expected = random.Random(2), {}
    for batch_id in range(11):
        previous_state = sorted(expected.items(), key=str)
        updates = dict.fromkeys(
            rng.sample([None, "", "a", "b", "c"], batch_id % 3), batch_id
        )
        table.write(make_key_value_df(spark, updates), batch_id)
        expected |= updates
        assert collect_sorted_pairs(table.read()) == sorted(expected.items(), key=str)
        assert collect_sorted_pairs(table.read(before=batch_id)) == previous_state
    assert table.live_batches() == [7, 9, 10]


@pytest.mark.parametrize(("listed", "sent"), [(10, 10), (0, 10), (0, 0)])
def test_lookup_returns_latest_row_per_key(spark, tmp_path, monkeypatch, listed, sent):
    monkeypatch.setattr(batch_tables, "MAX_LISTED_KEYS", listed)
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", sent)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id, keys in enumerate([[None, "a", "b"], ["a"], [None]]):
        table.write(make_key_value_df(spark, dict.fromkeys(keys, batch_id)), batch_id)
    keys_df = make_key_value_df(spark, {None: 0, "a": 0, "absent": 0})
    assert collect_sorted_pairs(table.lookup(keys_df)) == [("a", 1), (None, 2)]


def make_range_df(spark, num_rows: int):
    return spark.range(num_rows).selectExpr("string(id) AS key", "7 AS value")


@pytest.mark.usefixtures("as_if_large")
def test_large_lookup_does_not_shuffle_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 0)
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 300)
    table = UpsertTable(spark, str(tmp_path / "it's here"), SCHEMA, ["key"])
    table.write(make_range_df(spark, 1000), 0, expected_rows=1000)
    actual_df = table.lookup(make_range_df(spark, 50))
    assert sorted(actual_df.collect()) == sorted(make_range_df(spark, 50).collect())
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    join_to_scan_plan = re.search(r"Join.*?FileScan.*?Bucketed: true", plan, re.S)[0]
    assert "Exchange" not in join_to_scan_plan and "Broadcast" not in plan
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_small_lookup_avoids_full_table_scan(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.write(make_range_df(spark, 400_000).coalesce(1), 0)
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual_df = table.lookup(make_range_df(spark, 2))
        assert len(actual_df.collect()) == 2
    scan = actual_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


def test_tombstoned_key_stays_deleted_until_reinserted(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    batches = [{"a": 1, "b": 1}, {}, {"a": None}, {"b": None}, {"a": 2}]
    expected_states = [[("a", 1), ("b", 1)]] * 2 + [[("b", 1)], [], [("a", 2)]]
    for batch_id, (values, expected) in enumerate(zip(batches, expected_states)):
        table.write(
            make_key_value_df(spark, values).withColumn(
                TOMBSTONE_COLUMN, isnull("value")
            ),
            batch_id,
        )
        assert (
            collect_sorted_pairs(table.read())
            == collect_sorted_pairs(table.lookup(make_key_value_df(spark, batches[0])))
            == expected
        )


def test_table_deletes_own_expired_batches_and_lists_those_from_earlier_runs(
    spark, tmp_path
):
    OverwriteTable(spark, str(tmp_path), SCHEMA).write(make_key_value_df(spark, {}), 0)
    restarted_table = OverwriteTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(1, 5):
        restarted_table.write(make_key_value_df(spark, {}), batch_id)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "batch=0",
        "batch=3",
        "batch=4",
    ]
    assert restarted_table.expired() == [f"{tmp_path}/batch=0"]


def test_compaction_preserves_duplicate_rows(spark, tmp_path):
    table = CompactedTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(5):
        table.write(make_key_value_df(spark, {"same": 1}), batch_id)
    assert table.read().count() == 5


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1, 1):
        table.write(make_key_value_df(spark, {"a": batch_id}), batch_id)
    assert sorted(collect_column(table.read(), "value")) == [0, 1]


def test_partial_write_leaves_previous_version_readable(spark, tmp_path):
    table = OverwriteTable(spark, str(tmp_path), SCHEMA)
    table.write(make_key_value_df(spark, {"a": 0}), 0)
    (tmp_path / "batch=1").mkdir()
    # Simulate a partial file left behind by a killed writer.
    (tmp_path / "batch=1" / "part-0.parquet").write_text("half a file")
    assert collect_sorted_pairs(table.read()) == [("a", 0)]
    table.write(make_key_value_df(spark, {"b": 1}), 1)
    assert collect_sorted_pairs(table.read()) == [("b", 1)]


@pytest.mark.parametrize("batch_id", [0, 3])
def test_rejects_batch_ids_from_another_checkpoint(spark, tmp_path, batch_id):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    for committed_id in range(2):
        table.write(make_key_value_df(spark, {}), committed_id)
    with pytest.raises(RuntimeError):
        table.write(make_key_value_df(spark, {}), batch_id)
