import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from hirelake.llm import queries
from hirelake.llm.grouping import with_group_totals
from hirelake.llm.sharding import assign_shards, record_size, write_shards
from tests.llm.corpus import (
    assert_matches_sql,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import rows, read_table_rows


def make_sharded_df(spark, records, num_shards: int):
    documents_df = with_conflicting_columns(make_documents_df(spark, records))
    return assign_shards(
        documents_df.withColumn("size", record_size("text")), num_shards
    )


def test_shards_are_contiguous_gapless_and_balanced(spark, tmp_path):
    rng = random.Random(7)
    records = [(rng.randrange(500), "é" * rng.randrange(40)) for _ in range(600)]
    sharded_df = make_sharded_df(
        spark, records + [(250, "copy")] * 300 + [(None, None), (None, "")], 7
    )
    actual = rows(sharded_df.orderBy("shard", "slot"))
    assert [row["doc_id"] for row in actual[2:]] == sorted(
        [n for n, _ in records] + [250] * 300
    )
    assert [(row["doc_id"], row["size"]) for row in actual[:2]] == [(None, 1)] * 2

    write_shards(sharded_df.select("size", "shard", "slot"), str(tmp_path / "shards"))
    mean_size = sum(row["size"] for row in actual) / 7
    for shard in range(7):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        shard_rows = [
            row for path in part_files for row in pq.read_table(path).to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - mean_size) < 80


def test_oversized_document_leaves_empty_shards(spark):
    actual = rows(
        make_sharded_df(spark, [(1, "a"), (2, "b" * 1_000_000), (3, "c")], 5).orderBy(
            "doc_id"
        )
    )
    assert [(row["shard"], row["slot"]) for row in actual] == [(0, 0), (2, 0), (4, 0)]


def test_empty_input_produces_no_shards(spark):
    assert rows(make_sharded_df(spark, [], 3)) == []


def test_balanced_shards_matches_sql_on_sample_data(spark, sample_dir):
    sharded_df = queries.balanced_shards(spark, sample_dir)
    assert_matches_sql(sharded_df, sample_dir, "shard_places")
    text_by_id = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    for row in rows(sharded_df):
        assert row["text_crc32"] == zlib.crc32(text_by_id[row["doc_id"]].encode())


@pytest.mark.usefixtures("as_if_large")
def test_group_totals_spread_skewed_key_across_partitions(spark):
    skewed_df = spark.range(3000).withColumn("key", when(col("id") % 3 == 0, col("id")))
    totals_df = with_group_totals(
        skewed_df, ["key"], {"n": count("*")}, ["id"], col("n") > 1
    )
    partition_counts = rows(totals_df.groupBy("key", "n", spark_partition_id()).count())
    assert {(row["key"], row["n"]) for row in partition_counts} == {(None, 2000)}
    assert (
        sum(row["count"] for row in partition_counts)
        == 2000
        > 3 * max(row["count"] for row in partition_counts)
    )
