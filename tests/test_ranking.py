import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from hirelake.operators.ranking import (
    build_range_bucketizer,
    exact_quantiles,
    with_global_row_number,
    value_ranks,
)
from hirelake.schemas import DOUBLE, LONG, TEXT, build_schema
from tests.support import collect_column, make_df, rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = build_schema(group=TEXT, value=DOUBLE, weight=LONG)
VALUES = st.floats(-1e12, 1e12) | st.floats(100, 100.1) | st.sampled_from([0.0, 100.0])
GROUPS = st.sampled_from(["a", "", None])
SAMPLES = st.lists(st.tuples(GROUPS, VALUES, st.integers(1, 4)), min_size=30)


def make_samples_df(spark, samples):
    return make_df(
        spark, SCHEMA, (dict(zip(SCHEMA.names, sample)) for sample in samples)
    )


@given(SAMPLES)
@example([("lone", 5.0, 1), ("two", 1e-300, 1), ("two", 1e300, 1)])
def test_exact_quantiles_match_numpy(spark, samples):
    quantiles = {"least": 0.0, "p25": 0.25, "median": 0.5, "p90": 0.9, "most": 1.0}
    results = rows(
        exact_quantiles(
            make_samples_df(spark, samples), ["group"], "value", quantiles, "weight"
        )
    )
    assert {row["group"] for row in results} == {group for group, _, _ in samples}
    for row in results:
        values = [
            v
            for group, v, weight in samples
            if group == row["group"]
            for _ in range(weight)
        ]
        expected = np.quantile(values, list(quantiles.values()))
        assert [row[name] for name in quantiles] == pytest.approx(expected, rel=1e-9)


@given(SAMPLES)
def test_value_ranks_count_smaller_values_and_ties(spark, samples):
    results = rows(value_ranks(make_samples_df(spark, samples), ["group"], "value"))
    assert sum(row["ties"] for row in results) == len(samples)
    for row in results:
        values = [value for group, value, _ in samples if group == row["group"]]
        assert row["below"] == sum(value < row["value"] for value in values)
        assert (row["ties"], row["group_size"]) == (
            values.count(row["value"]),
            len(values),
        )


def test_rows_are_numbered_across_partitions(spark):
    numbered = rows(
        with_global_row_number(spark.range(5000, numPartitions=7), [desc("id")])
    )
    assert len(numbered) == 5000
    assert all(row["row_no"] == 5000 - row["id"] for row in numbered)


def test_range_buckets_are_balanced_despite_gaps_in_values(spark):
    ids_df = spark.range(1, 4000).union(spark.range(2**62, 2**62 + 1))
    bucket_sizes = collect_column(
        build_range_bucketizer(ids_df, "id", "band")
        .transform(ids_df)
        .groupBy("band")
        .count(),
        "count",
    )
    assert max(bucket_sizes) < 1000
