"""Tests for the serving database, using embedded Derby in the test process."""

from dataclasses import replace

import pytest

from hirelake.operators.serving import salary_stats
from hirelake.queries.warehouse import warehouse_database_sync
from hirelake.sources.database import configured_database
from tests.support import rows, read_table_rows


@pytest.fixture
def database(spark):
    with configured_database(spark) as embedded_db:
        yield embedded_db


def get_change_counts(report) -> dict[str, tuple]:
    counts_by_table = {
        r["table_name"]: (r["inserted"], r["updated"], r["mismatched"])
        for r in rows(report)
    }
    return {name: counts for name, counts in counts_by_table.items() if any(counts)}


def test_initial_sync_inserts_all_rows(spark, sample_dir):
    for row in rows(warehouse_database_sync(spark, sample_dir)):
        row_count = len(read_table_rows(sample_dir, row["table_name"]))
        assert (
            row["inserted"]
            == row["warehouse_rows"]
            == row["database_rows"]
            == row_count
        )
        assert row["updated"] == row["mismatched"] == 0
