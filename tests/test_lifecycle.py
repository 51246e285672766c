import random
from datetime import timedelta
from itertools import groupby

import pytest

from hirelake.analytics.history import posting_history
from hirelake.analytics.lifecycle import (
    merge_spells,
    sightings_to_spells,
    snapshot_changes,
)
from hirelake.operators.curation import (
    normalize,
    normalize_and_validate,
    build_trusted_postings,
)
from tests.support import NOW, collect_column, make_raw_df, make_raw_row, rows


def make_delayed_row(seq: int, delay: timedelta, **overrides) -> dict:
    return make_raw_row(
        seq, id="one", _ingested_at=(NOW + delay).isoformat(), **overrides
    )


@pytest.mark.parametrize("change_rate", [0.02, 0.3, 0.9])
def test_version_numbers_are_sequential_across_hours(spark, change_rate):
    rng = random.Random(5)
    minutes = sorted(rng.sample(range(1500), 300))
    other_locations = [None, "", "Wien"]
    locations = [
        rng.choice(other_locations) if rng.random() < change_rate else "Graz"
        for _ in minutes
    ]
    raw_rows = [
        make_delayed_row(minute, timedelta(minutes=minute), location=location)
        for minute, location in zip(minutes, locations)
    ]
    actual = rows(posting_history(make_raw_df(spark, *raw_rows)).orderBy("version_no"))

    runs = [
        list(run)
        for _, run in groupby(
            zip(minutes, locations), key=lambda observation: observation[1]
        )
    ]
    start_times = [NOW + timedelta(minutes=run[0][0]) for run in runs]
    assert [
        (row["version_no"], row["location"], row["sightings"]) for row in actual
    ] == [(version_no, run[0][1], len(run)) for version_no, run in enumerate(runs, 1)]
    assert [row["valid_from"] for row in actual] == start_times
    assert [row["valid_to"] for row in actual] == [*start_times[1:], None]


def test_merge_spells_splits_only_on_gaps_over_one_week(spark):
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    delays = [0 * week, week, 2 * week, 3 * week + microsecond]
    raw_df = make_raw_df(
        spark, *(make_delayed_row(seq, delay) for seq, delay in enumerate(delays))
    )
    intervals_df = merge_spells(sightings_to_spells(normalize(raw_df))).orderBy(
        "first_seen"
    )
    assert collect_column(intervals_df, "sightings") == [3, 1]


def test_snapshot_changes_detects_changed_and_added_postings(spark):
    old_rows = [
        make_raw_row(1, salary_min="NaN"),
        make_raw_row(2, tags=["a", "b"]),
        make_raw_row(3),
    ]
    new_rows = [
        make_raw_row(4, id="1", salary_min="nan"),
        make_raw_row(5, id="2", tags=["b", "a"], description=""),
        make_raw_row(6),
    ]
    previous_df, current_df = (
        build_trusted_postings(normalize_and_validate(make_raw_df(spark, *raw_rows)))
        for raw_rows in (old_rows, old_rows + new_rows)
    )
    actual = rows(snapshot_changes(previous_df, current_df).orderBy("new_seq"))
    assert [
        (row["old_seq"], row["change_type"], row["changed_fields"]) for row in actual
    ] == [
        (2, "changed", ["description", "tags"]),
        (None, "added", []),
    ]
