"""Tests for directories of JSON array files. Corrupt files and unsafe names are synthetic."""

import json

import pytest

from hirelake.plans.curate import curate_array_files, curate_raw_layer
from hirelake.plans.maintenance import compact_array_files
from hirelake.schemas import CORRUPT_COLUMN, RAW_FILES, RAW_RECORD
from hirelake.sources.archive import read_archive, restore_files
from hirelake.sources.array_files import read_array_files
from hirelake.sources.publishing import current_version
from hirelake.sources.snapshots import Lake, read_snapshot
from hirelake.sources.tables import read_table
from tests.support import (
    NOW,
    TODAY,
    assert_same_rows,
    collect_column,
    make_df,
    rows,
    get_file_mtimes,
)

RECORD = {"id": 7, "title": "Cook", "_country": "us"}


def write_files(root, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, "utf-8")
    return str(root)


def test_directory_without_json_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_array_files(spark, write_files(tmp_path, {"us/a.json.tmp": "[]"}))


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_array_files(spark, str(tmp_path / "absent"))


def test_empty_file_returns_no_rows(spark, tmp_path):
    assert read_array_files(spark, write_files(tmp_path, {"a.json": ""})).count() == 0


def test_paths_are_relative_to_root_with_special_characters(spark, tmp_path):
    root = write_files(tmp_path / "raw data+1", {"a b/c+d%.json": json.dumps(RECORD)})
    assert collect_column(read_array_files(spark, root + "/"), "file_path") == [
        "a b/c+d%.json"
    ]


def test_reads_paths_spark_treats_as_hidden(spark, tmp_path):
    names = ["us/a.json", "us/_b.json", "_old/c.json", ".x/d.json", "_a=b/_c/.e+%.json"]
    contents = {name: json.dumps([{"id": name}]) for name in [*names, "_old/f.tmp"]}
    results = rows(read_array_files(spark, write_files(tmp_path / "raw", contents)))
    assert sorted(row["id"] for row in results) == sorted(names)
    assert all(row["file_path"] == row["id"] for row in results)
    assert (
        collect_column(read_array_files(spark, str(tmp_path / "raw" / "_a=b")), "id")
        == names[-1:]
    )


def test_archive_prevents_path_traversal_and_round_trips_file_names(spark, tmp_path):
    names = [
        "../up.json",
        "/rooted.json",
        "a//b.json",
        "a/./b.json",
        "_x/.y.json",
        "ü 🚀/~.json",
    ]
    names += ["é" * 120 + ".json", "why!/b.json"]
    archive_df = make_df(
        spark, RAW_FILES, ({"file_path": name, "body": "{}"} for name in names)
    )
    assert restore_files(archive_df, str(tmp_path / "inner")) == len(names)
    assert (
        len(get_file_mtimes(tmp_path / "inner"))
        == len(get_file_mtimes(tmp_path))
        == len(names)
    )
    assert sorted(collect_column(read_archive(archive_df), "file_path")) == sorted(
        names
    )


def test_corrupt_file_is_quarantined_with_raw_text(spark, tmp_path):
    lake = Lake.under(str(tmp_path))
    truncated_json = json.dumps([RECORD, RECORD])[:-9]
    contents = {
        "a.json": json.dumps([RECORD, RECORD | {"id": "7"}]),
        "deep/er/b.json": truncated_json,
    }
    input_dir = write_files(tmp_path / "files", contents)
    summary = curate_array_files(
        spark, input_dir, lake.trusted, lake.quarantine, TODAY, NOW
    )
    assert (summary.accepted, summary.valid, summary.reasons) == (
        2,
        1,
        {"corrupt_record": 1},
    )
    assert collect_column(
        read_snapshot(spark, lake.quarantine, TODAY), CORRUPT_COLUMN
    ) == [truncated_json]
    assert CORRUPT_COLUMN not in read_snapshot(spark, lake.trusted, TODAY).columns


def test_corrupt_line_in_raw_layer_is_quarantined(spark, tmp_path):
    lake = Lake.under(str(tmp_path))
    write_files(
        tmp_path,
        {f"raw/feed=us/run_date={TODAY}/a.json": json.dumps(RECORD) + '\n{"id'},
    )
    summary = curate_raw_layer(
        spark, lake.raw, lake.trusted, lake.quarantine, TODAY, NOW
    )
    assert (summary.valid, summary.reasons) == (1, {"corrupt_record": 1})


def test_compaction_preserves_all_fields_and_source_files(spark, odd_dir, tmp_path):
    source_dir = str(tmp_path / "source")
    target_dir = str(tmp_path / "target")
    restore_files(read_table(spark, odd_dir, "raw_files"), source_dir)
    original_mtimes = get_file_mtimes(source_dir)
    raw_df = read_array_files(spark, source_dir)
    fields = ["file_path", "item", *RAW_RECORD.names]
    valid_df = raw_df.filter(f"{CORRUPT_COLUMN} is null").select(fields)
    for _ in range(2):
        assert_same_rows(
            compact_array_files(raw_df, target_dir).select(fields), valid_df
        )

    corrupt_paths = [
        row["file_path"] for row in rows(raw_df) if row[CORRUPT_COLUMN] is not None
    ]
    reported_paths = collect_column(
        spark.read.json(current_version(spark, f"{target_dir}/corrupt_files")),
        "file_path",
    )
    assert corrupt_paths and sorted(reported_paths) == sorted(corrupt_paths)
    assert get_file_mtimes(source_dir) == original_mtimes
