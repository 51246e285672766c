from types import SimpleNamespace

import pytest

from hirelake.sources import files
from hirelake.sources.scratch import (
    CHECKPOINT_SETTING,
    cached,
    materialize,
    release,
    scratch_folder,
)


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(spark.range(5))
    materialized_files = materialized_df.inputFiles()
    release(external_df, materialized_df, materialized_df)
    assert external_df.count() == 5
    assert not any(files.exists(spark, path) for path in materialized_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_cached_unpersists_on_exception(spark):
    df = spark.range(5)
    with pytest.raises(InterruptedError), cached(df):
        assert df.is_cached
        raise InterruptedError
    assert not df.is_cached
