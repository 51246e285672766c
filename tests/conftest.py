import os

import pytest
from hypothesis import HealthCheck, settings
from pyspark.errors import StreamingQueryException

from hirelake.session import build_session, with_settings
from hirelake.sources.batch_tables import BatchTable
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession with non-default settings to expose reliance on Spark's defaults."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Tests run thousands of tiny plans, so the optimizing JIT compiler is not worth its cost.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "4g",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample tables: realistic data with typical data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    """Make Spark plan small tables like large ones: many partitions and no auto-broadcast joins."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with with_settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def stop_once():
    """Yield a function that runs a streaming job and fails it before or after one table write."""
    original_write = BatchTable.write
    pending_failures = {}

    def interruptible_write(table, *args):
        after_writing = pending_failures.pop(table.folder, None)
        if after_writing is not False:
            original_write(table, *args)
        if after_writing is not None:
            raise InterruptedError

    def run_with_failure(job, table_name: str, after_writing: bool) -> None:
        pending_failures[f"{job.folder}/{table_name}"] = after_writing
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job.catch_up()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "write", interruptible_write)
        yield run_with_failure
