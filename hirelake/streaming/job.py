"""Run streaming jobs on live input or on a replay of an archived table."""

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit, pmod, rand, xxhash64
from pyspark.sql.streaming import StreamingQuery

from hirelake.session import with_settings
from hirelake.sources import files
from hirelake.sources.archive import restore_files
from hirelake.sources.raw_layer import stream_json_lines
from hirelake.sources.scratch import cached, scratch_folder

# Let AQE coalesce the partitions of cached results, so small batches write fewer files.
_BATCH_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and a reader for the stored `result`.

    The checkpoint is stored in `folder` alongside the job's tables, so a new job on the same
    folder resumes where the last one stopped. No job uses a watermark: records can arrive weeks
    late and must still be processed.
    """

    stream: DataFrame
    folder: str
    apply_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` (e.g. '5 minutes'), or else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        settings = {**_BATCH_SETTINGS, **self.settings}
        # A query copies the session config on startup, so queries must start one at a time.
        with _START_LOCK, with_settings(self.stream.sparkSession, settings):
            return (
                self.stream.writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/progress")
                .foreachBatch(self._read_once)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process all available input, blocking until the query finishes."""
        self.start().awaitTermination()

    def _read_once(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Materializing the batch commits the stream's state even if all writes are skipped
            # as already done, and gives joins accurate size statistics.
            batch.count()
            self.apply_batch(batch, batch_id)


@dataclass(frozen=True)
class JobChain:
    """A sequence of steps run as one job, such as streams that each read the previous output."""

    steps: Sequence[Callable[[], None]]
    result: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Run the steps in order, stopping at the first failure."""
        for step in self.steps:
            step()


class TableReplay:
    """Replay an archived table as a file stream, splitting its rows randomly across deliveries.

    Used to backfill a streaming job and to verify that its result is independent of arrival order.
    """

    def __init__(self, df: DataFrame, as_json: bool = False, num_deliveries: int = 3):
        self._spark = df.sparkSession
        self._folder = scratch_folder(self._spark, "replay")
        df.withColumn("delivery", floor(rand(seed=0) * num_deliveries)).write.save(
            f"{self._folder}/waiting",
            "json" if as_json else "parquet",
            partitionBy="delivery",
        )
        input_glob = f"{self._folder}/inbox/*"
        self.stream = (
            stream_json_lines(self._spark, input_glob, df.schema)
            if as_json
            else self._spark.readStream.schema(df.schema).parquet(input_glob)
        )

    def deliver(self) -> bool:
        """Move the next delivery into the stream's input folder. Return False if none remain."""
        pending = files.partition_values(
            self._spark, f"{self._folder}/waiting", "delivery"
        )
        if pending:
            source = f"{self._folder}/waiting/delivery={min(pending)}"
            files.move(self._spark, source, f"{self._folder}/inbox/{min(pending)}")
        return bool(pending)


class FolderReplay:
    """Replay archived (file_path, body) rows as files in `folder`, over several deliveries."""

    def __init__(self, archive: DataFrame, num_deliveries: int = 3):
        self.folder = scratch_folder(archive.sparkSession, "replay")
        bucket = pmod(xxhash64("file_path"), lit(num_deliveries))
        self._waiting = [archive.filter(bucket == i) for i in range(num_deliveries)]

    def deliver(self) -> bool:
        """Restore the next delivery's files to `folder`. Return False if none remain."""
        if not self._waiting:
            return False
        restore_files(self._waiting.pop(), self.folder)
        return True


def run_with_replays(
    job: StreamJob | JobChain, *replays: TableReplay | FolderReplay
) -> DataFrame:
    """Restart the job from its checkpoint after each delivery, and return its result."""
    while any([replay.deliver() for replay in replays]):
        job.catch_up()
    return job.result()
