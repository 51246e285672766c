"""Parquet tables that a stream updates exactly once per micro-batch.

Each batch writes its own `batch=<id>` partition, which becomes visible only once committed. An
interrupted write therefore leaves the previous version readable, and replaying a batch is
idempotent. Pass `before` to read a snapshot of the table as of the start of that batch.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, lit, rank, xxhash64
from pyspark.sql.types import StructType

from hirelake.operators import joins
from hirelake.schemas import BOOLEAN, LONG, build_schema
from hirelake.session import run_concurrently
from hirelake.sources import buckets, files
from hirelake.sources.tables import read_partitions

BATCH_COLUMN = "batch"
# Flags an `UpsertTable` row as a tombstone, which deletes its key.
TOMBSTONE_COLUMN = "_removed"
# Number of partitions at one level that are compacted into one at the next level.
MERGE_FACTOR = 8
# Maximum number of keys pushed down as an IN filter, so the scan skips non-matching Parquet pages.
MAX_LISTED_KEYS = 1000

_HASH_COLUMN = "_hash"


class BatchTable:
    """A table stored as one partition per batch, all with the same schema."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._written: set[int] = set()

    def write(self, df: DataFrame, batch_id: int, expected_rows: int = 0) -> None:
        """Write a batch unless it is already committed. `expected_rows` tunes the file layout.

        Partitions written by this instance are deleted once they are `expired`.
        """
        last = self.last_batch()
        if batch_id not in (last, last + 1):
            raise RuntimeError(
                f"{self.folder} is at batch {last}, so batch {batch_id} is from another checkpoint"
            )
        if batch_id > last:
            self._store(df, batch_id, expected_rows)
            self._written.add(batch_id)
            for expired_id in self._written - self._needed(batch_id):
                files.remove_own_folder(self.spark, self._path(expired_id))
                self._written.remove(expired_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as of the start of batch `before`."""
        return self.read_batches(self.live_batches(before)).drop(BATCH_COLUMN)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read all rows in the given batches' partitions, including the `batch` column."""
        schema = build_schema(self.schema, **{BATCH_COLUMN: LONG})
        return read_partitions(
            self.spark, self.folder, schema, list(map(self._path, batch_ids))
        )

    def last_batch(self) -> int:
        """Return the id of the last committed batch, or -1 if there is none.

        Batches run sequentially, so at most one can be uncommitted.
        """
        last = max(self._stored_batches(), default=-1)
        return (
            last
            if last < 0 or files.is_complete(self.spark, self._path(last))
            else last - 1
        )

    def live_batches(self, before: int | None = None) -> list[int]:
        """Return the ids of the batches that a read must scan, oldest first."""
        batch_id = self.last_batch() if before is None else before - 1
        live_ids = []
        while batch_id >= 0:
            live_ids.append(batch_id)
            batch_id -= self._span(batch_id)
        return live_ids[::-1]

    def expired(self) -> list[str]:
        """Return the partition paths that neither the current nor the previous version needs."""
        return list(
            map(self._path, self._stored_batches() - self._needed(self.last_batch()))
        )

    def _needed(self, last: int) -> set[int]:
        return {*self.live_batches(last), *self.live_batches(last + 1), last + 1}

    def _stored_batches(self) -> set[int]:
        return set(
            map(int, files.partition_values(self.spark, self.folder, BATCH_COLUMN))
        )

    def _span(self, batch_id: int) -> int:
        """Return the number of batches a partition covers, up to and including `batch_id`."""
        return 1

    def _store(self, df: DataFrame, batch_id: int, expected_rows: int) -> None:
        writer = self._typed(df).write.options(**files.SUCCESS_MARKER_OPTIONS)
        writer.parquet(self._path(batch_id), mode="overwrite")

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{BATCH_COLUMN}={batch_id}"


class OverwriteTable(BatchTable):
    """A small table, such as a report, that each batch fully overwrites."""

    def _span(self, batch_id: int) -> int:
        return batch_id + 1


class CompactedTable(BatchTable):
    """A growing, frequently read table that is compacted to keep its partition count low.

    Every 8th batch compacts the previous 7 into its own partition, every 64th the previous 63, and
    so on. Both read and write amplification grow logarithmically with the number of batches.
    """

    def _span(self, batch_id: int) -> int:
        span = 1
        while (batch_id + 1) % (span * MERGE_FACTOR) == 0:
            span *= MERGE_FACTOR
        return span

    def _absorbed(self, batch_id: int) -> list[int]:
        first_id = batch_id - self._span(batch_id) + 1
        return [
            live_id for live_id in self.live_batches(batch_id) if live_id >= first_id
        ]

    def _store(self, df: DataFrame, batch_id: int, expected_rows: int) -> None:
        if batches_to_compact := self._absorbed(batch_id):
            existing_df = self.read_batches(batches_to_compact).drop(BATCH_COLUMN)
            df = self._typed(df).unionByName(existing_df).hint("rebalance")
        super()._store(df, batch_id, expected_rows)


class UpsertTable(CompactedTable):
    """A table in which a batch's rows replace all earlier rows with the same key.

    A batch writes only the keys it changes. Partitions are bucketed and sorted by key hash, so a
    lookup never shuffles the table, and looking up a few keys reads only a few Parquet pages.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(
            spark,
            folder,
            build_schema(schema, **{TOMBSTONE_COLUMN: BOOLEAN, _HASH_COLUMN: LONG}),
        )
        self.columns, self.keys = schema.names, keys

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows. The oldest and largest partition is only filtered, not sorted."""
        batch_ids = self.live_batches(before)
        snapshot_df = self.read_batches(batch_ids[:1])
        if len(batch_ids) > 1:
            changes_df = self.read_batches(batch_ids[1:])
            unchanged_df = joins.null_safe_join(
                snapshot_df, changes_df.select(*self.keys), self.keys, "anti"
            )
            snapshot_df = self._newest(changes_df).unionByName(unchanged_df)
        return self._present(snapshot_df)

    def lookup(self, wanted: DataFrame, before: int | None = None) -> DataFrame:
        """Return the current rows for the keys in `wanted`. Rare hash collisions may add others."""
        batch_ids = self.live_batches(before)
        hashes_df = wanted.select(self._key_hash().alias(_HASH_COLUMN))
        key_count = hashes_df.count() if batch_ids else 0
        if not key_count:
            matched_df = self.read_batches([])
        elif key_count <= MAX_LISTED_KEYS:
            in_list = ", ".join(f"{key_hash}L" for (key_hash,) in hashes_df.collect())
            matched_df = self.read_batches(batch_ids).filter(
                f"{_HASH_COLUMN} IN ({in_list})"
            )
        elif key_count <= joins.MAX_BROADCAST_HASHES:
            matched_df = self.read_batches(batch_ids).join(
                broadcast(hashes_df), _HASH_COLUMN, "semi"
            )
        else:
            matched_df = joins.union_all(
                self._join(batch_id, hashes_df.distinct(), key_count)
                for batch_id in batch_ids
            )
        return self._present(self._newest(matched_df))

    def _join(self, batch_id: int, hashes_df: DataFrame, keys: int) -> DataFrame:
        """Semi-join a batch with the key hashes, repartitioning them to match its buckets.

        The batch itself is shuffled or broadcast only when it is the smaller side.
        """
        path = self._path(batch_id)
        num_buckets = buckets.stored_bucket_count(self.spark, path)
        if num_buckets < max(buckets.target_bucket_count(keys), 2):
            return self.read_batches([batch_id]).join(hashes_df, _HASH_COLUMN, "semi")
        df = buckets.read(self.spark, path, self.schema, _HASH_COLUMN, num_buckets)
        matched_df = df.join(
            hashes_df.repartition(num_buckets, _HASH_COLUMN), _HASH_COLUMN, "semi"
        )
        return matched_df.withColumn(BATCH_COLUMN, lit(batch_id))

    def _store(self, df: DataFrame, batch_id: int, expected_rows: int) -> None:
        is_deleted = (
            col(TOMBSTONE_COLUMN).eqNullSafe(True)
            if TOMBSTONE_COLUMN in df.columns
            else lit(False)
        )
        df = self._typed(
            df.withColumns(
                {TOMBSTONE_COLUMN: is_deleted, _HASH_COLUMN: self._key_hash()}
            )
        )
        if batches_to_compact := self._absorbed(batch_id):
            existing_df = self.read_batches(batches_to_compact)
            expected_rows += existing_df.count()
            df = self._newest(
                df.withColumn(BATCH_COLUMN, lit(batch_id)).unionByName(existing_df)
            )
        num_buckets = buckets.target_bucket_count(expected_rows)
        buckets.write(
            df.drop(BATCH_COLUMN), self._path(batch_id), _HASH_COLUMN, num_buckets
        )

    def _key_hash(self) -> Column:
        return xxhash64(
            *(col(key).cast(self.schema[key].dataType) for key in self.keys)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc(BATCH_COLUMN))
        )
        return df.withColumn("_age", recency_rank).filter(col("_age") == 1).drop("_age")

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(~col(TOMBSTONE_COLUMN)).select(*self.columns)


def write_batch(
    table_dfs: Mapping[BatchTable, DataFrame], batch_id: int, expected_rows: int = 0
) -> None:
    """Write one batch to multiple tables concurrently."""
    writes = [
        partial(table.write, table_dfs[table], batch_id, expected_rows)
        for table in table_dfs
    ]
    run_concurrently(next(iter(table_dfs)).spark, writes)
