"""Streaming jobs over a raw layer whose feed-day partitions can be re-ingested at any time.

These jobs read the layer's landing log and replace the previous output of each affected feed day.
Re-ingestion is therefore idempotent, and a record retracted by a retry is deleted from every table.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from hirelake.analytics.lifecycle import SPELL_GAP, merge_spells, sightings_to_spells
from hirelake.config import CURATION_RULES, CurationRules
from hirelake.operators.curation import (
    REASON_COLUMN,
    accepted,
    enrich,
    select_rejected,
    normalize_and_validate,
)
from hirelake.operators.joins import prefilter_by_keys, null_safe_join, union_all
from hirelake.operators.star import DIMENSIONS
from hirelake.operators.versions import changed_versions
from hirelake.plans.warehouse import LOADED_COLUMNS
from hirelake.schemas import LONG, POSTING_KEY, schema_from_sql_types, build_schema
from hirelake.sources import raw_layer
from hirelake.sources.batch_tables import (
    BATCH_COLUMN,
    TOMBSTONE_COLUMN,
    BatchTable,
    UpsertTable,
    OverwriteTable,
    write_batch,
)
from hirelake.sources.scratch import cached
from hirelake.streaming.job import StreamJob
from hirelake.streaming.monitors import (
    REJECT_WINDOW,
    reject_counts,
    select_posting_observations,
    with_reject_rate,
)
from hirelake.streaming.reports import Report, ReportTables
from hirelake.streaming.warehouse import StreamedWarehouse

_FEED_DAY_KEY = raw_layer.FEED_DAY.names


class FeedDayTables:
    """Tables derived from validated raw rows, in which each feed day is replaced as a whole.

    Batches only append folders. An index, written last, maps each feed day to its latest batch. It
    has one row per feed and calendar day, so it is always small enough to broadcast.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_folder: str,
        folder: str,
        rules: CurationRules,
        derivations: Mapping[str, Callable[[DataFrame], DataFrame]],
    ):
        self.spark = spark
        self.raw_folder = raw_folder
        self.derivations = derivations
        passthrough_cols = (*rules.extra_columns, "feed")
        self.rules = replace(
            rules, tiebreak=raw_layer.LANDED_ORDER, extra_columns=passthrough_cols
        )
        self.index = OverwriteTable(
            spark, f"{folder}/days", build_schema(raw_layer.FEED_DAY, by=LONG)
        )
        empty_df = self._screened([])
        self.tables = {
            name: BatchTable(spark, f"{folder}/{name}", derive(empty_df).schema)
            for name, derive in derivations.items()
        }

    def refresh(self, feed_days: DataFrame, batch_id: int) -> None:
        """Recompute every table's rows for `feed_days`."""
        with cached(self._screened(feed_days.distinct().collect())) as validated:
            writes = {
                self.tables[name]: derive(validated)
                for name, derive in self.derivations.items()
            }
            write_batch(writes, batch_id)
        entries = feed_days.withColumn("by", lit(batch_id)).unionByName(
            self.index.read(batch_id)
        )
        self.index.write(
            entries.groupBy(*_FEED_DAY_KEY).agg(F.max("by").alias("by")), batch_id
        )

    def read(
        self, name: str, before: int | None = None, feed_days: DataFrame | None = None
    ) -> DataFrame:
        """Read a table, optionally as it was `before` a batch or filtered to `feed_days`."""
        entries = self.index.read(before).withColumnRenamed("by", BATCH_COLUMN)
        entries = entries if feed_days is None else _join_feed_days(entries, feed_days)
        batch_ids = [
            batch_id
            for (batch_id,) in entries.select(BATCH_COLUMN).distinct().collect()
        ]
        stored = self.tables[name].read_batches(batch_ids)
        return stored.join(
            broadcast(entries), [*_FEED_DAY_KEY, BATCH_COLUMN], "semi"
        ).drop(BATCH_COLUMN)

    def around(
        self, name: str, feed_days: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return a table's rows for `feed_days` before and after the given batch."""
        return self.read(name, batch_id, feed_days), self.read(
            name, batch_id + 1, feed_days
        )

    def _screened(self, feed_days: list) -> DataFrame:
        extra_schema = schema_from_sql_types(self.rules.extra_fields)
        return normalize_and_validate(
            raw_layer.read_landed(self.spark, self.raw_folder, extra_schema, feed_days),
            self.rules,
        )


class TrustedVersions:
    """Maintain a `table` of each posting's latest version among the `accepted` rows of `by_day`."""

    def __init__(self, by_day: FeedDayTables, folder: str):
        self.by_day, self.folder = by_day, folder
        schema = by_day.tables["accepted"].schema
        self.table = UpsertTable(by_day.spark, f"{folder}/trusted", schema, POSTING_KEY)

    @classmethod
    def narrowed_to(
        cls,
        columns: Sequence[str],
        spark: SparkSession,
        raw_folder: str,
        folder: str,
        rules: CurationRules,
    ) -> "TrustedVersions":
        """Create an instance that stores only `columns` plus the key and version order columns."""
        version_order = replace(rules, tiebreak=raw_layer.LANDED_ORDER).version_order
        required_cols = dict.fromkeys(
            (*POSTING_KEY, *version_order, *_FEED_DAY_KEY, *columns)
        )
        derivations = {
            "accepted": lambda df: enrich(accepted(df), rules).select(*required_cols)
        }
        return cls(FeedDayTables(spark, raw_folder, folder, rules, derivations), folder)

    def update(self, feed_days: DataFrame, batch_id: int) -> None:
        """Refresh `feed_days` and merge their changes into the trusted table.

        Other days are scanned only if a trusted version is retracted without a replacement.
        """
        rules = self.by_day.rules
        self.by_day.refresh(feed_days, batch_id)
        previous, candidates = self.by_day.around("accepted", feed_days, batch_id)
        stored = self.table.lookup(previous.unionByName(candidates), batch_id)
        with cached(
            stored.select(*POSTING_KEY, *rules.version_order, "feed")
        ) as stored:
            retracted = changed_versions(
                candidates, _join_feed_days(stored, feed_days), rules.tiebreak, rules
            )
            with cached(
                retracted.select("current.*").select(*POSTING_KEY)
            ) as retracted_keys:
                if not retracted_keys.isEmpty():
                    history = self.by_day.read("accepted", batch_id + 1)
                    candidates = candidates.unionByName(
                        prefilter_by_keys(history, retracted_keys, POSTING_KEY)
                    )
                self._store_winners(
                    _join_feed_days(stored, feed_days, "anti"),
                    candidates,
                    retracted_keys,
                    batch_id,
                )

    def feeding(
        self,
        on_change: Callable[[DataFrame, DataFrame, int], None],
        result: Callable[[], DataFrame],
    ) -> StreamJob:
        """Build a job that passes `on_change` the affected postings before and after each batch."""

        def apply_batch(feed_days: DataFrame, batch_id: int) -> None:
            self.update(feed_days, batch_id)
            affected = union_all(self.by_day.around("accepted", feed_days, batch_id))
            with (
                cached(affected.select(*POSTING_KEY).distinct()) as keys,
                cached(self.table.lookup(keys, batch_id)) as previous,
                cached(self.table.lookup(keys, batch_id + 1)) as current,
            ):
                on_change(previous, current, batch_id)

        landings = raw_layer.stream_landings(self.by_day.spark, self.by_day.raw_folder)
        return StreamJob(landings, self.folder, apply_batch, result)

    def _store_winners(
        self,
        existing: DataFrame,
        candidates: DataFrame,
        retracted_keys: DataFrame,
        batch_id: int,
    ) -> None:
        rules = self.by_day.rules
        with cached(
            changed_versions(existing, candidates, rules.tiebreak, rules).select(
                "current.*"
            )
        ) as upserts:
            deletes = null_safe_join(
                retracted_keys, upserts.select(*POSTING_KEY), POSTING_KEY, "anti"
            )
            changes = union_all(
                [upserts, deletes.withColumn(TOMBSTONE_COLUMN, lit(True))]
            )
            self.table.write(changes, batch_id, upserts.count())


class CuratedLayers:
    """The `accepted` (all valid versions), `quarantine` and `trusted` tables for a raw layer."""

    def __init__(
        self,
        spark: SparkSession,
        raw_folder: str,
        folder: str,
        run_time: datetime,
        rules: CurationRules = CURATION_RULES,
    ):
        derivations = {
            "accepted": lambda validated: enrich(accepted(validated), rules),
            "quarantine": lambda validated: select_rejected(validated, run_time),
        }
        self.by_day = FeedDayTables(spark, raw_folder, folder, rules, derivations)
        versions = TrustedVersions(self.by_day, folder)
        self.trusted = versions.table
        landings = raw_layer.stream_landings(spark, raw_folder)
        self.job = StreamJob(landings, folder, versions.update, self.trusted.read)

    def outcomes(self) -> DataFrame:
        """Return each raw record with its `outcome`: 'trusted', 'superseded' or a reject reason."""
        record_key = ["country", *raw_layer.LANDED_ORDER]
        trusted = self.trusted.read().select(
            *record_key, lit("trusted").alias("outcome")
        )
        valid = null_safe_join(
            self.by_day.read("accepted"), trusted, record_key, "left"
        )
        records = union_all([valid, self.by_day.read("quarantine")])
        return records.withColumn(
            "outcome", coalesce(REASON_COLUMN, "outcome", lit("superseded"))
        )


def landed_trusted(
    spark: SparkSession,
    raw_folder: str,
    folder: str,
    run_time: datetime,
    rules: CurationRules = CURATION_RULES,
) -> StreamJob:
    """Build the job that maintains `CuratedLayers`. Its result is the trusted table."""
    return CuratedLayers(spark, raw_folder, folder, run_time, rules).job


def landed_report(
    spark: SparkSession,
    raw_folder: str,
    folder: str,
    report: Report,
    rules: CurationRules = CURATION_RULES,
) -> StreamJob:
    """Maintain `report` over the raw layer's current trusted postings."""
    versions = TrustedVersions.narrowed_to(
        report.columns, spark, raw_folder, folder, rules
    )
    tables = ReportTables(report, versions.table.read(before=0), folder)
    return versions.feeding(tables.revise, tables.result.read)


def landed_warehouse(
    spark: SparkSession,
    raw_folder: str,
    folder: str,
    rules: CurationRules = CURATION_RULES,
) -> StreamJob:
    """Maintain a warehouse of the current trusted postings. The result joins facts to dimensions.

    Dimension members are retained after their last fact is retracted, so their keys stay stable.
    """
    versions = TrustedVersions.narrowed_to(
        LOADED_COLUMNS, spark, raw_folder, folder, rules
    )
    rules = versions.by_day.rules
    version_schema = versions.table.read(before=0).select(*rules.version_order).schema
    warehouse = StreamedWarehouse(spark, folder, version_schema, rules)
    return versions.feeding(
        warehouse.revise, lambda: warehouse.read().postings(*DIMENSIONS)
    )


def landed_listing_spells(
    spark: SparkSession,
    raw_folder: str,
    folder: str,
    gap: timedelta = SPELL_GAP,
    rules: CurationRules = CURATION_RULES,
) -> StreamJob:
    """Maintain each posting's spells (continuous listing periods) from the current raw layer.

    New observations are merged into the stored spells. A retracted observation may split a spell,
    so spells are rebuilt from the full history for the affected postings only.
    """
    columns = (*POSTING_KEY, "ingested_at", *_FEED_DAY_KEY)
    derivations = {
        "sightings": lambda validated: select_posting_observations(validated).select(
            *columns
        )
    }
    by_day = FeedDayTables(spark, raw_folder, folder, rules, derivations)
    empty_df = sightings_to_spells(by_day.tables["sightings"].read_batches([]))
    spells = UpsertTable(spark, f"{folder}/result", empty_df.schema, POSTING_KEY)

    def apply_batch(feed_days: DataFrame, batch_id: int) -> None:
        by_day.refresh(feed_days, batch_id)
        previous, current = by_day.around("sightings", feed_days, batch_id)
        with (
            cached(current.exceptAll(previous)) as added,
            cached(
                previous.exceptAll(current).select(*POSTING_KEY).distinct()
            ) as rebuild_keys,
        ):
            intervals = sightings_to_spells(added).unionByName(
                spells.lookup(added, batch_id)
            )
            if rebuild_count := rebuild_keys.count():
                history = by_day.read("sightings", batch_id + 1)
                remaining = sightings_to_spells(
                    prefilter_by_keys(history, rebuild_keys, POSTING_KEY)
                )
                intervals = null_safe_join(
                    intervals, rebuild_keys, POSTING_KEY, "anti"
                ).unionByName(
                    null_safe_join(remaining, rebuild_keys, POSTING_KEY, "semi")
                )
            # A tombstone deletes a key's earlier rows, but not those written in the same batch.
            changes = union_all(
                [
                    merge_spells(intervals, gap),
                    rebuild_keys.withColumn(TOMBSTONE_COLUMN, lit(True)),
                ]
            )
            spells.write(changes, batch_id, added.count() + rebuild_count)

    return StreamJob(
        raw_layer.stream_landings(spark, raw_folder), folder, apply_batch, spells.read
    )


def landed_reject_rates(
    spark: SparkSession,
    raw_folder: str,
    folder: str,
    window: str = REJECT_WINDOW,
    rules: CurationRules = CURATION_RULES,
) -> StreamJob:
    """Track the current raw layer's row and reject counts per source and ingestion time window."""
    derivations = {
        "counts": lambda validated: reject_counts(validated, window, *_FEED_DAY_KEY)
    }
    by_day = FeedDayTables(spark, raw_folder, folder, rules, derivations)
    keys = ("window_start", "source")
    measures = ("row_count", "rejected")
    empty_df = with_reject_rate(
        by_day.tables["counts"].read_batches([]).select(*keys, *measures)
    )
    result = UpsertTable(spark, f"{folder}/result", empty_df.schema, keys)

    def apply_batch(feed_days: DataFrame, batch_id: int) -> None:
        by_day.refresh(feed_days, batch_id)
        previous, current = by_day.around("counts", feed_days, batch_id)
        deltas = current.unionByName(
            previous.withColumns({name: -col(name) for name in measures})
        )
        totals = (
            union_all([deltas, result.lookup(deltas, batch_id)])
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )
        rates = with_reject_rate(totals).withColumn(
            TOMBSTONE_COLUMN, col("row_count") == 0
        )
        result.write(rates, batch_id)

    return StreamJob(
        raw_layer.stream_landings(spark, raw_folder), folder, apply_batch, result.read
    )


def _join_feed_days(
    df: DataFrame, feed_days: DataFrame, how: str = "semi"
) -> DataFrame:
    return df.join(broadcast(feed_days.distinct()), _FEED_DAY_KEY, how)
