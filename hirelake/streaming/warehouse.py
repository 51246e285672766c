"""Incremental warehouse loading with stable surrogate keys."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hirelake.config import CURATION_RULES, CurationRules
from hirelake.operators import dimensions
from hirelake.operators.joins import null_safe_join, union_all
from hirelake.operators.keys import ExistingIdLookup, assign_surrogate_keys
from hirelake.operators.star import DIMENSIONS, Warehouse
from hirelake.operators.versions import changed_versions
from hirelake.plans.warehouse import LOADED_COLUMNS
from hirelake.schemas import (
    FACTS,
    LONG,
    POSTING_KEY,
    TEXT,
    WAREHOUSE_TABLES,
    build_schema,
)
from hirelake.session import run_concurrently
from hirelake.sources.batch_tables import (
    TOMBSTONE_COLUMN,
    UpsertTable,
    CompactedTable,
    write_batch,
)
from hirelake.sources.scratch import cached
from hirelake.streaming.curation import valid_versions
from hirelake.streaming.job import StreamJob

# Maps posting columns to fact table columns. In the fact table, `id` is the surrogate key.
_FACT_COLUMN_RENAMES = {
    "id": "posting_id",
    "country": "posting_country",
    "job_id": "id",
}


class StreamedWarehouse:
    """A star schema whose fact rows also store the source posting's key and version.

    Two index tables let each batch look up dimension members and used ids without a full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        version_schema: StructType,
        rules: CurationRules,
    ):
        self.spark, self.rules = spark, rules
        key_columns = [_FACT_COLUMN_RENAMES[name] for name in POSTING_KEY]
        fact_schema = build_schema(
            FACTS, version_schema, **dict.fromkeys(key_columns, TEXT)
        )
        self.facts = UpsertTable(
            spark, f"{folder}/fact_job_postings", fact_schema, key_columns
        )
        self.dimensions = {
            name: CompactedTable(spark, f"{folder}/{name}", WAREHOUSE_TABLES[name])
            for name in (f"dim_{dimension}" for dimension in DIMENSIONS)
        }
        member_schema = build_schema(
            **dict.fromkeys(dimensions.MEMBER_KEY, TEXT), id=LONG
        )
        self.members = UpsertTable(
            spark, f"{folder}/members", member_schema, dimensions.MEMBER_KEY
        )
        self.used_ids = UpsertTable(
            spark, f"{folder}/used_ids", build_schema(id=LONG), ["id"]
        )

    def read(self, before: int | None = None) -> Warehouse:
        """Read the tables. Facts are written last and read first, so all foreign keys resolve."""
        return Warehouse(
            *(table.read(before) for table in (self.facts, *self.dimensions.values()))
        )

    def upsert(self, postings: DataFrame, batch_id: int) -> None:
        """Upsert the posting versions in a batch that supersede the stored facts."""
        self._load(self._winners(postings, batch_id), batch_id)

    def revise(self, previous: DataFrame, current: DataFrame, batch_id: int) -> None:
        """Replace the `previous` versions with the `current` ones, even if they are not newer.

        If a posting has no current version, its fact row is deleted. Its id is released so that
        the posting can reuse it if it reappears.
        """
        stored_ids = self._stored(previous, batch_id).select(*POSTING_KEY, "job_id")
        changed = null_safe_join(
            current.exceptAll(previous), stored_ids, POSTING_KEY, "left"
        )
        deleted = null_safe_join(
            stored_ids, current.select(*POSTING_KEY), POSTING_KEY, "anti"
        )
        with cached(deleted.withColumn(TOMBSTONE_COLUMN, lit(True))) as tombstones:
            self._load(changed, batch_id, tombstones)

    def _load(self, versions: DataFrame, batch_id: int, *tombstones: DataFrame) -> None:
        """Write any new dimension members that `versions` references, then the fact rows."""
        lookup_used_ids = partial(self.used_ids.lookup, before=batch_id)
        with (
            cached(versions) as upserts,
            cached(dimensions.extract_members(upserts)) as required,
            cached(
                dimensions.lookup_member_ids(
                    required, self.members.lookup(required, batch_id)
                )
            ) as resolved,
        ):
            key_steps = partial(dimensions.key_members, resolved), partial(
                _with_job_ids, upserts
            )
            members, keyed_postings = run_concurrently(
                self.spark, [partial(step, lookup_used_ids) for step in key_steps]
            )
            new_members = members.filter(col("existing_id").isNull())
            dimension_inserts = dimensions.build_dimension_tables(new_members)
            writes = {
                self.dimensions[name]: df for name, df in dimension_inserts.items()
            }
            ids, batch_size = (
                new_members.select("id").union(keyed_postings.select("job_id")),
                upserts.count(),
            )
            ids = union_all(
                [
                    ids,
                    *(df.withColumnsRenamed(_FACT_COLUMN_RENAMES) for df in tombstones),
                ]
            )
            write_batch(
                writes | {self.members: new_members, self.used_ids: ids},
                batch_id,
                batch_size,
            )
            facts = union_all(
                [dimensions.with_foreign_keys(keyed_postings, members), *tombstones]
            )
            self.facts.write(
                facts.withColumnsRenamed(_FACT_COLUMN_RENAMES), batch_id, batch_size
            )

    def _winners(self, postings: DataFrame, batch_id: int) -> DataFrame:
        """Return new and superseding versions, with the `job_id` of any fact they replace."""
        changes = changed_versions(
            self._stored(postings, batch_id), postings, ["job_id"], self.rules
        )
        return changes.select("current.*", "previous.job_id")

    def _stored(self, postings: DataFrame, batch_id: int) -> DataFrame:
        """Look up the stored `job_id` and version for each key in `postings`."""
        return self.facts.lookup(
            postings.withColumnsRenamed(_FACT_COLUMN_RENAMES), batch_id
        ).select(
            *self.rules.version_order,
            *(
                col(fact_name).alias(name)
                for name, fact_name in _FACT_COLUMN_RENAMES.items()
            ),
        )


def warehouse_stream(
    raw: DataFrame, folder: str, rules: CurationRules = CURATION_RULES
) -> StreamJob:
    """Build a job that upserts valid postings into `folder`; its result joins the star schema."""
    postings = valid_versions(raw, LOADED_COLUMNS, rules)
    version_schema = postings.select(*rules.version_order).schema
    warehouse = StreamedWarehouse(raw.sparkSession, folder, version_schema, rules)
    return StreamJob(
        postings,
        folder,
        warehouse.upsert,
        lambda: warehouse.read().postings(*DIMENSIONS),
    )


def _with_job_ids(winners: DataFrame, taken: ExistingIdLookup) -> DataFrame:
    is_new = col("job_id").isNull()
    inserts = assign_surrogate_keys(
        winners.filter(is_new).drop("job_id"), POSTING_KEY, "job_id", taken
    )
    return inserts.unionByName(winners.filter(~is_new))
