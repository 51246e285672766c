"""Restartable daily pipeline: from responses to the raw layer, trusted snapshot and warehouse."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from hirelake.config import CURATION_RULES, FEED_RULES, CurationRules, FeedRules
from hirelake.functions.common import finite
from hirelake.operators.star import Warehouse
from hirelake.plans.curate import curate_raw_layer
from hirelake.plans.ingest import land_feeds
from hirelake.plans.warehouse import load_warehouse
from hirelake.schemas import TRUSTED
from hirelake.sources import files
from hirelake.sources.snapshots import Lake, read_snapshot
from hirelake.sources.warehouse import read_warehouse

log = logging.getLogger(__name__)


def daily_run(
    paged: DataFrame,
    board: DataFrame,
    lake: Lake,
    run_date: date,
    run_time: datetime,
    feed_rules: FeedRules = FEED_RULES,
    curation_rules: CurationRules = CURATION_RULES,
) -> DataFrame:
    """Run the ingest, curate and load stages, and return `market_report`.

    Each stage reads the previous stage's files. A run is identified by its date and time. On
    restart, it skips completed stages and reruns the interrupted one, which is safe because every
    stage overwrites its output. To process newer responses on the same date, pass a new run time.
    """
    spark = paged.sparkSession
    stages = {
        "ingest": lambda: land_feeds(paged, board, lake.raw, feed_rules),
        "curate": lambda: curate_raw_layer(
            spark,
            lake.raw,
            lake.trusted,
            lake.quarantine,
            run_date,
            run_time,
            curation_rules,
        ),
        "load": lambda: load_warehouse(
            read_snapshot(spark, lake.trusted, run_date, TRUSTED), lake.warehouse
        ),
    }
    marker_folder = f"{lake.warehouse}/_runs/{run_date}/{run_time:%Y%m%dT%H%M%S%f%z}"
    for stage, run_stage in stages.items():
        if files.exists(spark, f"{marker_folder}/{stage}"):
            log.info("Stage %s of %s is already done", stage, run_date)
            continue
        run_stage()
        files.touch(spark, f"{marker_folder}/{stage}")
    return market_report(read_warehouse(spark, lake.warehouse))


def market_report(warehouse: Warehouse) -> DataFrame:
    """Aggregate posting counts, company counts and mean salaries by country and seniority.

    Assumes a freshly loaded warehouse, which has one id per company name, so companies can be
    counted without joining the company dimension.
    """
    has_salary = col("salary_min").isNotNull()
    return (
        warehouse.postings("location", "date")
        .groupBy("country", "seniority")
        .agg(
            count("*").alias("postings"),
            count_if("is_remote").alias("remote_postings"),
            count_distinct("company_id").alias("companies"),
            count_if(has_salary).alias("job_count"),
            avg(finite(col("salary_min"))).alias("avg_min"),
            avg(when(has_salary, finite(col("salary_max")))).alias("avg_max"),
            F.max("posted_date").alias("newest_posted"),
        )
    )
