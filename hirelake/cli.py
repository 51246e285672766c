"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from hirelake import config
from hirelake.operators import serving
from hirelake.plans import maintenance
from hirelake.plans.curate import curate_array_files, curate_raw_layer
from hirelake.plans.daily import daily_run
from hirelake.plans.database_sync import sync_database
from hirelake.plans.ingest import ingest_board_feed, ingest_feeds, ingest_paged_feed
from hirelake.plans.warehouse import export_listing, load_warehouse, relabel_seniority
from hirelake.queries.catalog import QUERIES
from hirelake.schemas import schema_from_sql_types
from hirelake.session import build_session
from hirelake.sources import raw_layer
from hirelake.sources.array_files import ARRAY_FILE_ORDER, read_array_files
from hirelake.sources.database import URL_SETTING, Database
from hirelake.sources.snapshots import Lake, read_snapshot
from hirelake.sources.tables import read_table
from hirelake.sources.warehouse import read_warehouse
from hirelake.streaming import landings, reports
from hirelake.streaming.curation import stream_array_files_to_trusted


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the run date's captured responses into the raw layer."""
    paged, board = _read_responses(spark, args)
    job, responses = {
        "paged": (ingest_paged_feed, [paged]),
        "board": (ingest_board_feed, [board]),
        "both": (ingest_feeds, [paged, board]),
    }[args.feed]
    _print_report(
        job(*responses, args.lake.raw, args.feed_rules).report.orderBy(
            "run_date", "feed"
        )
    )


def curate(spark: SparkSession, args: Namespace) -> None:
    """Build the run date's trusted snapshot and quarantine from the full raw layer."""
    lake = args.lake
    job = curate_array_files if args.array_files else curate_raw_layer
    paths = args.array_files or lake.raw, lake.trusted, lake.quarantine
    print(
        json.dumps(
            job(spark, *paths, args.run_date, args.run_time, args.rules).counts()
        )
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the warehouse with the run date's trusted snapshot."""
    load_warehouse(
        read_snapshot(spark, args.lake.trusted, args.run_date), args.lake.warehouse
    )


def daily(spark: SparkSession, args: Namespace) -> None:
    """Ingest, curate and load. Pass the same run date and time to resume an interrupted run."""
    time_args = args.run_date, args.run_time
    _print_report(
        daily_run(
            *_read_responses(spark, args),
            args.lake,
            *time_args,
            args.feed_rules,
            args.rules
        )
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Publish the run date's snapshot by merging newer raw partitions into an earlier snapshot."""
    lake = args.lake
    partition_date = col("run_date")
    raw = raw_layer.read_landed(
        spark, lake.raw, schema_from_sql_types(args.rules.extra_fields)
    )
    increment = raw.filter(
        (partition_date > args.stored_date) & (partition_date <= args.run_date)
    )
    paths = (lake.trusted, lake.quarantine)
    time_args = (args.run_date, args.run_time)
    merged = maintenance.merge_increment(
        increment, *paths, args.stored_date, *time_args, args.rules
    )
    _print_report(merged.groupBy("action").count())


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing snapshots up to the run date."""
    lake = args.lake
    time_args = (args.since or args.run_date, args.run_date, args.run_time)
    raw = raw_layer.read_landed(
        spark, lake.raw, schema_from_sql_types(args.rules.extra_fields)
    )
    print(
        *maintenance.backfill(
            raw, lake.trusted, lake.quarantine, *time_args, args.rules
        ),
        sep="\n"
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Revalidate the run date's quarantine against the current rules and promote valid rows."""
    lake, rules = args.lake, args.rules
    if "file_path" in read_snapshot(spark, lake.quarantine, args.run_date).columns:
        rules = replace(rules, tiebreak=ARRAY_FILE_ORDER)
    outcomes = maintenance.replay_quarantine(
        spark, lake.trusted, lake.quarantine, args.run_date, rules
    )
    _print_report(outcomes.groupBy("outcome").count())


def follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update tables from new files in the raw layer, once or at intervals."""
    job = _STREAM_JOBS[args.job](args)(
        spark, args.lake.raw, args.target, rules=args.rules
    )
    job.start(args.interval).awaitTermination()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Update a trusted table and a quarantine with a folder's new JSON array files."""
    stream_array_files_to_trusted(
        spark, args.source, args.target, args.run_time, args.rules
    ).catch_up()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a folder of JSON array files as JSON Lines, partitioned by feed and run date."""
    maintenance.compact_array_files(read_array_files(spark, args.source), args.target)


def relabel(spark: SparkSession, args: Namespace) -> None:
    """Apply the current seniority rules to all facts; the target may be the warehouse itself."""
    changed = relabel_seniority(spark, args.warehouse, args.target, args.rules)
    _print_report(changed.groupBy("new_seniority").count())


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the full job listing as paginated JSON."""
    export_listing(read_warehouse(spark, args.warehouse), args.target)


def sync(spark: SparkSession, args: Namespace) -> None:
    """Upsert the warehouse into the database configured by spark.hirelake.jdbc.url."""
    database = Database(spark, spark.conf.get(URL_SETTING))
    _print_report(sync_database(read_warehouse(spark, args.warehouse), database))


def jobs(spark: SparkSession, args: Namespace) -> None:
    """List one page of postings, newest first."""
    filters = serving.Filters(
        args.country, args.seniority, args.salary_min, args.remote
    )
    warehouse = read_warehouse(spark, args.warehouse)
    _print_report(serving.list_jobs(warehouse, filters, args.limit, args.offset))


def salaries(spark: SparkSession, args: Namespace) -> None:
    """Show mean salaries by country and seniority."""
    _print_report(
        serving.salary_stats(read_warehouse(spark, args.warehouse), args.country)
    )


def companies(spark: SparkSession, args: Namespace) -> None:
    """Show the companies with the most postings."""
    _print_report(
        serving.top_companies(
            read_warehouse(spark, args.warehouse), args.country, args.top_n
        )
    )


def trends(spark: SparkSession, args: Namespace) -> None:
    """Show daily posting counts for the lookback window before the run date."""
    warehouse = read_warehouse(spark, args.warehouse)
    _print_report(
        serving.posting_trends(warehouse, args.run_date, args.days, args.country)
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of tables, and write or preview its result."""
    result = QUERIES[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


# Streaming jobs for `follow`. Each entry binds the CLI arguments that its job needs.
_STREAM_JOBS = {
    "trusted": lambda args: partial(landings.landed_trusted, run_time=args.run_time),
    "warehouse": lambda _: landings.landed_warehouse,
    "salaries": lambda _: partial(
        landings.landed_report, report=reports.salary_stats()
    ),
    "companies": lambda _: partial(
        landings.landed_report, report=reports.top_companies()
    ),
    "trends": lambda args: partial(
        landings.landed_report, report=reports.posting_trends(args.run_date)
    ),
    "rejects": lambda _: landings.landed_reject_rates,
    "spells": lambda _: landings.landed_listing_spells,
}
_ARGUMENTS = {
    "job": {"choices": list(_STREAM_JOBS)},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--tables": {"required": True, "help": "folder of <table>.parquet inputs"},
    "--lake": {
        "required": True,
        "type": Lake.under,
        "help": "root folder of the four layers",
    },
    "--warehouse": {"required": True, "help": "folder of the warehouse's tables"},
    "--source": {"required": True, "help": "folder to read"},
    "--target": {"required": True, "help": "folder to write below"},
    "--output": {"help": "new folder for the whole result, as Parquet"},
    "--rules": {
        "dest": "rules_file",
        "type": Path,
        "help": "JSON file that overrides rules",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "default: the date of the run time",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "default: now; UTC if without offset",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "first date to cover; default: the run date",
    },
    "--stored-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "snapshot to extend",
    },
    "--feed": {"choices": ["paged", "board", "both"], "default": "both"},
    "--array-files": {
        "help": "read this folder of JSON array files instead of the raw layer"
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--country": {},
    "--seniority": {},
    "--salary-min": {"type": float},
    "--remote": {"action": argparse.BooleanOptionalAction},
    "--limit": {"type": int, "default": config.DEFAULT_PAGE_SIZE},
    "--offset": {"type": int, "default": 0},
    "--top-n": {"type": int, "default": config.DEFAULT_TOP_N},
    "--days": {"type": int, "default": config.DEFAULT_LOOKBACK_DAYS},
}
_RUN_OPTIONS = ("--lake", "--run-date", "--run-time", "--rules")
_SERVING_OPTIONS = ("--warehouse", "--country")
_COMMANDS: dict[Callable[[SparkSession, Namespace], None], tuple[str, ...]] = {
    ingest: ("--tables", *_RUN_OPTIONS, "--since", "--feed"),
    curate: (*_RUN_OPTIONS, "--array-files"),
    load: ("--lake", "--run-date"),
    daily: ("--tables", *_RUN_OPTIONS, "--since"),
    merge: (*_RUN_OPTIONS, "--stored-date"),
    backfill: (*_RUN_OPTIONS, "--since"),
    replay: ("--lake", "--run-date", "--rules"),
    follow: ("job", *_RUN_OPTIONS, "--target", "--interval"),
    watch: ("--source", "--target", "--run-time", "--rules"),
    compact: ("--source", "--target"),
    relabel: ("--warehouse", "--target", "--rules"),
    export: ("--warehouse", "--target"),
    sync: ("--warehouse",),
    jobs: (
        *_SERVING_OPTIONS,
        "--seniority",
        "--salary-min",
        "--remote",
        "--limit",
        "--offset",
    ),
    salaries: _SERVING_OPTIONS,
    companies: (*_SERVING_OPTIONS, "--top-n"),
    trends: (*_SERVING_OPTIONS, "--run-date", "--days"),
    query: ("name", "--tables", "--output"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command to `run` and its arguments. Nothing else reads the system clock."""
    parser = argparse.ArgumentParser(prog="hirelake", description=__doc__)
    parser.set_defaults(run_date=None, run_time=None, rules_file=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for run, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])

    args = parser.parse_args(argv)
    args.run_time = args.run_time or datetime.now(timezone.utc)
    args.run_date = args.run_date or args.run_time.date()
    overrides = (
        json.loads(args.rules_file.read_text("utf-8")) if args.rules_file else {}
    )
    args.feed_rules = config.FeedRules(**overrides.get("feeds", {}))
    curation_rules = config.CurationRules(**overrides.get("curation", {}))
    args.rules = replace(curation_rules, tiebreak=raw_layer.LANDED_ORDER)
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = parse_arguments(argv)
    logging.basicConfig()
    logging.getLogger("hirelake").setLevel(logging.INFO)
    with build_session() as spark:
        args.run(spark, args)


def _read_responses(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    in_date_range = col("run_date").between(args.since or args.run_date, args.run_date)
    table_names = ("paged_responses", "board_responses")
    return [
        read_table(spark, args.tables, name).filter(in_date_range)
        for name in table_names
    ]


def _print_report(report: DataFrame) -> None:
    """Print a page or summary as JSON Lines. Both are bounded in size, so collecting is safe."""
    json_line = to_json(struct("*"), {"ignoreNullFields": "false"})
    for (text,) in report.select(json_line).collect():
        print(text)
