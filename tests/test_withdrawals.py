"""Records removed by a raw partition overwrite are retracted from the warehouse, reports and listing spells."""

from datetime import timedelta
from functools import partial

from hirelake.schemas import LANDED_RECORD, build_schema
from hirelake.session import run_concurrently
from hirelake.sources.raw_layer import FEED_DAY, write_feed_days
from hirelake.streaming import reports
from hirelake.streaming.landings import (
    landed_listing_spells,
    landed_report,
    landed_warehouse,
)
from tests.support import TODAY, make_df, make_raw_row

FIRST = TODAY - timedelta(days=10)
MIDDLE = TODAY - timedelta(days=5)
JOBS = {
    "warehouse": (landed_warehouse, ["posting_id", "company", "salary_min", "job_id"]),
    "salaries": (
        partial(landed_report, report=reports.salary_stats()),
        ["avg_min", "job_count"],
    ),
    "leader": (
        partial(landed_report, report=reports.top_companies(1)),
        ["company", "job_count"],
    ),
    "trends": (
        partial(landed_report, report=reports.posting_trends(TODAY)),
        ["posted_date", "job_count"],
    ),
    "spells": (landed_listing_spells, ["id", "sightings"]),
}


def write_landed_records(spark, raw_dir: str, *observations: tuple) -> None:
    records = [
        make_raw_row(
            0,
            id=posting_id,
            item=item,
            company=company,
            salary_min=str(salary),
            posted_date=str(day),
        )
        | {"feed": "us", "run_date": day, "_ingested_at": f"{day}T06:00:00"}
        for item, (day, posting_id, company, salary) in enumerate(observations)
    ]
    write_feed_days(
        make_df(spark, build_schema(LANDED_RECORD, FEED_DAY), records), raw_dir
    )


def test_deletes_propagate_to_all_downstream_results(spark, tmp_path, stop_once):
    raw_dir = str(tmp_path / "raw")

    def run_job(name: str, fail_at_table: str | None) -> list[tuple]:
        job_factory, columns = JOBS[name]
        build_job = partial(job_factory, spark, raw_dir, str(tmp_path / name))
        if fail_at_table:
            stop_once(build_job(), fail_at_table, after_writing=False)
        build_job().catch_up()
        return sorted(map(tuple, build_job().result().select(*columns).collect()))

    def run_all_jobs(**failure_points: str) -> dict[str, list[tuple]]:
        tasks = [partial(run_job, name, failure_points.get(name)) for name in JOBS]
        return dict(zip(JOBS, run_concurrently(spark, tasks)))

    write_landed_records(
        spark,
        raw_dir,
        *((day, "steady", "Acme", 10) for day in (FIRST, MIDDLE, TODAY)),
        (FIRST, "revised", "Acme", 20),
        (MIDDLE, "revised", "Bolt", 50),
        (MIDDLE, "dropped", "Bolt", 90),
    )
    results = run_all_jobs()
    job_ids = {fact[0]: fact[-1] for fact in results.pop("warehouse")}
    assert len(set(job_ids.values())) == 3
    assert results == {
        "salaries": [(50, 3)],
        "leader": [("Bolt", 2)],
        "trends": [(MIDDLE, 2), (TODAY, 1)],
        "spells": [("dropped", 1), ("revised", 2), ("steady", 3)],
    }

    write_landed_records(spark, raw_dir, (MIDDLE, "new", "Crux", 60))
    results = run_all_jobs(salaries="result")
    new_fact, *retained_facts = results.pop("warehouse")
    assert new_fact[:3] == ("new", "Crux", 60) and new_fact[-1] not in job_ids.values()
    assert retained_facts == [
        ("revised", "Acme", 20, job_ids["revised"]),
        ("steady", "Acme", 10, job_ids["steady"]),
    ]
    assert results == {
        "salaries": [(30, 3)],
        "leader": [("Acme", 2)],
        "trends": [(FIRST, 1), (MIDDLE, 1), (TODAY, 1)],
        "spells": [("new", 1), ("revised", 1), ("steady", 1), ("steady", 1)],
    }

    write_landed_records(spark, raw_dir, (MIDDLE, "dropped", "Bolt", 90))
    assert run_job("warehouse", None) == [
        ("dropped", "Bolt", 90, job_ids["dropped"]),
        *retained_facts,
    ]
