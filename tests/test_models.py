"""Tests for model accuracy on held-out data and for label leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean, median
from string import ascii_lowercase

import numpy as np
import pytest

from hirelake.models import forecast, pay_effects, roles, salary, seniority, tags
from hirelake.operators.curation import normalize_and_validate, build_trusted_postings
from hirelake.queries import predictions
from hirelake.schemas import DATE, LONG, TABLES, TEXT, build_schema
from hirelake.sources.warehouse import read_warehouse
from tests.support import (
    TODAY,
    assert_same_rows,
    collect_column,
    evaluate,
    make_df,
    make_raw_df,
    make_raw_row,
    rows,
    sql_rows,
    read_table_rows,
    make_warehouse,
    write_tables,
)

NEW_YEAR = date(2026, 1, 1)
LAST_KNOWN = date(2026, 3, 17)


def has_valid_salary(posting: dict) -> bool:
    return posting["salary_min"] is not None and 0 < posting["salary_min"] < math.inf


def is_posted_before(posting: dict, cutoff: date) -> bool:
    return posting["posted_date"] is not None and posting["posted_date"] < cutoff


def write_modified_copy(
    data_dir: str, output_dir, table_name: str, get_overrides
) -> str:
    tables = {table: read_table_rows(data_dir, table) for table in TABLES}
    return write_tables(
        output_dir,
        **tables
        | {table_name: [row | get_overrides(row) for row in tables[table_name]]},
    )


def index_by_key(records: list[dict], value_col: str, *key_cols: str) -> dict:
    return {tuple(row[name] for name in key_cols): row[value_col] for row in records}


def test_salary_model_beats_peer_median_baseline(spark, sample_dir):
    postings = {
        posting["job_id"]: posting
        for posting in sql_rows(sample_dir, "market_postings")
    }
    peer_salaries = defaultdict(list)
    for posting in postings.values():
        if has_valid_salary(posting) and is_posted_before(posting, NEW_YEAR):
            for group in ((posting["country"], posting["seniority"]), "all"):
                peer_salaries[group].append(posting["salary_min"])

    errors, baseline_errors = [], []
    for row in rows(predictions.predict_salary(spark, sample_dir).dropna()):
        posting = postings[row["job_id"]]
        baseline = median(
            peer_salaries[posting["country"], posting["seniority"]]
            or peer_salaries["all"]
        )
        errors.append(abs(math.log(row["predicted_min"] / row["actual_min"])))
        baseline_errors.append(abs(math.log(baseline / row["actual_min"])))
    assert len(errors) > 500
    assert median(errors) < 0.75 * median(baseline_errors)


def test_held_out_salaries_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    original = index_by_key(
        rows(predictions.predict_salary(spark, odd_dir)), "predicted_min", "job_id"
    )
    postings = sql_rows(odd_dir, "star_join")
    held_out = [
        p
        for p in postings
        if not (has_valid_salary(p) and is_posted_before(p, NEW_YEAR))
    ]
    assert set(original) == {(posting["job_id"],) for posting in held_out}
    assert all(0 < value < math.inf for value in original.values())

    def perturb_salary(fact: dict) -> dict:
        is_held_out = (fact["id"],) in original and has_valid_salary(fact)
        return (
            {"salary_min": fact["salary_min"] * 10, "salary_max": 1.0}
            if is_held_out
            else {}
        )

    modified_dir = write_modified_copy(
        odd_dir, tmp_path, "fact_job_postings", perturb_salary
    )
    perturbed = index_by_key(
        rows(predictions.predict_salary(spark, modified_dir)), "predicted_min", "job_id"
    )
    assert perturbed == pytest.approx(original, rel=1e-6)


def test_salary_model_learns_per_company_effects(spark, tmp_path):
    facts = [
        {"company_id": n % 2, "salary_min": 100.0 * (1 + n % 2)} for n in range(200)
    ]
    companies = [
        {"id": n, "name": name} for n, name in enumerate(["Low", "High", "Unseen"])
    ]
    facts.append({"company_id": 2})
    warehouse = make_warehouse(spark, fact_job_postings=facts, dim_company=companies)
    model = salary.train_salary_model(warehouse.listing(), str(tmp_path))
    predicted = index_by_key(
        rows(salary.predict_salary(warehouse.listing(), model)),
        "predicted_min",
        "company",
    )
    assert predicted == pytest.approx(
        {("Low",): 100, ("High",): 200, ("Unseen",): 141}, rel=0.01
    )


def test_seniority_accuracy_exceeds_threshold(spark, sample_dir):
    results = rows(predictions.predict_seniority(spark, sample_dir).dropna())
    assert len(results) > 1000
    assert mean(row["actual"] == row["predicted"] for row in results) > 0.85


def test_seniority_prediction_depends_only_on_title(spark, odd_dir, tmp_path):
    results = rows(predictions.predict_seniority(spark, odd_dir))
    titles = {
        fact["id"]: fact["title"]
        for fact in read_table_rows(odd_dir, "fact_job_postings")
    }
    title_predictions = {
        (titles[row["job_id"]], row["predicted"], row["confidence"]) for row in results
    }
    assert len(title_predictions) == len(set(titles.values()))
    assert all(
        level in seniority.LEVELS and 0 <= confidence <= 1
        for _, level, confidence in title_predictions
    )

    labelled_ids = {row["job_id"] for row in results if row["actual"]}
    modified_dir = write_modified_copy(
        odd_dir,
        tmp_path,
        "fact_job_postings",
        lambda fact: {"seniority": "JUNIOR"} if fact["id"] in labelled_ids else {},
    )
    perturbed = index_by_key(
        rows(predictions.predict_seniority(spark, modified_dir)), "confidence", "job_id"
    )
    assert perturbed == pytest.approx(
        index_by_key(results, "confidence", "job_id"), rel=1e-6
    )


def test_reloaded_models_produce_same_predictions(spark, odd_dir, tmp_path):
    listing_df = read_warehouse(spark, odd_dir).listing()
    model_dir = str(tmp_path)
    for train, load, predict in (
        (salary.train_salary_model, salary.load_salary_model, salary.predict_salary),
        (
            seniority.train_seniority_model,
            seniority.load_seniority_model,
            seniority.predict_seniority,
        ),
    ):
        trained_model = train(listing_df, model_dir)
        assert_same_rows(
            predict(listing_df, load(model_dir)), predict(listing_df, trained_model)
        )


def test_tag_suggestions_beat_most_frequent_baseline(spark, sample_dir):
    postings = sql_rows(sample_dir, "tagged_postings")
    before_cutoff = [
        posting for posting in postings if is_posted_before(posting, date(2026, 3, 1))
    ]
    training_tags = {p["seq"]: p["tags"] for p in before_cutoff if p["tags"]}
    held_out_tags = {
        p["seq"]: p["tags"] for p in postings if p["seq"] not in training_tags
    }
    counts = Counter(
        tag for posting_tags in training_tags.values() for tag in posting_tags
    )
    vocabulary = sorted(counts, key=lambda tag: (-counts[tag], tag))[:30]

    suggestions = defaultdict(list)
    for row in rows(predictions.suggest_tags(spark, sample_dir).orderBy("row_no")):
        suggestions[row["seq"]].append(row)
    assert suggestions.keys() == held_out_tags.keys()
    for top_k in suggestions.values():
        assert [row["row_no"] for row in top_k] == [1, 2, 3]
        assert len({row["tag"] for row in top_k} & set(vocabulary)) == 3
        assert 1 >= top_k[0]["score"] >= top_k[1]["score"] >= top_k[2]["score"] >= 0
    hits = sum(
        row["tag"] in held_out_tags[seq]
        for seq, top_k in suggestions.items()
        for row in top_k
    )
    assert hits >= 1.5 * sum(
        tag in held_out_tags[seq] for seq in held_out_tags for tag in vocabulary[:3]
    )


def test_held_out_tags_do_not_leak_into_suggestions(spark, odd_dir, tmp_path):
    original = rows(predictions.suggest_tags(spark, odd_dir))
    tagged_seqs = {p["seq"] for p in sql_rows(odd_dir, "tagged_postings") if p["tags"]}
    held_out_seqs = tagged_seqs & {row["seq"] for row in original}
    modified_dir = write_modified_copy(
        odd_dir,
        tmp_path,
        "raw_postings",
        lambda r: {"tags": ["x"]} if r["seq"] in held_out_seqs else {},
    )
    assert held_out_seqs
    assert_same_rows(predictions.suggest_tags(spark, modified_dir), original)


def test_suggestion_count_is_capped_by_vocabulary_size(spark):
    training_df = make_raw_df(
        spark, make_raw_row(1, tags=["SQL", "sql"]), make_raw_row(2, tags=["sql", "r"])
    )
    suggestions_df = tags.suggest_tags(
        training_df, make_raw_df(spark, make_raw_row(3, title=None))
    )
    assert collect_column(suggestions_df.orderBy("row_no"), "tag") == ["sql", "r"]


def test_forecast_beats_trailing_mean_baseline(spark, sample_dir):
    postings = sql_rows(sample_dir, "market_postings")
    counts = Counter(
        (posting["country"], posting["posted_date"]) for posting in postings
    )
    results = rows(predictions.forecast_posting_volume(spark, sample_dir))
    assert all(
        row["actual"] == counts[row["country"], row["posted_date"]] for row in results
    )

    def trailing_mean(country: str) -> float:
        return mean(counts[country, LAST_KNOWN - timedelta(lag)] for lag in range(28))

    error = sum(abs(row["forecast"] - row["actual"]) for row in results)
    assert error < 0.8 * sum(
        abs(trailing_mean(row["country"]) - row["actual"]) for row in results
    )


@pytest.mark.parametrize("days_of_history", [21, 400])
def test_forecast_fits_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark, days_of_history
):
    def get_seasonal_count(day: date) -> int:
        return 200 if day.weekday() > 4 else 1000

    history = [TODAY - timedelta(lag) for lag in range(days_of_history)]
    series = [
        ("us", day, get_seasonal_count(day) * (9 if day == history[3] else 1))
        for day in history
    ]
    tomorrow = TODAY + timedelta(1)
    series += [
        ("us", tomorrow, 10**6),
        ("new", tomorrow, 5),
        ("gone", date(2020, 1, 1), 5),
    ]
    schema = build_schema(country=TEXT, posted_date=DATE, job_count=LONG)
    counts_df = make_df(
        spark, schema, (dict(zip(schema.names, values)) for values in series)
    )

    results = rows(forecast.forecast_volume(counts_df, TODAY))
    assert Counter(row["country"] for row in results) == {"us": 14, "gone": 14}
    for row in results:
        expected = (
            get_seasonal_count(row["posted_date"]) if row["country"] == "us" else 0
        )
        assert row["forecast"] == pytest.approx(expected, rel=0.02)


def test_older_history_affects_forecast(spark):
    schema = build_schema(country=TEXT, posted_date=DATE, job_count=LONG)

    def compute_total_forecast(older_count: int) -> float:
        series = [
            ("us", TODAY - timedelta(n), 100 if n < 200 else older_count)
            for n in range(400)
        ]
        counts_df = make_df(
            spark, schema, (dict(zip(schema.names, values)) for values in series)
        )
        return sum(
            collect_column(forecast.forecast_volume(counts_df, TODAY), "forecast")
        )

    assert compute_total_forecast(older_count=50) > 1.02 * compute_total_forecast(
        older_count=100
    )


def exact_pay_factors(data_dir: str) -> dict[str, tuple]:
    required_cols = ("title", "company", "country")
    postings = sql_rows(data_dir, "market_postings")
    valid_postings = [
        p
        for p in postings
        if has_valid_salary(p) and None not in map(p.get, required_cols)
    ]
    log_pay = np.log([p["salary_min"] for p in valid_postings])
    for country in {p["country"] for p in valid_postings}:
        country_mask = np.array([p["country"] == country for p in valid_postings])
        log_pay[country_mask] -= log_pay[country_mask].mean()

    effects = [
        [("company", p["company"]), ("title", p["title"].lower())]
        for p in valid_postings
    ]
    counts = Counter(effect for pair in effects for effect in pair)
    effect_index = {effect: i for i, effect in enumerate(counts)}
    design = np.zeros((len(valid_postings), len(effect_index)))
    for row, pair in zip(design, effects):
        row[[effect_index[effect] for effect in pair]] = 1
    coefficients = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(effect_index)), design.T @ log_pay
    )
    return {
        name: (counts[kind, name], pytest.approx(math.exp(coefficients[i]), rel=0.001))
        for (kind, name), i in effect_index.items()
        if kind == "company"
    }


def test_pay_effects_match_closed_form_solution(spark, data_dir):
    results = rows(predictions.company_pay_effects(spark, data_dir))
    factors = {row["company"]: (row["job_count"], row["pay_factor"]) for row in results}
    assert factors == exact_pay_factors(data_dir)


def test_pay_effects_converge_when_company_and_title_are_nearly_collinear(
    spark, tmp_path
):
    facts = [
        {
            "id": n,
            "company_id": n % 8,
            "title": str(n % 8 + (n % 97 == 0)),
            "location_id": 1,
        }
        | {"salary_min": 1000.0 * (1 + n % 8) * (1 + n % 3)}
        for n in range(6000)
    ]
    companies = [{"id": n, "name": f"company {n}"} for n in range(8)]
    locations = [{"id": 1, "country": "us"}]
    warehouse_dir = write_tables(
        tmp_path, fact_job_postings=facts, dim_company=companies, dim_location=locations
    )
    results = rows(
        pay_effects.company_pay_effects(read_warehouse(spark, warehouse_dir))
    )
    factors = {row["company"]: (row["job_count"], row["pay_factor"]) for row in results}
    assert factors == exact_pay_factors(warehouse_dir)


def test_role_of_strips_seniority_and_noise_from_title(spark):
    cases = {
        "Sr. Data  Engineer II, Fraud": "data engineer fraud",
        "Remote - Nurse (Ref 40177)": "nurse",
        "Manager, Sales": "manager sales",
        "Entry  Level C++ Developer (m/w/d) 🚀": "c++ developer",
        "Analista de Dados Sênior - Remote": "analista de dados",
        "International Sales Manager": "international sales manager",
        "Senior Associate": "senior associate",
    }
    assert evaluate(spark, roles.role_of, cases) == list(cases.values())


def test_role_families_group_titles_without_shared_words(spark):
    occupations = {
        "menus kitchens hygiene recipes": [
            "Cook",
            "Cook",
            "Senior Cozinheiro",
            "Küchenhilfe",
        ],
        "pipelines spark tables loads": [
            "Data Engineer",
            "Data Engineer II",
            "ETL Developer",
        ],
        "ledgers taxes audits closings": [
            "Accountant",
            "Jr Accountant",
            "Buchhalter",
            "Contador",
        ],
    }
    jobs = [
        (title, duties, titles[0].lower())
        for duties, titles in occupations.items()
        for title in titles
    ]
    raw_rows = [
        make_raw_row(
            seq, title=title, description=f"Join our team and look after {duties}."
        )
        for seq, (title, duties, _) in enumerate(jobs)
    ]
    families_df = roles.assign_role_families(
        build_trusted_postings(normalize_and_validate(make_raw_df(spark, *raw_rows)))
    )
    assert collect_column(families_df.orderBy("seq"), "family") == [
        family for _, _, family in jobs
    ]


def compute_role_families(spark, jobs: list[tuple[str, str]]) -> dict[str, str]:
    raw_rows = [
        make_raw_row(seq, title=title, description=duties)
        for seq, (title, duties) in enumerate(jobs)
    ]
    families_df = roles.assign_role_families(
        build_trusted_postings(normalize_and_validate(make_raw_df(spark, *raw_rows)))
    )
    return {row["role"]: row["family"] for row in rows(families_df)}


def test_role_merges_into_more_frequent_role_missed_by_term_voting(spark):
    def make_duties(prefix: str, count: int) -> str:
        return " ".join(prefix + letter for letter in ascii_lowercase[:count])

    # The shared terms have their highest weight in the rarer role, so it votes for itself.
    jobs = [("Cook", make_duties("menu", 26))] * 3 + [
        ("Cozinheiro", make_duties("menu", 4))
    ] * 2
    # The only vote from the rarer "Contador" role goes to "Clerk", which is not a similar role.
    jobs += [("Accountant", make_duties("ledger", 26))] * 3 + [
        ("Clerk", "filing stamps post")
    ] * 8
    jobs += [("Contador", make_duties("ledger", 6) + " filing")] * 2 + [
        ("Nurse", "wards")
    ] * 20
    assert compute_role_families(spark, jobs) == {
        **{role: role for role in ("cook", "accountant", "clerk", "nurse")},
        **{"cozinheiro": "cook", "contador": "accountant"},
    }


def test_unrelated_occupations_get_separate_families(spark):
    rng = random.Random(4)

    def make_random_text(num_words: int) -> str:
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=9)) for _ in range(num_words)
        )

    jobs = [(make_random_text(1), make_random_text(30)) for _ in range(150)]
    jobs += [("Remote - Nurse", "wards"), ("Remote - Data Engineer", "pipelines")]
    raw_rows = [
        make_raw_row(
            seq, title=title, description=f"Join our team and look after {duties}."
        )
        for seq, (title, duties) in enumerate(jobs * 2)
    ]
    families_df = roles.assign_role_families(
        build_trusted_postings(normalize_and_validate(make_raw_df(spark, *raw_rows)))
    )
    assert len(set(collect_column(families_df, "family"))) == len(jobs)


def test_each_posting_has_one_family_with_correct_aggregates(spark, data_dir):
    results = rows(predictions.role_families(spark, data_dir))
    postings = sql_rows(data_dir, "curate")
    assert sorted(row["seq"] for row in results) == sorted(
        posting["seq"] for posting in postings
    )
    rows_by_family = defaultdict(list)
    for row in results:
        rows_by_family[row["family"]].append(row)
    for family_rows in rows_by_family.values():
        amounts = [row["salary_min_usd"] or 0 for row in family_rows]
        valid_amounts = [amount for amount in amounts if 0 < amount < math.inf]
        assert family_rows[0]["family_postings"] == len(family_rows)
        assert family_rows[0]["family_median_usd"] == (
            pytest.approx(median(valid_amounts)) if valid_amounts else None
        )


def test_sample_families_span_languages_but_not_occupations(spark, sample_dir):
    results = rows(predictions.role_families(spark, sample_dir))
    family_by_role = {row["role"]: row["family"] for row in results}
    occupations = [
        ("data engineer", "engenheiro de dados", "dateningenieur", "etl developer"),
        ("data analyst", "analista de dados", "datenanalyst"),
        ("data scientist", "cientista de dados"),
        ("accountant", "contador", "buchhalter"),
        ("product manager", "gerente de produto", "produktmanager"),
    ]
    assert [
        len({family_by_role[role] for role in synonyms}) for synonyms in occupations
    ] == [1] * len(occupations)
    assert len({family_by_role[synonyms[0]] for synonyms in occupations}) == len(
        occupations
    )
