"""Employer pay effects relative to the market, controlling for title and country.

The model is a ridge regression of log pay with one effect per company and one per title. Both sets
grow with the data, so the effects stay in DataFrames and are never collected to the driver. The
title effects are eliminated algebraically, leaving one equation per company:

    (n_c + penalty) a_c - sum over titles t of n_ct / (n_t + penalty) * sum over k of n_kt a_k = r_c

Here n is a posting count. The preconditioned conjugate gradient method solves the system in a few
passes over the (company, title) counts. The matrix is diagonally dominant by at least the penalty,
so the error in each effect is bounded by the largest residual divided by the penalty.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    lit,
    log,
    lower,
    monotonically_increasing_id,
)

from hirelake.functions.common import is_positive_finite
from hirelake.functions.text import compact_key
from hirelake.operators.joins import skew_join
from hirelake.operators.star import Warehouse
from hirelake.sources.scratch import materialize, release

_MAX_PASSES = 500


def company_pay_effects(
    warehouse: Warehouse, penalty: float = 5.0, tolerance: float = 0.001
) -> DataFrame:
    """Return each company's `job_count` and its `pay_factor`, solved to within `tolerance`."""
    if penalty <= 0:
        raise ValueError(f"penalty must be positive, not {penalty}")
    pay_stats = materialize(_aggregate_company_title_pay(warehouse))
    titles = pay_stats.groupBy("title").agg(
        (F.sum("n") + penalty).alias("title_load"), F.sum("y").alias("title_y")
    )
    pay_stats = pay_stats.join(_with_unique_id(titles, "title_no"), "title")
    share = col("n") / col("title_load")
    companies = pay_stats.groupBy("company").agg(
        F.sum("n").alias("job_count"),
        (F.sum(col("n") * (1 - share)) + penalty).alias("diagonal"),
        F.sum(col("y") - share * col("title_y")).alias("residual"),
    )
    equations = _with_unique_id(companies, "company_no")
    counts = materialize(
        pay_stats.join(equations, "company").select(
            "company_no", "title_no", "n", share.alias("pull")
        )
    )
    solution = _solve_effects(
        equations, counts, penalty, max_residual=penalty * math.log1p(tolerance)
    )
    return solution.select("company", "job_count", exp("effect").alias("pay_factor"))


def _aggregate_company_title_pay(warehouse: Warehouse) -> DataFrame:
    """Count postings (`n`) and sum country-centred log pay (`y`) per company and title."""
    salary = col("salary_min")
    totals = (
        warehouse.with_lower_case_countries()
        .postings("location")
        .filter(is_positive_finite(salary))
        .dropna(subset=["title", "country"])
        .groupBy("company_id", compact_key(lower("title")).alias("title"), "country")
        .agg(count("*").alias("n"), F.sum(log(salary)).alias("logs"))
    )
    named_totals = warehouse.with_names(totals)
    means = named_totals.groupBy("country").agg(
        (F.sum("logs") / F.sum("n")).alias("country_mean")
    )
    centred_log_pay = col("logs") - col("n") * col("country_mean")
    grouped = skew_join(named_totals, means, ["country"]).groupBy("company", "title")
    return grouped.agg(F.sum("n").alias("n"), F.sum(centred_log_pay).alias("y"))


def _with_unique_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a numeric surrogate key and materialize, so the solver avoids joining on strings."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()))


def _solve_effects(
    equations: DataFrame, counts: DataFrame, penalty: float, max_residual: float
) -> DataFrame:
    """Solve for `effect` by conjugate gradient until every `residual` is within `max_residual`."""
    residual = col("residual")
    direction = col("direction")
    product = col("product")
    preconditioned = residual / col("diagonal")
    state = equations.withColumns({"effect": lit(0.0), "direction": lit(0.0)})
    prev_rho, checkpoint = math.inf, equations
    for _ in range(_MAX_PASSES):
        rho, residual_norm = _collect_aggregates(
            state, F.sum(residual * preconditioned), F.max(F.abs(residual))
        )
        if residual_norm <= max_residual:
            return state
        state = state.withColumn(
            "direction", preconditioned + rho / prev_rho * direction
        )
        state = materialize(_with_matrix_vector_product(state, counts, penalty))
        release(checkpoint)
        checkpoint = state
        (curvature,) = _collect_aggregates(state, F.sum(direction * product))
        step, prev_rho = rho / curvature, rho
        state = state.withColumns(
            {
                "effect": col("effect") + step * direction,
                "residual": residual - step * product,
            }
        )
    raise RuntimeError(f"The company effects did not converge in {_MAX_PASSES} passes")


def _with_matrix_vector_product(
    state: DataFrame, counts: DataFrame, penalty: float
) -> DataFrame:
    """Add `product`, the system matrix multiplied by the `direction` vector."""
    by_title = (
        counts.join(state.select("company_no", "direction"), "company_no")
        .groupBy("title_no")
        .agg(F.sum(col("n") * col("direction")).alias("title_sum"))
    )
    by_company = (
        skew_join(counts, by_title, ["title_no"])
        .groupBy("company_no")
        .agg(F.sum(col("pull") * col("title_sum")).alias("pulled"))
    )
    product = (col("job_count") + penalty) * col("direction") - col("pulled")
    return (
        state.join(by_company, "company_no")
        .withColumn("product", product)
        .drop("pulled")
    )


def _collect_aggregates(df: DataFrame, *aggregates: Column) -> list[float]:
    return [value or 0.0 for value in df.agg(*aggregates).first()]
