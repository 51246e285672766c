"""Daily posting volume forecasts per country.

Weekly seasonality and trend are pooled across countries, because a small country's counts are
mostly noise. Only the recent level is estimated per country. The full history is used, with
exponentially decaying weights. Facts are pre-aggregated by day, so the window functions here
operate on one row per day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    datediff,
    exp,
    greatest,
    lit,
    log,
    percentile,
    pmod,
    sqrt,
    tanh,
    try_divide,
    when,
)

from hirelake.analytics.volume import fill_calendar
from hirelake.sources.scratch import materialize

SHAPE_HALF_LIFE_DAYS = 91
LEVEL_HALF_LIFE_DAYS = 21

# A day is a spike if it exceeds this multiple of its weekday's rolling median, plus Poisson noise.
_SPIKE_FACTOR = 1.5
# Ridge penalty that shrinks growth toward zero, halving it for about three months of history.
_GROWTH_PENALTY = 100.0
# The trend is damped over this many days, both backward and forward in time.
_GROWTH_HORIZON_DAYS = 730


def forecast_volume(
    counts: DataFrame, cutoff_date: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast volume for `horizon_days` after `cutoff_date`, for each country seen by then.

    `counts` is the output of `daily_counts`. Counts after `cutoff_date` are excluded from the fit
    and only reported as `actual`.
    """
    is_history = col("posted_date") <= cutoff_date
    history = counts.filter(is_history)
    start_date = history.agg(F.min("posted_date")).first()[0] or cutoff_date
    calendar = fill_calendar(history, start_date, cutoff_date + timedelta(horizon_days))
    series = materialize(
        calendar.withColumns(
            {
                "job_count": when(is_history, col("job_count")),
                "day": datediff("posted_date", lit(cutoff_date)),
            }
        )
    )
    market = _market_seasonal_trend(
        series.groupBy("day").agg(F.sum("job_count").alias("total"))
    )

    country_window = Window.partitionBy("country")
    # Weeks with no postings in any country only lower a country's level after its first posting.
    has_posted = F.sum("job_count").over(country_window.orderBy("day")) > 0
    is_observed = is_history & (has_posted | col("is_active"))
    weight = when(is_observed, _decay_weight(col("day"), LEVEL_HALF_LIFE_DAYS))
    weighted_count = F.sum(weight * col("job_count") * col("usual_share")).over(
        country_window
    )
    level = weighted_count / F.sum(weight * col("shape")).over(country_window)
    return (
        series.join(market, "day")
        .select("country", "posted_date", (level * col("shape")).alias("forecast"))
        .filter(~is_history)
        .join(
            counts.withColumnRenamed("job_count", "actual"),
            ["country", "posted_date"],
            "left",
        )
        .fillna(0, "actual")
        .select("country", "posted_date", "actual", "forecast")
    )


def _decay_weight(day_offset: Column, half_life: int) -> Column:
    return F.pow(lit(2.0), day_offset / half_life)


def _market_seasonal_trend(daily_totals: DataFrame) -> DataFrame:
    """Compute the daily `shape` (trend times weekday factor) and `usual_share` (non-spike share).

    `is_active` marks days whose week has any postings. Other days are excluded when estimating
    trend and seasonality.
    """
    day, total = col("day"), col("total")
    active_total = when(F.sum(total).over(Window.partitionBy("week")) > 0, total)
    series = daily_totals.withColumn("week", ceil(day / 7)).withColumn(
        "total", active_total
    )
    weekday_window = Window.partitionBy(pmod(day, lit(7)))
    median = percentile(total, 0.5).over(weekday_window.orderBy(day).rowsBetween(-3, 3))
    is_spike = total > _SPIKE_FACTOR * median + 3 * sqrt(median + 1)
    despiked = series.withColumn(
        "calm", when(is_spike, greatest(median, lit(1))).otherwise(total)
    )

    trend = exp(
        _fit_daily_growth(despiked)
        * _GROWTH_HORIZON_DAYS
        * tanh(day / _GROWTH_HORIZON_DAYS)
    )
    weight = when(total.isNotNull(), _decay_weight(day, SHAPE_HALF_LIFE_DAYS))
    seasonality, average = (
        try_divide(
            F.sum(weight * col("calm")).over(window), F.sum(weight * trend).over(window)
        )
        for window in (weekday_window, Window.partitionBy())
    )
    # Unobserved weekdays fall back to the overall average. The offset keeps the shape nonzero.
    shape = trend * (coalesce(seasonality, average, lit(0)) + 0.01)
    baseline_share = coalesce(try_divide("calm", total), lit(1.0))
    is_active = total.isNotNull().alias("is_active")
    return despiked.select(
        day, is_active, shape.alias("shape"), baseline_share.alias("usual_share")
    )


def _fit_daily_growth(df: DataFrame) -> float:
    """Estimate daily growth by weighted ridge regression on the log volumes of complete weeks."""
    weeks = df.groupBy("week").agg(
        F.sum("calm").alias("volume"), count("calm").alias("days")
    )
    week, log_volume = col("week"), log("volume")
    weight = _decay_weight(7 * week, SHAPE_HALF_LIFE_DAYS)

    def weighted_comoment(values: Column) -> Column:
        correction = try_divide(
            F.sum(weight * week) * F.sum(weight * values), F.sum(weight)
        )
        return F.sum(weight * week * values) - correction

    rate = (
        weighted_comoment(log_volume) / (weighted_comoment(week) + _GROWTH_PENALTY) / 7
    )
    return weeks.filter(col("days") == 7).select(rate).first()[0] or 0.0
