"""Daily posting volume by country."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, try_divide

from hirelake.config import MAX_LOOKBACK_DAYS
from hirelake.operators.star import Warehouse
from hirelake.sources.scratch import materialize


def daily_counts(warehouse: Warehouse) -> DataFrame:
    """Return `job_count` for each country and date that has postings."""
    postings = warehouse.with_lower_case_countries().postings("location", "date")
    counts = postings.groupBy("country", "posted_date").agg(
        count("*").alias("job_count")
    )
    return counts.dropna(subset=["country", "posted_date"])


def fill_calendar(counts: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Zero-fill `daily_counts` for each country from `start_date` to `end_date`, inclusive."""
    dates = explode(sequence(lit(start_date), lit(end_date)))
    date_spine = counts.select("country").distinct().withColumn("posted_date", dates)
    return date_spine.join(counts, ["country", "posted_date"], "left").fillna(
        0, "job_count"
    )


def rolling_trends(
    warehouse: Warehouse, as_of: date, days: int = MAX_LOOKBACK_DAYS
) -> DataFrame:
    """Return zero-filled daily volume with its 7-day rolling mean and week-over-week ratio."""
    start_date = as_of - timedelta(days)
    series = fill_calendar(
        materialize(daily_counts(warehouse)), start_date - timedelta(13), as_of
    )
    date_window = Window.partitionBy("country").orderBy("posted_date")
    this_week = F.sum("job_count").over(date_window.rowsBetween(-6, 0))
    last_week = F.sum("job_count").over(date_window.rowsBetween(-13, -7))
    trends = {"mean_7d": this_week / 7, "week_ratio": try_divide(this_week, last_week)}
    return series.withColumns(trends).filter(col("posted_date") >= start_date)
