"""Hourly request forecasts per URL for a target day."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import HOURS_PER_DAY, timestamp_literal
from hitmill.functions.nulls import all_not_null
from hitmill.functions.numbers import ratio
from hitmill.operators.hours import fill_missing_hours
from hitmill.plans.lineage import checkpoint
from hitmill.sources.tables import read_requests

HALF_LIFE_DAYS = 10

# Weighted request count at which a URL's own seasonality and the site-wide prior weigh equally.
_HOURLY_PRIOR_WEIGHT = 200
_WEEKLY_PRIOR_WEIGHT = 100
# Share of the history at which days of the same type (weekday or weekend) weigh as much as the
# prior that all days are alike.
_DAY_TYPE_PRIOR_WEIGHT = 0.01

# Caps the decay so that the weights of distant dates do not underflow to zero.
_MAX_HALF_LIVES = 100
_SATURDAY = 5


def url_hourly_forecast(
    requests: DataFrame, day: date, trim_crowds: bool = False
) -> DataFrame:
    """Return a ``forecast`` for each hour of ``day`` and each URL requested before that day.

    The forecast is the product of the URL's exponentially weighted daily mean, a weekend or weekday
    factor, and the hour's share of the day. For low-traffic URLs, the last two are shrunk towards
    the site-wide values.

    All earlier requests are used. With ``trim_crowds``, each count is first capped at ``1.5 * mean
    + 3 * sqrt(mean) + 2``, where ``mean`` is the URL's average for that hour on the other days.
    """
    counts = checkpoint(
        _hourly_counts(requests.filter(F.col("logged_at") < timestamp_literal(day)))
    )
    age_days = F.datediff(F.lit(day), "log_date")
    weight = F.pow(
        F.lit(0.5), F.least(age_days / HALF_LIFE_DAYS, F.lit(_MAX_HALF_LIVES))
    )
    is_same_day_type = (F.weekday("log_date") >= _SATURDAY) == (
        day.weekday() >= _SATURDAY
    )
    day_type_weight = F.when(is_same_day_type, weight).otherwise(0.0)
    dates = counts.select("log_date").distinct()
    num_days, total_weight, total_day_type_weight = dates.select(
        F.count("*"), F.sum(weight), F.sum(day_type_weight)
    ).first()

    hits = _cap_outlier_hits(num_days) if trim_crowds else F.col("hits")
    hourly = checkpoint(
        counts.withColumn("hits", hits)
        .groupBy("url", "hour")
        .agg(
            F.sum(weight * F.col("hits")).alias("hour_hits"),
            F.sum(day_type_weight * F.col("hits")).alias("alike_hits"),
        )
    )
    site_rows = hourly.groupBy("hour").sum("hour_hits", "alike_hits").collect()
    site_hits = sum(row[1] for row in site_rows) or 1.0
    site_share_by_hour = {row[0]: row[1] / site_hits for row in site_rows}
    site_hour_share = F.lit(
        [site_share_by_hour.get(hour, 0.0) for hour in range(HOURS_PER_DAY)]
    )
    site_day_type_share = F.lit(sum(row[2] for row in site_rows) / site_hits)

    url_hits = F.col("url_hits")
    hour_share = _smoothed_share(
        F.col("hour_hits"), F.get(site_hour_share, "hour"), _HOURLY_PRIOR_WEIGHT
    )
    day_type_share = _smoothed_share(
        F.col("url_alike_hits"), site_day_type_share, _WEEKLY_PRIOR_WEIGHT
    )
    uniform_share = ratio(F.lit(total_day_type_weight), F.lit(total_weight))
    day_factor = (day_type_share + _DAY_TYPE_PRIOR_WEIGHT) / (
        uniform_share + _DAY_TYPE_PRIOR_WEIGHT
    )
    day_hits = ratio(url_hits, F.lit(total_weight)) * day_factor
    totals = {"url_hits": F.sum("hour_hits"), "url_alike_hits": F.sum("alike_hits")}
    return fill_missing_hours(hourly, ["url"], {"hour_hits": 0.0}, totals).select(
        "url", "hour", (day_hits * hour_share).alias("forecast")
    )


def with_actual_hits(forecast: DataFrame, requests: DataFrame, day: date) -> DataFrame:
    """Join the ``actual`` request counts for ``day`` onto its forecast."""
    day_requests = requests.filter(F.col("logged_at").cast("date") == F.lit(day))
    actual = _hourly_counts(day_requests).select(
        "url", "hour", F.col("hits").alias("actual")
    )
    return forecast.join(actual, ["url", "hour"], "left").fillna({"actual": 0})


def _hourly_counts(requests: DataFrame) -> DataFrame:
    log_date = F.col("logged_at").cast("date")
    hour = F.hour("logged_at")
    return (
        requests.filter(all_not_null("url", "logged_at"))
        .groupBy("url", log_date.alias("log_date"), hour.alias("hour"))
        .agg(F.count("*").alias("hits"))
    )


def _cap_outlier_hits(num_days: int) -> Column:
    """Cap hourly hits using the leave-one-out mean for the same URL and hour of day."""
    hits = F.col("hits")
    mean = ratio(
        F.sum(hits).over(Window.partitionBy("url", "hour")) - hits, F.lit(num_days - 1)
    )
    return F.least(hits, 1.5 * mean + 3 * F.sqrt(mean) + 2)


def _smoothed_share(hits: Column, site_share: Column, prior_weight: int) -> Column:
    """Return a share of the URL's hits, shrunk towards ``site_share`` for low-traffic URLs."""
    return (hits + prior_weight * site_share) / (F.col("url_hits") + prior_weight)


def query_url_hourly_forecast(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 17)
) -> DataFrame:
    """Return forecast and actual counts of typed requests per URL and hour of ``day``."""
    requests = read_requests(spark, data_dir)
    return with_actual_hits(url_hourly_forecast(requests, day), requests, day)
